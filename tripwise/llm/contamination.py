"""Find benchmark items inside training documents: shared word sequences, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import table
from tripwise.llm.texts import prefix_sums, sequence_hashes, slices, span_hashes, word_spans

SEED_WORDS = 3
BLOCK_BYTES = 8 << 20

#: Lower-cases A-Z and turns ASCII punctuation into spaces, so a changed comma does not hide a copy.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def _words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = _PLAIN[raw]
    starts, ends, rows = word_spans(plain, offsets)
    return span_hashes(prefix_sums(plain), starts, ends), rows


def _blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Item ids and their word hashes, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield _hashed(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _hashed(ids, texts)


def _hashed(ids: list[int], texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    words = []
    for _, raw, offsets in slices(pa.array(texts, pa.string())):
        hashes, rows = _words(raw, offsets)
        words += [hashes[a:b] for a, b in zip(rows[:-1], rows[1:])]
    return np.array(ids, np.int64), words


def seed_words(words: int, least: float) -> int:
    """The longest sequence, up to ``SEED_WORDS``, of which every copy that scores ``least`` keeps one.

    An alignment of m equal words and e edits has at most e + 1 runs of equal
    words. So it keeps at least m - (n - 1)(e + 1) of the item's n-word
    sequences, while m - e must reach ``least`` times the item's words.
    """
    return next((n for n in range(SEED_WORDS, 1, -1) if _best_score(words, 0, n) < least * words - 1e-9), 1)


def _best_score(equal, kept, n):
    """No alignment scores more, given the item's words and n-word sequences that the text has at all."""
    return np.minimum(equal, equal - (equal - kept) / (n - 1) + 1) if n > 1 else np.minimum(equal, kept)


def alignment_score(item: np.ndarray, text: np.ndarray) -> int:
    """Smith-Waterman over words: the best local score, a match counting 1, an edit -1.

    One row of the score matrix at a time; gaps along the row follow from a
    running maximum, so memory grows with the text alone.
    """
    at = np.arange(1, len(text) + 1, dtype=np.int64)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        row[1:] = np.maximum.accumulate(np.maximum(step, 0) + at) - at
        best = max(best, int(row.max()))
    return best


def _hits(column: pa.Array, grams: np.ndarray, lengths: list[int]):
    """Per run of rows: its first row, word hashes, row bounds, and the distinct grams of each row that has any."""
    for first, raw, offsets in slices(column):
        words, rows = _words(raw, offsets)
        found = []
        for n in lengths:
            runs = sequence_hashes(words, n)
            place = np.minimum(np.searchsorted(grams, runs), len(grams) - 1)
            at = np.flatnonzero(grams[place] == runs)
            row = np.searchsorted(rows, at, "right") - 1
            inside = at + n <= rows[row + 1]
            found.append(row[inside] * len(grams) + place[at[inside]])
        row, gram = np.divmod(np.unique(np.concatenate(found)), len(grams))
        ends = np.flatnonzero(np.diff(row)) + 1
        yield first, words, rows, [(int(row[a]), gram[a:b]) for a, b in zip([0, *ends], [*ends, len(row)]) if b > a]


def _in_block(docs: DataFrame, ids: np.ndarray, items: list[np.ndarray], least: float) -> DataFrame:
    sizes = np.array([len(w) for w in items])
    seeds = np.array([seed_words(n, least) for n in sizes])
    parts = [sequence_hashes(w, int(n)) for w, n in zip(items, seeds)]
    grams, which = np.unique(np.concatenate(parts), return_inverse=True)
    order = np.argsort(which, kind="stable")
    owner = np.repeat(np.arange(len(items)), [len(p) for p in parts])[order]
    bounds = np.searchsorted(which[order], np.arange(len(grams) + 1))
    # The fewest sequences that a text must share with the item, even if it has all the item's words.
    fewest = np.where(seeds > 1, sizes - (seeds - 1) * (sizes + 1 - least * sizes), least * sizes) - 1e-9
    model = docs.sparkSession.sparkContext.broadcast((ids, items, seeds, grams, owner, bounds, fewest))

    def align(batches):
        ids, items, seeds, grams, owner, bounds, fewest = model.value
        lengths = np.unique(seeds).tolist()
        for batch in batches:
            docs_found, items_found, scores = [], [], []
            for first, words, rows, hits in _hits(batch.column(1), grams, lengths):
                for row, shared in hits:
                    kept = np.bincount(np.concatenate([owner[bounds[g]:bounds[g + 1]] for g in shared]), minlength=len(items))
                    near = np.flatnonzero((kept >= fewest) & (kept > 0))
                    text = words[rows[row]:rows[row + 1]]
                    for k in near.tolist():
                        item = items[k]
                        if _best_score(np.isin(item, text).sum(), kept[k], seeds[k]) < least * len(item) - 1e-9:
                            continue
                        score = alignment_score(item, text) / len(item)
                        if score >= least:
                            docs_found.append(first + row)
                            items_found.append(ids[k])
                            scores.append(score)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(docs_found, pa.int64())), pa.array(items_found, pa.int64()),
                pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"])

    return docs.mapInArrow(align, "doc_id long, item_id long, score double")


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The benchmark items that each document holds, whole or edited.

    Returns ``doc_id``, ``item_id`` and ``score``, one row per document and
    item found. The score is that of the best local alignment over the item's
    length in words: 1 for a full copy; 0.6, the least reported, for a copy in
    which one word in five was replaced.

    A document and an item are aligned if they share enough words and 3-word
    sequences (shorter ones for short items) for the least score. Fewer rule it
    out, so no copy is missed, however often it or its phrases occur. Benchmarks
    of any size are read in blocks of 8 MB, each against all documents.

    Null, empty or wordless texts on either side match nothing. Repeated
    documents and items are each reported. Other columns are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    found = []
    for ids, words in _blocks(items):
        filled = [k for k, w in enumerate(words) if len(w)]
        if filled:
            found.append(_in_block(plain, ids[filled], [words[k] for k in filled], least))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    return reduce(DataFrame.union, found)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and how much of it."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
