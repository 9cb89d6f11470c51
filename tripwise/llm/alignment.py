"""Which tokens of two tokenizers cover the same bytes, counted over a whole corpus."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.bpe import byte_letters
from tripwise.llm.storage import BROADCAST_ROWS, new_folder, table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_GAP = re.compile(r"\s{50000}")
_SHIFT = 1 << 32
_MEMO_TOKENS = 2_000_000


class _Labels:
    """Bytes, lengths and leading spaces of a vocabulary's tokens, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.widths = [len(t) for t in tokens]
        self.sizes = np.array(self.widths)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def words(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Positions and first bytes of the tokens that begin with a space, and the length of all tokens."""
        ends = np.cumsum(self.sizes[ids])
        at = np.flatnonzero(self.spaced[ids])
        return at, ends[at] - self.sizes[ids[at]], int(ends[-1])


class ByteTokenizer(_Labels):
    """Byte-level BPE from a tokenizer file; special tokens written in a text are plain text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        letters = {c: b for b, c in byte_letters().items()}
        special = {t["content"] for t in parsed["added_tokens"]}
        tokens = {i: t.encode() if t in special else bytes(letters[c] for c in t)
                  for t, i in [*parsed["model"]["vocab"].items(), *((t["content"], t["id"]) for t in parsed["added_tokens"])]}
        super().__init__([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        merged = {t: i for i, t in tokens.items() if t.decode("latin-1") not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=_WORDS, mergeable_ranks=merged, special_tokens={})
        self.slow = Tokenizer.from_str(spec)
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        """Token ids. The quicker library cannot split white space of a million characters; the other one can."""
        if len(text) > 50_000 and _LONG_GAP.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text)


class PieceTokenizer(_Labels):
    """BPE pieces with a byte fallback; the model itself puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.uint32)

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Aligner:
    """Splits texts where both tokenizers start a word, and aligns each distinct window of ids once.

    A window is known by its ids on both sides, packed into bytes.
    """

    def __init__(self, left: ByteTokenizer, right: PieceTokenizer):
        self.left, self.right = left, right
        self.windows: dict[tuple[bytes, bytes], tuple[str, int, tuple[int, ...]]] = {}
        self.held = 0

    def window(self, packed_a: bytes, packed_b: bytes) -> tuple[str, int, tuple[int, ...]]:
        """Groups as text, their number, and the links (left id, right id) packed into integers."""
        a, b = (memoryview(x).cast("I").tolist() for x in (packed_a, packed_b))
        size_a, size_b = self.left.widths, self.right.widths
        groups, links, i, j, first_a, first_b = [], [], 0, 0, 0, 0
        end_a, end_b = size_a[a[0]], size_b[b[0]]
        while True:
            links.append(a[i] * _SHIFT + b[j])
            if end_a < end_b:
                i += 1
                end_a += size_a[a[i]]
            elif end_b < end_a:
                j += 1
                end_b += size_b[b[j]]
            else:
                if i == first_a and j == first_b:
                    groups.append(f"{a[i]}|{b[j]}")
                else:
                    groups.append(f"{','.join(map(str, a[first_a:i + 1]))}|{','.join(map(str, b[first_b:j + 1]))}")
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                first_a, first_b = i, j
                end_a, end_b = end_a + size_a[a[i]], end_b + size_b[b[j]]
        found = ";".join(groups), len(groups), tuple(links)
        if self.held > _MEMO_TOKENS:
            self.windows.clear()
            self.held = 0
        self.held += len(a) + len(b) + 10
        self.windows[packed_a, packed_b] = found
        return found

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Token counts of both sides, groups, links, the groups' digest, distinct links and how often each occurs."""
        none = np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, 0, "", none, none
        raw, a, b = b" " + text.encode(), self.left.encode(" " + text), self.right.encode(text)
        (words_a, starts_a, size_a), (words_b, starts_b, _) = self.left.words(a), self.right.words(b)
        if size_a != len(raw) or self.right.spell(b) != raw:  # the left side keeps every byte of what it covers
            return 0, 0, 0, 0, "", none, none
        _, at_a, at_b = np.intersect1d(starts_a, starts_b, assume_unique=True, return_indices=True)
        cuts_a, cuts_b = [*(4 * words_a[at_a]).tolist(), 4 * len(a)], [*(4 * words_b[at_b]).tolist(), 4 * len(b)]
        ids_a, ids_b, known = a.tobytes(), b.tobytes(), self.windows.get
        windows = [(ids_a[i:p], ids_b[j:q]) for i, p, j, q in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        found = [known(w) or self.window(*w) for w in windows]
        texts, sizes, links = zip(*found)
        every = np.fromiter(chain.from_iterable(links), np.int64)
        return (len(a), len(b), sum(sizes), len(every), sha256(";".join(texts).encode()).hexdigest(),
                *np.unique(every, return_counts=True))


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(ByteTokenizer(spec), PieceTokenizer(model))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays)))


def _linked(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document with its distinct links, written once."""
    with open(byte_file, encoding="utf-8") as spec, open(piece_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((spec.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                n_a, n_b, groups, links, digest, keys, times = zip(*map(aligner.align, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in (n_a, n_b, groups, links)), pa.array(digest, pa.string()),
                     _lists(keys), _lists([t.astype(np.int32) for t in times])],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = new_folder(docs.sparkSession, "alignment")
    (source.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                            "links array<long>, times array<int>")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def link_counts(linked: DataFrame) -> DataFrame:
    """How many documents hold each link, and whether that is the highest count of its left token."""
    counts = linked.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    left = F.shiftright("link", 32)
    best = counts.groupBy(left.alias("left")).agg(F.max("docs").alias("most"))
    return counts.withColumn("left", left).join(best, "left").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _scored_locally(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum up each document's links by a sorted table of all counts, sent to every executor."""
    rows = counts.orderBy("link").toArrow()
    held = linked.sparkSession.sparkContext.broadcast(tuple(rows[c].to_numpy() for c in ("link", "docs", "best")))

    def run(batches):
        keys, docs, best = held.value
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
            at = np.searchsorted(keys, links.flatten().to_numpy())
            n_best, total = (np.concatenate(([0], np.cumsum(values[at] * times)))[ends] for values in (best, docs))
            kept = batch.select([c for c in batch.schema.names if c not in ("links", "times", "row")])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.diff(n_best).astype(np.int64)), pa.array(np.diff(total))],
                                             [*kept.schema.names, "n_best", "count_sum"])

    plain = linked.drop("links", "times", "row").schema
    return linked.mapInArrow(run, plain.add("n_best", "long").add("count_sum", "long"))


def _scored_by_join(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """The same by a join, for more distinct links than an executor should hold."""
    pairs = linked.select("row", F.explode(F.arrays_zip("links", "times")).alias("p")).select(
        "row", F.col("p.links").alias("link"), F.col("p.times").cast("long").alias("times"))
    sums = pairs.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return linked.drop("links", "times").join(sums, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])


def aligned(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
            local_links: int = 4 * BROADCAST_ROWS) -> DataFrame:
    """Align the tokens of a byte-level BPE and of a piece BPE in every whole text.

    ``docs`` has ``doc_id`` and ``text``. The files default to those in the
    folder that TOKENIZER_DIR names. Both sides encode the text with a space
    before it; the left side's tokens are cut off from the right side's where
    both end at the same byte. Two tokens are linked where their bytes overlap,
    and a link's count is the number of documents that hold it.

    Returns ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` (digest of the groups' ids), ``n_best``
    (links whose count is the highest of their left token) and ``count_sum``.
    Null and empty texts, and texts that a tokenizer does not spell out byte by
    byte, have zeros and an empty digest. Repeated rows count as documents of
    their own; a null ``doc_id`` stays; other columns change nothing.

    Up to ``local_links`` distinct links are sent to every executor; more are joined.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    linked = _linked(docs, byte_file or os.path.join(folder, BYTE_FILE), piece_file or os.path.join(folder, PIECE_FILE))
    path = new_folder(docs.sparkSession, "links")
    link_counts(linked).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    score = _scored_locally if counts.count() <= local_links else _scored_by_join
    return score(linked, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Aligned tokens of all ``documents``."""
    return aligned(table(spark, root, "documents"))
