"""Remove long passages that stand in the corpus more than once, byte by byte."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import saved, table
from tripwise.llm.texts import prefix_sums, slices, span_hashes

ANCHOR_BYTES = 128
BLOCK_BYTES = 400_000
#: Anchors with more distinct surroundings than this are lengthened before their pieces are compared.
BLOCK_PIECES = 300
#: Windows that share a lengthened anchor hold it at one of so many places, fewer at each step.
PLACES = (68, 17, 4, 1)
_END = 255  # never a byte of UTF-8, and sorts after all of them


def _pieces(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the texts' windows of ``length`` bytes into runs that share an anchor.

    A window's anchor is its 128-byte string with the smallest hash (the first
    such), so equal windows have equal anchors at equal places. Returns per run
    the row, the first window's start, the number of windows, the anchor's
    distance from that start, the anchor's hash and that of all bytes covered.
    """
    width = length - ANCHOR_BYTES + 1
    sums = prefix_sums(raw)
    at = np.arange(max(len(raw) - ANCHOR_BYTES + 1, 0))
    grams = span_hashes(sums, at, at + ANCHOR_BYTES)
    low = (grams >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
    step = 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:len(low) - (width - step)], low[width - step:]) if len(low) > width - step else low[:0]
    anchor = (low & np.uint64((1 << 28) - 1)).astype(np.int64)
    start = np.arange(len(anchor))
    row = np.searchsorted(offsets, start, "right") - 1
    inside = start + length <= offsets[row + 1]
    start, row, anchor = start[inside], row[inside], anchor[inside]
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(row) != 0))[:len(start)])
    count = np.diff(np.append(first, len(start)))
    begin, row, anchor = start[first], row[first], anchor[first]
    digest = span_hashes(sums, begin, begin + count + length - 1)
    return row, begin - offsets[row], count, anchor - begin, grams[anchor].view(np.int64), digest.view(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by the ``depth`` bytes from there on."""
    padded = np.concatenate((text, np.full(8, _END, np.uint8)))
    key = np.zeros(len(text), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + len(text)]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        if known >= depth:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0))).astype(np.uint64)
        step = min(known, depth - known)
        later = np.concatenate((rank[step:] + np.uint64(1), np.zeros(step, np.uint64)))[:len(text)]
        key = rank * np.uint64(len(text) + 1) + later
        known += step


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Mark each position whose next ``length`` bytes also start elsewhere in ``text``.

    Works on the Burrows-Wheeler transform. The interval of suffixes that start
    with a string is extended backwards, by each byte that precedes it, breadth
    first. The end of an interval reached by ``n`` + 1 bytes separates suffixes
    with ``n`` common bytes, so common prefixes come up in increasing order, and
    each boundary is expanded once. After ``length`` steps, the neighbours that
    no boundary separates have at least so much in common. Strings that hold
    the byte 255, which ends each piece of text, are never extended.
    """
    order = suffix_order(text, length)
    before = text[order - 1]
    last = np.empty(len(text), np.int64)
    last[np.argsort(before, kind="stable")] = np.arange(len(text))
    split = np.zeros(len(text) + 1, bool)
    split[[0, -1]] = True
    low, high = np.array([0]), np.array([len(text)])
    for known in range(length):
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        item = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner]
        usable = before[item] != _END
        item, owner = item[usable], owner[usable]
        if not len(item):
            break
        to = last[item]
        by = np.argsort(owner * 256 + before[item], kind="stable")
        kind = (owner * 256 + before[item])[by]
        first = np.flatnonzero(np.append(True, np.diff(kind) != 0))
        low, high = to[by][first], to[by][np.append(first[1:], len(by)) - 1] + 1
        fresh = ~split[high] | (known == 0)
        low, high = low[fresh], high[fresh]
        split[high] = True
    out = np.zeros(len(text), bool)
    out[order] = ~split[:-1] | ~split[1:]
    return out


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _compare(batches, length: int):
    """Blocks of whole anchors, in order; yields the repeated windows of each single piece."""
    def finish(rows: list[tuple]) -> pa.RecordBatch:
        text = np.concatenate([np.concatenate((np.frombuffer(r[4], np.uint8), [np.uint8(_END)])) for r in rows])
        marks = repeated_starts(text, length)
        found, at = [], 0
        for _, doc, check, start, data, copies in rows:
            if copies == 1:
                found += [(doc, check, start + int(a), start + int(b) + length - 1)
                          for a, b in zip(*_runs(marks[at:at + len(data) - length + 1]))]
            at += len(data) + 1
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(4)], ["id", "check", "start", "stop"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= BLOCK_BYTES and row[0] != rows[-1][0]:
                yield finish(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield finish(rows)


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _lengthened(batches, length: int, places: int):
    """Cut each piece where its windows' anchor passes from one range of ``places`` places to the next.

    All windows of a range also share the bytes around the anchor that each of
    them covers. Those bytes become the new, longer anchor, so equal windows
    stay together while pieces that differ close to the old anchor part.
    """
    for batch in batches:
        out = []
        for _, doc, check, start, place, data, copies in zip(*(c.to_pylist() for c in batch.columns)):
            last = place - (len(data) - length)
            for k in range(last // places, place // places + 1):
                widest = min((k + 1) * places - 1, length - ANCHOR_BYTES)
                high, low = min(widest, place), max(k * places, last)
                part = data[place - high:place - low + length]
                common = data[place - k * places:place - widest + length]
                out.append((_digest(common + k.to_bytes(2, "little")), doc, check, start + place - high, high, part, copies,
                            high - low + 1, _digest(part)))
        columns = zip(*out) if out else [[]] * 9
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if k == 5 else pa.int64()) for k, c in enumerate(columns)],
            ["anchor", "id", "check", "start", "place", "data", "copies", "n", "digest"])


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the single pieces among those that share an anchor."""
    return (pieces.select("anchor", "id", "check", "start", "data", "copies")
            .repartition("anchor").sortWithinPartitions("anchor", "id", "start")
            .mapInArrow(lambda b: _compare(b, length), "id long, check long, start long, stop long"))


def _crowded(pieces: DataFrame, length: int) -> list[DataFrame]:
    """Repeated windows of pieces whose anchors have too many surroundings for one block.

    Longer anchors split such a crowd. After each step, pieces equal as a whole
    are settled by counting and small groups are compared; the rest goes on. In
    the last step an anchor is a whole window, so nothing is left.
    """
    found, same = [], ["anchor", "digest", "place", "n"]
    for places in PLACES:
        if pieces.isEmpty():
            break
        parts = saved(pieces.select("anchor", "id", "check", "start", "place", "data", "copies").mapInArrow(
            lambda b, places=places: _lengthened(b, length, places),
            "anchor long, id long, check long, start long, place long, data binary, copies long, n long, digest long"))
        kinds = parts.groupBy(*same).agg(F.sum("copies").alias("copies"), F.min(F.struct("id", "check", "start")).alias("one"))
        crowds = kinds.groupBy("anchor").agg(F.count("*").alias("pieces"), F.max("copies").alias("most")).where("pieces > 1 or most > 1")
        kinds = saved(kinds.join(crowds, "anchor").select(*same, "copies", "one.*", "pieces"))
        found.append(parts.where("copies = 1").join(kinds.where("copies > 1").select(*same), same)
                     .select("id", "check", "start", (F.col("start") + F.col("n") + length - 1).alias("stop")))
        texts = parts.select(*same, "id", "check", "start", "data").dropDuplicates([*same, "id", "check", "start"])
        pieces = saved(kinds.where("pieces > 1").join(texts, [*same, "id", "check", "start"]))
        found.append(_compared(pieces.where(F.col("pieces") <= BLOCK_PIECES), length))
        pieces = pieces.where(F.col("pieces") > BLOCK_PIECES)
    return found


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that tells texts under the same id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("check"), "doc_id", "text")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed runs: ``start`` and
    ``stop`` in bytes) and ``kept`` (the remaining bytes, joined). Overlapping
    matches count, and no match crosses from one document into the next.

    Runs of windows are brought together by a common anchor. Runs equal as a
    whole are settled by counting. Runs that share an anchor but differ are
    compared in blocks, by ``repeated_starts``. An anchor with very many
    different surroundings would outgrow a block; it is lengthened first, which
    parts them (see ``_crowded``).

    Null and short texts keep all they have. A repeated row is a repeat like
    any other, so both copies go. Other columns are ignored.
    """
    keyed = _keyed(docs)

    def cut(batches):
        for batch in batches:
            for first, raw, offsets in slices(batch.column(2)):
                row, *rest = _pieces(raw, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).take(pa.array(row + first)) for k in (0, 1)] + [pa.array(x) for x in rest],
                    ["id", "check", "start", "n", "place", "anchor", "digest"])

    runs = saved(keyed.select("id", "check", "text").mapInArrow(
        cut, "id long, check long, start long, n long, place long, anchor long, digest long"))
    same = ["anchor", "digest", "place", "n"]
    pieces = runs.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("id", "check", "start")).alias("one"))
    crowds = pieces.groupBy("anchor").agg(F.count("*").alias("pieces"), F.max("copies").alias("most")).where("pieces > 1 or most > 1")
    pieces = saved(pieces.join(crowds, "anchor").select(*same, "copies", "one.*", "pieces"))
    whole = (runs.join(pieces.where("copies > 1").select(*same), same)
             .select("id", "check", "start", (F.col("start") + F.col("n") + length - 1).alias("stop")))

    wanted = (pieces.where("pieces > 1").groupBy("id", "check")
              .agg(F.collect_list(F.struct("start", "n", "place", "anchor", "copies", "pieces")).alias("wanted")))

    def fetch(batches):
        for batch in batches:
            ids, checks, texts, lists = (c.to_pylist() for c in batch.columns)
            for doc, check, text, parts in zip(ids, checks, texts, lists):
                data = text.encode()
                yield pa.RecordBatch.from_pylist([{
                    "anchor": p["anchor"], "id": doc, "check": check, "start": p["start"], "place": p["place"],
                    "data": data[p["start"]:p["start"] + p["n"] + length - 1], "copies": p["copies"], "pieces": p["pieces"]} for p in parts])

    kind = "anchor long, id long, check long, start long, place long, data binary, copies long, pieces long"
    texts = saved(keyed.select("id", "check", "text").join(wanted, ["id", "check"]).mapInArrow(fetch, kind))
    gone = whole.union(_compared(texts.where(F.col("pieces") <= BLOCK_PIECES), length))
    for spans in _crowded(texts.where(F.col("pieces") > BLOCK_PIECES), length):
        gone = gone.union(spans)
    gone = gone.groupBy("id", "check").agg(F.collect_set(F.struct("start", "stop")).alias("gone"))

    def remove(batches):
        for batch in batches:
            out = []
            for doc, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                marks = np.zeros(len(data) + 1, np.int64)
                if parts:
                    np.add.at(marks, [p["start"] for p in parts], 1)
                    np.add.at(marks, [p["stop"] for p in parts], -1)
                covered = np.cumsum(marks[:-1]) > 0
                out.append({"doc_id": doc, "n_bytes": len(data), "kept": np.frombuffer(data, np.uint8)[~covered].tobytes(),
                            "spans": [{"start": int(a), "stop": int(b)} for a, b in zip(*_runs(covered))]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))

    return keyed.join(gone, ["id", "check"], "left").select("doc_id", "text", "gone").mapInArrow(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, stop: long>>")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    return without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
