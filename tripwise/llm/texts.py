"""Word and byte hashes of many texts at once, straight from Arrow buffers.

An Arrow string column keeps its UTF-8 bytes in one buffer. The helpers here
treat that buffer as one long array, so hashing words costs a few NumPy passes
per slice of the column, not Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``max_bytes`` each.

    Yields the first row's position, the run's bytes and its row offsets (one
    more than its rows). Null counts as empty. A text longer than
    ``max_bytes`` forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(n, _BASE, np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base[:1] = inverse[:1] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n - 1`` of an odd base modulo 2**64, and of its inverse."""
    up, down = _powers(1 << max(SLICE_BYTES.bit_length(), (n - 1).bit_length()))
    return up[:n], down[:n]


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Sums from which any substring's polynomial hash follows (see ``span_hashes``)."""
    up, _ = powers(max(len(raw), 1))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans; equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and each row's first word."""
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    breaks = np.zeros(len(raw) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
    after = np.concatenate((inside[1:], [False])) if len(raw) else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lowered(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other characters stay as they are."""
    return np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words in order, and each row's first word."""
    starts, ends, rows = word_spans(raw, offsets)
    return span_hashes(prefix_sums(lowered(raw)), starts, ends), rows


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive words."""
    count = max(len(words) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = mixed(total * np.uint64(_BASE) + words[k:k + count])
    return total


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, n: int = 5) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``n``-word shingles.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    words, rows = word_hashes(raw, offsets)
    runs = sequence_hashes(words, n)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(runs[a:b - n + 1]))
        else:
            sets.append(sequence_hashes(words[a:b], b - a) if b > a else runs[:0])
    return sets
