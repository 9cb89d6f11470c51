"""Score how much a text reads like well-formed prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.boosting import AdditiveModel
from tripwise.llm.storage import hashed_sample, table
from tripwise.llm.texts import lowered, prefix_sums, slices, span_hashes, word_spans

MAX_TRAINING_ROWS = 20_000

_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90),
    (_BYTE >= 97) & (_BYTE <= 122),
    (_BYTE >= 48) & (_BYTE <= 57),
    np.isin(_BYTE, list(b".,;:?'\"()-")),
    np.isin(_BYTE, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    _BYTE == 10,
], 1)


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many distinct hashes each row has."""
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1], rows[1:])], float)


def text_features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: letters, signs, word lengths, repeated words and lines."""
    counts = np.stack([np.diff(np.concatenate(([0], np.cumsum(_CLASSES[:, k][raw])))[offsets])
                       for k in range(_CLASSES.shape[1])], 1).astype(float)
    size = np.maximum(np.diff(offsets), 1)
    starts, ends, rows = word_spans(raw, offsets)
    sums = prefix_sums(lowered(raw))
    words = span_hashes(sums, starts, ends)
    n = np.diff(rows).astype(float)
    total = lambda v: np.diff(np.concatenate(([0], np.cumsum(v)))[rows]).astype(float)
    same = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    same[rows[:-1][n > 0]] = False
    breaks = np.union1d(np.flatnonzero(raw == 10) + 1, offsets)
    lines = span_hashes(sums, breaks[:-1], breaks[1:]) if len(breaks) > 1 else words[:0]
    line_rows = np.searchsorted(breaks, offsets)
    n_lines = np.diff(line_rows).astype(float)
    some = np.maximum(n, 1)
    capital = (raw[starts] >= 65) & (raw[starts] <= 90)
    return np.column_stack([
        np.log1p(n), total(ends - starts) / some, counts[:, 0] / np.maximum(counts[:, 0] + counts[:, 1], 1),
        counts[:, 2] / size, counts[:, 3] / size, counts[:, 4] / size, counts[:, 5] / some,
        _distinct(words, rows) / some, total(same) / some, _distinct(lines, line_rows) / np.maximum(n_lines, 1),
        total(ends - starts <= 3) / some, total(capital) / some,
    ])


def _features(column: pa.Array) -> np.ndarray:
    parts = [text_features(raw, offsets) for _, raw, offsets in slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, 12))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the additive model on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most about ``max_rows`` labelled documents are used, picked by a hash of
    their id; only their features reach the driver. Rows without a label, or
    with another value, are left out. Without any label every score is 0.5.
    """
    picked = hashed_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id", max_rows)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(picked, "doc_id").select("quality", "text")

    def measure(batches):
        for batch in batches:
            values = _features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(list(values), pa.list_(pa.float64()))],
                                             ["quality", "features"])

    found = sorted((r[0], r[1]) for r in rows.mapInArrow(measure, "quality int, features array<double>").collect())
    return AdditiveModel(np.array([f for _, f in found]).reshape(len(found), 12), np.array([q for q, _ in found], float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better prose) of every whole text.

    Null and empty texts are scored as texts without words. Repeated rows are
    each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.predict(_features(batch.column(1))), pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, by a model that never saw a third of the labels (``held_out``)."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, table(spark, root, "labels").where(~held_out))
    return quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
