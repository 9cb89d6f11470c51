"""Distribution drift: quantile edges, bin shares and the Population Stability Index.

PSI semantics:

* NULL, NaN and infinities are dropped from both sides;
* edges are the distinct interpolated baseline quantiles at ``i / bins``; a
  constant baseline ``c`` gets ``bins`` equal-width bins over ``[c - 0.5, c + 0.5]``;
* bins are ``[lo, hi)``, the last one ``[lo, hi]``; values outside the edges
  are left out of counts and denominators (``out_of_range`` reports them);
* shares are floored at 1e-6 without renormalizing and
  ``psi = sum((c - r) * ln(c / r))``.

The edges are computed once. Each side is then counted once, whole rows at a
time in Arrow batches, and the rest works on those small tables.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.quantiles import column_quantiles, finite
from tripwise.session import materialize

SHARE_FLOOR = 1e-6
LOW_BELOW = 0.10
MODERATE_BELOW = 0.25

_DRIFT_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.BooleanType)
_EDGE_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def numeric_columns(df: DataFrame, include_boolean: bool = True) -> list[str]:
    types = _DRIFT_TYPES if include_boolean else _EDGE_TYPES
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def shared_numeric_columns(baseline: DataFrame, current: DataFrame) -> list[str]:
    """Columns numeric (or boolean) in both tables, in baseline column order."""
    cur = set(numeric_columns(current))
    return [c for c in numeric_columns(baseline) if c in cur]


def finite_columns(df: DataFrame, features: list[str], keep=()) -> DataFrame:
    """``keep...`` and the features as doubles, NULL where a value is not finite."""
    cast = {c: F.col(f"`{c}`").cast("double") for c in features}
    return df.select(*keep, *[F.when(finite(v), v).alias(c) for c, v in cast.items()])


def drift_level(psi: Column) -> Column:
    return (F.when(psi.isNull(), "UNAVAILABLE").when(psi < LOW_BELOW, "LOW")
            .when(psi < MODERATE_BELOW, "MODERATE").otherwise("HIGH"))


def quantile_edges(baseline: DataFrame, features: list[str], bins: int = 10, approx: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """``feature, edges`` for every feature with a finite baseline value.

    ``approx=True`` takes inner edges from a one-pass sketch; the first and
    last edges stay the exact minimum and maximum.
    """
    probs = [i / bins for i in range(bins + 1)]
    values = finite_columns(baseline, features)
    if approx:
        sketch = values.unpivot([], features, "feature", "value").where("value is not null").groupBy("feature").agg(
            F.min("value").alias("_min"), F.max("value").alias("_max"),
            F.percentile_approx("value", probs, accuracy).alias("_inner"))
        found = sketch.withColumn("_q", F.concat(F.array("_min"), F.slice("_inner", 2, bins - 1), F.array("_max")))
    else:
        found = column_quantiles(values, features, probs).groupBy("feature").agg(
            F.min("quantile").alias("_min"), F.max("quantile").alias("_max"), F.collect_list("quantile").alias("_q"))
    step = F.lit(1.0 / bins)
    constant = F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda i: F.when(
        i == bins, F.col("_min") + F.lit(0.5)).otherwise(F.col("_min") - F.lit(0.5) + i * step))
    return found.select("feature", F.when(F.col("_min") == F.col("_max"), constant)
                        .otherwise(F.array_sort(F.array_distinct("_q"))).alias("edges"))


def _batch_counts(batches, edges: dict[str, np.ndarray], segments: list[str]):
    """Counts per (segment, feature, bin) of one Arrow batch at a time; bins are ``[e_j, e_j+1)``, the last one closed."""
    for batch in batches:
        codes, names = np.zeros(batch.num_rows, np.int64), None
        if segments:
            encoded = batch.column(0).dictionary_encode("encode")
            codes, names = encoded.indices.to_numpy(), encoded.dictionary
        for feature, ends in edges.items():
            values = batch.column(feature).to_numpy(zero_copy_only=False)
            known = ~np.isnan(values)
            values = values[known]
            place = np.minimum(np.searchsorted(ends, values, "right"), len(ends) - 1)
            place[(values < ends[0]) | (values > ends[-1])] = 0
            counts = np.bincount(codes[known] * len(ends) + place)
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(at // len(ends))) for _ in segments] + [
                    pa.array([feature] * len(at), pa.string()), pa.array(at % len(ends) - 1, pa.int32()), pa.array(counts[at], pa.int64())],
                [*segments, "feature", "bin", "n"])


def bin_counts(df: DataFrame, features: list[str], edges: DataFrame, segments=()) -> DataFrame:
    """Per (segment, feature, bin) counts of in-range values, plus out-of-range counts (bin -1).

    ``segments`` names one text column at most. The edges are few, and go to every task.
    """
    ends = {r["feature"]: np.array(r["edges"]) for r in edges.collect() if r["feature"] in features}
    schema = ", ".join([*[f"`{s}` string" for s in segments], "feature string, bin int, n long"])
    counted = finite_columns(df, features, segments).mapInArrow(partial(_batch_counts, edges=ends, segments=[*segments]), schema)
    return counted.groupBy(*segments, "feature", "bin").agg(F.sum("n").alias("n"))


def bin_grid(edges: DataFrame) -> DataFrame:
    """One row per (feature, bin) with its lower and upper edge."""
    e = edges.filter(F.size("edges") >= 2).select("feature", F.posexplode("edges").alias("bin", "lower"), "edges")
    e = e.filter(F.col("bin") < F.size("edges") - 1)
    return e.select("feature", F.col("bin").cast("int").alias("bin"), "lower",
                    F.element_at("edges", F.col("bin") + 2).alias("upper"))


def _shares(counts: DataFrame, grid: DataFrame, prefix: str, segments=()) -> DataFrame:
    inside = counts.filter(F.col("bin") >= 0)
    totals = inside.groupBy(*segments, "feature").agg(F.sum("n").alias("_total"))
    if segments:
        seg_grid = grid.join(counts.select(*segments, "feature").distinct(), "feature")
    else:
        seg_grid = grid
    out = seg_grid.join(inside, [*segments, "feature", "bin"], "left").join(totals, [*segments, "feature"], "left")
    share = F.when(F.col("_total") > 0, F.coalesce(F.col("n"), F.lit(0)) / F.col("_total")).otherwise(F.lit(0.0))
    return out.select(*segments, "feature", "bin", "lower", "upper", share.alias(f"{prefix}_share"))


def bin_shares(baseline_counts: DataFrame, current_counts: DataFrame, edges: DataFrame, segments=()) -> DataFrame:
    """``segments..., feature, bin, lower, upper, baseline_share, current_share``."""
    grid = bin_grid(edges)
    base = _shares(baseline_counts, grid, "baseline")
    cur = _shares(current_counts, grid, "current", segments)
    return cur.join(base.drop("lower", "upper"), ["feature", "bin"]).select(
        *segments, "feature", "bin", "lower", "upper", "baseline_share", "current_share")


def psi_from_shares(shares: DataFrame, segments=()) -> DataFrame:
    """``segments..., feature, psi`` from floored shares."""
    r = F.greatest(F.col("baseline_share"), F.lit(SHARE_FLOOR))
    c = F.greatest(F.col("current_share"), F.lit(SHARE_FLOOR))
    return shares.groupBy(*segments, "feature").agg(F.sum((c - r) * F.log(c / r)).alias("psi"))


def drift_report(baseline: DataFrame, current: DataFrame, bins: int = 10, segment: Column | None = None,
                 approx: bool = False, accuracy: int = 10_000, features: list[str] | None = None,
                 round_psi: bool = True) -> DataFrame:
    """PSI, level and out-of-range count of every shared numeric feature.

    Without ``segment``: ``position, feature, psi, drift, out_of_range``.
    With ``segment`` (a Column over the current rows, such as their month):
    ``segment, feature, psi, drift, out_of_range`` for each segment present.
    """
    shared = shared_numeric_columns(baseline, current)
    features = [f for f in shared if features is None or f in features]
    spark = baseline.sparkSession
    feats = spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string")
    segs = []
    cur_src = current
    if segment is not None:
        cur_src = current.withColumn("segment", segment)
        segs = ["segment"]
    edges = materialize(quantile_edges(baseline, features, bins, approx, accuracy), "edges")
    counts = materialize(bin_counts(cur_src, features, edges, segs), "current_counts")
    shares = bin_shares(materialize(bin_counts(baseline, features, edges), "baseline_counts"), counts, edges, segs)
    psi = psi_from_shares(shares, segs)
    present = counts.groupBy(*segs, "feature").agg(
        F.sum(F.when(F.col("bin") >= 0, F.col("n")).otherwise(0)).alias("_in"),
        F.sum(F.when(F.col("bin") < 0, F.col("n")).otherwise(0)).alias("out_of_range"))
    if segs:
        listed = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"))
                           for i, f in enumerate(features)])
        frame = cur_src.select("segment").distinct().select("segment", F.inline(listed))
    else:
        frame = feats
    out = frame.join(present, [*segs, "feature"], "left").join(psi, [*segs, "feature"], "left")
    psi_col = F.when(F.col("_in").isNotNull(), F.col("psi"))
    out = out.select(*segs, "position", "feature", psi_col.alias("_psi"),
                     F.when(psi_col.isNotNull(), F.col("out_of_range")).alias("out_of_range"))
    psi_out = F.bround("_psi", 6) if round_psi else F.col("_psi")
    return out.select(*segs, "position", "feature", psi_out.alias("psi"),
                      drift_level(F.col("_psi")).alias("drift"), F.col("out_of_range").cast("bigint").alias("out_of_range"))
