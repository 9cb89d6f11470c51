"""Exact and approximate quantiles per group, bounded in memory at any scale.

``exact_quantiles`` returns the linearly interpolated quantile (position
``q * (n - 1)`` among the sorted values, as NumPy's default):

1. a one-pass sketch finds a narrow bracket around each wanted quantile;
2. equal values inside the brackets are counted, and all values of a gap
   between brackets count as one, so hardly any row is moved;
3. the counted values are sorted into ranges over all tasks, and written once;
4. the sizes of the ranges tell which of them hold a wanted rank, and only
   those are ranked.

Every value is counted, so the ranks are exact. Should a wanted rank lie in a
gap after all, the values are counted again without brackets. A range is a
share of all counted values, whatever the sizes of the groups.
``column_quantiles`` does the same for many columns of one table: its rows stay
whole, and each Arrow batch of them is counted against the brackets at once.
``approx_quantiles`` is the one-pass sketch for when an answer within a rank
tolerance is enough.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import materialize

SKETCH_SIZE = 32_768  # a sketch of this size misplaces a rank by less than 0.0002, nearly always


def finite(c: Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def approx_quantiles(df: DataFrame, value: str, probs, keys=(), accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles: ``keys..., idx, prob, quantile``."""
    probs = [float(p) for p in probs]
    agg = df.groupBy(*keys).agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(*keys, F.posexplode("_q").alias("idx", "quantile")).withColumn(
        "prob", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("idx") + 1))


def _brackets(values: DataFrame, probs, group: list[str], accuracy: int = 10_000) -> DataFrame:
    """The ``_low`` and ``_high`` ends of the brackets around wanted quantiles, ascending.

    They are those of ``_v`` per group or, without groups, those of each column
    that has values, named in ``feature``. Columns are sketched in whole rows.
    """
    probs, near = sorted(float(p) for p in probs), 4 / accuracy
    ends = [max(p - near, 0.0) for p in probs] + [min(p + near, 1.0) for p in probs]
    if group:
        sketch = values.groupBy(*group).agg(F.percentile_approx("_v", ends, accuracy).alias("_ends"))
    else:
        known = [F.when(~F.isnan(f"`{c}`"), F.col(f"`{c}`")) for c in values.columns]
        sketches = values.agg(*[F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(f"s{i}") for i, v in enumerate(known)],
                              *[F.count(v).alias(f"n{i}") for i, v in enumerate(known)])
        found = [F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", _literals(ends))) for i in range(len(known))]
        each = F.array(*[F.struct(F.lit(c).alias("feature"), q.alias("_ends")) for c, q in zip(values.columns, found)])
        sketch, group = sketches.select(F.inline(each)).where("_ends is not null"), ["feature"]
    return sketch.select(*group, F.slice("_ends", 1, len(probs)).alias("_low"), F.slice("_ends", len(probs) + 1, len(probs)).alias("_high"))


def exact_quantiles(df: DataFrame, value: str, probs, keys=(), ranges: int | None = None, brackets: bool = True) -> DataFrame:
    """Interpolated quantiles of ``value`` per ``keys`` group: ``keys..., idx, prob, quantile``.

    ``df`` should hold only finite values (see ``finite``); groups with no rows
    get no rows. ``ranges`` sets the number of sorted ranges; by default Spark
    sizes them. Without ``brackets`` every distinct value is sorted.
    """
    group = [*keys] or ["_all"]
    values = df.withColumn("_v", F.col(value).cast("double")) if keys else df.select(F.lit(0).alias("_all"), F.col(value).cast("double").alias("_v"))
    values = values.select(*group, "_v", F.lit(0).alias("_gap"))
    if brackets:
        gap = F.size(F.filter("_high", lambda high: high < F.col("_v")))
        values = values.drop("_gap").join(materialize(_brackets(values, probs, group), "brackets"), group).withColumn("_gap", gap).select(
            *group, "_gap", F.when(F.get("_low", F.col("_gap")) <= F.col("_v"), F.col("_v")).alias("_v"))
    counted = values.groupBy(*group, "_gap", "_v").agg(F.count(F.lit(1)).alias("_c"))
    found = _ranked(counted, probs, group, ranges)
    if brackets:
        found = materialize(found, "ranked_values")
        if _missed(found):
            return exact_quantiles(df, value, probs, keys, ranges, brackets=False)
    return _interpolated(found, probs, keys)


def column_quantiles(df: DataFrame, columns: list[str], probs) -> DataFrame:
    """Interpolated quantiles of each numeric column: ``feature, idx, prob, quantile``; NULL and NaN do not count."""
    wide = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    ends = {r["feature"]: (np.array(r["_low"]), np.array(r["_high"])) for r in _brackets(wide, probs, []).collect()}
    counted = wide.mapInArrow(partial(_near_counts, ends=ends), "feature string, _gap int, _v double, _c long").groupBy(
        "feature", "_gap", "_v").agg(F.sum("_c").alias("_c"))
    found = materialize(_ranked(counted, probs, ["feature"]), "ranked_values")
    if _missed(found):
        long = wide.unpivot([], columns, "feature", "_v").where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        return exact_quantiles(long, "_v", probs, ["feature"], brackets=False)
    return _interpolated(found, probs, ["feature"])


def _near_counts(batches, ends: dict[str, tuple[np.ndarray, np.ndarray]]):
    """Counts of each column's values inside its brackets, and of all values in each gap as one NULL."""
    for batch in batches:
        for name, column in zip(batch.schema.names, batch.columns):
            if name not in ends:
                continue
            low, high = ends[name]
            values = column.to_numpy(zero_copy_only=False)
            values = values[~np.isnan(values)]
            gap = np.searchsorted(high, values)
            inside = np.append(low, np.inf)[gap] <= values
            inside &= gap < len(high)
            near, each = np.unique(values[inside], return_counts=True)
            far = np.bincount(gap[~inside], minlength=1)
            held = np.flatnonzero(far)
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * (len(near) + len(held)), pa.string()),
                pa.array(np.concatenate([np.searchsorted(high, near), held]), pa.int32()),
                pa.concat_arrays([pa.array(near, pa.float64()), pa.nulls(len(held), pa.float64())]),
                pa.array(np.concatenate([each, far[held]]), pa.int64())], ["feature", "_gap", "_v", "_c"])


def _ranked(counted: DataFrame, probs, group: list[str], ranges: int | None = None) -> DataFrame:
    """``group..., _n, _at``: the number of values, and those at the wanted ranks, from values with their counts."""
    by = [*group, "_gap", "_v"]  # the NULL of a gap comes before the values in the bracket above it
    spread = counted.repartitionByRange(ranges, *by) if ranges else counted.repartitionByRange(*by)
    placed = materialize(spread.withColumn("_range", F.spark_partition_id()), "sorted_values")

    probabilities = _literals(probs)
    whole = Window.partitionBy(*group)
    sizes = placed.groupBy(*group, "_range").agg(F.sum("_c").alias("_size")).select(
        *group, "_range", F.sum("_size").over(whole).alias("_n"),
        (F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).alias("_before"), "_size")
    neighbours = F.flatten(F.transform(probabilities, lambda p: F.array(
        F.floor(p * (F.col("_n") - 1)), F.ceil(p * (F.col("_n") - 1)))))
    holding = sizes.withColumn("_ranks", F.filter(F.array_distinct(neighbours), lambda r: (
        r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))).where(F.size("_ranks") > 0).drop("_size")

    ranked = placed.join(holding, [*group, "_range"]).withColumn(
        "_end", F.col("_before") + F.sum("_c").over(Window.partitionBy(*group, "_range").orderBy("_gap", "_v")))
    picked = ranked.select(*group, "_n", "_v", F.explode(F.filter("_ranks", lambda r: (
        r >= F.col("_end") - F.col("_c")) & (r < F.col("_end")))).alias("_rank"))
    return picked.groupBy(*group, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))


def _missed(found: DataFrame) -> bool:
    """True when a wanted rank lies in a gap between brackets."""
    return not found.where(F.exists(F.map_values("_at"), lambda v: v.isNull())).isEmpty()


def _literals(probs) -> Column:
    return F.array(*[F.lit(float(p)) for p in probs])


def _interpolated(found: DataFrame, probs, keys) -> DataFrame:
    position = F.col("prob") * (F.col("_n") - 1)
    low, high = F.col("_at")[F.floor(position)], F.col("_at")[F.ceil(position)]
    return found.select(*keys, "_n", "_at", F.posexplode(_literals(probs)).alias("idx", "prob")).select(
        *keys, "idx", "prob", (low + (position - F.floor(position)) * (high - low)).alias("quantile"))
