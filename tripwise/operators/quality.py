"""Data quality and prediction quality checks.

Missing cells, repeated rows and infinities come out of one aggregate over
the distinct rows of the table (``groupBy`` on every column, weighted by the
group counts), so a wide or long table costs one shuffle, and exact repeats
are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.quantiles import approx_quantiles, exact_quantiles, finite

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def _is_float(field: T.StructField) -> bool:
    return isinstance(field.dataType, FLOAT_TYPES)


def missing_cell(field: T.StructField) -> Column:
    """NULL, or NaN in a floating-point column; infinities are not missing."""
    c = F.col(f"`{field.name}`")
    return (c.isNull() | F.isnan(c)) if _is_float(field) else c.isNull()


def infinite_cell(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity; NULL equals NULL and NaN equals NaN."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))


def quality_totals(df: DataFrame) -> DataFrame:
    """One row: rows, per-column missing counts, repeated rows and infinite cells."""
    fields = df.schema.fields
    grouped = _distinct_rows(df)
    w = F.col("__copies")
    aggs = [F.sum(w).alias("n_rows"), F.sum(w - 1).alias("duplicate_rows")]
    aggs += [F.sum(F.when(missing_cell(f), w).otherwise(0)).alias(f"__miss_{i}") for i, f in enumerate(fields)]
    floats = [f for f in fields if _is_float(f)]
    inf_terms = [F.when(infinite_cell(f), w).otherwise(0) for f in floats]
    inf_sum = sum(inf_terms[1:], inf_terms[0]) if inf_terms else F.lit(0)
    aggs.append(F.sum(inf_sum).alias("infinite_cells"))
    return grouped.agg(*aggs)


def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, missing`` for each column with at least one missing cell."""
    fields = df.schema.fields
    aggs = [F.sum(missing_cell(f).cast("bigint")).alias(f"__miss_{i}") for i, f in enumerate(fields)]
    totals = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name}', coalesce(`__miss_{i}`, 0L)" for i, f in enumerate(fields))
    long = totals.selectExpr(f"stack({len(fields)}, {pairs}) as (column_name, missing)")
    return long.filter(F.col("missing") > 0)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``n_rows, duplicate_rows``: rows beyond the first copy of each distinct row."""
    return _distinct_rows(df).agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def infinite_counts(df: DataFrame) -> DataFrame:
    floats = [f for f in df.schema.fields if _is_float(f)]
    if not floats:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("infinite_cells"))
    terms = [infinite_cell(f).cast("bigint") for f in floats]
    return df.agg(F.coalesce(F.sum(sum(terms[1:], terms[0])), F.lit(0)).cast("bigint").alias("infinite_cells"))


def data_quality(df: DataFrame) -> DataFrame:
    """One-row verdict: shape, missing cells (total and by column), repeats, infinities."""
    fields = df.schema.fields
    totals = quality_totals(df)
    entries = F.filter(
        F.array(*[F.struct(F.lit(f.name).alias("k"), F.coalesce(F.col(f"__miss_{i}"), F.lit(0)).cast("bigint").alias("v"))
                  for i, f in enumerate(fields)]),
        lambda e: e["v"] > 0)
    missing_total = sum((F.coalesce(F.col(f"__miss_{i}"), F.lit(0)) for i in range(len(fields))), F.lit(0))
    out = totals.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
        missing_total.cast("bigint").alias("missing_cells"),
        F.map_from_entries(entries).alias("missing_by_column"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.col("infinite_cells"), F.lit(0)).cast("bigint").alias("infinite_cells"),
    )
    return out.withColumn("quality_passed", (F.col("missing_cells") == 0) & (F.col("duplicate_rows") == 0)
                          & (F.col("infinite_cells") == 0))


def prediction_summary(df: DataFrame, value: str = "trip_duration_seconds", approx: bool = False,
                       accuracy: int = 10_000) -> DataFrame:
    """count, mean, median, population std, min, max and interpolated p95 of the finite values.

    The query fails when no finite value remains. ``approx=True`` takes the
    median and p95 from a one-pass sketch (rank error about 1/accuracy).
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(finite(F.col("v")))
    moments = vals.agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    if approx:
        q = approx_quantiles(vals, "v", [0.5, 0.95], accuracy=accuracy)
    else:
        q = exact_quantiles(vals, "v", [0.5, 0.95])
    qrow = q.groupBy().pivot("idx", [0, 1]).agg(F.first("quantile")).toDF("median", "p95")
    joined = moments.withColumn("_k", F.lit(1)).join(qrow.withColumn("_k", F.lit(1)), "_k", "left")
    checked = joined.withColumn(
        "count", F.when(F.col("count") > 0, F.col("count")).otherwise(
            F.raise_error(F.lit("prediction_summary: no finite prediction")).cast("bigint")))
    return checked.select("count", "mean", "median", "std", "min", "max", "p95")


def invalid_prediction(seconds: Column, minimum: float, maximum: float) -> Column:
    """NULL, NaN, infinite, or outside [minimum, maximum] minutes."""
    minutes = seconds / F.lit(60.0)
    ok = finite(seconds) & (minutes >= F.lit(minimum)) & (minutes <= F.lit(maximum))
    return ~F.coalesce(ok, F.lit(False))


def prediction_quality(df: DataFrame, value: str = "trip_duration_seconds", minimum: float = 0.0,
                       maximum: float = 300.0, by=()) -> DataFrame:
    """count, invalid_count, invalid_rate and verdict; per ``by`` group when given.

    Without groups the query fails on an empty input.
    """
    bad = invalid_prediction(F.col(value).cast("double"), minimum, maximum)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"),
                              F.sum(bad.cast("bigint")).alias("invalid_count"))
    count = F.col("count")
    if not by:
        count = F.when(count > 0, count).otherwise(
            F.raise_error(F.lit("prediction_quality: no prediction")).cast("bigint"))
    out = agg.select(*by, count.alias("count"), F.coalesce(F.col("invalid_count"), F.lit(0)).cast("bigint").alias("invalid_count"))
    out = out.withColumn("invalid_rate", F.col("invalid_count") / F.col("count")) \
             .withColumn("quality_passed", F.col("invalid_count") == 0)
    if by:
        return out
    return out.withColumn("minimum_allowed", F.lit(float(minimum))).withColumn("maximum_allowed", F.lit(float(maximum)))
