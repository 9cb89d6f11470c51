"""Drift jobs: processed training trips (baseline) against valid scoring requests (current).

Both sides are written once to the shared folder and read back, so the
several passes of the drift report scan Parquet instead of re-running the
cleaning and request parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import drift as dr
from tripwise.plans import trips
from tripwise.plans.requests import request_features
from tripwise.session import materialize


def drift_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    baseline = trips.current_processed_trips(spark, root)
    current = materialize(request_features(spark, root), "request_features")
    return baseline, current


def baseline_edges(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Distinct baseline deciles of every numeric processed-trip column, in column order."""
    baseline = trips.current_processed_trips(spark, root)
    features = dr.numeric_columns(baseline, include_boolean=False)
    order = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string")
    edges = dr.quantile_edges(baseline, features, bins)
    return order.join(edges, "feature", "left").orderBy("position").select("feature", "edges")


def drift_bin_shares(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    baseline, current = drift_sides(spark, root)
    features = dr.shared_numeric_columns(baseline, current)
    edges = materialize(dr.quantile_edges(baseline, features, bins), "edges")
    return dr.bin_shares(dr.bin_counts(baseline, features, edges), dr.bin_counts(current, features, edges), edges)


def distance_psi(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """PSI of ``haversine_dist``; fails when a side has no finite value."""
    baseline, current = drift_sides(spark, root)
    rep = dr.drift_report(baseline, current, bins, features=["haversine_dist"], round_psi=False)
    psi = F.when(F.col("psi").isNotNull(), F.col("psi")).otherwise(
        F.raise_error(F.lit("psi: a side has no finite haversine_dist")).cast("double"))
    return rep.select("feature", psi.alias("psi"), "out_of_range")


def numeric_drift(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    baseline, current = drift_sides(spark, root)
    return dr.drift_report(baseline, current, bins)


def numeric_drift_approx(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    baseline, current = drift_sides(spark, root)
    return dr.drift_report(baseline, current, bins, approx=True)


def drift_levels(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    baseline, current = drift_sides(spark, root)
    return dr.drift_report(baseline, current, bins, round_psi=False).select("feature", "psi", "drift")


def monthly_drift(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Drift of each request month against the same baseline edges."""
    baseline, current = drift_sides(spark, root)
    rep = dr.drift_report(baseline, current, bins, segment=F.date_format("received_at", "yyyy-MM"))
    return rep.select(F.col("segment").alias("month"), "feature", "psi", "drift", "out_of_range")
