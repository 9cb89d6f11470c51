"""Monitoring jobs over the served prediction log, outcomes and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import drift as dr
from tripwise.operators import metrics as mt
from tripwise.operators import quality as qa
from tripwise.sources.tables import read_table

# The accepted validation RMSE in seconds of the currently deployed model.
BASELINE_RMSE_SECONDS = 276.08776167534785


def served(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_predictions")


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_outcomes")


def served_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.missing_counts(served(spark, root))


def served_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_rows(served(spark, root))


def served_infinite_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.infinite_counts(served(spark, root))


def served_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return qa.data_quality(served(spark, root))


def served_prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    return qa.prediction_summary(served(spark, root))


def served_prediction_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return qa.prediction_summary(served(spark, root), approx=True)


def served_prediction_quality(spark: SparkSession, root: str) -> DataFrame:
    return qa.prediction_quality(served(spark, root))


def served_quality_by_model(spark: SparkSession, root: str) -> DataFrame:
    return qa.prediction_quality(served(spark, root), by=["model_name"])


def labelled_pairs(spark: SparkSession, root: str) -> DataFrame:
    return mt.labelled_predictions(served(spark, root), outcomes(spark, root))


def labelled_mae(spark: SparkSession, root: str) -> DataFrame:
    return mt.mae(labelled_pairs(spark, root))


def labelled_rmse(spark: SparkSession, root: str) -> DataFrame:
    return mt.rmse(labelled_pairs(spark, root))


def labelled_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.regression_metrics(labelled_pairs(spark, root))


def labelled_error_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return mt.error_by_segment(served(spark, root), outcomes(spark, root))


def retrain_decision(spark: SparkSession, root: str, baseline_rmse: float = BASELINE_RMSE_SECONDS,
                     bins: int = 10) -> DataFrame:
    """Retrain when any feature drifts HIGH or the labelled RMSE exceeds the accepted baseline."""
    from tripwise.plans.drift import numeric_drift
    drift = numeric_drift(spark, root, bins)
    high = drift.agg(F.transform(
        F.array_sort(F.filter(F.collect_list(F.struct("position", "feature", "drift")),
                              lambda s: s["drift"] == "HIGH")),
        lambda s: s["feature"]).alias("high_features"))
    err = mt.rmse(labelled_pairs(spark, root)).select(F.col("rmse").alias("labelled_rmse"))
    joined = high.withColumn("_k", F.lit(1)).join(err.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        "high_features", (F.size("high_features") > 0).alias("any_high_drift"), "labelled_rmse",
        F.lit(float(baseline_rmse)).alias("baseline_rmse"),
        (F.col("labelled_rmse") > F.lit(float(baseline_rmse))).alias("error_exceeded"),
    ).withColumn("retrain", F.col("any_high_drift") | F.col("error_exceeded"))


def _section(df: DataFrame, section: str, metrics: list[str], status) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    long = df.withColumn("_status", status).selectExpr(
        f"stack({len(metrics)}, {pairs}) as (metric, value)", "_status")
    return long.select(F.lit(section).alias("section"), "metric", "value", F.col("_status").alias("status"))


def monitoring_report(quality: DataFrame, summary: DataFrame, pred_quality: DataFrame, drift: DataFrame,
                      pairs: DataFrame) -> DataFrame:
    """``section, metric, value, status`` rows gathering every monitoring result."""
    def verdict(c: str):
        return F.when(F.col(c), F.lit("PASS")).otherwise(F.lit("FAIL"))

    parts = [
        _section(quality, "data_quality", ["n_rows", "n_columns", "missing_cells", "duplicate_rows", "infinite_cells"],
                 verdict("quality_passed")),
        _section(summary, "prediction_stats", ["count", "mean", "median", "std", "min", "max", "p95"],
                 F.lit(None).cast("string")),
        _section(pred_quality, "prediction_quality", ["count", "invalid_count", "invalid_rate"],
                 verdict("quality_passed")),
        drift.select(F.lit("drift").alias("section"), F.col("feature").alias("metric"),
                     F.col("psi").cast("double").alias("value"), F.col("drift").alias("status")),
        _section(mt.error_summary(pairs), "performance", ["mae", "rmse"],
                 F.lit(None).cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monitor_served_traffic(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The full monitoring report of served traffic, written to a table and read back."""
    from tripwise.plans.drift import numeric_drift
    from tripwise.session import fresh_subdir
    log = served(spark, root)
    report = monitoring_report(qa.data_quality(log), qa.prediction_summary(log), qa.prediction_quality(log),
                               numeric_drift(spark, root), labelled_pairs(spark, root))
    out_dir = out_dir or fresh_subdir(spark, "monitoring_report")
    report.write.parquet(out_dir)
    return spark.read.parquet(out_dir)
