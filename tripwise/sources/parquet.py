"""Parquet sink and scans for the processed trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators.features import TARGET_COLUMN

NUMERIC_INPUTS = [
    "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "haversine_dist", "manhattan_dist", "direction_bearing",
    "jfk_pickup_dist", "jfk_dropoff_dist", "lga_pickup_dist", "lga_dropoff_dist",
    "pickup_hour", "pickup_dayofweek", "pickup_month", "is_weekend", "is_rush_hour",
    "hour_sin", "hour_cos",
]
CATEGORICAL_INPUTS = ["vendor_id", "store_and_fwd_flag"]
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS


def write_replacing(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, creating the folder or replacing its contents."""
    df.write.mode("overwrite").parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed trips folder; a missing path is an error."""
    return spark.read.parquet(path)


def feature_scan(spark: SparkSession, path: str) -> DataFrame:
    """The 21 model inputs and the target, in model input order (no id, times or duration)."""
    return read_processed(spark, path).select(*MODEL_INPUTS, TARGET_COLUMN)
