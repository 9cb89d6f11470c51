"""Declared schemas of the trip tables and a reader that applies them.

Reading with a declared schema keeps every raw trip value as text, so bad
values reach validation instead of failing inference, and lets the Parquet
scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TRIP_SCHEMA = T.StructType([
    T.StructField(name, T.StringType(), True) for name in [
        "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        "store_and_fwd_flag", "trip_duration",
    ]
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("payload", T.StringType(), True),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("trip_duration", T.LongType(), True),
    T.StructField("dropoff_datetime", T.TimestampNTZType(), True),
    T.StructField("reported_at", T.TimestampNTZType(), True),
])

SERVED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("served_at", T.TimestampNTZType(), True),
    T.StructField("model_name", T.StringType(), True),
    T.StructField("trip_duration_seconds", T.DoubleType(), True),
])

RUN_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
])

LANDMARK_SCHEMA = T.StructType([
    T.StructField("code", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

SCHEMAS = {
    "trips_raw": RAW_TRIP_SCHEMA,
    "trip_requests": REQUEST_SCHEMA,
    "trip_outcomes": OUTCOME_SCHEMA,
    "served_predictions": SERVED_SCHEMA,
    "run_files": RUN_FILE_SCHEMA,
    "landmarks": LANDMARK_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
