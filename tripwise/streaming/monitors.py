"""Running monitors maintained over streams, with checkpointed state.

Micro-batch outputs go through ``foreachBatch`` into folders named by batch
id. A batch re-run after a restart finds its folder already committed and
writes nothing, so the output is exactly-once without deleting anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwise.operators import requests as rq
from tripwise.operators.quality import invalid_prediction
from tripwise.operators.quantiles import finite
from tripwise.session import path_exists
from tripwise.sources.tables import REQUEST_SCHEMA, SERVED_SCHEMA


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a batch folder holds a committed write (its _SUCCESS marker)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out_dir, f"batch_id={batch_id}")
        if not _committed(batch.sparkSession, path):
            batch.write.mode("append").parquet(path)
    return write


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(_batch_writer(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_request_validity_stream(spark: SparkSession, source_dir: str, updates_dir: str, checkpoint_dir: str,
                                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-(arrival date, request id) row and invalid counts as streaming state.

    State is keyed by date and request id, so it spreads over all tasks and no
    day is held whole in one place; each trigger emits the keys it updated.
    No watermark: late rows are counted, never dropped.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    checked = rq.checked_requests(reader.parquet(source_dir))
    per_key = checked.groupBy(F.to_date("received_at").alias("received_date"), "request_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((~F.col("valid")).cast("bigint")).alias("invalid"))
    return _start(per_key, updates_dir, checkpoint_dir, "update", available_now)


def request_validity_from_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Per-day counts from the latest state of every (date, request id) key."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("received_date", "request_id").agg(
        F.max_by(F.struct("rows", "invalid"), "batch_id").alias("s"))
    return latest.groupBy("received_date").agg(
        F.sum("s.rows").alias("request_rows"),
        F.count(F.lit(1)).alias("distinct_requests"),
        F.sum("s.invalid").alias("invalid_rows"))


def start_prediction_monitor(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             minimum: float = 0.0, maximum: float = 300.0) -> StreamingQuery:
    """Running prediction quality per model over a served-prediction log stream."""
    reader = spark.readStream.schema(SERVED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(source_dir)
    v = F.col("trip_duration_seconds")
    ok = finite(v)
    running = log.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(invalid_prediction(v, minimum, maximum).cast("bigint")).alias("invalid_count"),
        F.sum(ok.cast("bigint")).alias("finite_count"),
        F.sum(F.when(ok, v)).alias("finite_sum"))
    return _start(running, result_dir, checkpoint_dir, "update", available_now)


def prediction_monitor_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Latest running totals per model."""
    updates = spark.read.parquet(result_dir)
    latest = updates.groupBy("model_name").agg(
        F.max_by(F.struct("count", "invalid_count", "finite_count", "finite_sum"), "batch_id").alias("s"))
    return latest.select("model_name", F.col("s.count").alias("count"), F.col("s.invalid_count").alias("invalid_count"),
                         F.col("s.finite_count").alias("finite_count"),
                         (F.col("s.finite_sum") / F.col("s.finite_count")).alias("mean_finite_seconds"))
