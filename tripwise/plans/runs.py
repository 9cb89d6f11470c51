"""Jobs over an experiment tracking store kept as a file tree."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import runs as rn
from tripwise.session import fresh_subdir
from tripwise.sources.reports import read_csv_report, write_csv_report

REPORT_COLUMNS = ["run_name", "status", "run_id", "git_commit", *rn.METRICS]


def scan_run_store(spark: SparkSession, store_root: str) -> DataFrame:
    return rn.store_entries(rn.read_store_files(spark, store_root))


def final_metrics(spark: SparkSession, store_root: str) -> DataFrame:
    return rn.last_metric(scan_run_store(spark, store_root))


def tracked_runs(spark: SparkSession, store_root: str) -> DataFrame:
    return rn.run_table(scan_run_store(spark, store_root))


def ranked_runs(spark: SparkSession, store_root: str) -> DataFrame:
    return rn.rank_runs(tracked_runs(spark, store_root))


def run_reproducibility(spark: SparkSession, store_root: str) -> DataFrame:
    return rn.run_reproducibility(scan_run_store(spark, store_root))


def settings_by_error(spark: SparkSession, store_root: str) -> DataFrame:
    return rn.settings_by_error(scan_run_store(spark, store_root))


def run_report_roundtrip(spark: SparkSession, store_root: str, out_dir: str | None = None) -> DataFrame:
    """Write the run table as one headered CSV and read it back as text."""
    out_dir = out_dir or fresh_subdir(spark, "run_report")
    # The exchange keeps the runs' aggregates in many tasks; only their finished rows meet in the task that writes the file.
    write_csv_report(tracked_runs(spark, store_root).select(*REPORT_COLUMNS).repartition(1), out_dir)
    return read_csv_report(spark, out_dir, REPORT_COLUMNS)


def export_run_history(spark: SparkSession, store_root: str, out_dir: str | None = None) -> DataFrame:
    """Ranked run table; publishes ``runs`` (headered CSV) and ``ranked`` (the ranked report).

    Returns the ranked rows as read back from the published report folder.
    """
    out_dir = out_dir or fresh_subdir(spark, "run_history")
    ranked = rn.rank_runs(tracked_runs(spark, store_root))
    columns = ["experiment_dir", "run_dir", "experiment_id", "run_id", "run_name", "status", "git_commit",
               *rn.METRICS, "position"]
    ranked_path = os.path.join(out_dir, "ranked")
    write_csv_report(ranked.select(*columns).orderBy("position"), ranked_path)
    published = read_csv_report(spark, ranked_path, columns).withColumn("position", F.col("position").cast("int"))
    # CSV does not tell empty text from NULL; these columns are never NULL in the run table.
    published = published.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in
                                       ["experiment_dir", "run_dir", "experiment_id", "run_id", "run_name",
                                        "status", "git_commit"]})
    write_csv_report(published.orderBy("position").select(*REPORT_COLUMNS), os.path.join(out_dir, "runs"))
    return published
