"""Experiment tracking store: scan, final metrics, run table and ranking.

A store is a file tree ``<experiment>/<run>/meta.yaml`` with ``params/``,
``tags/`` and ``metrics/`` folders holding one file per key. It is read as a
table of ``(path, content)`` rows and parsed entirely with column
expressions: one long table ``(experiment_dir, run_dir, kind, key, value)``
feeds every later step.
"""

from __future__ import annotations

import os
import re

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.parsing import strip_space
from tripwise.operators.ordering import with_positions

# Run status codes of the tracking store, in code order 1 to 5.
STATUS_NAMES = ["RUNNING", "SCHEDULED", "FINISHED", "FAILED", "KILLED"]
RUN_NAME_TAG = "mlflow.runName"
COMMIT_TAG = "mlflow.source.git.commit"
COMMIT_LENGTH = 12
METRICS = ["rmsle", "rmse_sec", "mae_sec", "r2"]
RUN_COLUMNS = ["experiment_dir", "run_dir", "experiment_id", "run_id", "run_name", "status", "git_commit", *METRICS]
KIND_FOLDERS = {"params": "param", "tags": "tag", "metrics": "metric"}
# A number as Python's float() reads it, including inf, infinity and nan.
FLOAT_TEXT = r"(?i)^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|inf(inity)?|nan)$"
LINE_BREAK = r"\r\n|\r|\n"


def read_store_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``(path, content)``, paths relative to ``root``.

    Spark's own file sources skip names that start with '.' or '_', which
    parameters and metrics may have. So the driver lists the runs' folders
    alone, and tasks list and read the files in them.
    """
    uri = root if "://" in root or root.startswith("file:") else "file://" + os.path.abspath(root)
    uri = re.sub("^file:/*", "file:///", uri).rstrip("/")
    store, base = fs.FileSystem.from_uri(uri)
    below = lambda path: [f for f in store.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.Directory]
    runs = [(run.path,) for experiment in below(base) for run in below(experiment.path)]

    def read(batches):
        source, top = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for run in batch["run"]:
                rows = []
                for file in source.get_file_info(fs.FileSelector(run, recursive=True)):
                    if file.type == fs.FileType.File:
                        with source.open_input_stream(file.path) as stream:
                            rows.append((file.path[len(top):].lstrip("/"), stream.read().decode("utf-8", "replace")))
                yield pd.DataFrame(rows, columns=["path", "content"], dtype=object)

    folders = spark.createDataFrame(runs, "run string")
    return folders.repartition(max(1, min(len(runs), 4 * spark.sparkContext.defaultParallelism))).mapInPandas(read, "path string, content string")


def _lines(text: Column) -> Column:
    return F.split(text, LINE_BREAK)


def store_entries(files: DataFrame) -> DataFrame:
    """Parse ``(path, content)`` rows into ``experiment_dir, run_dir, kind, key, value``.

    Only runs whose meta.yaml yields a non-empty run_id are kept, and
    experiments whose folder starts with '.' are skipped.
    """
    seg = F.split("path", "/")
    n = F.size(seg)
    exp, run = F.element_at(seg, 1), F.element_at(seg, 2)
    tagged = files.select(
        exp.alias("experiment_dir"), run.alias("run_dir"),
        F.when((n == 3) & (F.element_at(seg, 3) == "meta.yaml"), F.lit("meta"))
         .when(n == 4, F.element_at(F.create_map(*[F.lit(x) for kv in KIND_FOLDERS.items() for x in kv]),
                                    F.element_at(seg, 3)))
         .alias("kind"),
        F.when(n == 4, F.element_at(seg, 4)).alias("key"),
        "content",
    ).filter(F.col("kind").isNotNull() & ~F.col("experiment_dir").startswith("."))

    meta_lines = tagged.filter(F.col("kind") == "meta").select(
        "experiment_dir", "run_dir", F.posexplode(_lines(F.col("content"))).alias("pos", "line"))
    meta_lines = meta_lines.filter(F.col("line").contains(": ") & ~F.col("line").startswith(" "))
    key = strip_space(F.substring_index(F.col("line"), ": ", 1))
    rest = F.expr("substring(line, instr(line, ': ') + 2)")
    value = F.regexp_replace(strip_space(rest), r"^['\"]+|['\"]+$", "")
    meta = meta_lines.select("experiment_dir", "run_dir", key.alias("key"), value.alias("value"), "pos") \
        .groupBy("experiment_dir", "run_dir", "key").agg(F.max_by("value", "pos").alias("value")) \
        .select("experiment_dir", "run_dir", F.lit("meta").alias("kind"), "key", "value")

    runs = meta.filter((F.col("key") == "run_id") & (F.col("value") != "")).select("experiment_dir", "run_dir")
    others = tagged.filter(F.col("kind") != "meta").select(
        "experiment_dir", "run_dir", "kind", "key",
        F.when(F.col("kind") == "metric", F.col("content")).otherwise(strip_space(F.col("content"))).alias("value"))
    entries = meta.unionByName(others)
    return entries.join(runs, ["experiment_dir", "run_dir"], "left_semi")


def last_metric(entries: DataFrame) -> DataFrame:
    """Second token of the last non-blank line of each metric file (not the highest step)."""
    lines = entries.filter(F.col("kind") == "metric").select(
        "experiment_dir", "run_dir", F.col("key").alias("metric"),
        F.posexplode(_lines(F.col("value"))).alias("pos", "line"))
    lines = lines.filter(F.col("line").rlike(r"\S"))
    last = lines.groupBy("experiment_dir", "run_dir", "metric").agg(F.max_by("line", "pos").alias("line"))
    tokens = F.split(strip_space(F.col("line")), r"\s+")
    return last.select("experiment_dir", "run_dir", "metric", F.try_element_at(tokens, F.lit(2)).alias("value"))


def decode_status(raw: Column) -> Column:
    names = F.create_map(*[x for i, s in enumerate(STATUS_NAMES) for x in (F.lit(str(i + 1)), F.lit(s))])
    return F.coalesce(F.element_at(names, raw), raw, F.lit(""))


def run_table(entries: DataFrame) -> DataFrame:
    """One row per run: status, name and experiment with fallbacks, short commit, final metrics."""
    def pick(kind: str, key: str) -> Column:
        return F.max(F.when((F.col("kind") == kind) & (F.col("key") == key), F.col("value")))

    def present(kind: str, key: str) -> Column:
        return F.max((F.col("kind") == kind) & (F.col("key") == key))

    base = entries.groupBy("experiment_dir", "run_dir").agg(
        pick("meta", "experiment_id").alias("_exp"), present("meta", "experiment_id").alias("_has_exp"),
        pick("meta", "run_id").alias("run_id"),
        pick("meta", "run_name").alias("_name"), present("meta", "run_name").alias("_has_name"),
        pick("tag", RUN_NAME_TAG).alias("_tag_name"),
        pick("meta", "status").alias("_status"),
        pick("tag", COMMIT_TAG).alias("_commit"),
    )
    metrics = last_metric(entries).filter(F.col("metric").isin(*METRICS)).groupBy("experiment_dir", "run_dir") \
        .pivot("metric", METRICS).agg(F.first("value"))
    runs = base.join(metrics, ["experiment_dir", "run_dir"], "left")
    return runs.select(
        "experiment_dir", "run_dir",
        F.when(F.col("_has_exp"), F.col("_exp")).otherwise(F.col("experiment_dir")).alias("experiment_id"),
        "run_id",
        F.when(F.col("_has_name"), F.col("_name")).otherwise(F.coalesce(F.col("_tag_name"), F.lit(""))).alias("run_name"),
        decode_status(F.col("_status")).alias("status"),
        F.coalesce(F.substring(F.col("_commit"), 1, COMMIT_LENGTH), F.lit("")).alias("git_commit"),
        *[F.col(m) for m in METRICS],
    )


def rank_order(rmse_text: Column) -> list[Column]:
    """Sort keys: numeric RMSE (NULL as +inf, NaN after it), then unparseable text."""
    s = strip_space(rmse_text)
    parsed = F.when(s.rlike(FLOAT_TEXT), s.try_cast("double"))
    unparseable = rmse_text.isNotNull() & parsed.isNull()
    return [unparseable.asc(), F.coalesce(parsed, F.lit(float("inf"))).asc()]


def rank_runs(runs: DataFrame) -> DataFrame:
    """Runs in rank order with consecutive positions; status plays no part."""
    order = [*rank_order(F.col("rmse_sec")), F.col("experiment_dir").asc(), F.col("run_dir").asc()]
    ranked = with_positions(runs, order)
    return ranked.select("position", *RUN_COLUMNS)


def finished_runs(entries: DataFrame) -> DataFrame:
    """The finished runs of ``run_table``, with ``number``, their error in seconds where it is a finite number."""
    rmse = strip_space(F.col("rmse_sec"))
    number = F.when(rmse.rlike(FLOAT_TEXT), rmse.try_cast("double"))
    return run_table(entries).where(F.col("status") == "FINISHED").withColumn("number", F.when(F.abs(number) < float("inf"), number))


def settings_by_error(entries: DataFrame) -> DataFrame:
    """Per model, setting and value tried: the finished runs that used it, their lowest and their mean error.

    Values are compared as text, so ``0.1`` and ``0.10`` are two values. Runs
    without a finite error count nowhere.
    """
    params = entries.where(F.col("kind") == "param").select("experiment_dir", "run_dir", F.col("key").alias("param"), "value")
    runs = finished_runs(entries).where("number is not null").select("experiment_dir", "run_dir", "run_name", "number")
    return runs.join(params, ["experiment_dir", "run_dir"]).groupBy("run_name", "param", "value").agg(
        F.count("*").alias("runs"), F.min("number").alias("best_rmse_sec"), F.avg("number").alias("mean_rmse_sec"))


def run_reproducibility(entries: DataFrame) -> DataFrame:
    """Whether finished runs of one model, full commit and set of params ended with the same metrics.

    One row per finished run with a commit. Runs are grouped by a digest of
    their sorted params, so long values do not travel with the group keys.
    ``rmse_gap`` is the spread of the group's finite errors; ``reproduced`` is
    NULL for a run without a repeat.
    """
    run = ["experiment_dir", "run_dir"]
    details = entries.groupBy(*run).agg(
        F.max(F.when((F.col("kind") == "tag") & (F.col("key") == COMMIT_TAG), F.col("value"))).alias("commit"),
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.when(F.col("kind") == "param", F.struct("key", "value"))))), 256).alias("settings"))
    finished = finished_runs(entries).join(details.where("commit != ''"), run)
    group = ["run_name", "commit", "settings"]
    results = finished.groupBy(*group).agg(
        F.count("*").alias("repeats"), F.count_distinct(F.struct(*METRICS)).alias("distinct_results"),
        (F.max("number") - F.min("number")).alias("rmse_gap"))
    return finished.select(*run, *group).join(results, group).select(
        *run, "repeats", "distinct_results", "rmse_gap", F.when(F.col("repeats") > 1, F.col("distinct_results") == 1).alias("reproduced"))
