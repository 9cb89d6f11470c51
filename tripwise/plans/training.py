"""Training jobs: split, preprocessing statistics, the five models, ranking and the saved winner."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
import logging
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators import models as md
from tripwise.operators import prep
from tripwise.operators import split as sp
from tripwise.operators.features import TARGET_COLUMN
from tripwise.operators.fingerprint import fingerprint
from tripwise.operators.metrics import regression_metrics
from tripwise.operators.runlog import append_run, now, read_runs
from tripwise.plans import trips
from tripwise.session import fresh_subdir, materialize, shared_dir
from tripwise.sources.parquet import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from tripwise.sources.reports import write_csv_report

log = logging.getLogger(__name__)

EXPERIMENT = "trip_duration"
METRIC_NAMES = ["rmsle", "rmse_sec", "mae_sec", "r2"]


def model_store(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "tripwise", "model_store")


@dataclass
class TrainingData:
    """Processed trips with the shared split, written once and read back."""

    processed: DataFrame
    labelled: DataFrame
    fingerprint: str

    @property
    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == "validation")


def training_data(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> TrainingData:
    return split_for_training(trips.current_processed_trips(spark, root), test_size, seed)


def split_for_training(processed: DataFrame, test_size: float = 0.2, seed: int = 42) -> TrainingData:
    labelled = materialize(sp.train_val_split(processed, "id", test_size, seed), "split_trips")
    fp = fingerprint(processed).first()["fingerprint"]
    return TrainingData(processed, labelled, f"{fp[:20]}-s{seed}-t{test_size}")


def split_assignments(spark: SparkSession, root: str) -> DataFrame:
    processed = trips.current_processed_trips(spark, root)
    return sp.train_val_split(processed, "id").select("id", "split")


def sampled_raw_trips(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    return sp.sample_exact(trips.raw_trips(spark, root), n, seed)


def processed_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint(trips.processed_trips(spark, root))


def median_fill_values(spark: SparkSession, root: str) -> DataFrame:
    return prep.median_fills(trips.current_processed_trips(spark, root))


def median_fill_values_approx(spark: SparkSession, root: str) -> DataFrame:
    return prep.median_fills(trips.current_processed_trips(spark, root), approx=True)


def mode_fill_values(spark: SparkSession, root: str) -> DataFrame:
    return prep.mode_fills(trips.current_processed_trips(spark, root))


def _imputed(processed: DataFrame) -> DataFrame:
    medians = {r["feature"]: r["fill_value"] for r in prep.median_fills(processed).collect()}
    modes = {r["feature"]: r["fill_value"] for r in prep.mode_fills(processed).collect()}
    return prep.impute(processed, medians, modes)


def scaling_values(spark: SparkSession, root: str) -> DataFrame:
    return prep.scaling(_imputed(trips.current_processed_trips(spark, root)))


def category_positions(spark: SparkSession, root: str) -> DataFrame:
    processed = trips.current_processed_trips(spark, root)
    modes = {r["feature"]: r["fill_value"] for r in prep.mode_fills(processed).collect()}
    return prep.categories(prep.impute(processed, {}, modes), processed)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's input vector: imputed numerics then the one-hot blocks."""
    processed = trips.current_processed_trips(spark, root)
    stats = prep.fit_prep_stats(processed)
    encoded = prep.encode(processed, stats, scale_numeric=False)
    return encoded.select("id", vector_to_array("features").alias("features"))


def validation_predictions(model: PipelineModel, validation: DataFrame) -> DataFrame:
    return model.transform(validation).select("id", F.col("prediction").cast("double").alias("prediction"))


def model_predictions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Fit ``name`` on the training rows (or load the stored fit) and predict the validation rows."""
    data = training_data(spark, root)
    model = md.fit_or_load(md.SPECS_BY_NAME[name], data.train, model_store(spark), data.fingerprint)
    return validation_predictions(model, data.validation)


def random_forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return model_predictions(spark, root, "random_forest")


def gradient_boosting_predictions(spark: SparkSession, root: str) -> DataFrame:
    return model_predictions(spark, root, "gradient_boosting")


def hist_boosting_predictions(spark: SparkSession, root: str) -> DataFrame:
    return model_predictions(spark, root, "hist_boosting")


def deep_boosting_predictions(spark: SparkSession, root: str) -> DataFrame:
    return model_predictions(spark, root, "deep_boosting")


def full_linear_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """The linear model fitted on every processed trip, and those trips."""
    processed = trips.current_processed_trips(spark, root)
    key = fingerprint(processed).first()["fingerprint"][:20] + "-all"
    return md.fit_or_load(md.SPECS_BY_NAME["linear_regression"], processed, model_store(spark), key), processed


def linear_fitted_values(spark: SparkSession, root: str) -> DataFrame:
    model, processed = full_linear_model(spark, root)
    return validation_predictions(model, processed)


def evaluate(model: PipelineModel, validation: DataFrame) -> dict:
    scored = model.transform(validation).select(
        F.col("trip_duration").cast("double").alias("a"), F.expm1("prediction").alias("b"))
    row = regression_metrics(scored, "a", "b").first()
    return {k: row[k] for k in METRIC_NAMES}


def _fit_and_evaluate(spark: SparkSession, spec: md.ModelSpec, data: TrainingData, stats: prep.PrepStats) -> dict:
    start = now()
    loaded = md.is_stored(spark, spec, model_store(spark), data.fingerprint)
    try:
        model = md.fit_or_load(spec, data.train, model_store(spark), data.fingerprint, stats)
        return {"spec": spec, "model": model, "metrics": evaluate(model, data.validation),
                "status": "FINISHED", "start": start, "end": now(), "loaded": loaded}
    except Exception as exc:  # one failing model must not stop the comparison
        log.exception("fit of %s failed: %s", spec.name, exc)
        return {"spec": spec, "model": None, "metrics": None, "status": "FAILED", "start": start, "end": now(), "loaded": False}


def compare(spark: SparkSession, data: TrainingData, runs_table: str | None = None,
            specs: list[md.ModelSpec] = md.MODEL_SPECS, parallel_fits: int = len(md.MODEL_SPECS)) -> tuple[list[dict], dict]:
    """Fit (or load) every model of ``specs`` on the shared split; evaluate on the same validation rows.

    The fits are independent Spark jobs, submitted from ``parallel_fits``
    driver threads so their many small per-level jobs share the cluster.
    When ``runs_table`` is given, each fit is recorded as a run as soon as it
    ends; a model loaded from the store is not a fit. A fit that raises is
    recorded as FAILED and the others go on.
    """
    stats = prep.fit_prep_stats(data.train)
    appending = Lock()

    def run(spec: md.ModelSpec) -> dict:
        out = _fit_and_evaluate(spark, spec, data, stats)
        if runs_table and not out["loaded"]:
            with appending:  # writers to one table must take turns
                append_run(spark, runs_table, EXPERIMENT, spec.name, out["status"], spec.params, out["metrics"],
                           data.fingerprint, out["start"], out["end"])
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        outcomes = list(pool.map(run, specs))
    results, models = [], {}
    for out in outcomes:
        spec = out["spec"]
        if out["status"] == "FINISHED":
            models[spec.name] = out["model"]
            results.append({"ordinal": spec.ordinal, "model": spec.name, **out["metrics"]})
    return results, models


def _results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["ordinal"], r["model"], r["rmsle"], r["rmse_sec"], r["mae_sec"], r["r2"]) for r in results],
        "ordinal int, model string, rmsle double, rmse_sec double, mae_sec double, r2 double")


def ranked(results: DataFrame) -> DataFrame:
    """Leaderboard rank: lowest rmse_sec first, ties by declaration order (a handful of rows)."""
    w = Window.orderBy("rmse_sec", "ordinal")
    return results.withColumn("rank", F.row_number().over(w).cast("int"))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    data = training_data(spark, root)
    runs = fresh_subdir(spark, "runs")
    results, _ = compare(spark, data, runs)
    return _results_frame(spark, results)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    board = ranked(compare_models(spark, root)).select("rank", "model", "rmsle", "rmse_sec", "mae_sec", "r2")
    write_csv_report(board.orderBy("rank"), fresh_subdir(spark, "leaderboard"))
    return board


def best_of(results: DataFrame) -> DataFrame:
    best = results.agg(F.min_by(F.struct("model", "rmsle", "rmse_sec", "mae_sec", "r2"),
                                F.struct("rmse_sec", "ordinal")).alias("b"))
    return best.select(F.col("b.model").alias("model_name"), "b.rmsle", "b.rmse_sec", "b.mae_sec", "b.r2")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    return best_of(compare_models(spark, root))


def save_model(model: PipelineModel, out_dir: str, name: str, metrics: dict) -> None:
    """Save the pipeline and a one-row metadata table (name, metrics, inputs, target)."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    meta = {"model_name": name, "target": TARGET_COLUMN, "n_features": len(NUMERIC_INPUTS) + len(CATEGORICAL_INPUTS),
            "numeric_features": NUMERIC_INPUTS, "categorical_features": CATEGORICAL_INPUTS,
            **{k: float(metrics[k]) for k in METRIC_NAMES}}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite") \
        .text(os.path.join(out_dir, "metadata"))


def load_model(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, dict]:
    meta = json.loads(spark.read.text(os.path.join(model_dir, "metadata")).first()["value"])
    return PipelineModel.load(os.path.join(model_dir, "model")), meta


def metadata_frame(spark: SparkSession, meta: dict) -> DataFrame:
    return spark.createDataFrame(
        [(meta["model_name"], meta["target"], int(meta["n_features"]), meta["numeric_features"],
          meta["categorical_features"], *[float(meta[k]) for k in METRIC_NAMES])],
        "model_name string, target string, n_features int, numeric_features array<string>, "
        "categorical_features array<string>, rmsle double, rmse_sec double, mae_sec double, r2 double")


def assert_same_predictions(a: PipelineModel, b: PipelineModel, rows: DataFrame) -> None:
    """Fail unless both models predict exactly the same on ``rows`` (one joined pass)."""
    keyed = rows.withColumn("_row", F.monotonically_increasing_id())
    pa = a.transform(keyed).select("_row", F.col("prediction").alias("pa"))
    pb = b.transform(keyed).select("_row", F.col("prediction").alias("pb"))
    diff = pa.join(pb, "_row", "full").filter(~F.col("pa").eqNullSafe(F.col("pb"))).limit(1).count()
    if diff:
        raise AssertionError("reloaded model predicts differently")


@dataclass
class TrainingOutcome:
    board: DataFrame
    model_dir: str
    runs_table: str
    leaderboard_dir: str


def train_and_publish(spark: SparkSession, root: str, out_dir: str | None = None,
                      specs: list[md.ModelSpec] = md.MODEL_SPECS, rows: DataFrame | None = None) -> TrainingOutcome:
    """Fit, rank and log the models of ``specs``, write the leaderboard and save the best one.

    They learn from ``rows``, or from the processed trips of ``root`` if there are none given.
    """
    out_dir = out_dir or fresh_subdir(spark, "training")
    data = training_data(spark, root) if rows is None else split_for_training(rows)
    runs_table = os.path.join(out_dir, "runs")
    results, models = compare(spark, data, runs_table, specs)
    board = ranked(_results_frame(spark, results)).select("model", "rmsle", "rmse_sec", "mae_sec", "r2", "rank", "ordinal")
    board_dir = os.path.join(out_dir, "leaderboard")
    write_csv_report(board.orderBy("rank").select("rank", "model", "rmsle", "rmse_sec", "mae_sec", "r2"), board_dir)
    best = min(results, key=lambda r: (r["rmse_sec"], r["ordinal"]))
    model_dir = os.path.join(out_dir, "best_model")
    save_model(models[best["model"]], model_dir, best["model"], best)
    reloaded, _ = load_model(spark, model_dir)
    assert_same_predictions(models[best["model"]], reloaded, data.validation)
    return TrainingOutcome(board.drop("ordinal"), model_dir, runs_table, board_dir)


def train_duration_models(spark: SparkSession, root: str) -> DataFrame:
    return train_and_publish(spark, root).board


def train_daily_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three quicker models at full size, rank them and save the best; returns the ranking."""
    return train_and_publish(spark, root, specs=md.DAILY_SPECS).board


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the best daily model, reload it as a new job would, and report its metadata."""
    outcome = train_and_publish(spark, root, specs=md.DAILY_SPECS)
    _, meta = load_model(spark, outcome.model_dir)
    return metadata_frame(spark, meta)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The runs table after one training job on an empty table."""
    outcome = train_and_publish(spark, root)
    return read_runs(spark, outcome.runs_table)

def promotion_decision(current: PipelineModel, candidate: PipelineModel, holdout: DataFrame,
                       current_name: str = "current", candidate_name: str = "candidate") -> DataFrame:
    """Compare a retrained candidate with the serving model on one holdout before promotion.

    Both are evaluated on exactly the same rows; the candidate is promoted
    only when its validation RMSE in seconds is strictly lower.
    """
    spark = holdout.sparkSession
    a, b = evaluate(current, holdout), evaluate(candidate, holdout)
    rows = [(current_name, *[a[k] for k in METRIC_NAMES]), (candidate_name, *[b[k] for k in METRIC_NAMES])]
    table = spark.createDataFrame(rows, "model string, rmsle double, rmse_sec double, mae_sec double, r2 double")
    promote = b["rmse_sec"] < a["rmse_sec"]
    return table.withColumn("promote_candidate", F.lit(promote))
