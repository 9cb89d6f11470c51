"""Fresh training rows, model versions, the promotion of a better model, and the comparison of scored outputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tripwise.operators.registry import ModelRegistry
from tripwise.operators.runs import run_reproducibility
from tripwise.session import fresh_subdir


def test_a_version_serves_only_once_it_is_promoted(spark):
    registry = ModelRegistry(spark, fresh_subdir(spark, "versions"))
    assert registry.current() is None
    registry.promote(registry.save(lambda folder: None))
    with pytest.raises(KeyboardInterrupt):
        registry.save(lambda folder: (_ for _ in ()).throw(KeyboardInterrupt()))  # the job is killed while it saves
    kept = registry.save(lambda folder: None)
    assert (registry.current(), kept) == (1, 3)
    ModelRegistry(spark, registry.root).promote(kept)
    assert (registry.current(), registry.served()) == (3, [1, 3])
    with pytest.raises(ValueError):
        registry.promote(2)


def test_repeated_runs_are_grouped_by_all_their_settings(spark):
    def run(name, commit, params, rmse):
        yield from [("e", name, "meta", "run_id", name), ("e", name, "meta", "run_name", "m"), ("e", name, "meta", "status", "3")]
        yield ("e", name, "metric", "rmse_sec", f"0 {rmse} 0")
        yield from [("e", name, "param", k, v) for k, v in params.items()]
        if commit is not None:
            yield ("e", name, "tag", "mlflow.source.git.commit", commit)

    entries = [e for r in (run("a", "c" * 40, {"x": "1", "y": "2"}, 5), run("b", "c" * 40, {"y": "2", "x": "1"}, 7.5),
                           run("c", "c" * 39 + "d", {"x": "1", "y": "2"}, 5), run("d", "c" * 40, {}, "inf"), run("f", "c" * 40, {}, "inf"),
                           run("g", "", {}, 1), run("h", None, {}, 1)) for e in r]
    df = spark.createDataFrame(entries, "experiment_dir string, run_dir string, kind string, key string, value string")
    found = {r.run_dir: tuple(r)[2:] for r in run_reproducibility(df).collect()}
    assert found == {"a": (2, 2, 2.5, False), "b": (2, 2, 2.5, False), "c": (1, 1, 0.0, None), "d": (2, 1, None, True), "f": (2, 1, None, True)}
