"""Quality and error metrics on the small cases, and laws on the served log."""

import math

import pytest
from pyspark.sql import functions as F
from tripwise.operators import quality as qa


def test_data_quality_passes_and_fails(spark):
    clean = spark.createDataFrame([(1.0, 1), (2.0, 2), (3.0, 1)], "trip_distance double, passenger_count bigint")
    row = qa.data_quality(clean).first()
    assert (row["n_rows"], row["n_columns"], row["missing_cells"], row["duplicate_rows"]) == (3, 2, 0, 0)
    assert row["quality_passed"]
    dirty = spark.createDataFrame([(1.0, 1), (None, 2), (3.0, 1), (3.0, 1), (float("inf"), 1), (float("nan"), 1)],
                                  "trip_distance double, passenger_count bigint")
    row = qa.data_quality(dirty).first()
    assert row["missing_cells"] == 2 and row["missing_by_column"] == {"trip_distance": 2}
    assert row["duplicate_rows"] == 1 and row["infinite_cells"] == 1 and not row["quality_passed"]


def test_prediction_summary_and_quality(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (float("nan"),), (None,)], "v double")
    s = qa.prediction_summary(df, "v").first()
    assert (s["count"], s["mean"], s["median"], s["min"], s["max"]) == (3, 20.0, 20.0, 10.0, 30.0)
    assert s["std"] == pytest.approx(8.164966, abs=1e-6) and s["p95"] == pytest.approx(29.0)
    q = qa.prediction_quality(spark.createDataFrame([(0.0,), (18000.0,), (float("nan"),), (None,), (24000.0,)],
                                                    "v double"), "v").first()
    assert (q["count"], q["invalid_count"], q["quality_passed"]) == (5, 3, False)


def test_served_log_laws(spark, data_dir):
    from tripwise.plans import monitoring as m
    root = f"{data_dir}/sf0.001"
    total = m.served_prediction_quality(spark, root).first()
    by_model = m.served_quality_by_model(spark, root).collect()
    assert sum(r["count"] for r in by_model) == total["count"]
    assert sum(r["invalid_count"] for r in by_model) == total["invalid_count"]
    assert m.labelled_rmse(spark, root).first()["rmse"] >= m.labelled_mae(spark, root).first()["mae"]
    seg = m.labelled_error_by_segment(spark, root).collect()
    assert sum(r["n"] for r in seg) == m.labelled_pairs(spark, root).count()
