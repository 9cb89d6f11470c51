"""Exact split and sample, fingerprint laws, and the fitted preprocessing statistics."""

import math

import pytest
from pyspark.sql import functions as F

from tripwise.operators import prep


def ids(spark, n):
    return spark.range(n).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))


def test_prep_statistics(spark):
    train = spark.createDataFrame([(1.0, "N", 1), (2.0, "Y", 2), (3.0, None, 1), (10.0, "N", None),
                                   (None, "Y", 2), (float("nan"), "Y", 2)],
                                  "x double, flag string, vendor bigint")
    med = prep.median_fills(train, ["x"]).first()
    assert med["fill_value"] == 2.5
    modes = {r["feature"]: r["fill_value"] for r in prep.mode_fills(train, ["flag", "vendor"]).collect()}
    assert modes == {"flag": "Y", "vendor": "2"}
    tie = spark.createDataFrame([("N",), ("Y",), (None,)], "flag string")
    assert prep.mode_fills(tie, ["flag"]).first()["fill_value"] == "N"
    stats = prep.fit_prep_stats(train, ["x"], ["flag", "vendor"])
    assert stats.levels == {"flag": ["N", "Y"], "vendor": ["1", "2"]}
    unseen = spark.createDataFrame([(None, "Z", 3)], "x double, flag string, vendor bigint")
    vec = prep.encode(unseen, stats).first()["features"].toArray().tolist()
    assert vec == [2.5, 0.0, 0.0, 0.0, 0.0]


def test_promotion_compares_on_one_holdout(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from tripwise.plans.training import promotion_decision
    import math
    durations = [round(math.expm1(5.0 + 0.01 * i + (0.05 if i % 2 else -0.05))) for i in range(200)]
    rows = [(float(i), float(i % 7), math.log1p(d), d) for i, d in enumerate(durations)]
    df = spark.createDataFrame(rows, "a double, b double, log_trip_duration double, trip_duration bigint")

    def fit(cols):
        stages = [VectorAssembler(inputCols=cols, outputCol="features"),
                  LinearRegression(featuresCol="features", labelCol="log_trip_duration")]
        return Pipeline(stages=stages).fit(df)

    weak, strong = fit(["b"]), fit(["a", "b"])
    out = {r["model"]: r for r in promotion_decision(weak, strong, df).collect()}
    assert out["candidate"]["promote_candidate"] and out["candidate"]["rmsle"] < out["current"]["rmsle"]
    back = {r["model"]: r for r in promotion_decision(strong, weak, df).collect()}
    assert not back["candidate"]["promote_candidate"]


def test_any_number_of_categories(spark):
    df = spark.range(1001).selectExpr("CAST(id AS DOUBLE) AS x", "CONCAT('c', LPAD(id, 4, '0')) AS kind")
    stats = prep.fit_prep_stats(df, ["x"], ["kind"])
    assert stats.levels["kind"] == [f"c{k:04}" for k in range(1001)]
    new = spark.createDataFrame([(1.0, "c0000"), (2.0, "c1000"), (3.0, "new")], "x double, kind string")
    vectors = [r["features"] for r in prep.encode(new, stats).orderBy("x").collect()]
    assert [v.size for v in vectors] == [1002] * 3
    assert [v.toArray().nonzero()[0].tolist() for v in vectors] == [[0, 1], [0, 1001], [0]]
