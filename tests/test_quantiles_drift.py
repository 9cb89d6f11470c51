"""Exact quantiles against NumPy, and PSI on the published and edge-case samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripwise.operators import drift as dr
from tripwise.operators import quantiles
from tripwise.operators.quantiles import approx_quantiles, column_quantiles, exact_quantiles

PROBS = [0.0, 0.1, 0.3, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("ranges", [None, 1, 13])
def test_exact_quantiles_match_numpy(spark, ranges):
    rng = np.random.default_rng(3)
    groups = {"a": rng.normal(size=700), "b": np.full(300, 0.5), "c": rng.integers(0, 4, 101).astype(float),
              "d": np.array([7.0])}
    pdf = pd.DataFrame([(g, float(v)) for g, vals in groups.items() for v in vals], columns=["g", "x"])
    got = exact_quantiles(spark.createDataFrame(pdf), "x", PROBS, ["g"], ranges).toPandas()
    for g, vals in groups.items():
        sub = got[got.g == g].sort_values("idx")["quantile"].to_numpy()
        assert np.allclose(sub, np.quantile(vals, PROBS), rtol=0, atol=1e-12)


def test_exact_quantiles_with_far_outliers(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.random(1000), [1e12, -3.0], np.full(60, 0.25)])
    df = spark.createDataFrame(pd.DataFrame({"x": vals}))
    got = exact_quantiles(df, "x", PROBS, ranges=9).orderBy("idx").toPandas()["quantile"].to_numpy()
    assert np.allclose(got, np.quantile(vals, PROBS), rtol=0, atol=1e-12)


@pytest.mark.parametrize("sketched, most_sorted", [([0.5, 0.95], 2000), ([0.2], 100_000)])
def test_only_values_near_the_quantiles_are_sorted(spark, monkeypatch, sketched, most_sorted):
    """The second case makes up brackets that miss, as a poor sketch would: the quantiles stay exact."""
    written, materialize, brackets = [], quantiles.materialize, quantiles._brackets

    def counted(df, name):
        table = materialize(df, name)
        written.extend([table.count()] if name == "sorted_values" else [])
        return table

    monkeypatch.setattr(quantiles, "materialize", counted)
    monkeypatch.setattr(quantiles, "_brackets", lambda values, probs, group: brackets(values, sketched, group))
    vals = np.random.default_rng(4).random(50_000)
    got = exact_quantiles(spark.createDataFrame(pd.DataFrame({"x": vals})), "x", [0.5, 0.95]).orderBy("idx").toPandas()["quantile"]
    assert np.allclose(got, np.quantile(vals, [0.5, 0.95]), rtol=0, atol=1e-12) and sum(written) < most_sorted


@pytest.mark.parametrize("sketched", [PROBS, [0.2]])
def test_quantiles_of_whole_columns(spark, monkeypatch, sketched):
    """The second case makes up brackets that miss: the quantiles stay exact."""
    brackets = quantiles._brackets
    monkeypatch.setattr(quantiles, "_brackets", lambda values, probs, group: brackets(values, sketched, group))
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"a": rng.normal(size=30_000), "b": rng.integers(0, 4, 30_000).astype(float), "c": 0.5, "none": np.nan})
    pdf.loc[::7, "a"] = np.nan
    got = column_quantiles(spark.createDataFrame(pdf), list(pdf), PROBS).toPandas()
    assert set(got.feature) == {"a", "b", "c"}
    for name, rows in got.groupby("feature"):
        assert np.allclose(rows.sort_values("idx")["quantile"], np.nanquantile(pdf[name], PROBS), rtol=0, atol=1e-12)


def test_columns_are_sketched_in_whole_rows(spark, monkeypatch):
    df = spark.range(30_001).select(F.col("id").cast("double").alias("a"), (-F.col("id")).alias("b"), F.lit(None).cast("int").alias("none"))
    monkeypatch.setattr(type(df), "unpivot", lambda *_: pytest.fail("each value became a row"))
    got = column_quantiles(df, df.columns, [0.5]).collect()
    assert {(r["feature"], r["quantile"]) for r in got} == {("a", 15_000.0), ("b", -15_000.0)}


def test_bins_are_counted_without_a_row_per_value(spark, capsys):
    rows = [("x", 0.0, 5.0), ("x", 1.0, None), (None, 2.0, 9.0), ("x", 2.5, float("inf")), ("y", -1.0, 5.0)]
    edges = spark.createDataFrame([("a", [0.0, 1.0, 2.0]), ("b", [4.5, 5.5])], "feature string, edges array<double>")
    counts = dr.bin_counts(spark.createDataFrame(rows, "s string, a double, b double"), ["a", "b"], edges, ["s"])
    assert {tuple(r) for r in counts.collect()} == {
        ("x", "a", 0, 1), ("x", "a", 1, 1), (None, "a", 1, 1), ("x", "a", -1, 1), ("y", "a", -1, 1),
        ("x", "b", 0, 1), (None, "b", -1, 1), ("y", "b", 0, 1)}
    counts.explain()
    assert "Expand" not in capsys.readouterr().out


def test_approx_quantiles_rank_tolerance(spark):
    vals = np.arange(10_000, dtype=float)
    df = spark.createDataFrame(pd.DataFrame({"x": vals}))
    got = approx_quantiles(df, "x", [0.5, 0.95], accuracy=10_000).orderBy("idx").collect()
    for row, q in zip(got, [0.5, 0.95]):
        assert abs(row["quantile"] - q * (len(vals) - 1)) <= 0.01 * len(vals)


def psi_of(spark, base, cur, bins=10):
    b = spark.createDataFrame([(float(v),) for v in base], "x double")
    c = spark.createDataFrame([(float(v),) for v in cur], "x double")
    rep = dr.drift_report(b, c, bins, round_psi=False).first()
    return rep["psi"], rep["drift"], rep["out_of_range"]


@pytest.mark.parametrize("base, cur, expected", [
    (range(1, 101), range(1, 51), 6.102979),
    (range(1, 101), range(1001, 1101), 11.512810),
    (range(1, 101), list(range(1, 101)) + list(range(1001, 1101)), 0.0),
    ([0] * 75 + [1] * 25, [1] * 100, 0.0),
    ([5] * 50, [5] * 50, 0.0),
    ([5] * 50, [5.3] * 50, 27.630993),
])
def test_psi_edge_cases(spark, base, cur, expected):
    psi, _, _ = psi_of(spark, base, cur)
    assert psi == pytest.approx(expected, abs=1e-6)


def test_psi_published_monitoring_values(spark):
    rng = np.random.default_rng(42)
    base_dist, base_pass = rng.normal(5, 1, 1000), rng.integers(1, 4, 1000)
    cur_dist, cur_pass = rng.normal(5.5, 1.2, 500), rng.integers(1, 4, 500)
    preds = rng.normal(25, 5, 100)
    base = spark.createDataFrame(pd.DataFrame({"trip_distance": base_dist, "passenger_count": base_pass.astype("int64")}))
    cur = spark.createDataFrame(pd.DataFrame({"trip_distance": cur_dist, "passenger_count": cur_pass.astype("int64")}))
    rep = {r["feature"]: r for r in dr.drift_report(base, cur, 10).collect()}
    assert rep["trip_distance"]["psi"] == pytest.approx(0.1619, abs=5e-5)
    assert rep["trip_distance"]["drift"] == "MODERATE"
    assert rep["passenger_count"]["psi"] == pytest.approx(0.0004, abs=5e-5)
    from tripwise.operators.quality import prediction_summary
    s = prediction_summary(spark.createDataFrame(pd.DataFrame({"v": preds})), "v").first()
    for key, val in dict(mean=25.491, median=26.346, std=5.746, min=9.681, max=38.837, p95=34.443).items():
        assert s[key] == pytest.approx(val, abs=5e-4)


def test_drift_levels_and_unavailable(spark):
    df = spark.createDataFrame([(0.05,), (0.10,), (0.15,), (0.25,), (0.30,), (None,)], "p double")
    assert [r[0] for r in df.select(dr.drift_level(F.col("p"))).collect()] == \
        ["LOW", "MODERATE", "MODERATE", "HIGH", "HIGH", "UNAVAILABLE"]
    base = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    cur = spark.createDataFrame([(1.5, 3.0)], "a double, b double")
    rep = {r["feature"]: r for r in dr.drift_report(base, cur).collect()}
    assert rep["b"]["psi"] is None and rep["b"]["drift"] == "UNAVAILABLE" and rep["b"]["out_of_range"] is None
