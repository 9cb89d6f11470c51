"""Scalar functions: geometry, calendar and strict parsing, on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from tripwise.functions import calendar as cal
from tripwise.functions.geo import bearing, haversine, manhattan
from tripwise.functions.parsing import parse_decimal, parse_integral, parse_request_time, parse_trip_time

TIMES_SQUARE = (40.7580, -73.9855)


@pytest.mark.parametrize("dst, hav, man, bear", [
    ((40.7527, -73.9772), 0.568170, 0.800596, 130.127221),
    ((40.7750, -73.8700), 6.157223, 7.219519, 78.964701),
])
def test_geometry_examples(spark, dst, hav, man, bear):
    df = spark.createDataFrame([(*TIMES_SQUARE, *dst)], "a double, b double, c double, d double")
    row = df.select(haversine("a", "b", "c", "d").alias("h"), manhattan("a", "b", "c", "d").alias("m"),
                    bearing("a", "b", "c", "d").alias("br")).first()
    assert row["h"] == pytest.approx(hav, abs=1e-6)
    assert row["m"] == pytest.approx(man, abs=1e-6)
    assert row["br"] == pytest.approx(bear, abs=1e-6)


def test_geometry_laws(spark):
    df = spark.createDataFrame([(40.7580, -73.9855, 40.7527, -73.9772), (40.7, -74.0, 40.7, -74.0)],
                               "a double, b double, c double, d double")
    rows = df.select(haversine("a", "b", "c", "d").alias("fwd"), haversine("c", "d", "a", "b").alias("back"),
                     manhattan("c", "d", "a", "b").alias("man_back"), bearing("a", "b", "c", "d").alias("br")).collect()
    assert rows[0]["fwd"] == pytest.approx(rows[0]["back"], abs=1e-12)
    assert rows[0]["man_back"] == pytest.approx(0.800630, abs=1e-6)
    assert rows[1]["fwd"] == 0.0 and rows[1]["br"] == 0.0


def test_calendar_example(spark):
    df = spark.createDataFrame([("2016-06-01 08:30:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    h, d = cal.pickup_hour(F.col("t")), cal.pickup_dayofweek(F.col("t"))
    row = df.select(h.alias("h"), d.alias("d"), cal.pickup_month(F.col("t")).alias("m"),
                    cal.is_weekend(d).alias("w"), cal.is_rush_hour(h).alias("r"),
                    cal.hour_sin(h).alias("s"), cal.hour_cos(h).alias("c")).first()
    assert (row["h"], row["d"], row["m"], row["w"], row["r"]) == (8, 2, 6, 0, 1)
    assert row["s"] ** 2 + row["c"] ** 2 == pytest.approx(1.0)
    assert row["s"] == pytest.approx(math.sin(2 * math.pi * 8 / 24))


def test_strict_parsers(spark):
    # Made-up dirty values of the kinds found in raw trip files.
    texts = ["2.0", " 1", "1.5", "", "NA", "NaN", None, "7", "+3", "1e3", "Infinity", "0x10", "1d", "1e-400", "1e400", "25e-1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["i"], r["d"]) for r in df.select(parse_integral(F.col("t")).alias("i"),
                                                 parse_decimal(F.col("t")).alias("d")).collect()]
    assert [g[0] for g in got] == [2, 1, None, None, None, None, None, 7, 3, 1000, None, None, None, 0, None, None]
    assert [g[1] for g in got] == [2.0, 1.0, 1.5, None, None, None, None, 7.0, 3.0, 1000.0, None, None, None, 0.0, None, 2.5]


def test_time_parsers(spark):
    texts = ["2016-01-14 00:35:04", "2016-01-14T00:35:04.000", "2016-02-30 10:00:00", "0000-00-00 00:00:00",
             "01/14/2016 00:50", "bad", "NaT", "", None, "2016-07-13T14:37:56+00:00", "2016-07-13T14:37:56Z", "2016-01-14 00:35:04\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_trip_time(F.col("t")).alias("trip"), parse_request_time(F.col("t")).alias("req")).collect()
    trip = [r["trip"] is not None for r in rows]
    req = [r["req"] is not None for r in rows]
    assert trip == [True, True] + [False] * 10
    assert req == [True, True] + [False] * 7 + [True, True, False]
    assert str(rows[9]["req"]) == "2016-07-13 14:37:56"
