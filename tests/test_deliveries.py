"""Dropped rows with their reasons, trips delivered in parts, inputs in training and scoring, and settings tried."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripwise.operators import validate as val
from tripwise.operators.features import trip_features
from tripwise.operators.runs import settings_by_error
from tripwise.operators.skew import input_differences
from tripwise.plans import trips
from tripwise.plans.refresh import TripDeliveries
from tripwise.session import fresh_subdir
from tripwise.sources.tables import RAW_TRIP_SCHEMA

GOOD = ("a", "1", "2016-03-01 08:00:00", "2016-03-01 08:10:00", "1", "-73.98", "40.75", "-73.95", "40.78", "N", "600")


def trip(**changes):
    return tuple((dict(zip(RAW_TRIP_SCHEMA.names, GOOD)) | changes).values())


def rows(df):
    return Counter(map(str, df.collect()))


def test_dropped_rows_keep_all_their_reasons(spark):
    """Made-up rows, most of them broken on purpose."""
    cases = [(trip(id="ok"), None), (trip(id="t", pickup_datetime="", vendor_id="x"), ["timestamps"]),
             (trip(id="u"), ["unique_id"]), (trip(id="u"), ["unique_id"]), (trip(id="u", vendor_id="9"), ["unique_id", "domain"]),
             (trip(id="u", dropoff_datetime=None), ["timestamps"]), (trip(id="c", vendor_id=" ", trip_duration="1"), ["types"]),
             (trip(id="d", vendor_id="3", pickup_latitude="10"), ["domain", "box"]), (trip(id="m", trip_duration="7200", dropoff_latitude="40.751",
              dropoff_longitude="-73.98"), ["motion"])]
    raw = spark.createDataFrame([row for row, _ in cases], RAW_TRIP_SCHEMA)
    found = Counter((tuple(r)[:-1], tuple(r.reasons)) for r in val.quarantined_trips(raw).collect())
    assert found == Counter((row, tuple(reasons)) for row, reasons in cases if reasons)


def test_dropped_and_clean_rows_make_up_all_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    dropped = trips.quarantined_trips(spark, root)
    funnel = {r.stage: r.rows for r in trips.cleaning_funnel(spark, root).collect()}
    assert dropped.count() + funnel["after_motion"] == funnel["input"]
    reasons = {r.reason: r["count"] for r in dropped.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
    assert all(reasons.get(name, 0) == funnel[f"fail_{name}"] for name in ("unique_id", "types", "domain", "box"))


def test_deliveries_equal_one_build(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    places = trips.landmarks(spark, root)
    raw = trips.raw_trips(spark, root).withColumn("part", F.pmod(F.xxhash64("pickup_datetime", "trip_duration"), F.lit(3))).cache()
    table = TripDeliveries(spark, fresh_subdir(spark, "delivered"))
    for part in range(3):
        rows_in = raw.where(F.col("part") == part).drop("part")
        if part == 1:  # the job is killed before its delivery counts
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(spark, "range", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                table.deliver("1", rows_in, places)
        table.deliver(str(part), rows_in, places)
        table.deliver(str(part), rows_in, places)
        whole = trip_features(val.clean_trips(raw.where(F.col("part") <= part).drop("part")), places).select(*trips.PROCESSED_COLUMNS)
        assert rows(table.trips()) == rows(whole)
    log = table.log().orderBy("delivery").collect()
    assert [r.delivery for r in log] == ["0", "1", "2"] and log[-1].total == table.trips().count()
    assert sum(r.withdrawn for r in log) > 0


def test_changed_inputs_are_counted(spark, data_dir):
    places = trips.landmarks(spark, f"{data_dir}/sf0.001")
    clean = val.clean_trips(spark.createDataFrame([trip(), trip(id="b", passenger_count="8"), trip(id="c", store_and_fwd_flag=" n ")], RAW_TRIP_SCHEMA))
    processed = trip_features(clean, places)
    body = F.to_json(F.struct(F.col("pickup_datetime").cast("string").alias("pickup_datetime"), "pickup_longitude",
                              F.when(F.col("id") == "a", 40.76).otherwise(F.col("pickup_latitude")).alias("pickup_latitude"),
                              "dropoff_longitude", "dropoff_latitude", "passenger_count", "vendor_id", "store_and_fwd_flag"))
    requests = processed.select(F.col("id").alias("request_id"), F.col("pickup_datetime").alias("received_at"), body.alias("payload"))
    found = input_differences(processed, requests, places).orderBy("position").collect()
    assert len(found) == 21 and {(r.trips, r.rejected) for r in found} == {(3, 1)}
    assert {r.feature for r in found if r.differing} == {
        "pickup_latitude", "haversine_dist", "manhattan_dist", "direction_bearing", "jfk_pickup_dist", "lga_pickup_dist", "store_and_fwd_flag"}


def test_settings_are_compared_as_text(spark):
    def run(name, rmse, status="3", **params):
        yield from [("e", name, "meta", "run_id", name), ("e", name, "meta", "run_name", "m"), ("e", name, "meta", "status", status)]
        yield ("e", name, "metric", "rmse_sec", f"0 {rmse} 0")
        yield from [("e", name, "param", k, v) for k, v in params.items()]

    entries = [*run("a", 4, rate="0.1", depth="3"), *run("b", "6e0", rate="0.1"), *run("c", 9, rate="0.10", depth=""),
               *run("d", "nan", rate="0.1"), *run("f", 1, status="4", rate="0.1")]
    df = spark.createDataFrame(entries, "experiment_dir string, run_dir string, kind string, key string, value string")
    assert {tuple(r)[1:] for r in settings_by_error(df).collect()} == {
        ("rate", "0.1", 2, 4.0, 5.0), ("rate", "0.10", 1, 9.0, 9.0), ("depth", "3", 1, 4.0, 4.0), ("depth", "", 1, 9.0, 9.0)}
