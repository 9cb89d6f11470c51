"""Cleaning order and rules on hand-built trips, and the funnel's laws."""

import pytest
from pyspark.sql import functions as F

from tripwise.operators import validate as val
from tripwise.plans import trips
from tripwise.sources.tables import RAW_TRIP_SCHEMA

GOOD = dict(vendor_id="1", pickup_datetime="2016-03-01 10:00:00", dropoff_datetime="2016-03-01 10:10:00",
            passenger_count="1", pickup_longitude="-73.98", pickup_latitude="40.75",
            dropoff_longitude="-73.97", dropoff_latitude="40.76", store_and_fwd_flag="N", trip_duration="600")


def trip(id_, **over):
    row = dict(GOOD, id=id_, **over)
    return tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def kept(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_duration_bounds(spark):
    # keep distance plausible for the long trips: a 7200 s trip needs >= 1 mile at 0.5 mph
    rows = [trip(f"d{d}", trip_duration=str(d), dropoff_latitude="40.80") for d in (10, 11, 7200, 7201)]
    out = val.domain_rules(val.coerce_types(frame(spark, rows)))
    assert kept(out) == ["d11", "d7200"]


def test_coercion_forms(spark):
    rows = [trip("a", vendor_id="2.0"), trip("b", passenger_count=" 1"), trip("c", trip_duration="1.5"),
            trip("d", pickup_longitude="NA"), trip("e", pickup_latitude=""), trip("f", trip_duration="NaN"),
            trip("g", vendor_id=None)]
    out = val.coerce_types(frame(spark, rows))
    assert kept(out) == ["a", "b"]
    assert out.filter(F.col("id") == "a").first()["vendor_id"] == 2


def test_repeated_ids_drop_every_copy(spark):
    rows = [trip("x"), trip("x", passenger_count="2"), trip("y"), trip("y"), trip("z")]
    assert kept(val.unique_ids(frame(spark, rows))) == ["z"]


def test_only_ids_are_moved_to_find_repeated_ones(spark, capsys):
    unique = val.unique_ids(frame(spark, [trip("x"), trip("x"), trip("y"), trip(None)]))
    assert {r["id"] for r in unique.collect()} == {"y", None}
    assert val.unique_ids(frame(spark, [trip(None), trip(None)])).isEmpty()
    unique.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_twin_with_bad_time_does_not_count(spark):
    rows = [trip("t1"), trip("t1", pickup_datetime="bad"), trip("t2"), trip("t2", vendor_id="3")]
    out = val.clean_trips(frame(spark, rows))
    assert kept(out) == ["t1"]


def test_motion_rules(spark):
    rows = [trip("zero", dropoff_longitude="-73.98", dropoff_latitude="40.75"),
            trip("fast", trip_duration="11"),
            trip("ok")]
    assert kept(val.plausible_motion(val.coerce_types(frame(spark, rows)))) == ["ok"]


def test_funnel_laws(spark, data_dir):
    from tripwise.plans.trips import cleaning_funnel, cleaned_trips
    root = f"{data_dir}/sf0.001"
    counts = {r["stage"]: r["rows"] for r in cleaning_funnel(spark, root).collect()}
    assert counts["input"] >= counts["after_timestamps"] >= counts["after_rules"] >= counts["after_motion"]
    assert counts["after_motion"] == cleaned_trips(spark, root).count()


def test_clean_ids_unique_and_observed_counts(spark, data_dir):
    from tripwise.sources.tables import read_table
    raw = read_table(spark, f"{data_dir}/sf0.001", "trips_raw")
    clean, report = val.observed_clean_trips(raw)
    rows = clean.select("id").collect()
    assert len(rows) == len({r["id"] for r in rows})
    counts = report.counts()
    assert counts["kept"] == len(rows) and counts["input"] == raw.count()
    assert counts["dropped"] == counts["input"] - counts["kept"]


def test_processed_trips_are_built_once_per_source(spark, data_dir, tmp_path):
    small = f"{data_dir}/sf0.001"
    for name in ("trips_raw", "landmarks"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    first = trips.current_processed_path(spark, root)
    assert trips.current_processed_path(spark, root) == first
    built = spark.read.parquet(trips.builds_table(spark)).where(F.col("path") == first).first()
    assert built["input"] == trips.raw_trips(spark, root).count() == built["kept"] + built["dropped"]
    assert built["kept"] == spark.read.parquet(first).count()
    trips.raw_trips(spark, small).limit(5).write.mode("append").parquet(f"{root}/trips_raw.parquet")
    assert trips.current_processed_path(spark, root) != first


def test_writing_again_replaces_the_table(spark, data_dir, tmp_path):
    out = str(tmp_path / "new" / "trips")
    once = trips.parquet_roundtrip(spark, f"{data_dir}/sf0.001", out).count()
    assert trips.parquet_roundtrip(spark, f"{data_dir}/sf0.001", out).count() == once > 0
