"""Jobs over the raw trip table: cleaning, features and the processed dataset.

Each job takes the SparkSession and the folder holding the tables
(``trips_raw.parquet``, ``landmarks.parquet`` ...) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import features as feat
from tripwise.operators import validate as val
from tripwise.session import fresh_subdir, path_exists, shared_dir
from tripwise.sources.parquet import feature_scan, read_processed, write_replacing
from tripwise.sources.tables import read_table

PROCESSED_COLUMNS = [
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "store_and_fwd_flag", "trip_duration", *feat.FEATURE_COLUMNS, feat.TARGET_COLUMN,
]


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips_raw")


def landmarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landmarks")


def timestamps_parsed(spark: SparkSession, root: str) -> DataFrame:
    return val.parse_timestamps(raw_trips(spark, root))


def types_coerced(spark: SparkSession, root: str) -> DataFrame:
    return val.coerce_types(raw_trips(spark, root))


def ids_unique(spark: SparkSession, root: str) -> DataFrame:
    return val.unique_ids(raw_trips(spark, root))


def domain_checked(spark: SparkSession, root: str) -> DataFrame:
    return val.domain_rules(types_coerced(spark, root))


def box_checked(spark: SparkSession, root: str) -> DataFrame:
    return val.bounding_box(types_coerced(spark, root))


def motion_checked(spark: SparkSession, root: str) -> DataFrame:
    return val.plausible_motion(types_coerced(spark, root))


def cleaned_trips(spark: SparkSession, root: str) -> DataFrame:
    return val.clean_trips(raw_trips(spark, root))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return val.cleaning_funnel(raw_trips(spark, root))


def quarantined_trips(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the rows that cleaning drops, unchanged and with their reasons, to a table for their senders."""
    out_path = out_path or fresh_subdir(spark, "quarantined_trips")
    write_replacing(val.quarantined_trips(raw_trips(spark, root)), out_path)
    return spark.read.parquet(out_path)


def featured_trips(spark: SparkSession, root: str, include_target: bool = True) -> DataFrame:
    """Clean trips with all features appended."""
    return feat.trip_features(cleaned_trips(spark, root), landmarks(spark, root), include_target)


def plain_features(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with the features that need no landmarks."""
    return feat.trip_features(cleaned_trips(spark, root), None, codes=())


def _feature_subset(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return plain_features(spark, root).select("id", *names)


def haversine_distances(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["haversine_dist"])


def manhattan_distances(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["manhattan_dist"])


def trip_bearings(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["direction_bearing"])


def airport_distances(spark: SparkSession, root: str) -> DataFrame:
    return featured_trips(spark, root).select("id", "jfk_pickup_dist", "jfk_dropoff_dist", "lga_pickup_dist", "lga_dropoff_dist")


def pickup_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["pickup_hour", "pickup_dayofweek", "pickup_month"])


def pickup_flags(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["is_weekend", "is_rush_hour"])


def pickup_hour_circle(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["hour_sin", "hour_cos"])


def duration_target(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, [feat.TARGET_COLUMN])


def all_trip_features(spark: SparkSession, root: str) -> DataFrame:
    return featured_trips(spark, root).select("id", *feat.FEATURE_COLUMNS, feat.TARGET_COLUMN)


def profile_by_hour(clean_with_features: DataFrame) -> DataFrame:
    """Trips, mean distance and mean duration per (pickup hour, weekend flag)."""
    return clean_with_features.groupBy("pickup_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("haversine_dist").alias("mean_distance_miles"),
        F.avg("trip_duration").alias("mean_duration_sec"),
    )


def trip_profile_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return profile_by_hour(plain_features(spark, root))


def process_trips(raw: DataFrame, landmark_table: DataFrame, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Clean, enrich and write the processed trips, replacing any earlier version.

    Returns the table as read back from ``out_path``, and its cleaning counts
    (``input``, ``kept``, ``dropped``), observed during the write itself.
    """
    clean, report = val.observed_clean_trips(raw)
    processed = feat.trip_features(clean, landmark_table).select(*PROCESSED_COLUMNS)
    write_replacing(processed, out_path)
    return processed.sparkSession.read.parquet(out_path), report.counts()


def builds_table(spark: SparkSession) -> str:
    """The list of processed tables built so far: ``source, path, input, kept, dropped, built_at``."""
    return os.path.join(shared_dir(spark), "tripwise", "processed_trips_builds")


def _source_version(spark: SparkSession, root: str) -> str:
    """A digest of the names, sizes and times of the files that processed trips are made from."""
    files = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             for t in (raw_trips(spark, root), landmarks(spark, root))]
    digest = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    return f"{files[0].union(files[1]).agg(digest).first()[0]}-{len(PROCESSED_COLUMNS)}"


def build_processed_trips(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the processed trips table anew, for all later jobs on the same source files.

    Without ``out_path`` it gets a new folder below the shared one, so jobs that
    still read the table before it are not disturbed. The list of builds (see
    ``builds_table``) names the newest and the rows each one kept and dropped.
    """
    out_path = out_path or fresh_subdir(spark, "processed_trips")
    source = _source_version(spark, root)
    processed, counts = process_trips(raw_trips(spark, root), landmarks(spark, root), out_path)
    build = spark.range(1).select(
        F.lit(source).alias("source"), F.lit(out_path).alias("path"), *[F.lit(n).cast("long").alias(k) for k, n in counts.items()],
        F.current_timestamp().alias("built_at"))
    build.write.mode("append").parquet(builds_table(spark))
    return processed


def current_processed_path(spark: SparkSession, root: str) -> str:
    """The newest processed trips folder of the present source files; built if there is none."""
    if path_exists(spark, builds_table(spark)):
        builds = spark.read.parquet(builds_table(spark)).where(F.col("source") == _source_version(spark, root))
        newest = builds.agg(F.max_by("path", "built_at")).first()[0]
        if newest and path_exists(spark, os.path.join(newest, "_SUCCESS")):
            return newest
    path = fresh_subdir(spark, "processed_trips")
    build_processed_trips(spark, root, path)
    return path


def current_processed_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_processed(spark, current_processed_path(spark, root))


def processed_trips(spark: SparkSession, root: str) -> DataFrame:
    """The processed trips as a lazy plan (not written)."""
    return featured_trips(spark, root).select(*PROCESSED_COLUMNS)


def parquet_roundtrip(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the processed trips to a folder, replacing what it holds, and read them back."""
    out_path = out_path or fresh_subdir(spark, "processed_roundtrip")
    write_replacing(processed_trips(spark, root), out_path)
    return spark.read.parquet(out_path)


def processed_feature_scan(spark: SparkSession, root: str) -> DataFrame:
    """The model inputs and target read from the written processed table."""
    return feature_scan(spark, current_processed_path(spark, root))
