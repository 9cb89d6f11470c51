"""Spatial and calendar features of trips and requests, in one projection.

Every feature depends only on its own row, so the same code serves batch
training, batch scoring and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import calendar as cal
from tripwise.functions.geo import bearing, haversine, manhattan

# Landmarks whose distances are model inputs, in feature order.
DEFAULT_LANDMARK_CODES = ("JFK", "LGA")

FEATURE_COLUMNS = [
    "haversine_dist", "manhattan_dist", "direction_bearing",
    "jfk_pickup_dist", "jfk_dropoff_dist", "lga_pickup_dist", "lga_dropoff_dist",
    "pickup_hour", "pickup_dayofweek", "pickup_month", "is_weekend", "is_rush_hour",
    "hour_sin", "hour_cos",
]
TARGET_COLUMN = "log_trip_duration"

PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")


def landmark_points(landmarks: DataFrame, codes=DEFAULT_LANDMARK_CODES) -> list[tuple[str, float, float]]:
    """The named landmarks as (code, latitude, longitude); only these reach the driver, as constants."""
    if not codes:
        return []
    wanted = landmarks.where(F.col("code").isin(list(codes))).dropDuplicates(["code"])
    rows = wanted.select("code", "latitude", "longitude").collect()
    by_code = {r["code"]: (float(r["latitude"]), float(r["longitude"])) for r in rows}
    missing = [c for c in codes if c not in by_code]
    if missing:
        raise ValueError(f"landmarks missing: {missing}")
    return [(c, *by_code[c]) for c in codes]


def spatial_columns(points: list[tuple[str, float, float]]) -> dict[str, Column]:
    cols = {
        "haversine_dist": haversine(*PICKUP, *DROPOFF),
        "manhattan_dist": manhattan(*PICKUP, *DROPOFF),
        "direction_bearing": bearing(*PICKUP, *DROPOFF),
    }
    for code, lat, lon in points:
        name = code.lower()
        cols[f"{name}_pickup_dist"] = haversine(*PICKUP, lat, lon)
        cols[f"{name}_dropoff_dist"] = haversine(*DROPOFF, lat, lon)
    return cols


def calendar_columns(ts: Column) -> dict[str, Column]:
    hour = cal.pickup_hour(ts)
    dow = cal.pickup_dayofweek(ts)
    return {
        "pickup_hour": hour,
        "pickup_dayofweek": dow,
        "pickup_month": cal.pickup_month(ts),
        "is_weekend": cal.is_weekend(dow),
        "is_rush_hour": cal.is_rush_hour(hour),
        "hour_sin": cal.hour_sin(hour),
        "hour_cos": cal.hour_cos(hour),
    }


def trip_features(df: DataFrame, landmarks: DataFrame | None, include_target: bool = True,
                  codes=DEFAULT_LANDMARK_CODES) -> DataFrame:
    """Append the 14 features (and ``log_trip_duration`` when asked and possible).

    Without ``codes`` there are no landmark distances, and ``landmarks`` is not read.
    ``pickup_datetime`` may be ``timestamp_ntz`` or text; text is cast strictly,
    so an unreadable time fails the job rather than silently becoming NULL.
    """
    ts = F.col("pickup_datetime")
    if dict(df.dtypes)["pickup_datetime"] == "string":
        ts = ts.cast("timestamp_ntz")
    cols = spatial_columns(landmark_points(landmarks, codes))
    cols.update(calendar_columns(ts))
    if include_target and "trip_duration" in df.columns:
        cols[TARGET_COLUMN] = F.log1p(F.col("trip_duration").cast("double"))
    return df.withColumns(cols)


def feature_names(include_target: bool = True, codes=DEFAULT_LANDMARK_CODES) -> list[str]:
    names = ["haversine_dist", "manhattan_dist", "direction_bearing"]
    for code in codes:
        names += [f"{code.lower()}_pickup_dist", f"{code.lower()}_dropoff_dist"]
    names += FEATURE_COLUMNS[7:]
    return names + ([TARGET_COLUMN] if include_target else [])
