"""Reference SQL (DuckDB dialect) for the raw-trip jobs, over ``trips_raw`` and ``landmarks`` views.

Each text states independently what a job returns: strict parsing by
anchored patterns, uniqueness by a window count, rules as plain predicates.
"""

from __future__ import annotations

DEC_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)$"

RAW = ["id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "pickup_longitude",
       "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag", "trip_duration"]


def whole(c: str) -> str:
    """A whole number from text: the value must equal its own rounding."""
    value = f"TRY_CAST(regexp_extract({c}, '{DEC_PATTERN}', 1) AS DOUBLE)"
    return f"CASE WHEN {value} = round({value}) THEN TRY_CAST({value} AS BIGINT) END"


def _dec(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '{DEC_PATTERN}', 1) AS DOUBLE)"


def _time(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '{TIME_PATTERN}', 1) AS TIMESTAMP)"


def hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 3958.8 * atan2(sqrt({a}), sqrt(1 - {a})))"


def bearing(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    dl = f"(radians({lon2}) - radians({lon1}))"
    y = f"(sin({dl}) * cos(radians({lat2})))"
    x = f"(cos(radians({lat1})) * sin(radians({lat2})) - sin(radians({lat1})) * cos(radians({lat2})) * cos({dl}))"
    deg = f"degrees(atan2({y}, {x}))"
    return f"((({deg}) % 360 + 360) % 360)"


COERCED_COLUMNS = (
    f"id, {whole('vendor_id')} AS vendor_id, pickup_datetime, dropoff_datetime, "
    f"{whole('passenger_count')} AS passenger_count, {_dec('pickup_longitude')} AS pickup_longitude, "
    f"{_dec('pickup_latitude')} AS pickup_latitude, {_dec('dropoff_longitude')} AS dropoff_longitude, "
    f"{_dec('dropoff_latitude')} AS dropoff_latitude, store_and_fwd_flag, {whole('trip_duration')} AS trip_duration"
)
TYPES_OK = ("id IS NOT NULL AND vendor_id IS NOT NULL AND passenger_count IS NOT NULL AND trip_duration IS NOT NULL "
            "AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL "
            "AND dropoff_latitude IS NOT NULL")
DOMAIN_OK = "vendor_id IN (1, 2) AND passenger_count BETWEEN 1 AND 8 AND trip_duration > 10 AND trip_duration <= 7200"
BOX_OK = ("pickup_latitude BETWEEN 40.5 AND 40.92 AND dropoff_latitude BETWEEN 40.5 AND 40.92 "
          "AND pickup_longitude BETWEEN -74.25 AND -73.7 AND dropoff_longitude BETWEEN -74.25 AND -73.7")
MILES = hav("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
MOTION_OK = (f"trip_duration > 0 AND {MILES} BETWEEN 0.05 AND 50 "
             f"AND {MILES} / (trip_duration / 3600.0) BETWEEN 0.5 AND 80")

PARSED = ", ".join(_time(c) + f" AS {c}" if c in ("pickup_datetime", "dropoff_datetime") else c for c in RAW)

CLEAN_TRIPS_CTE = f"""
step1 AS (
  SELECT {PARSED} FROM trips_raw
), step1_ok AS (
  SELECT * FROM step1 WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
), step2 AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM (SELECT {COERCED_COLUMNS} FROM step1_ok)
), clean AS (
  SELECT {", ".join(RAW)} FROM step2
  WHERE copies = 1 AND {TYPES_OK} AND {DOMAIN_OK} AND {BOX_OK} AND {MOTION_OK}
)"""

LANDMARKS_CTE = """
jfk AS (SELECT latitude AS lat, longitude AS lon FROM landmarks WHERE code = 'JFK'),
lga AS (SELECT latitude AS lat, longitude AS lon FROM landmarks WHERE code = 'LGA')"""

FEATURE_SELECT = (
    f"{MILES} AS haversine_dist, "
    f"{hav('pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'pickup_longitude')} + "
    f"{hav('pickup_latitude', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude')} AS manhattan_dist, "
    f"{bearing('pickup_latitude', 'pickup_longitude', 'dropoff_latitude', 'dropoff_longitude')} AS direction_bearing, "
    f"{hav('pickup_latitude', 'pickup_longitude', 'jfk.lat', 'jfk.lon')} AS jfk_pickup_dist, "
    f"{hav('dropoff_latitude', 'dropoff_longitude', 'jfk.lat', 'jfk.lon')} AS jfk_dropoff_dist, "
    f"{hav('pickup_latitude', 'pickup_longitude', 'lga.lat', 'lga.lon')} AS lga_pickup_dist, "
    f"{hav('dropoff_latitude', 'dropoff_longitude', 'lga.lat', 'lga.lon')} AS lga_dropoff_dist, "
    "CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, "
    "CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS pickup_dayofweek, "
    "CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, "
    "CAST(CASE WHEN isodow(pickup_datetime) - 1 IN (5, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, "
    "CAST(CASE WHEN hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END AS INTEGER) AS is_rush_hour, "
    "sin(2 * pi() * hour(pickup_datetime) / 24.0) AS hour_sin, "
    "cos(2 * pi() * hour(pickup_datetime) / 24.0) AS hour_cos, "
    "ln(1 + trip_duration) AS log_trip_duration"
)

FEATURES_CTE = f"""{CLEAN_TRIPS_CTE},
{LANDMARKS_CTE},
featured AS (SELECT clean.*, {FEATURE_SELECT} FROM clean, jfk, lga)"""

PARSE_TIMESTAMPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * FROM step1_ok"
COERCE_TYPES_SQL = f"SELECT * FROM (SELECT {COERCED_COLUMNS} FROM trips_raw) WHERE {TYPES_OK}"
UNIQUE_IDS_SQL = "SELECT * EXCLUDE (copies) FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM trips_raw) WHERE copies = 1"
DOMAIN_RULES_SQL = f"SELECT * FROM ({COERCE_TYPES_SQL}) WHERE {DOMAIN_OK}"
BOUNDING_BOX_SQL = f"SELECT * FROM ({COERCE_TYPES_SQL}) WHERE {BOX_OK}"
PLAUSIBLE_MOTION_SQL = f"SELECT * FROM ({COERCE_TYPES_SQL}) WHERE {MOTION_OK}"
CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * FROM clean"

CLEANING_FUNNEL_SQL = f"""WITH {CLEAN_TRIPS_CTE},
counts AS (
  SELECT (SELECT count(*) FROM trips_raw) AS input,
         (SELECT count(*) FROM step1_ok) AS after_timestamps,
         (SELECT count(*) FROM step2 WHERE copies = 1 AND {TYPES_OK} AND {DOMAIN_OK} AND {BOX_OK}) AS after_rules,
         (SELECT count(*) FROM clean) AS after_motion,
         (SELECT count(*) FROM step2 WHERE copies > 1) AS fail_unique_id,
         (SELECT count(*) FROM step2 WHERE NOT ({TYPES_OK})) AS fail_types,
         (SELECT count(*) FROM step2 WHERE {TYPES_OK} AND NOT ({DOMAIN_OK})) AS fail_domain,
         (SELECT count(*) FROM step2 WHERE {TYPES_OK} AND NOT ({BOX_OK})) AS fail_box
)
SELECT stage, rows FROM counts UNPIVOT (rows FOR stage IN
  (input, after_timestamps, after_rules, after_motion, fail_unique_id, fail_types, fail_domain, fail_box))"""


def _features(cols: str) -> str:
    return f"WITH {FEATURES_CTE} SELECT id, {cols} FROM featured"


HAVERSINE_SQL = _features("haversine_dist")
MANHATTAN_SQL = _features("manhattan_dist")
BEARING_SQL = _features("direction_bearing")
LANDMARK_DISTANCES_SQL = _features("jfk_pickup_dist, jfk_dropoff_dist, lga_pickup_dist, lga_dropoff_dist")
CALENDAR_PARTS_SQL = _features("pickup_hour, pickup_dayofweek, pickup_month")
CALENDAR_FLAGS_SQL = _features("is_weekend, is_rush_hour")
CYCLICAL_HOUR_SQL = _features("hour_sin, hour_cos")
LOG_TARGET_SQL = _features("log_trip_duration")
TRIP_FEATURES_SQL = _features(
    "haversine_dist, manhattan_dist, direction_bearing, jfk_pickup_dist, jfk_dropoff_dist, lga_pickup_dist, "
    "lga_dropoff_dist, pickup_hour, pickup_dayofweek, pickup_month, is_weekend, is_rush_hour, hour_sin, hour_cos, "
    "log_trip_duration")
BUILD_PROCESSED_TRIPS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM featured"
TRIP_PROFILE_BY_HOUR_SQL = f"""WITH {FEATURES_CTE}
SELECT pickup_hour, is_weekend, count(*) AS trips, avg(haversine_dist) AS mean_distance_miles,
       avg(trip_duration) AS mean_duration_sec
FROM featured GROUP BY pickup_hour, is_weekend"""

REFERENCE_SQL = {
    "parse_timestamps": PARSE_TIMESTAMPS_SQL,
    "coerce_types": COERCE_TYPES_SQL,
    "unique_ids": UNIQUE_IDS_SQL,
    "domain_rules": DOMAIN_RULES_SQL,
    "bounding_box": BOUNDING_BOX_SQL,
    "plausible_motion": PLAUSIBLE_MOTION_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "haversine": HAVERSINE_SQL,
    "manhattan": MANHATTAN_SQL,
    "bearing": BEARING_SQL,
    "landmark_distances": LANDMARK_DISTANCES_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "calendar_flags": CALENDAR_FLAGS_SQL,
    "cyclical_hour": CYCLICAL_HOUR_SQL,
    "log_target": LOG_TARGET_SQL,
    "trip_features": TRIP_FEATURES_SQL,
    "build_processed_trips": BUILD_PROCESSED_TRIPS_SQL,
    "parquet_sink": BUILD_PROCESSED_TRIPS_SQL,
    "trip_profile_by_hour": TRIP_PROFILE_BY_HOUR_SQL,
}
