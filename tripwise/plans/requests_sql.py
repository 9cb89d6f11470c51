"""Reference SQL (DuckDB dialect) for the request jobs over the ``trip_requests`` view."""

from __future__ import annotations

from tripwise.plans.trips_sql import DEC_PATTERN, whole

REQUEST_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?$"
EDGE_SPACE = r"^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$"


def _field(name: str) -> str:
    return f"CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.{name}') END"


CHECKED_CTE = f"""
parsed AS (
  SELECT request_id, received_at,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_object,
         {_field('pickup_datetime')} AS t_time,
         {_field('pickup_longitude')} AS t_plon, {_field('pickup_latitude')} AS t_plat,
         {_field('dropoff_longitude')} AS t_dlon, {_field('dropoff_latitude')} AS t_dlat,
         {_field('passenger_count')} AS t_pass, {_field('vendor_id')} AS t_vendor,
         {_field('store_and_fwd_flag')} AS t_flag
  FROM trip_requests
), checked AS (
  SELECT *,
    TRY_CAST(regexp_extract(t_time, '{REQUEST_TIME_PATTERN}', 1) AS TIMESTAMP) AS pickup_datetime,
    TRY_CAST(regexp_extract(t_plon, '{DEC_PATTERN}', 1) AS DOUBLE) AS pickup_longitude,
    TRY_CAST(regexp_extract(t_plat, '{DEC_PATTERN}', 1) AS DOUBLE) AS pickup_latitude,
    TRY_CAST(regexp_extract(t_dlon, '{DEC_PATTERN}', 1) AS DOUBLE) AS dropoff_longitude,
    TRY_CAST(regexp_extract(t_dlat, '{DEC_PATTERN}', 1) AS DOUBLE) AS dropoff_latitude,
    CASE WHEN t_pass IS NULL THEN 1 ELSE {whole('t_pass')} END AS n_pass,
    CASE WHEN t_vendor IS NULL THEN 1 ELSE {whole('t_vendor')} END AS vendor_id,
    upper(regexp_replace(coalesce(t_flag, 'N'), '{EDGE_SPACE}', '', 'g')) AS flag_norm
  FROM parsed
), judged AS (
  SELECT *, is_object AND pickup_datetime IS NOT NULL AND pickup_longitude IS NOT NULL
            AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
            AND coalesce(n_pass BETWEEN 1 AND 6, false) AND vendor_id IS NOT NULL
            AND flag_norm IN ('Y', 'N') AS valid
  FROM checked
)"""

REQUEST_VALIDITY_BY_DAY_SQL = f"""WITH {CHECKED_CTE}
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS request_rows,
       count(DISTINCT request_id) AS distinct_requests, count(*) FILTER (WHERE NOT valid) AS invalid_rows
FROM judged GROUP BY CAST(received_at AS DATE)"""

NORMALIZE_FLAG_SQL = f"""WITH {CHECKED_CTE}
SELECT request_id, received_at, t_flag AS raw_flag,
       CASE WHEN flag_norm IN ('Y', 'N') THEN flag_norm END AS store_and_fwd_flag,
       flag_norm IN ('Y', 'N') AS flag_valid
FROM judged WHERE is_object"""

REFERENCE_SQL = {
    "stream_request_validity_by_day": REQUEST_VALIDITY_BY_DAY_SQL,
}
