"""Reference SQL (DuckDB dialect) for the monitoring jobs over ``served_predictions`` and ``trip_outcomes``."""

from __future__ import annotations

FINITE = "(trip_duration_seconds IS NOT NULL AND isfinite(trip_duration_seconds))"
INVALID = (f"(NOT coalesce({FINITE} AND trip_duration_seconds / 60.0 >= 0.0 "
           "AND trip_duration_seconds / 60.0 <= 300.0, false))")

MISSING_COUNTS_SQL = """
SELECT column_name, missing FROM (
  SELECT 'request_id' AS column_name, count(*) FILTER (WHERE request_id IS NULL) AS missing FROM served_predictions
  UNION ALL SELECT 'served_at', count(*) FILTER (WHERE served_at IS NULL) FROM served_predictions
  UNION ALL SELECT 'model_name', count(*) FILTER (WHERE model_name IS NULL) FROM served_predictions
  UNION ALL SELECT 'trip_duration_seconds', count(*) FILTER (WHERE trip_duration_seconds IS NULL
                                                            OR isnan(trip_duration_seconds)) FROM served_predictions
) WHERE missing > 0"""

DUPLICATE_ROWS_SQL = """
SELECT CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows FROM (
  SELECT count(*) AS copies FROM served_predictions
  GROUP BY request_id, served_at, model_name, trip_duration_seconds)"""

INFINITE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE isinf(trip_duration_seconds)) AS infinite_cells FROM served_predictions"""

PREDICTION_SUMMARY_SQL = f"""
SELECT count(*) AS count, avg(trip_duration_seconds) AS mean,
       quantile_cont(trip_duration_seconds, 0.5) AS median, stddev_pop(trip_duration_seconds) AS std,
       min(trip_duration_seconds) AS min, max(trip_duration_seconds) AS max,
       quantile_cont(trip_duration_seconds, 0.95) AS p95
FROM served_predictions WHERE {FINITE}"""

PREDICTION_QUALITY_SQL = f"""
SELECT count(*) AS count, count(*) FILTER (WHERE {INVALID}) AS invalid_count,
       count(*) FILTER (WHERE {INVALID}) / count(*) AS invalid_rate,
       count(*) FILTER (WHERE {INVALID}) = 0 AS quality_passed,
       0.0::DOUBLE AS minimum_allowed, 300.0::DOUBLE AS maximum_allowed
FROM served_predictions"""

SERVED_QUALITY_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS count, count(*) FILTER (WHERE {INVALID}) AS invalid_count,
       count(*) FILTER (WHERE {INVALID}) / count(*) AS invalid_rate,
       count(*) FILTER (WHERE {INVALID}) = 0 AS quality_passed
FROM served_predictions GROUP BY model_name"""

LABELLED_CTE = """
first_served AS (
  SELECT request_id, model_name, trip_duration_seconds AS predicted_seconds, served_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY served_at, trip_duration_seconds IS NULL,
                                 trip_duration_seconds, model_name) AS rn
    FROM served_predictions) WHERE rn = 1
), latest_outcome AS (
  SELECT request_id, trip_duration AS actual FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, trip_duration IS NULL,
                                 trip_duration) AS rn
    FROM trip_outcomes) WHERE rn = 1
), labelled AS (
  SELECT p.request_id, p.model_name, CAST(o.actual AS DOUBLE) AS actual_seconds, p.predicted_seconds, p.served_at
  FROM first_served p JOIN latest_outcome o USING (request_id)
  WHERE p.predicted_seconds IS NOT NULL AND isfinite(p.predicted_seconds) AND p.predicted_seconds >= 0
    AND o.actual IS NOT NULL
)"""

LABELLED_PREDICTIONS_SQL = f"WITH {LABELLED_CTE} SELECT request_id, model_name, actual_seconds, predicted_seconds FROM labelled"
MAE_SQL = f"WITH {LABELLED_CTE} SELECT count(*) AS n, avg(abs(actual_seconds - predicted_seconds)) AS mae FROM labelled"
RMSE_SQL = f"WITH {LABELLED_CTE} SELECT count(*) AS n, sqrt(avg(pow(actual_seconds - predicted_seconds, 2))) AS rmse FROM labelled"
REGRESSION_METRICS_SQL = f"""WITH {LABELLED_CTE}
SELECT sqrt(avg(pow(ln(1 + predicted_seconds) - ln(1 + actual_seconds), 2))) AS rmsle,
       sqrt(avg(pow(actual_seconds - greatest(predicted_seconds, 0), 2))) AS rmse_sec,
       avg(abs(actual_seconds - greatest(predicted_seconds, 0))) AS mae_sec,
       CASE WHEN min(actual_seconds) = max(actual_seconds)
            THEN CASE WHEN sum(pow(actual_seconds - greatest(predicted_seconds, 0), 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(pow(actual_seconds - greatest(predicted_seconds, 0), 2))
                     / (var_pop(actual_seconds) * count(*)) END AS r2
FROM labelled"""
ERROR_BY_SEGMENT_SQL = f"""WITH {LABELLED_CTE}
SELECT model_name, strftime(served_at, '%Y-%m') AS month, count(*) AS n,
       avg(abs(actual_seconds - predicted_seconds)) AS mae,
       sqrt(avg(pow(actual_seconds - predicted_seconds, 2))) AS rmse,
       avg(actual_seconds) AS mean_actual, avg(predicted_seconds) AS mean_predicted
FROM labelled GROUP BY model_name, strftime(served_at, '%Y-%m')"""

REFERENCE_SQL = {
    "missing_counts": MISSING_COUNTS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "infinite_counts": INFINITE_COUNTS_SQL,
    "prediction_summary": PREDICTION_SUMMARY_SQL,
    "prediction_quality": PREDICTION_QUALITY_SQL,
    "served_quality_by_model": SERVED_QUALITY_BY_MODEL_SQL,
    "labelled_predictions": LABELLED_PREDICTIONS_SQL,
    "mae": MAE_SQL,
    "rmse": RMSE_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "error_by_segment": ERROR_BY_SEGMENT_SQL,
}
