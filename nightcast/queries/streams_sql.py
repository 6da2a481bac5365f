"""DuckDB SQL batch queries that define the expected output of the streaming jobs."""

from nightcast.queries.shared_sql import (
    ACTUALS,
    CAPACITY_KIND,
    CSV_RECORDS,
    PREDICTIONS,
    WEATHER_DAYS,
)

STREAM_SHELTER_INGEST = f"""
WITH {CSV_RECORDS},
turns AS (
    SELECT resource_id, row_number() OVER (ORDER BY last_modified NULLS LAST, resource_id) AS turn
    FROM feed_resources
),
delivered AS (SELECT * FROM csv_records JOIN turns USING (resource_id))
SELECT * EXCLUDE (turn) FROM delivered
WHERE occupancy_date > (
    SELECT coalesce(max(occupancy_date), '-infinity'::DATE) FROM delivered earlier
    WHERE earlier.turn < delivered.turn
)"""

STREAM_WEATHER_UPSERT = f"""
WITH {WEATHER_DAYS}
SELECT city_key, forecast_date, temp_min, temp_max, temp_avg, response_id, fetched_at
FROM weather_days WHERE forecast_date IS NOT NULL AND temp_avg IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_key, forecast_date ORDER BY fetched_at DESC, response_id DESC, day_no DESC
) = 1"""

STREAM_LATEST_PREDICTIONS = f"""
WITH {PREDICTIONS}
SELECT pkey, occupancy_date, prediction_id, pred_ts, pred_capacity_actual, pred_fully_occupied,
    adjusted AS pred_occupied_adj
FROM predictions WHERE pred_rank = 1"""

STREAM_TRAILING_FEATURES = f"""
WITH {ACTUALS}
SELECT pkey, last_night, count(*) AS n_nights, avg(capacity_actual) AS avg_capacity_actual_l7d,
    avg(occupied) AS avg_occupied_l7d, avg(occupancy_rate) AS avg_occupancy_rate_l7d
FROM (SELECT *, max(occupancy_date) OVER (PARTITION BY pkey) AS last_night FROM actuals)
WHERE occupancy_date >= last_night - 6 GROUP BY ALL"""

STREAM_NIGHTLY_OCCUPANCY = f"""
WITH {ACTUALS}
SELECT organization_id, occupancy_date, {CAPACITY_KIND} AS capacity_kind, count(*) AS n_keys,
    sum(capacity_actual) AS capacity_actual, sum(occupied) AS occupied,
    count(*) FILTER (occupancy_rate = 100) AS n_full
FROM actuals GROUP BY ALL"""

STREAM_FORECAST_VS_ACTUAL = f"""
WITH {PREDICTIONS}
SELECT prediction_id, record_id, pkey, occupancy_date, adjusted AS pred_occupied_adj, occupied,
    adjusted - occupied AS forecast_error
FROM predictions JOIN (SELECT DISTINCT * FROM shelter_nights) USING (pkey, occupancy_date)
WHERE occupancy_date >= DATE '2023-11-01'"""
