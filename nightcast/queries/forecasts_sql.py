"""DuckDB SQL for the daily run log and the queries on stored predictions."""

from nightcast.queries.feed_sql import SHELTER_DAILY_INGEST
from nightcast.queries.shared_sql import (
    PREDICTIONS,
    RUN_TS,
    TODAY,
    format_local_time_sql,
)
from nightcast.queries.weather_sql import WEATHER_FORECAST_INGEST

DAILY_RUN_WITH_RESTART = f"""
WITH targets AS (
    SELECT 'shelter' AS job, count(*) AS n_rows, min(occupancy_date) AS min_date, max(occupancy_date) AS max_date
    FROM ({SHELTER_DAILY_INGEST})
    UNION ALL
    SELECT 'weather', count(*), min(forecast_date), max(forecast_date) FROM ({WEATHER_FORECAST_INGEST})
    UNION ALL
    SELECT 'forecast', count(*), min(occupancy_date), max(occupancy_date)
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM forecast_features WHERE organization_id IN (1, 15, 6))
        QUALIFY count(*) OVER (PARTITION BY pkey) <= 5
    )
)
SELECT job, {RUN_TS} AS run_ts, if(n_rows > 0, 'done', 'no_new_data') AS status, n_rows, min_date, max_date
FROM targets"""

FORECAST_POSTPROCESS = f"""
WITH {PREDICTIONS}
SELECT prediction_id, pred_capacity_actual, demand AS pred_occupied, adjusted AS pred_occupied_adj,
    abs(available) AS pred_available, demand / nullif(pred_capacity_actual, 0) AS pred_occupancy_rate,
    rate AS pred_occupancy_rate_adj, adjusted_label AS pred_fully_occupied_adj,
    CASE WHEN pred_fully_occupied <> adjusted_label THEN 'No Match' ELSE 'Match' END AS flag,
    {format_local_time_sql("pred_ts")} AS pred_time
FROM predictions"""

PREDICTION_RANKS = f"""
WITH {PREDICTIONS}
SELECT prediction_id, pkey, occupancy_date, pred_ts, occupied_score, pred_rank,
    count(*) OVER (PARTITION BY pkey, occupancy_date) AS n_predictions, lead_days
FROM predictions"""

MODEL_AGREEMENT_BY_RUN = f"""
WITH {PREDICTIONS}
SELECT pred_ts, count(*) AS n_predictions, min(occupancy_date) AS min_date, max(occupancy_date) AS max_date,
    count(*) FILTER (demand > pred_capacity_actual) AS n_capped,
    count(*) FILTER (pred_fully_occupied <> if(demand < pred_capacity_actual, 'No', 'Yes')) AS n_no_match,
    n_no_match / n_predictions AS no_match_share
FROM predictions GROUP BY pred_ts"""

FORECAST_REVISIONS = f"""
WITH {PREDICTIONS},
runs AS (
    SELECT * FROM predictions WHERE pkey IS NOT NULL AND occupied_score IS NOT NULL
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY pkey, occupancy_date, pred_ts)
)
SELECT pkey, occupancy_date, len(counts) AS n_runs, counts[1] AS first_occupied, counts[-1] AS last_occupied,
    list_min(counts) AS min_occupied, list_max(counts) AS max_occupied,
    list_max([abs(counts[i + 1] - counts[i]) FOR i IN range(1, len(counts))]) AS largest_step
FROM (SELECT pkey, occupancy_date, list(adjusted ORDER BY pred_ts) AS counts FROM runs GROUP BY ALL)"""

FORECAST_NIGHT_COVERAGE = f"""
SELECT pkey, n_nights,
    [{TODAY} + i FOR i IN [0, 1, 2, 3, 4] IF NOT list_contains(nights, {TODAY} + i)] AS missing_nights,
    latest_pred_ts
FROM (
    SELECT pkey, count(DISTINCT occupancy_date) FILTER (occupancy_date >= {TODAY}) AS n_nights,
        list(DISTINCT occupancy_date) AS nights, max(pred_ts) AS latest_pred_ts
    FROM model_predictions GROUP BY pkey
)"""
