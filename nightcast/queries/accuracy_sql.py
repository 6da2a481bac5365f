"""DuckDB reference SQL for the accuracy queries that have exact results."""

from nightcast.queries.shared_sql import ACTUALS, CAPACITY_KIND, FULL_LABEL, PREDICTIONS

_PAIRS_CTE = f"""{ACTUALS}, {PREDICTIONS},
recent AS (
    SELECT *, {FULL_LABEL} AS actual_label, {CAPACITY_KIND} AS capacity_kind
    FROM actuals WHERE occupancy_date >= DATE '2023-11-01'
),
pairs AS (
    SELECT a.*, pred_rank, lead_days, demand, adjusted, pred_capacity_actual, avg_occupied_l7d,
        pred_fully_occupied, prob_yes, adjusted - occupied AS miss
    FROM recent a JOIN predictions USING (pkey, occupancy_date)
)"""

_ERROR_METRICS = "count(*) AS n_pairs, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias"

FORECAST_VS_ACTUAL = f"""
WITH {_PAIRS_CTE}
SELECT prediction_id, pkey, occupancy_date, pred_ts, pred_rank, adjusted AS pred_occupied_adj, occupied,
    record_id IS NOT NULL AS has_actual
FROM predictions LEFT JOIN recent USING (pkey, occupancy_date)"""

ACTUALS_WEEKDAY_COVERAGE = """
SELECT strftime(occupancy_date, '%a') AS day_label, (dayofweek(occupancy_date) + 1)::INT AS wday,
    count(DISTINCT occupancy_date) AS n_nights, count(DISTINCT (pkey, occupancy_date)) AS n_actuals
FROM shelter_nights WHERE occupancy_date >= DATE '2023-11-01' GROUP BY ALL"""

PROGRAM_DRILLDOWN = f"""
WITH {_PAIRS_CTE},
newest AS (
    SELECT pkey, occupancy_date, pred_ts, adjusted, count(*) OVER (PARTITION BY pkey, occupancy_date) AS n
    FROM predictions QUALIFY pred_rank = 1
)
SELECT pkey, occupancy_date, capacity_actual, occupied, coalesce(n, 0) AS n_predictions, pred_ts,
    adjusted AS pred_occupied_adj
FROM recent FULL JOIN newest USING (pkey, occupancy_date)
WHERE pkey = (
    SELECT pkey FROM predictions WHERE pkey IS NOT NULL GROUP BY pkey ORDER BY count(*) DESC, pkey LIMIT 1
)
ORDER BY occupancy_date"""

ACCURACY_BY_LEAD_DAY = f"""
WITH {_PAIRS_CTE}
SELECT lead_days, {_ERROR_METRICS}, avg(abs(avg_occupied_l7d - occupied)) AS baseline_mae
FROM pairs WHERE miss IS NOT NULL AND avg_occupied_l7d IS NOT NULL GROUP BY lead_days"""

ACCURACY_BY_PROGRAM = f"""
WITH {_PAIRS_CTE}
SELECT pkey, {_ERROR_METRICS}, avg((pred_fully_occupied = actual_label)::INT) AS hit_rate
FROM pairs WHERE pred_rank = 1 AND miss IS NOT NULL GROUP BY pkey"""

ACCURACY_BY_NIGHT = f"""
WITH {_PAIRS_CTE}
SELECT organization_id, occupancy_date, capacity_kind, count(*) AS n_pairs, sum(adjusted) AS predicted_total,
    sum(occupied) AS actual_total, avg(abs(miss)) AS mae
FROM pairs WHERE pred_rank = 1 AND miss IS NOT NULL GROUP BY ALL"""

FULL_LABEL_CONFUSION = f"""
WITH {_PAIRS_CTE},
calls AS (
    SELECT unnest(['classifier', 'regressor']) AS label_source, unnest([
        coalesce(pred_fully_occupied, 'unknown'), if(demand < pred_capacity_actual, 'No', 'Yes')
    ]) AS predicted_label, actual_label
    FROM pairs WHERE pred_rank = 1 AND occupancy_rate IS NOT NULL
)
SELECT *, count(*) AS n_pairs FROM calls GROUP BY ALL"""

FULL_PROBABILITY_CALIBRATION = f"""
WITH {_PAIRS_CTE}
SELECT least(floor(prob_yes * 10), 9)::INT AS prob_bin, count(*) AS n_pairs, avg(prob_yes) AS mean_prob,
    avg((occupancy_rate = 100)::INT) AS full_share, avg((prob_yes - (occupancy_rate = 100)::INT) ^ 2) AS brier
FROM pairs WHERE pred_rank = 1 AND occupancy_rate IS NOT NULL AND prob_yes BETWEEN 0 AND 1 GROUP BY ALL"""

FULL_THRESHOLD_CURVE = f"""
WITH {_PAIRS_CTE},
graded AS (
    SELECT floor(prob_yes * 100 + 1e-9) / 100 AS step, occupancy_rate = 100 AS is_full
    FROM pairs WHERE pred_rank = 1 AND occupancy_rate IS NOT NULL AND prob_yes BETWEEN 0 AND 1
)
SELECT threshold, count(*) AS n_called, count(*) FILTER (is_full) AS n_hits,
    (SELECT count(*) FROM graded WHERE is_full) AS n_full, n_hits / n_called AS "precision",
    n_hits / (SELECT nullif(count(*), 0) FROM graded WHERE is_full) AS recall,
    2 * n_hits / (n_called + (SELECT count(*) FROM graded WHERE is_full)) AS f1
FROM (SELECT DISTINCT step AS threshold FROM graded) JOIN graded ON step >= threshold GROUP BY threshold"""
