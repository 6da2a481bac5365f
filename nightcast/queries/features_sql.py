"""DuckDB SQL for the feature queries."""

from nightcast.queries.shared_sql import (
    ACTUALS,
    FULL_LABEL,
    IN_COHORT,
    DEDUPLICATED_FORECASTS,
    KEY_ID_COLUMNS,
    KEY_ID_COLUMNS_AS_TEXT,
    OBSERVED,
    TRAINING_PERIOD,
)

_ID_COLUMN_NAMES = KEY_ID_COLUMNS.split(", ")
_SPLIT = f"""CASE WHEN {TRAINING_PERIOD} THEN 'train'
    WHEN occupancy_date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30' THEN 'test' ELSE 'unused' END"""
_WEEK_LABEL = FULL_LABEL.replace("occupancy_rate", "avg_occupancy_rate_l7d")
_MAPPED_IDS = ", ".join(
    f"""CASE WHEN {name} IN (SELECT {name} FROM sides WHERE split = 'train') THEN {name}::VARCHAR
        WHEN {name} IS NOT NULL THEN 'new' END AS {name}"""
    for name in _ID_COLUMN_NAMES
)

TRAILING_WEEK_AVERAGES = f"""
WITH {ACTUALS}
SELECT pkey, occupancy_date, count(*) OVER week AS n_nights,
    avg(capacity_actual) OVER week AS avg_capacity_actual_l7d, avg(occupied) OVER week AS avg_occupied_l7d,
    avg(occupancy_rate) OVER week AS avg_occupancy_rate_l7d
FROM actuals
WINDOW week AS (PARTITION BY pkey ORDER BY occupancy_date RANGE INTERVAL 6 DAY PRECEDING)"""

FORECAST_FEATURES_BUILD = f"""
WITH {ACTUALS},
dated AS (SELECT *, max(occupancy_date) OVER () AS last_night FROM actuals),
active AS (
    SELECT *, avg(capacity_actual) OVER week AS avg_capacity_actual_l7d,
        avg(occupied) OVER week AS avg_occupied_l7d, avg(occupancy_rate) OVER week AS avg_occupancy_rate_l7d
    FROM dated WHERE occupancy_date >= last_night - 6
    WINDOW week AS (PARTITION BY pkey)
    QUALIFY occupancy_date = max(occupancy_date) OVER week
)
SELECT pkey, last_night + horizon AS occupancy_date, horizon, organization_id, location_id, location_name,
    program_id, city_key, avg_capacity_actual_l7d, avg_occupied_l7d, avg_occupancy_rate_l7d
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM active)"""

FORECAST_FEATURES_LOAD = f"""
SELECT pkey, occupancy_date, {KEY_ID_COLUMNS_AS_TEXT}, location_name, avg_capacity_actual_l7d AS capacity_actual,
    avg_occupied_l7d AS occupied, occupancy_rate
FROM (
    SELECT DISTINCT * EXCLUDE (avg_occupancy_rate_l7d), {_WEEK_LABEL} AS occupancy_rate
    FROM forecast_features WHERE organization_id IN (1, 15, 6)
)
QUALIFY count(*) OVER (PARTITION BY pkey) <= 5"""

RENAMED_LOCATION_FLAGS = """
SELECT pkey, count(*) AS n, (count(*) > 5)::INT AS flag, count(DISTINCT occupancy_date) AS n_nights,
    count(DISTINCT [location_name]) AS n_location_names
FROM (SELECT DISTINCT * FROM forecast_features) GROUP BY pkey"""

SCORING_FRAME = f"""
WITH {DEDUPLICATED_FORECASTS},
guarded AS (
    SELECT * FROM (SELECT DISTINCT * FROM forecast_features) QUALIFY count(*) OVER (PARTITION BY pkey) <= 5
),
supplied AS (
    SELECT * FROM kept
    UNION ALL
    SELECT city_key, max(occupancy_date), mean_min, mean_max, mean_avg
    FROM guarded ANTI JOIN kept USING (city_key, occupancy_date) JOIN city_means USING (city_key) GROUP BY ALL
)
SELECT pkey, occupancy_date, {KEY_ID_COLUMNS_AS_TEXT}, avg_occupied_l7d AS occupied,
    avg_capacity_actual_l7d AS capacity_actual, {_WEEK_LABEL} AS occupancy_rate, temp_min, temp_max, temp_avg
FROM guarded LEFT JOIN supplied USING (city_key, occupancy_date)"""

MODELING_TABLE_BUILD = f"""
WITH {ACTUALS}, {OBSERVED}
SELECT record_id, occupancy_date, {_SPLIT} AS split, {KEY_ID_COLUMNS_AS_TEXT}, occupied, capacity_actual,
    {FULL_LABEL} AS occupancy_rate, temp_min, temp_max, temp_avg
FROM actuals LEFT JOIN observed USING (city_key, occupancy_date)
WHERE {IN_COHORT} AND split <> 'unused'"""

TRAIN_TEST_SPLIT_SUMMARY = f"""
WITH {ACTUALS}
SELECT organization_id, {_SPLIT} AS split, min(occupancy_date) AS min_date, max(occupancy_date) AS max_date,
    count(*) AS n_rows, count(DISTINCT program_id) AS n_programs,
    count(*) FILTER (occupancy_rate = 100) AS n_full, count(*) FILTER (occupancy_rate IS NULL) AS n_unlabelled,
    count(*) FILTER (model_cohort_adj = 1) AS n_eligible, avg(occupied) AS mean_occupied
FROM actuals GROUP BY ALL"""

CALENDAR_SIGNATURE = """
SELECT record_id, d AS occupancy_date, year(d)::INT AS occupancy_date_year,
    if(month(d) <= 6, 1, 2) AS occupancy_date_half, quarter(d)::INT AS occupancy_date_quarter,
    month(d)::INT AS occupancy_date_month, day(d)::INT AS occupancy_date_day, day(d)::INT AS occupancy_date_mday,
    (d - date_trunc('quarter', d)::DATE + 1)::INT AS occupancy_date_qday,
    dayofyear(d)::INT AS occupancy_date_yday, (dayofweek(d) + 1)::INT AS occupancy_date_wday,
    ((dayofyear(d) - 1) // 7 + 1)::INT AS occupancy_date_week, occupancy_date_week % 2 AS occupancy_date_week2,
    occupancy_date_week % 3 AS occupancy_date_week3, occupancy_date_week % 4 AS occupancy_date_week4,
    (day(d) // 7 + 1)::INT AS occupancy_date_mday7,
    ((day(d) + dayofweek(date_trunc('month', d)) - 1) // 7 + 1)::INT AS occupancy_date_mweek
FROM (SELECT DISTINCT record_id, occupancy_date AS d FROM shelter_nights)"""

ZERO_VARIANCE_PREDICTORS = f"""
WITH scoped AS (
    SELECT *, unnest(['all', organization_id::VARCHAR]) AS model_scope
    FROM shelter_nights WHERE {TRAINING_PERIOD}
),
counts AS (
    SELECT model_scope, count(DISTINCT COLUMNS({[*_ID_COLUMN_NAMES, "occupancy_date", "capacity_actual"]}))
    FROM scoped WHERE model_scope IS NOT NULL GROUP BY model_scope
)
SELECT *, n_values < 2 AS dropped
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model_scope)) INTO NAME predictor VALUE n_values)"""

NOVEL_LEVEL_MAPPING = f"""
WITH {ACTUALS},
sides AS (SELECT *, {_SPLIT} AS split FROM actuals WHERE split <> 'unused')
SELECT *, len([id FOR id IN [{KEY_ID_COLUMNS}] IF id = 'new'])::INT AS n_new
FROM (SELECT record_id, occupancy_date, split, {_MAPPED_IDS} FROM sides)"""

UNSEEN_LEVELS_AT_SCORING = f"""
WITH trained AS (
    SELECT DISTINCT unnest({_ID_COLUMN_NAMES}) AS predictor, unnest([{KEY_ID_COLUMNS}]) AS id, true AS seen
    FROM shelter_nights WHERE {TRAINING_PERIOD}
),
scored AS (
    SELECT unnest({_ID_COLUMN_NAMES}) AS predictor, unnest([{KEY_ID_COLUMNS}]) AS id, true AS is_row
    FROM (SELECT DISTINCT * FROM forecast_features)
)
SELECT predictor, (SELECT count(id) FROM trained t WHERE t.predictor = p.predictor) AS n_train_levels,
    count(DISTINCT id) AS n_scoring_levels, count(DISTINCT id) FILTER (seen IS NULL) AS n_unseen_levels,
    count(id) FILTER (seen IS NULL) AS n_unseen_rows, count(is_row) FILTER (id IS NULL) AS n_null_rows
FROM (SELECT unnest({_ID_COLUMN_NAMES}) AS predictor) p
LEFT JOIN scored USING (predictor) LEFT JOIN trained USING (predictor, id)
GROUP BY p.predictor"""
