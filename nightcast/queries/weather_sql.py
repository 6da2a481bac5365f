"""DuckDB SQL equivalents of the weather queries."""

from nightcast.queries.shared_sql import (
    ACTUALS,
    DEDUPLICATED_FORECASTS,
    OBSERVED,
    WEATHER_DAYS,
)

WEATHER_DOCUMENT_READ = f"""
WITH {WEATHER_DAYS}
SELECT response_id,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN len(items) = 0 THEN 'no_forecasts' ELSE 'ok' END AS outcome,
    body ->> '$.Headline.Text' AS headline,
    CASE WHEN outcome = 'ok' THEN [
        struct_pack(
            date_text := item ->> 'Date',
            temp_min := TRY_CAST(item ->> '$.Temperature.Minimum.Value' AS DOUBLE),
            temp_max := TRY_CAST(item ->> '$.Temperature.Maximum.Value' AS DOUBLE)
        ) FOR item IN items
    ] END AS daily_forecasts
FROM replies"""

WEATHER_FORECAST_INGEST = f"WITH {WEATHER_DAYS} SELECT * FROM weather_days"

WEATHER_EXTRACT_LOG = f"""
WITH {WEATHER_DAYS}
SELECT response_id, city_key, timezone('UTC', fetched_at)::DATE AS extract_day,
    CASE WHEN count(forecast_date) = count(*) THEN min(forecast_date) END AS min_date,
    CASE WHEN count(forecast_date) = count(*) THEN max(forecast_date) END AS max_date,
    count(*) AS n_rows, count(*) - count(forecast_date) AS n_undated, 4 AS n_cols
FROM weather_days GROUP BY response_id, city_key, fetched_at"""

WEATHER_FIRST_FORECAST = """
SELECT city_key, forecast_date, fetched_at, temp_min, temp_max, temp_avg,
    count(*) OVER (PARTITION BY city_key, forecast_date) AS n_forecasts
FROM (SELECT DISTINCT * FROM weather_forecasts WHERE forecast_date IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY city_key, forecast_date
    ORDER BY fetched_at, temp_min NULLS LAST, temp_max NULLS LAST, temp_avg NULLS LAST
) = 1"""

WEATHER_GAP_FILL = f"""
WITH {DEDUPLICATED_FORECASTS},
needed AS (SELECT DISTINCT city_key, occupancy_date FROM forecast_features WHERE city_key IS NOT NULL),
latest_gaps AS (
    SELECT city_key, max(occupancy_date) AS latest_gap
    FROM needed ANTI JOIN kept USING (city_key, occupancy_date) GROUP BY ALL
),
sourced AS (
    SELECT *, CASE WHEN temp_min IS NOT NULL THEN 'forecast'
        WHEN mean_min IS NOT NULL AND (fill_mode = 'all' OR occupancy_date = latest_gap) THEN 'imputed'
        ELSE 'missing' END AS temp_source
    FROM (SELECT *, unnest(['last', 'all']) AS fill_mode FROM needed)
    LEFT JOIN kept USING (city_key, occupancy_date)
    LEFT JOIN city_means USING (city_key) LEFT JOIN latest_gaps USING (city_key)
)
SELECT fill_mode, city_key, occupancy_date,
    if(temp_source = 'imputed', mean_min, temp_min) AS temp_min,
    if(temp_source = 'imputed', mean_max, temp_max) AS temp_max,
    if(temp_source = 'imputed', mean_avg, temp_avg) AS temp_avg, temp_source
FROM sourced"""

WEATHER_FORECAST_ERROR = f"""
WITH {OBSERVED}
SELECT f.city_key, (forecast_date - timezone('UTC', fetched_at)::DATE)::INT AS lead_days, count(*) AS n_pairs,
    avg(abs(f.temp_avg - o.temp_avg)) AS mae, avg(f.temp_avg - o.temp_avg) AS bias
FROM (SELECT DISTINCT * FROM weather_forecasts) f
JOIN observed o ON o.city_key = f.city_key AND o.occupancy_date = f.forecast_date
WHERE f.temp_avg IS NOT NULL AND o.temp_avg IS NOT NULL
GROUP BY ALL"""

OCCUPANCY_BY_TEMPERATURE = f"""
WITH {ACTUALS}, {OBSERVED}
SELECT sector, (floor(round(temp_avg, 6) / 10) * 10)::INT AS temp_band, count(*) AS n_actuals,
    sum(occupied) / sum(capacity_actual) AS occupancy_share, count(*) FILTER (occupancy_rate = 100) AS n_full
FROM actuals LEFT JOIN observed USING (city_key, occupancy_date)
WHERE occupied IS NOT NULL AND capacity_actual > 0
GROUP BY ALL"""
