"""DuckDB SQL equivalents of the load and upload queries."""

from nightcast.queries.shared_sql import format_local_time_sql

_RECEIPTS = """
receipts AS (
    SELECT *, CASE WHEN regexp_full_match(creation_ms, '[0-9]{1,13}') THEN creation_ms::BIGINT END AS created,
        CASE WHEN regexp_full_match(start_ms, '[0-9]{1,13}') THEN start_ms::BIGINT END AS started,
        timezone('UTC', epoch_ms(created)) AS created_ts, timezone('UTC', epoch_ms(started)) AS started_ts
    FROM upload_jobs
)"""

SHELTER_LOAD_LOG = """
WITH marks AS (
    SELECT extract_date, max(max(occupancy_date)) OVER (
        ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prior_watermark
    FROM shelter_nights GROUP BY extract_date
)
SELECT extract_date, count(*) AS n_rows, count(*) - count(DISTINCT record_id) AS n_repeats,
    min(occupancy_date) AS min_date, max(occupancy_date) AS max_date, prior_watermark,
    count(DISTINCT record_id) FILTER (occupancy_date <= prior_watermark) AS n_late
FROM shelter_nights JOIN marks USING (extract_date)
GROUP BY extract_date, prior_watermark"""

UPLOAD_JOB_LOG = f"""
WITH {_RECEIPTS}
SELECT job_id, upload_job, job_status, created_ts, started_ts,
    {format_local_time_sql("created_ts")} AS creation_time, {format_local_time_sql("started_ts")} AS start_time,
    started - created AS wait_ms
FROM receipts"""

LATEST_UPLOAD_STATUS = f"""
WITH {_RECEIPTS}
SELECT city_key, upload_job, job_id, job_status, created_ts,
    max(CASE WHEN job_status = 'DONE' THEN created_ts END) OVER (PARTITION BY city_key, upload_job)
        AS last_done_ts
FROM receipts
QUALIFY row_number() OVER (PARTITION BY city_key, upload_job ORDER BY created DESC NULLS LAST, job_id DESC) = 1
"""

TABLE_WRITE_DISPOSITIONS = """
WITH fetches AS (
    SELECT forecast_date, fetched_at >= TIMESTAMPTZ '2023-11-01 00:00:00+00' AS is_new FROM weather_forecasts
),
outcomes(scenario, written, keeps_old) AS (
    VALUES ('create_if_needed', true, false), ('create_never', false, false), ('write_append', true, true),
        ('write_truncate', true, false), ('write_empty', NOT EXISTS (FROM fetches WHERE NOT is_new), true)
)
SELECT scenario, CASE WHEN written THEN 'written' ELSE 'refused' END AS status, count(is_new) AS n_rows,
    min(forecast_date) AS min_date, max(forecast_date) AS max_date
FROM outcomes LEFT JOIN fetches ON CASE WHEN is_new THEN written ELSE keeps_old END
GROUP BY ALL"""
