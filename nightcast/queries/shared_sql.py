"""Common table expressions and SQL fragments shared by the DuckDB queries."""

TODAY = "DATE '2023-11-15'"
RUN_TS = "TIMESTAMPTZ '2023-11-15 14:05:00+00'"
TRAINING_PERIOD = "occupancy_date BETWEEN DATE '2022-10-01' AND DATE '2023-06-30'"
IN_COHORT = "organization_id IN (1, 15, 6) AND model_cohort_adj = 1"
FULL_LABEL = "CASE WHEN occupancy_rate = 100 THEN 'Yes' WHEN occupancy_rate IS NOT NULL THEN 'No' END"
CAPACITY_KIND = "CASE WHEN contains(capacity_type, 'Bed') THEN 'Bed' ELSE 'Room' END"

KEY_ID_COLUMNS = (
    "organization_id, shelter_id, location_id, program_id, sector_id, program_model_id, "
    "overnight_service_type_id, program_area_id, capacity_type_id"
)
KEY_ID_COLUMNS_AS_TEXT = ", ".join(
    f"{name}::VARCHAR AS {name}" for name in KEY_ID_COLUMNS.split(", ")
)

FEED_FIELDS = (
    "occupancy_date, organization_id, organization_name, shelter_id, location_id, location_name, "
    "location_address, location_city, location_province, location_postal_code, city_key, program_id, "
    "program_name, sector, program_model, overnight_service_type, program_area, capacity_type, "
    "capacity_actual, occupied, occupancy_rate"
)


def format_local_time_sql(timestamp: str) -> str:
    """Return SQL that formats a timestamp in New York time with a 12-hour clock."""
    return f"strftime(timezone('America/New_York', {timestamp}), '%Y-%m-%d %I:%M %p')"


def format_percent_sql(rate: str) -> str:
    """Return SQL that formats a fraction as a percentage, rounded to the nearest 0.02 percentage points."""
    return f"printf('%.2f%%', round_even({rate} * 5000, 0) / 50 + 0.0)"


def _cast_field_sql(field: str, text: str) -> str:
    if field == "occupancy_date":
        cast_expr = rf"""TRY_CAST(CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN {text}
            WHEN regexp_full_match({text}, '\d\d-\d\d-\d\d') THEN '20' || {text} END AS DATE)"""
    elif field.endswith(("_id", "_key")):
        cast_expr = rf"CASE WHEN regexp_full_match({text}, '\s*[+-]?\d+\s*') THEN TRY_CAST({text} AS BIGINT) END"
    elif field in ("capacity_actual", "occupied", "occupancy_rate"):
        cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    else:
        cast_expr = f"nullif({text}, '')"
    return f"{cast_expr} AS {field}"


_CSV_SELECT_LIST = ", ".join(
    _cast_field_sql(name, f"field['{name.replace('_', '')}']")
    for name in FEED_FIELDS.split(", ")
)
_JSON_SELECT_LIST = ", ".join(
    _cast_field_sql(name, f"(feature ->> '$.properties.{name.upper()}')")
    for name in FEED_FIELDS.split(", ")
)


def split_csv_line_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields and unquotes each one."""
    tokens = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""[CASE WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END FOR t IN {tokens}]"""


CSV_RECORDS = f"""
split_lines AS (
    SELECT l.*, r.header_line, {split_csv_line_sql("l.line_text")} AS cells,
        [lower(regexp_replace(n, '[^A-Za-z0-9]', '', 'g')) FOR n IN {split_csv_line_sql("r.header_line")}] AS headings
    FROM feed_lines l LEFT JOIN feed_resources r USING (resource_id)
),
judged_lines AS (
    SELECT *,
        map_from_entries([(h, cells[list_position(headings, h)]) FOR h IN list_distinct(headings)]) AS field,
        CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN line_text = header_line THEN 'header_repeat'
            WHEN coalesce(header_line, '') = '' OR len(cells) <> len(headings)
                OR length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1
                    AND NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*')
            THEN 'bad_shape' END AS malformed
    FROM split_lines
),
csv_records AS (SELECT line_id, resource_id, {_CSV_SELECT_LIST} FROM judged_lines WHERE malformed IS NULL)"""

GEOJSON_RECORDS = f"""
page_features AS (
    SELECT page_id, resource_id, unnest(items) AS feature, generate_subscripts(items, 1)::INT AS feature_no
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.features[*]') AS items
        FROM feed_geojson
    )
),
geojson_records AS (SELECT page_id, feature_no, resource_id, {_JSON_SELECT_LIST} FROM page_features)"""

FEED_RECORDS = f"""{CSV_RECORDS}, {GEOJSON_RECORDS},
feed_records AS (
    SELECT resource_id, {FEED_FIELDS} FROM csv_records
    UNION ALL SELECT resource_id, {FEED_FIELDS} FROM geojson_records
)"""

WEATHER_DAYS = r"""
replies AS (
    SELECT *, json_extract(body, '$.DailyForecasts[*]') AS items
    FROM (
        SELECT *, CASE WHEN status_code = 200 AND json_valid(payload) THEN payload END AS body
        FROM weather_responses
    )
),
weather_days AS (
    SELECT response_id, day_no, city_key, fetched_at,
        CASE WHEN regexp_matches(item ->> 'Date', 'T.*(Z|[+-]\d\d:\d\d)$')
            THEN timezone('UTC', TRY_CAST(item ->> 'Date' AS TIMESTAMPTZ))::DATE END AS forecast_date,
        TRY_CAST(item ->> '$.Temperature.Minimum.Value' AS DOUBLE) AS temp_min,
        TRY_CAST(item ->> '$.Temperature.Maximum.Value' AS DOUBLE) AS temp_max,
        (temp_min + temp_max) / 2 AS temp_avg
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS day_no FROM replies)
)"""

ACTUALS = """
actuals AS (
    SELECT * FROM shelter_nights
    QUALIFY row_number() OVER (PARTITION BY pkey, occupancy_date ORDER BY extract_date DESC, record_id DESC) = 1
)"""

OBSERVED = """
observed AS (
    SELECT city_key, observed_date AS occupancy_date, count(*) AS n_stations,
        avg(nullif(temp_min, 9999.9)) AS temp_min, avg(nullif(temp_max, 9999.9)) AS temp_max,
        avg(nullif(temp_avg, 9999.9)) AS temp_avg
    FROM (SELECT DISTINCT * FROM weather_history) GROUP BY ALL
)"""

DEDUPLICATED_FORECASTS = f"""
kept AS (
    SELECT city_key, forecast_date AS occupancy_date, temp_min, temp_max, temp_avg FROM weather_forecasts
    WHERE forecast_date >= {TODAY} AND temp_min + temp_max + temp_avg IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_key, forecast_date ORDER BY fetched_at, temp_min, temp_max, temp_avg
    ) = 1
),
city_means AS (
    SELECT city_key, avg(temp_min) AS mean_min, avg(temp_max) AS mean_max, avg(temp_avg) AS mean_avg
    FROM kept GROUP BY ALL
)"""

PREDICTIONS = """
predictions AS (
    SELECT *, round_even(occupied_score, 0) AS demand,
        CASE WHEN demand > pred_capacity_actual THEN pred_capacity_actual ELSE demand END AS adjusted,
        pred_capacity_actual - adjusted AS available,
        adjusted / nullif(pred_capacity_actual, 0) AS rate,
        CASE WHEN available <> 0 THEN 'No' ELSE 'Yes' END AS adjusted_label,
        (occupancy_date - timezone('America/New_York', pred_ts)::DATE)::INT AS lead_days,
        row_number() OVER (
            PARTITION BY pkey, occupancy_date ORDER BY pred_ts DESC, prediction_id DESC
        )::INT AS pred_rank
    FROM (SELECT DISTINCT * FROM model_predictions)
)"""
