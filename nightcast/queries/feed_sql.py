"""DuckDB SQL for the feed queries."""

from nightcast.queries.shared_sql import (
    ACTUALS,
    CSV_RECORDS,
    FEED_FIELDS,
    FEED_RECORDS,
    GEOJSON_RECORDS,
    KEY_ID_COLUMNS,
    PREDICTIONS,
    RUN_TS,
    split_csv_line_sql,
)

_LATEST_RESOURCES_CTE = """
picks AS (
    SELECT * FROM (SELECT *, unnest([2021, 2022, 2023]) AS data_year FROM feed_resources)
    WHERE lower(file_format) IN ('csv', 'geojson') AND last_modified IS NOT NULL
        AND CASE WHEN data_year = 2023 THEN NOT regexp_matches(resource_name, '2021|2022')
            ELSE contains(resource_name, data_year::VARCHAR) END
    QUALIFY row_number() OVER (PARTITION BY data_year ORDER BY last_modified DESC, resource_id) = 1
)"""

_CURRENT_CSV_CTE = f"""{CSV_RECORDS},
republished AS (
    SELECT * FROM csv_records WHERE occupancy_date IS NOT NULL AND resource_id = (
        SELECT resource_id FROM feed_resources
        WHERE lower(file_format) = 'csv' AND last_modified IS NOT NULL
            AND NOT regexp_matches(resource_name, '2021|2022')
        ORDER BY last_modified DESC, resource_id LIMIT 1
    )
)"""

_CATEGORY_NAMES = "['sector', 'program_model', 'overnight_service_type', 'program_area', 'capacity_type']"
_CATEGORY_TEXTS = (
    "[sector, program_model, overnight_service_type, program_area, capacity_type]"
)

# Assigns category codes and program keys to ``records``, a CTE that the enclosing query must define first.
_CODES_CTE = f"""
stored AS (
    SELECT unnest({_CATEGORY_NAMES}) AS category, unnest({_CATEGORY_TEXTS}) AS category_text,
        unnest([sector_id, program_model_id, overnight_service_type_id, program_area_id, capacity_type_id]) AS id
    FROM shelter_nights
),
line_texts AS (
    SELECT line_id, unnest({_CATEGORY_NAMES}) AS category, unnest({_CATEGORY_TEXTS}) AS category_text
    FROM records
),
known AS (
    SELECT category, category_text, min(id) AS code FROM stored
    WHERE category_text IS NOT NULL AND id IS NOT NULL GROUP BY ALL
),
codes AS (
    SELECT *, false AS is_new FROM known
    UNION ALL
    SELECT category, category_text,
        (SELECT coalesce(max(id), 0) FROM stored WHERE stored.category = fresh.category)
            + row_number() OVER (PARTITION BY category ORDER BY category_text), true
    FROM (
        SELECT category, category_text FROM line_texts WHERE category_text IS NOT NULL
        EXCEPT SELECT category, category_text FROM known
    ) fresh
),
line_codes AS (
    SELECT line_id, max(code) FILTER (category = 'sector') AS sector_id,
        max(code) FILTER (category = 'program_model') AS program_model_id,
        max(code) FILTER (category = 'overnight_service_type') AS overnight_service_type_id,
        max(code) FILTER (category = 'program_area') AS program_area_id,
        max(code) FILTER (category = 'capacity_type') AS capacity_type_id
    FROM line_texts LEFT JOIN codes USING (category, category_text) GROUP BY line_id
),
keyed AS (
    SELECT *, array_to_string([coalesce(id::VARCHAR, 'NA') FOR id IN [{KEY_ID_COLUMNS}]], '-') AS pkey
    FROM records JOIN line_codes USING (line_id)
)"""

_WATERMARK = "(SELECT max(occupancy_date) FROM shelter_nights)"
_IS_NEW = f"occupancy_date > coalesce({_WATERMARK}, '-infinity'::DATE)"

LATEST_RESOURCE_BY_YEAR = f"""
WITH {_LATEST_RESOURCES_CTE}
SELECT data_year, resource_id, resource_name, file_format, last_modified,
    year(last_modified)::INT AS last_modified_year
FROM picks"""

FEED_HEADER_PROFILE = rf"""
WITH {CSV_RECORDS},
headings AS (
    SELECT resource_id, generate_subscripts(cells, 1)::INT AS field_no, unnest(cells) AS raw_name
    FROM (SELECT resource_id, {split_csv_line_sql("header_line")} AS cells FROM feed_resources WHERE header_line <> '')
),
cleaned AS (
    SELECT *, regexp_replace(raw_name, '([a-z])([A-Z])', '\1_\2', 'g') AS parted,
        lower(trim(regexp_replace(parted, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS bare,
        CASE WHEN regexp_matches(bare, '^[a-z]') THEN bare ELSE 'x' || bare END AS stem
    FROM headings
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY resource_id, stem ORDER BY field_no) AS nth FROM cleaned)
SELECT h.resource_id, field_no, raw_name, CASE WHEN nth = 1 THEN stem ELSE stem || '_' || nth END AS clean_name,
    count(line_id) AS n_lines, count(*) FILTER (cells[field_no] = '') AS n_empty
FROM numbered h LEFT JOIN judged_lines l ON l.resource_id = h.resource_id AND malformed IS NULL
GROUP BY ALL"""

FEED_CSV_READ = f"WITH {CSV_RECORDS} SELECT * FROM csv_records"

FEED_GEOJSON_READ = f"WITH {GEOJSON_RECORDS} SELECT * FROM geojson_records"

FEED_LINE_QUARANTINE = f"""
WITH {CSV_RECORDS}
SELECT line_id, l.resource_id,
    CASE WHEN malformed IS NOT NULL THEN malformed
        WHEN occupancy_date IS NULL THEN 'bad_date'
        WHEN coalesce(field['programid'], '') = '' THEN 'no_program'
        WHEN program_id IS NULL
            OR (organization_id IS NULL AND field['organizationid'] <> '')
            OR (shelter_id IS NULL AND field['shelterid'] <> '')
            OR (location_id IS NULL AND field['locationid'] <> '')
            OR (city_key IS NULL AND field['citykey'] <> '')
            OR (capacity_actual IS NULL AND field['capacityactual'] <> '')
            OR (occupied IS NULL AND field['occupied'] <> '')
            OR (occupancy_rate IS NULL AND field['occupancyrate'] <> '') THEN 'bad_number' END AS reason,
    line_text
FROM judged_lines l LEFT JOIN csv_records USING (line_id)
WHERE reason IS NOT NULL"""

FEED_FRESHNESS_STATUS = f"""
WITH {FEED_RECORDS}
SELECT r.resource_id, count(f.resource_id) AS n_records,
    min(occupancy_date) AS min_date, max(occupancy_date) AS max_date,
    {_WATERMARK} AS watermark, count(*) FILTER ({_IS_NEW}) AS n_new,
    CASE WHEN count(f.resource_id) = 0 THEN 'empty'
        WHEN bool_or({_IS_NEW}) THEN 'new_data' ELSE 'no_new_data' END AS status
FROM feed_resources r LEFT JOIN feed_records f ON f.resource_id = r.resource_id
GROUP BY r.resource_id"""

SHELTER_DAILY_INGEST = f"""
WITH {FEED_RECORDS}, {_LATEST_RESOURCES_CTE}
SELECT {FEED_FIELDS}, {RUN_TS} AS extract_date
FROM feed_records JOIN picks USING (resource_id)
WHERE data_year = 2023 AND {_IS_NEW}"""

SHELTER_INITIAL_BACKFILL = f"""
WITH {FEED_RECORDS}, {_LATEST_RESOURCES_CTE}
SELECT 'raw_' || data_year AS target_table, {FEED_FIELDS}, {RUN_TS} AS extract_date
FROM feed_records JOIN picks USING (resource_id)
WHERE data_year = 2022 OR (data_year = 2023 AND occupancy_date <= DATE '2023-10-09')"""

NIGHTS_RELOAD_OVERWRITE = f"""
WITH {_CURRENT_CSV_CTE},
target AS (
    SELECT occupancy_date, program_id, occupied, true AS reloaded FROM republished
    UNION ALL
    SELECT occupancy_date, program_id, occupied, false
    FROM shelter_nights ANTI JOIN republished USING (occupancy_date)
)
SELECT occupancy_date, count(*) AS n_rows, count(DISTINCT program_id) AS n_programs,
    sum(occupied) AS occupied, reloaded
FROM target GROUP BY occupancy_date, reloaded"""

SHELTER_CORRECTIONS_UPSERT = f"""
WITH {_CURRENT_CSV_CTE},
target AS (
    SELECT program_id, occupancy_date, capacity_actual, occupied, occupancy_rate, extract_date
    FROM shelter_nights
    QUALIFY row_number() OVER (
        PARTITION BY program_id, occupancy_date ORDER BY extract_date DESC, record_id DESC
    ) = 1
),
changes AS (
    SELECT program_id, occupancy_date, capacity_actual, occupied, occupancy_rate FROM republished
    WHERE program_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY program_id, occupancy_date ORDER BY line_id DESC) = 1
    EXCEPT SELECT * EXCLUDE (extract_date) FROM target
)
SELECT *, 'unchanged' AS last_action FROM target ANTI JOIN changes USING (program_id, occupancy_date)
UNION ALL
SELECT changes.*, {RUN_TS}, CASE WHEN target.extract_date IS NULL THEN 'inserted' ELSE 'updated' END
FROM changes LEFT JOIN target USING (program_id, occupancy_date)"""

CATEGORY_CODES_ASSIGN = f"WITH {CSV_RECORDS}, records AS (FROM csv_records), {_CODES_CTE} SELECT * FROM codes"

PROGRAM_KEY_BUILD = f"""
WITH {CSV_RECORDS}, records AS (FROM csv_records), {_CODES_CTE}
SELECT line_id, occupancy_date, {KEY_ID_COLUMNS}, pkey FROM keyed"""

LOADED_NIGHTS_KEYED = f"""
WITH {FEED_RECORDS}, {_LATEST_RESOURCES_CTE},
last_lines AS (
    SELECT {FEED_FIELDS}, {RUN_TS} AS extract_date
    FROM (FROM csv_records UNION ALL BY NAME FROM geojson_records) JOIN picks USING (resource_id)
    WHERE data_year = 2023 AND {_IS_NEW}
    QUALIFY row_number() OVER (
        PARTITION BY program_id, occupancy_date ORDER BY line_id DESC, page_id DESC, feature_no DESC
    ) = 1
),
records AS MATERIALIZED (SELECT row_number() OVER () AS line_id, * FROM last_lines), {_CODES_CTE},
marks AS (
    SELECT pkey, last(model_cohort_adj ORDER BY occupancy_date, extract_date, record_id) AS model_cohort_adj
    FROM shelter_nights GROUP BY pkey
)
SELECT pkey, occupancy_date, {KEY_ID_COLUMNS}, capacity_actual, occupied, occupancy_rate, model_cohort_adj, extract_date
FROM keyed LEFT JOIN marks USING (pkey) WHERE program_id IS NOT NULL"""


def _weekly_means_sql(table_name: str) -> str:
    return f"""(
    SELECT *, avg(capacity_actual) OVER week AS capacity_l7d, avg(occupied) OVER week AS occupied_l7d,
        avg(occupancy_rate) OVER week AS rate_l7d
    FROM {table_name} WINDOW week AS (PARTITION BY pkey ORDER BY occupancy_date RANGE INTERVAL 6 DAY PRECEDING))"""


CORRECTIONS_RESTATEMENT = f"""
WITH {_CURRENT_CSV_CTE}, {ACTUALS}, {PREDICTIONS},
stored_keys AS (
    SELECT program_id, occupancy_date, last(pkey ORDER BY extract_date, record_id) AS stored_key
    FROM shelter_nights GROUP BY ALL
),
source_lines AS (SELECT program_id, occupancy_date, max(line_id) AS line_id FROM republished GROUP BY ALL),
changed AS (
    SELECT coalesce(stored_key, line_key) AS pkey, occupancy_date, capacity_actual, occupied, occupancy_rate,
        last_action AS cause
    FROM ({SHELTER_CORRECTIONS_UPSERT}) JOIN source_lines USING (program_id, occupancy_date)
    JOIN (SELECT line_id, pkey AS line_key FROM ({PROGRAM_KEY_BUILD})) USING (line_id)
    LEFT JOIN stored_keys USING (program_id, occupancy_date)
    WHERE last_action <> 'unchanged'
    QUALIFY row_number() OVER (PARTITION BY pkey, occupancy_date ORDER BY line_id DESC) = 1
),
corrected AS (FROM changed UNION ALL BY NAME FROM actuals ANTI JOIN changed USING (pkey, occupancy_date)),
forecasts AS (
    SELECT pkey, occupancy_date, adjusted FROM predictions WHERE pred_rank = 1 AND occupancy_date >= DATE '2023-11-01'
)
SELECT pkey, occupancy_date, coalesce(cause, 'same_week') AS cause, o.occupied AS old_occupied, n.occupied,
    o.capacity_l7d AS old_avg_capacity_actual_l7d, n.capacity_l7d AS avg_capacity_actual_l7d,
    o.occupied_l7d AS old_avg_occupied_l7d, n.occupied_l7d AS avg_occupied_l7d,
    o.rate_l7d AS old_avg_occupancy_rate_l7d, n.rate_l7d AS avg_occupancy_rate_l7d,
    adjusted - o.occupied AS old_forecast_error, adjusted - n.occupied AS forecast_error
FROM {_weekly_means_sql("corrected")} n LEFT JOIN {_weekly_means_sql("actuals")} o USING (pkey, occupancy_date)
LEFT JOIN forecasts USING (pkey, occupancy_date)
WHERE EXISTS (FROM changed c WHERE c.pkey = n.pkey AND n.occupancy_date - c.occupancy_date BETWEEN 0 AND 6)"""
