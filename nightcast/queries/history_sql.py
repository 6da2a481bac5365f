"""DuckDB SQL equivalents of the deterministic occupancy history queries."""

from nightcast.queries.shared_sql import ACTUALS, FULL_LABEL, IN_COHORT, OBSERVED

_TRIM_PATTERN = r"'^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$'"

CURRENT_ACTUALS_BUILD = f"""
WITH {ACTUALS},
versions AS (
    SELECT pkey, occupancy_date, count(DISTINCT record_id) AS n_versions FROM shelter_nights GROUP BY ALL
)
SELECT pkey, occupancy_date, record_id, location_id,
    regexp_replace(location_address, {_TRIM_PATTERN}, '', 'g') AS location_address,
    regexp_replace(location_city, {_TRIM_PATTERN}, '', 'g') AS location_city,
    capacity_actual, occupied, occupancy_rate, {FULL_LABEL} AS fully_occupied, n_versions
FROM actuals JOIN versions USING (pkey, occupancy_date)"""

HISTORY_WEATHER_BUILD = f"""
WITH {ACTUALS}, {OBSERVED}
SELECT pkey, occupancy_date, city_key, capacity_actual, occupied, occupancy_rate, model_cohort_adj,
    coalesce(n_stations, 0) AS n_stations, temp_min, temp_max, temp_avg
FROM actuals LEFT JOIN observed USING (city_key, occupancy_date)"""

LOCATION_NAME_HISTORY = """
WITH nightly AS (
    SELECT location_id, occupancy_date, location_name FROM shelter_nights WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, occupancy_date ORDER BY extract_date DESC, record_id DESC
    ) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY occupancy_date)
        - row_number() OVER (PARTITION BY location_id, location_name ORDER BY occupancy_date) AS island
    FROM nightly
),
spells AS (
    SELECT location_id, location_name, min(occupancy_date) AS first_night, max(occupancy_date) AS last_night,
        count(*) AS n_nights
    FROM islands GROUP BY location_id, location_name, island
)
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY first_night)::INT AS spell_no,
    location_name, first_night, last_night, n_nights,
    last_night = max(last_night) OVER (PARTITION BY location_id) AS is_current
FROM spells"""

PROGRAM_REPORTING_GAPS = """
SELECT program_id, previous + 1 AS gap_start, occupancy_date - 1 AS gap_end,
    (occupancy_date - previous - 1)::INT AS n_missing
FROM (
    SELECT *, lag(occupancy_date) OVER (PARTITION BY program_id ORDER BY occupancy_date) AS previous
    FROM shelter_nights
)
WHERE occupancy_date - previous > 1"""

ORGANIZATIONS_BY_LOCATIONS = """
SELECT organization_id, organization_name, count(*) AS n_locations,
    rank() OVER (ORDER BY count(*) DESC) AS location_rank
FROM (
    SELECT DISTINCT organization_id, organization_name, location_id FROM shelter_nights
    WHERE occupancy_date >= DATE '2022-10-01'
)
GROUP BY organization_id, organization_name"""

HISTORY_NULL_PROFILE = f"""
WITH cohort AS (SELECT * FROM shelter_nights WHERE {IN_COHORT}),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM shelter_nights) ON COLUMNS(*) INTO NAME column_name VALUE overall
),
cohort_filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM cohort) ON COLUMNS(*) INTO NAME column_name VALUE modelled
),
sized AS (
    SELECT *, (SELECT count(*) FROM shelter_nights) AS n_rows, (SELECT count(*) FROM cohort) AS n_cohort_rows
    FROM filled JOIN cohort_filled USING (column_name)
)
SELECT column_name, n_rows, n_rows - overall AS n_null, n_cohort_rows, n_cohort_rows - modelled AS n_cohort_null
FROM sized"""
