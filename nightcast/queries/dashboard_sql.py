"""DuckDB SQL for the dashboard queries."""

from nightcast.queries.shared_sql import (
    CAPACITY_KIND,
    PREDICTIONS,
    TODAY,
    format_percent_sql,
)

_ADDRESS = """array_to_string([
    coalesce(part, 'NA') FOR part IN [location_address, location_city, location_province, location_postal_code]
], ', ')"""

_REPORT_CTE = f"""{PREDICTIONS},
report AS (
    SELECT *, {_ADDRESS} AS address, {CAPACITY_KIND} AS kind,
        coalesce(location_id::VARCHAR, 'NA') || ' :  ' || coalesce(location_name, 'NA') AS loc_info,
        coalesce(organization_id::VARCHAR, 'NA') || ' :  ' || coalesce(organization_name, 'NA') AS org_info,
        coalesce(program_id::VARCHAR, 'NA') || ' :  ' || coalesce(program_name, 'NA') AS prog_info,
        CASE WHEN rate <= 0.8 THEN 'green' WHEN rate <= 0.9 THEN 'orange' ELSE 'red' END AS fmt
    FROM predictions WHERE pred_rank = 1 AND occupancy_date >= {TODAY}
)"""

_LOCATIONS_CTE = """
locations AS (
    SELECT location_id, count(*) AS n_rows, count(DISTINCT program_id) AS count_of_programs,
        CASE WHEN count(rate) = count(*) THEN avg(rate) END AS mean_occupancy_rate,
        CASE WHEN round(mean_occupancy_rate, 9) >= 0.9 THEN 'red'
            WHEN round(mean_occupancy_rate, 9) >= 0.8 THEN 'orange'
            WHEN mean_occupancy_rate IS NOT NULL THEN 'green' END AS marker_color
    FROM report GROUP BY location_id
)"""

_GEOCODES_CTE = """
geocodes AS (
    SELECT location_id, g.address, lat, lon
    FROM report r
    LEFT JOIN (FROM geocoder_replies WHERE lat IS NOT NULL AND lon IS NOT NULL) g ON g.address = r.address
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY match_score DESC NULLS LAST, reply_id NULLS LAST
    ) = 1
)"""

_BASE_CTE = f"""{_REPORT_CTE}, {_LOCATIONS_CTE}, {_GEOCODES_CTE},
base AS (
    SELECT r.*, count_of_programs, mean_occupancy_rate, marker_color, lat, lon
    FROM report r JOIN locations l ON l.location_id IS NOT DISTINCT FROM r.location_id
    LEFT JOIN geocodes g ON g.location_id = r.location_id
)"""

_LOCATION_FILTER = "(location_picks IS NULL OR list_contains(location_picks, loc_info))"
_ORGANIZATION_FILTER = (
    "(organization_picks IS NULL OR list_contains(organization_picks, org_info))"
)
_REQUEST_FILTER = f"""{_LOCATION_FILTER} AND {_ORGANIZATION_FILTER}
    AND (program_picks IS NULL OR list_contains(program_picks, prog_info))
    AND (date_from IS NULL OR occupancy_date >= date_from) AND (date_to IS NULL OR occupancy_date <= date_to)"""


def _kpi_aggregates(skip_nulls: str) -> str:
    """Return SQL aggregates for the six KPIs: capacity, occupied count and occupancy rate for beds and rooms."""
    columns = []
    for capacity_type in ("Bed", "Room"):
        for metric, source_col in (
            ("capacity", "pred_capacity_actual"),
            ("occupied", "adjusted"),
        ):
            has_no_nulls = f"count(*) FILTER (kind = '{capacity_type}' AND {source_col} IS NULL) = 0"
            total = f"sum({source_col}) FILTER (kind = '{capacity_type}')"
            columns.append(
                f"CASE WHEN {skip_nulls} OR {has_no_nulls} THEN {total} END AS {metric}_{capacity_type.lower()}"
            )
        columns.append(
            "occupied_{0} / nullif(capacity_{0}, 0) AS {0}_rate".format(
                capacity_type.lower()
            )
        )
    return ", ".join(columns)


ADDRESSES_TO_GEOCODE = f"""
SELECT address, if(address IN (SELECT address FROM geocoder_replies), 'no_coordinates', 'never_asked') AS reason,
    count(*) AS n_locations
FROM (SELECT DISTINCT location_id, {_ADDRESS} AS address FROM model_predictions)
WHERE address NOT IN (SELECT address FROM geocoder_replies WHERE lat IS NOT NULL AND lon IS NOT NULL)
GROUP BY address"""

GEOCODE_DIMENSION_BUILD = f"WITH {_REPORT_CTE}, {_GEOCODES_CTE} SELECT * FROM geocodes"

REPORT_BASE_BUILD = f"""
WITH {_BASE_CTE}
SELECT pkey, occupancy_date, organization_id, location_id, program_id, loc_info, org_info, prog_info,
    pred_capacity_actual, adjusted AS pred_occupied_adj, rate AS pred_occupancy_rate_adj, fmt,
    count_of_programs, mean_occupancy_rate, lat, lon
FROM base"""

REPORT_DATE_BOUNDS = f"""
SELECT min(occupancy_date) AS min_date, max(occupancy_date) AS max_date,
    count(DISTINCT occupancy_date) AS n_nights, max(pred_ts) AS latest_pred_ts
FROM model_predictions WHERE occupancy_date >= {TODAY}"""

REPORT_LOCATION_CHOICES = f"WITH {_REPORT_CTE} SELECT loc_info, count(*) AS n_rows FROM report GROUP BY loc_info"

REPORT_ORGANIZATION_CHOICES = f"""
WITH {_REPORT_CTE}
SELECT DISTINCT request_id, org_info FROM report_requests JOIN report ON {_LOCATION_FILTER}"""

REPORT_PROGRAM_CHOICES = f"""
WITH {_REPORT_CTE}
SELECT DISTINCT request_id, prog_info
FROM report_requests JOIN report ON {_LOCATION_FILTER} AND {_ORGANIZATION_FILTER}"""

REPORT_REQUEST_ROWS = f"""
WITH {_BASE_CTE}
SELECT request_id, pkey, occupancy_date, location_id, program_id, shelter_id, sector, overnight_service_type,
    kind AS capacity_type, pred_capacity_actual, adjusted AS pred_occupied_adj, available AS pred_available,
    adjusted_label AS pred_fully_occupied_adj, {format_percent_sql("rate")} AS pred_occupancy_rate_adj, fmt,
    count_of_programs, mean_occupancy_rate, lat, lon, location_name, location_address, location_city,
    location_postal_code, location_province
FROM report_requests JOIN base ON {_REQUEST_FILTER}"""

REPORT_REQUEST_KPIS = f"""
WITH {_REPORT_CTE}
SELECT request_id, {_kpi_aggregates("false")}
FROM report_requests LEFT JOIN report ON {_REQUEST_FILTER} GROUP BY request_id"""

BED_ROOM_KPIS = f"""
WITH {_REPORT_CTE}
SELECT *, round_even(bed_rate * 100, 0)::BIGINT || '%' AS bed_rate_text,
    round_even(room_rate * 100, 0)::BIGINT || '%' AS room_rate_text
FROM (
    SELECT false AS skip_nulls, {_kpi_aggregates("false")} FROM report
    UNION ALL SELECT true, {_kpi_aggregates("true")} FROM report
)"""

PREDICTED_TOTALS_BY_CAPACITY_TYPE = f"""
WITH {_REPORT_CTE}
SELECT occupancy_date, capacity_type_id, sum(demand) AS pred_occupied, sum(adjusted) AS pred_occupied_adj,
    sum(available) AS pred_available, count(*) - count(available) AS n_incomplete,
    count(*) FILTER (fmt = 'green') AS n_green, count(*) FILTER (fmt = 'orange') AS n_orange,
    count(*) FILTER (fmt = 'red') AS n_red
FROM report GROUP BY ALL"""

LOCATION_SUMMARY = f"WITH {_REPORT_CTE}, {_LOCATIONS_CTE} SELECT * FROM locations"

MAP_MARKERS = f"""
WITH {_BASE_CTE}
SELECT pkey, occupancy_date, lat, lon, marker_color,
    'Location Name:  ' || coalesce(location_name, 'NA')
    || ' <br> Location ID:  ' || coalesce(location_id::VARCHAR, 'NA')
    || ' <br> Location Address:  ' || coalesce(location_address, 'NA')
    || ' <br> Number of Available Programs:  ' || count_of_programs
    || ' <br> Mean Occupancy Rate:  ' || coalesce({format_percent_sql("round(mean_occupancy_rate, 9)")}, 'NA')
    || ' <br>' AS popup
FROM base"""

REPORT_CSV_EXPORT = f"""
WITH {_REPORT_CTE}
SELECT occupancy_date, location_id, program_id, shelter_id, sector, overnight_service_type,
    kind AS capacity_type, pred_capacity_actual, adjusted AS pred_occupied, available AS pred_available,
    adjusted_label AS pred_fully_occupied, {format_percent_sql("rate")} AS pred_occupancy_rate, fmt
FROM report"""

REPORT_SELECTION_EXPORT = f"""
WITH {_REPORT_CTE}
SELECT request_id, occupancy_date, location_id, program_id, shelter_id, sector, overnight_service_type,
    kind AS capacity_type, pred_capacity_actual, adjusted AS pred_occupied, available AS pred_available,
    adjusted_label AS pred_fully_occupied, {format_percent_sql("rate")} AS pred_occupancy_rate, fmt
FROM report_requests JOIN report ON {_REQUEST_FILTER}"""
