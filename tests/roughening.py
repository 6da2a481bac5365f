"""Generate a dirty copy of the input tables, injecting nulls, duplicates and key skew where each table allows them."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from nightcast.schemas import INPUT_SCHEMAS
from tests.building import write_input_file

NULL_FRACTION = 0.04
FILES_PER_TABLE = 3

# Non-nullable columns of each table.
NON_NULL_COLUMNS = {
    "shelter_nights": (
        "record_id",
        "pkey",
        "occupancy_date",
        "program_id",
        "extract_date",
    ),
    "feed_resources": INPUT_SCHEMAS["feed_resources"].names,
    "feed_lines": ("line_id", "resource_id"),
    "feed_geojson": ("page_id", "resource_id"),
    "weather_responses": ("response_id", "city_key", "fetched_at"),
    "weather_forecasts": ("city_key", "fetched_at"),
    "weather_history": ("station_id", "city_key", "observed_date"),
    "forecast_features": ("occupancy_date", "program_id"),
    "model_predictions": ("prediction_id", "occupancy_date", "program_id", "pred_ts"),
    "geocoder_replies": ("reply_id", "address"),
    "report_requests": ("request_id",),
    "upload_jobs": ("job_id", "upload_job", "city_key"),
}
TABLES_ALLOWING_DUPLICATES = (
    "shelter_nights",
    "weather_forecasts",
    "weather_history",
    "forecast_features",
    "model_predictions",
)

# The ID and timestamp columns that distinguish versions of the same (pkey, occupancy_date).
VERSION_COLUMNS = {
    "shelter_nights": ("record_id", "extract_date"),
    "model_predictions": ("prediction_id", "pred_ts"),
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Write a dirty copy of each table in ``source_dir`` to ``target_dir``, shuffled and split into several files."""
    rng = random.Random(7)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        rows = pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
        if table_name in TABLES_ALLOWING_DUPLICATES:
            # Duplicates must stay identical, so deduplicate here and add duplicates after injecting nulls.
            rows = list({tuple(row.values()): row for row in rows}.values())
        if table_name in VERSION_COLUMNS:
            rows += _make_skewed_key_rows(rows, *VERSION_COLUMNS[table_name], rng)
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns and rng.random() < NULL_FRACTION
                }
            )
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            write_input_file(target_dir, table_name, rows[file_index::FILES_PER_TABLE])


def _make_skewed_key_rows(
    rows: list[dict], id_column: str, timestamp_column: str, rng: random.Random
) -> list[dict]:
    """Generate enough extra versions of the latest night's first key for it to make up a third of the table."""
    hot_key_row = max(
        (row for row in rows if row["pkey"]), key=lambda row: row["occupancy_date"]
    )
    first_id = max(row[id_column] for row in rows) + 1
    return [
        {
            **rng.choice(rows),
            "pkey": hot_key_row["pkey"],
            "occupancy_date": hot_key_row["occupancy_date"],
            id_column: first_id + offset,
            timestamp_column: hot_key_row[timestamp_column]
            + timedelta(minutes=rng.randrange(100)),
        }
        for offset in range(len(rows) // 2)
    ]
