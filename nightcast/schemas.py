"""Column groups and explicit schemas for all input tables. Schema inference is never used."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

CATEGORY_COLUMNS = (
    "sector",
    "program_model",
    "overnight_service_type",
    "program_area",
    "capacity_type",
)

# The nine ID columns of the composite program key, in key order.
SOURCE_ID_COLUMNS = ("organization_id", "shelter_id", "location_id", "program_id")
KEY_ID_COLUMNS = (
    *SOURCE_ID_COLUMNS,
    *(f"{category}_id" for category in CATEGORY_COLUMNS),
)

NIGHT_KEY = ("pkey", "occupancy_date")
PROGRAM_NIGHT_KEY = ("program_id", "occupancy_date")
ADDRESS_COLUMNS = (
    "location_address",
    "location_city",
    "location_province",
    "location_postal_code",
)
TEMPERATURE_COLUMNS = ("temp_min", "temp_max", "temp_avg")

# ``occupancy_rate`` is a percentage, as in the source feed. Forecast rates are fractions.
MEASURE_COLUMNS = ("capacity_actual", "occupied", "occupancy_rate")
WEEKLY_MEAN_COLUMNS = {measure: f"avg_{measure}_l7d" for measure in MEASURE_COLUMNS}

FEED_FIELDS = {
    "occupancy_date": DATE,
    "organization_id": BIGINT,
    "organization_name": STRING,
    "shelter_id": BIGINT,
    "location_id": BIGINT,
    "location_name": STRING,
    **dict.fromkeys(ADDRESS_COLUMNS, STRING),
    "city_key": BIGINT,
    "program_id": BIGINT,
    "program_name": STRING,
    **dict.fromkeys(CATEGORY_COLUMNS, STRING),
    **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
}

# A record's position within its resource: the CSV line, or the GeoJSON page and feature number.
FEED_POSITION_FIELDS = {"line_id": BIGINT, "feature_no": INT}

PROGRAM_FIELDS = {
    "pkey": STRING,
    **{
        name: data_type
        for name, data_type in FEED_FIELDS.items()
        if name not in ("occupancy_date", *MEASURE_COLUMNS)
    },
    **{f"{category}_id": BIGINT for category in CATEGORY_COLUMNS},
}


def build_schema(fields: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns from a mapping of column names to data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_INPUT_FIELDS = {
    "shelter_nights": {
        "record_id": BIGINT,
        "occupancy_date": DATE,
        **PROGRAM_FIELDS,
        **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
        "model_cohort_adj": INT,
        "extract_date": TIMESTAMP,
    },
    "feed_resources": {
        "resource_id": BIGINT,
        "resource_name": STRING,
        "file_format": STRING,
        "last_modified": DATE,
        "header_line": STRING,
    },
    "feed_lines": {"line_id": BIGINT, "resource_id": BIGINT, "line_text": STRING},
    "feed_geojson": {"page_id": BIGINT, "resource_id": BIGINT, "payload": STRING},
    "weather_responses": {
        "response_id": BIGINT,
        "city_key": BIGINT,
        "fetched_at": TIMESTAMP,
        "status_code": INT,
        "payload": STRING,
    },
    "weather_forecasts": {
        "city_key": BIGINT,
        "forecast_date": DATE,
        **dict.fromkeys(TEMPERATURE_COLUMNS, DOUBLE),
        "fetched_at": TIMESTAMP,
    },
    "weather_history": {
        "station_id": BIGINT,
        "city_key": BIGINT,
        "observed_date": DATE,
        **dict.fromkeys(TEMPERATURE_COLUMNS, DOUBLE),
    },
    "forecast_features": {
        "occupancy_date": DATE,
        **PROGRAM_FIELDS,
        **dict.fromkeys(WEEKLY_MEAN_COLUMNS.values(), DOUBLE),
    },
    "model_predictions": {
        "prediction_id": BIGINT,
        "occupancy_date": DATE,
        **PROGRAM_FIELDS,
        "pred_capacity_actual": DOUBLE,
        "avg_occupied_l7d": DOUBLE,
        "occupied_score": DOUBLE,
        "pred_fully_occupied": STRING,
        "prob_yes": DOUBLE,
        "pred_ts": TIMESTAMP,
    },
    "geocoder_replies": {
        "reply_id": BIGINT,
        "address": STRING,
        "lat": DOUBLE,
        "lon": DOUBLE,
        "match_score": DOUBLE,
    },
    "report_requests": {
        "request_id": BIGINT,
        "date_from": DATE,
        "date_to": DATE,
        **dict.fromkeys(
            ("location_picks", "organization_picks", "program_picks"), ArrayType(STRING)
        ),
    },
    "upload_jobs": {
        "job_id": STRING,
        "upload_job": STRING,
        "city_key": BIGINT,
        "job_status": STRING,
        "creation_ms": STRING,
        "start_ms": STRING,
    },
}

INPUT_SCHEMAS = {table: build_schema(fields) for table, fields in _INPUT_FIELDS.items()}
