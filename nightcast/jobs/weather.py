"""Ingest weather API responses into the weather forecast table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.jobs.log import JobLog, LogEntry
from nightcast.jobs.receipts import append_with_audit
from nightcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEMPERATURE_COLUMNS,
    TIMESTAMP,
    build_schema,
)
from nightcast.sources.weather_replies import (
    REJECTION_REASONS,
    explode_daily_forecasts,
    documents,
    build_extract_log,
)
from nightcast.storage.scratch import cached
from nightcast.storage.table import Table
from nightcast.storage.warehouse import Warehouse

WEATHER_JOB = "weather"
FORECAST_SCHEMA = build_schema(
    {
        "response_id": BIGINT,
        "day_no": INT,
        "city_key": BIGINT,
        "fetched_at": TIMESTAMP,
        "forecast_date": DATE,
        **dict.fromkeys(TEMPERATURE_COLUMNS, DOUBLE),
    }
)


def get_forecast_table(warehouse: Warehouse) -> Table:
    """Return the table of daily temperature forecasts from all ingested responses."""
    return warehouse.table("weather_forecasts", FORECAST_SCHEMA)


def ingest_weather(
    responses: DataFrame, warehouse: Warehouse, run_ts: datetime
) -> LogEntry:
    """Append the daily forecasts from responses not yet ingested, and log rejection counts by reason."""
    table = get_forecast_table(warehouse)
    with cached(
        _filter_new_responses(documents(responses).drop("headline"), table)
    ) as new_responses:
        stored_df = append_with_audit(
            explode_daily_forecasts(new_responses),
            warehouse,
            table,
            WEATHER_JOB,
            run_ts,
            "forecast_date",
        )
        rejection_counts = new_responses.agg(
            *(
                F.count_if(F.col("outcome") == reason).alias(reason)
                for reason in REJECTION_REASONS
            )
        ).first()
    detail = ", ".join(
        f"{reason}={count}"
        for reason, count in rejection_counts.asDict().items()
        if count
    )
    entry = LogEntry.describing(WEATHER_JOB, run_ts, stored_df, "forecast_date")
    return JobLog(warehouse).record(replace(entry, detail=detail or None))


def log_extracts(responses: DataFrame, warehouse: Warehouse) -> Table:
    """Append a summary of each response to the extract log, skipping responses already logged."""
    entries = build_extract_log(documents(responses))
    table = warehouse.table("weather_extract_log", entries.schema)
    table.append(_filter_new_responses(entries, table))
    return table


def _filter_new_responses(responses: DataFrame, table: Table) -> DataFrame:
    return responses.join(table.read(), "response_id", "left_anti")
