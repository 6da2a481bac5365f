"""Queries over weather API responses, stored forecasts and observations."""

from pyspark.sql import DataFrame, SparkSession

from nightcast.jobs.weather import get_forecast_table, ingest_weather, log_extracts
from nightcast.plans import weather
from nightcast.plans.history import actuals
from nightcast.queries.snapshot import RUN_TS, TODAY
from nightcast.sources.tables import read_table, read_tables
from nightcast.sources.weather_replies import parse_responses
from nightcast.storage.warehouse import Warehouse


def weather_document_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each weather API response as a typed document."""
    parsed_responses = parse_responses(
        read_table(spark, data_dir, "weather_responses"), output="document"
    )
    return parsed_responses.select(
        "response_id", "outcome", "headline", "daily_forecasts"
    )


def weather_forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw weather API responses and return the resulting forecast table."""
    warehouse = Warehouse.scratch(spark)
    ingest_weather(read_table(spark, data_dir, "weather_responses"), warehouse, RUN_TS)
    return get_forecast_table(warehouse).read()


def weather_extract_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract log with the row counts and date range of each weather fetch."""
    return log_extracts(
        read_table(spark, data_dir, "weather_responses"), Warehouse.scratch(spark)
    ).read()


def weather_first_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest stored forecast for each city and date."""
    return weather.get_first_forecasts(read_table(spark, data_dir, "weather_forecasts"))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures for the forecast horizon under both imputation modes: latest gap only and all gaps."""
    features, forecasts = read_tables(
        spark, data_dir, "forecast_features", "weather_forecasts"
    )
    return weather.build_nightly_weather(features, forecasts, TODAY)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of forecast temperatures (used for scoring) against observations (used for training)."""
    return weather.compute_forecast_errors(
        *read_tables(spark, data_dir, "weather_forecasts", "weather_history")
    )


def occupancy_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy by sector and daily temperature band."""
    history, observations = read_tables(
        spark, data_dir, "shelter_nights", "weather_history"
    )
    return weather.compute_occupancy_by_temperature_band(actuals(history), observations)
