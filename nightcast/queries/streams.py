"""Queries that run the streaming jobs over all available input files and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from nightcast.plans.predictions import postprocess_predictions
from nightcast.plans.weather import FORECAST_KEY
from nightcast.queries.snapshot import ACCURACY_SINCE
from nightcast.schemas import NIGHT_KEY, TEMPERATURE_COLUMNS
from nightcast.sources.tables import read_table, stream_table
from nightcast.storage.warehouse import Warehouse
from nightcast.streaming import occupancy, predictions, shelter, weather


def stream_shelter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the feed resources in arrival order and return the appended records."""
    lines = stream_table(spark, data_dir, "feed_lines")
    resources = read_table(spark, data_dir, "feed_resources")
    return shelter.ingest_line_stream(lines, resources, Warehouse.scratch(spark)).read()


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast temperatures for each city and date."""
    table = weather.upsert_freshest(
        stream_table(spark, data_dir, "weather_responses"), Warehouse.scratch(spark)
    )
    return table.read().select(
        *FORECAST_KEY, *TEMPERATURE_COLUMNS, "response_id", "fetched_at"
    )


def stream_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only weather feed to one forecast per city and date."""
    table = weather.pass_on_once(
        stream_table(spark, data_dir, "weather_forecasts"), Warehouse.scratch(spark)
    )
    return table.read().select(*FORECAST_KEY, "fetched_at", *TEMPERATURE_COLUMNS)


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each program key and night."""
    table = predictions.track_newest(
        stream_table(spark, data_dir, "model_predictions"), Warehouse.scratch(spark)
    )
    return postprocess_predictions(table.read()).select(
        *NIGHT_KEY,
        "prediction_id",
        "pred_ts",
        "pred_capacity_actual",
        "pred_fully_occupied",
        "pred_occupied_adj"
    )


def stream_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day means for each program key as of its last reported night."""
    table = occupancy.track_last_week(
        stream_table(spark, data_dir, "shelter_nights"), Warehouse.scratch(spark)
    )
    return table.read().drop("week")


def stream_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bed and room totals by organization and night, with all corrections applied."""
    history = stream_table(spark, data_dir, "shelter_nights")
    return occupancy.track_nightly_totals(history, Warehouse.scratch(spark)).read()


def stream_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to every record with the same program key and night, and compute the error."""
    forecasts, history = (
        stream_table(spark, data_dir, name)
        for name in ("model_predictions", "shelter_nights")
    )
    return predictions.evaluate_forecasts(
        forecasts, history, Warehouse.scratch(spark), ACCURACY_SINCE
    ).read()
