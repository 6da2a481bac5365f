"""Parse responses from the five-day forecast API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.dates import utc_date
from nightcast.functions.parsing import (
    once,
    parse_json_document,
    parse_instant,
    parse_number,
    parse_json_object,
)
from nightcast.schemas import TEMPERATURE_COLUMNS

RESPONSE_SCHEMA = (
    "struct<Headline: struct<Text: string>, DailyForecasts: array<string>>"
)
DAY_SCHEMA = "struct<Date: string, Temperature: struct<Minimum: struct<Value: string>, Maximum: struct<Value: string>>>"
HTTP_OK = 200
REJECTION_REASONS = ("http_error", "unreadable", "no_forecasts")
EXTRACTED_COLUMNS = ("forecast_date", *TEMPERATURE_COLUMNS)


def parse_responses(responses: DataFrame, output: str = "rows") -> DataFrame:
    """Return responses as daily ``rows``, as one typed ``document`` each, or as raw ``text`` (HTTP 200 only)."""
    if output == "rows":
        return explode_daily_forecasts(documents(responses))
    if output == "document":
        return documents(responses)
    if output == "text":
        return responses.filter(F.col("status_code") == HTTP_OK).drop("status_code")
    raise ValueError(f"output must be rows, document or text, not {output!r}")


def documents(responses: DataFrame) -> DataFrame:
    """Parse each response into its ``outcome`` (``ok`` or one of ``REJECTION_REASONS``), headline and forecasts."""
    is_http_ok = F.col("status_code").eqNullSafe(HTTP_OK)
    parsed = responses.withColumn(
        "reply",
        once(
            parse_json_document(F.when(is_http_ok, F.col("payload")), RESPONSE_SCHEMA)
        ),
    )
    has_forecasts = F.array_size("reply.DailyForecasts") > 0
    entries = F.transform(
        "reply.DailyForecasts", lambda text: parse_json_object(text, DAY_SCHEMA)
    )
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(F.col("reply").isNull(), "unreadable")
        .when(has_forecasts, "ok")
        .otherwise("no_forecasts")
    )
    return parsed.select(
        "response_id",
        "city_key",
        "fetched_at",
        outcome.alias("outcome"),
        F.col("reply.Headline.Text").alias("headline"),
        F.when(has_forecasts, F.transform(entries, _parse_forecast_day)).alias(
            "daily_forecasts"
        ),
    )


def explode_daily_forecasts(parsed_responses: DataFrame) -> DataFrame:
    """Explode the output of ``documents`` into one row per forecast day, adding the midpoint temperature."""
    days = parsed_responses.select(
        "*", F.posexplode("daily_forecasts").alias("index", "day")
    )
    return days.select(
        "response_id",
        (F.col("index") + 1).alias("day_no"),
        "city_key",
        "fetched_at",
        _parse_forecast_date(F.col("day")).alias("forecast_date"),
        "day.temp_min",
        "day.temp_max",
        ((F.col("day.temp_min") + F.col("day.temp_max")) / 2).alias("temp_avg"),
    )


def build_extract_log(parsed_responses: DataFrame) -> DataFrame:
    """Summarize each ``ok`` response from ``documents``. The date range is null if any forecast day has no date."""
    with_dates = parsed_responses.filter(F.col("outcome") == "ok").withColumn(
        "dates", F.transform("daily_forecasts", _parse_forecast_date)
    )
    n_undated = F.array_size("dates") - F.array_size(F.array_compact("dates"))
    return with_dates.select(
        "response_id",
        "city_key",
        utc_date(F.col("fetched_at")).alias("extract_day"),
        F.when(n_undated == 0, F.array_min("dates")).alias("min_date"),
        F.when(n_undated == 0, F.array_max("dates")).alias("max_date"),
        F.array_size("dates").cast("bigint").alias("n_rows"),
        n_undated.cast("bigint").alias("n_undated"),
        F.lit(len(EXTRACTED_COLUMNS)).alias("n_cols"),
    )


def _parse_forecast_day(entry: Column) -> Column:
    return F.struct(
        entry["Date"].alias("date_text"),
        parse_number(entry["Temperature"]["Minimum"]["Value"]).alias("temp_min"),
        parse_number(entry["Temperature"]["Maximum"]["Value"]).alias("temp_max"),
    )


def _parse_forecast_date(day: Column) -> Column:
    return utc_date(parse_instant(day["date_text"]))
