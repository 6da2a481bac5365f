"""Forecast features: weekly means per program, repeated over the forecast horizon and joined with weather."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.aggregates import count_distinct_with_null
from nightcast.functions.occupancy import full_label
from nightcast.operators.columns import cast_to_string
from nightcast.operators.dedup import drop_oversized_groups
from nightcast.operators.joins import join_dimension
from nightcast.plans.history import actuals, get_high_water_mark
from nightcast.plans.weather import CITY_NIGHT_KEY, build_nightly_weather
from nightcast.schemas import (
    KEY_ID_COLUMNS,
    NIGHT_KEY,
    PROGRAM_FIELDS,
    WEEKLY_MEAN_COLUMNS,
)
from nightcast.settings import COHORT_ORGANIZATION_IDS, HORIZON_NIGHTS, NIGHTS_PER_WEEK


def weekly_mean_aggregates() -> list[Column]:
    """Return the aggregate expressions that average each measure over a week of actuals."""
    return [F.avg(measure).alias(name) for measure, name in WEEKLY_MEAN_COLUMNS.items()]


def compute_trailing_means(
    history: DataFrame, window_days: int = NIGHTS_PER_WEEK, lag: int = 0
) -> DataFrame:
    """Compute per-key rolling means over the ``window_days`` calendar days ending ``lag`` days before each actual.

    The window frame is a date range, so missing nights reduce its row count instead of extending it further back.
    The history is deduplicated first, so the window sees at most one row per key and calendar day.
    """
    window = (
        Window.partitionBy("pkey")
        .orderBy(F.unix_date("occupancy_date"))
        .rangeBetween(1 - window_days - lag, -lag)
    )
    means = (
        F.avg(measure).over(window).alias(name)
        for measure, name in WEEKLY_MEAN_COLUMNS.items()
    )
    return actuals(history).select(
        *NIGHT_KEY, F.count("*").over(window).alias("n_nights"), *means
    )


def build_horizon_features(
    history: DataFrame, horizon: int = HORIZON_NIGHTS
) -> DataFrame:
    """Compute the latest week's means for each key that reported in it, repeated for the next ``horizon`` nights."""
    last_night = get_high_water_mark(history)
    week_start = (
        last_night - timedelta(days=NIGHTS_PER_WEEK - 1) if last_night else None
    )
    week_actuals = actuals(history.filter(F.col("occupancy_date") >= week_start))
    program_struct = F.struct(*(name for name in PROGRAM_FIELDS if name != "pkey"))
    weekly_means = week_actuals.groupBy("pkey").agg(
        F.max_by(program_struct, "occupancy_date").alias("program"),
        *weekly_mean_aggregates(),
    )
    return weekly_means.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "pkey",
        F.date_add(F.lit(last_night).cast("date"), "horizon").alias("occupancy_date"),
        "horizon",
        "program.*",
        *WEEKLY_MEAN_COLUMNS.values(),
    )


def flag_renamed_locations(
    features: DataFrame, horizon: int = HORIZON_NIGHTS
) -> DataFrame:
    """Count the distinct feature rows per key and set ``flag`` where the count exceeds ``horizon``."""
    return (
        features.distinct()
        .groupBy("pkey")
        .agg(
            F.count("*").alias("n"),
            (F.count("*") > horizon).cast("int").alias("flag"),
            F.count_distinct("occupancy_date").alias("n_nights"),
            count_distinct_with_null(F.col("location_name")).alias("n_location_names"),
        )
    )


def drop_renamed_locations(
    features: DataFrame, horizon: int = HORIZON_NIGHTS
) -> DataFrame:
    """Deduplicate feature rows and drop keys with more than ``horizon`` rows, as caused by a name or address change."""
    return drop_oversized_groups(features.distinct(), ["pkey"], horizon)


def to_model_schema(features: DataFrame) -> DataFrame:
    """Convert features to the modeling schema: ids as strings, means renamed to their measures, rate as a label."""
    renamed_df = features.withColumnsRenamed(
        {name: measure for measure, name in WEEKLY_MEAN_COLUMNS.items()}
    )
    return cast_to_string(
        renamed_df.withColumn("occupancy_rate", full_label(F.col("occupancy_rate"))),
        KEY_ID_COLUMNS,
    )


def select_cohort_features(
    features: DataFrame, organization_ids: Sequence[int] = COHORT_ORGANIZATION_IDS
) -> DataFrame:
    """Return the cohort's features in the modeling schema. Rows differing only in rate are merged if labels match."""
    return drop_renamed_locations(
        to_model_schema(
            features.filter(F.col("organization_id").isin(*organization_ids))
        )
    )


def build_scoring_input(
    features: DataFrame, forecasts: DataFrame, as_of: date, fill_mode: str = "last"
) -> DataFrame:
    """Drop renamed locations and join each city's forecast temperatures. The join never adds or removes rows."""
    valid_features = drop_renamed_locations(features)
    weather = build_nightly_weather(valid_features, forecasts, as_of, [fill_mode]).drop(
        "fill_mode"
    )
    return join_dimension(valid_features, weather, CITY_NIGHT_KEY)
