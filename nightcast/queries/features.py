"""Feature queries for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from nightcast.functions.calendar import add_calendar_features
from nightcast.jobs import marts
from nightcast.jobs.training import save_category_levels
from nightcast.ml.levels import map_novel_levels, count_unseen_levels
from nightcast.plans import features, modeling
from nightcast.plans.profiling import find_constant_predictors
from nightcast.queries.snapshot import TODAY
from nightcast.schemas import (
    KEY_ID_COLUMNS,
    NIGHT_KEY,
    TEMPERATURE_COLUMNS,
    WEEKLY_MEAN_COLUMNS,
)
from nightcast.sources.tables import read_table, read_tables
from nightcast.storage.scratch import materialize
from nightcast.storage.warehouse import Warehouse


def trailing_week_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day trailing means of capacity, occupied units and occupancy rate per program key and night."""
    return features.compute_trailing_means(
        read_table(spark, data_dir, "shelter_nights")
    )


def forecast_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast features from the history by carrying the last week's means forward five nights."""
    table = marts.build_forecast_features(
        read_table(spark, data_dir, "shelter_nights"), Warehouse.scratch(spark)
    )
    program_cols = (
        "organization_id",
        "location_id",
        "location_name",
        "program_id",
        "city_key",
    )
    return table.read().select(
        *NIGHT_KEY, "horizon", *program_cols, *WEEKLY_MEAN_COLUMNS.values()
    )


def forecast_features_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort's precomputed features with model column names, dropping duplicates and renamed locations."""
    cohort_df = features.select_cohort_features(
        read_table(spark, data_dir, "forecast_features")
    )
    return cohort_df.select(
        *NIGHT_KEY,
        *KEY_ID_COLUMNS,
        "location_name",
        "capacity_actual",
        "occupied",
        "occupancy_rate"
    )


def renamed_location_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag program keys with more feature rows than forecast nights, which indicates a renamed location."""
    return features.flag_renamed_locations(
        read_table(spark, data_dir, "forecast_features")
    )


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring input for all organizations.

    Features are deduplicated, filtered to exclude renamed locations and joined with gap-filled weather.
    """
    scoring_df = features.build_scoring_input(
        *read_tables(spark, data_dir, "forecast_features", "weather_forecasts"), TODAY
    )
    measure_cols = ("occupied", "capacity_actual", "occupancy_rate")
    return features.to_model_schema(scoring_df).select(
        *NIGHT_KEY, *KEY_ID_COLUMNS, *measure_cols, *TEMPERATURE_COLUMNS
    )


def modeling_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort's training and test sets and return their union."""
    history_df, weather_df = read_tables(
        spark, data_dir, "shelter_nights", "weather_history"
    )
    train_table, test_table = marts.build_modeling_sets(
        history_df, weather_df, Warehouse.scratch(spark)
    )
    return train_table.read().unionByName(test_table.read())


def train_test_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range, row count and class balance per organization and split."""
    return modeling.summarize_splits(read_table(spark, data_dir, "shelter_nights"))


def calendar_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features for each history record."""
    records_df = (
        read_table(spark, data_dir, "shelter_nights")
        .select("record_id", "occupancy_date")
        .distinct()
    )
    return add_calendar_features(records_df)


def zero_variance_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag predictors that are constant in the training period, overall and per organization."""
    return find_constant_predictors(
        read_table(spark, data_dir, "shelter_nights").filter(modeling.in_training())
    )


def novel_level_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test actuals, mapping IDs missing from the saved training levels to ``new``."""
    actuals_df = modeling.split_actuals(read_table(spark, data_dir, "shelter_nights"))
    ids_df = materialize(
        actuals_df.select("record_id", "occupancy_date", "split", *KEY_ID_COLUMNS)
    )
    levels_table = save_category_levels(
        ids_df.filter(modeling.in_training()), Warehouse.scratch(spark)
    )
    return map_novel_levels(ids_df, levels_table.read())


def unseen_levels_at_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category levels in the scoring input that were not seen in training, which signal a need to retrain."""
    history_df, features_df = read_tables(
        spark, data_dir, "shelter_nights", "forecast_features"
    )
    return count_unseen_levels(
        history_df.filter(modeling.in_training()), features_df.distinct()
    )
