"""Training and test datasets for the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.occupancy import full_label, is_full
from nightcast.operators.columns import cast_to_string
from nightcast.operators.joins import join_dimension
from nightcast.plans.history import actuals, apply_by_program
from nightcast.plans.weather import with_observed_weather
from nightcast.schemas import (
    KEY_ID_COLUMNS,
    MEASURE_COLUMNS,
    NIGHT_KEY,
    TEMPERATURE_COLUMNS,
)
from nightcast.settings import COHORT_ORGANIZATION_IDS, MODELING_WINDOW, ModelingWindow
from nightcast.storage.scratch import materialize


def in_cohort(cohort: Sequence[int] = COHORT_ORGANIZATION_IDS) -> Column:
    """Return whether a history row belongs to a cohort organization and is flagged as eligible for training."""
    return F.col("organization_id").isin(*cohort) & (F.col("model_cohort_adj") == 1)


def in_training(window: ModelingWindow = MODELING_WINDOW) -> Column:
    """Return whether a row's occupancy date is in the training period."""
    return F.col("occupancy_date").between(window.start, window.cut)


def assign_split(window: ModelingWindow = MODELING_WINDOW) -> Column:
    """Label each row ``train``, ``test`` or ``unused``. The split is by date, so no night appears in both sets."""
    in_window = F.col("occupancy_date").between(window.start, window.end)
    return (
        F.when(in_training(window), "train")
        .when(in_window, "test")
        .otherwise("unused")
        .alias("split")
    )


def split_actuals(
    history: DataFrame, window: ModelingWindow = MODELING_WINDOW
) -> DataFrame:
    """Return the actuals within the modeling window, with a ``split`` column."""
    window_history = history.filter(
        F.col("occupancy_date").between(window.start, window.end)
    )
    return apply_by_program(window_history, actuals).select("*", assign_split(window))


def build_examples(actuals_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Join actuals to observed weather and select the model inputs: keys, the nine ids, measures and temperatures."""
    with_weather = with_observed_weather(actuals_df, observations)
    return with_weather.select(
        "record_id", *NIGHT_KEY, *KEY_ID_COLUMNS, *MEASURE_COLUMNS, *TEMPERATURE_COLUMNS
    )


def build_window_examples(
    history: DataFrame,
    observations: DataFrame,
    cohort: Sequence[int] | None = COHORT_ORGANIZATION_IDS,
    window: ModelingWindow = MODELING_WINDOW,
) -> DataFrame:
    """Build a cohort's examples within the window, with a ``split`` column. ``cohort=None`` includes all actuals."""
    if cohort is None:
        actuals_df = split_actuals(history, window)
    else:
        actuals_df = split_actuals(_filter_cohort_keys(history, cohort), window).filter(
            in_cohort(cohort)
        )
    window_observations = observations.filter(
        F.col("observed_date").between(window.start, window.end)
    )
    return build_examples(actuals_df, window_observations).select(
        "*", assign_split(window)
    )


def to_modeling_table(examples: DataFrame) -> DataFrame:
    """Convert ``build_window_examples`` output to a model-agnostic table.

    Ids become categorical strings, and the occupancy rate is replaced by the fully-occupied label.
    """
    return cast_to_string(examples, KEY_ID_COLUMNS).select(
        "record_id",
        "occupancy_date",
        "split",
        *KEY_ID_COLUMNS,
        "occupied",
        "capacity_actual",
        full_label(F.col("occupancy_rate")).alias("occupancy_rate"),
        *TEMPERATURE_COLUMNS,
    )


def summarize_splits(
    history: DataFrame, window: ModelingWindow = MODELING_WINDOW
) -> DataFrame:
    """Summarize the date range, size and class balance per organization and split."""
    rate = F.col("occupancy_rate")
    return (
        actuals(history)
        .groupBy("organization_id", assign_split(window))
        .agg(
            F.min("occupancy_date").alias("min_date"),
            F.max("occupancy_date").alias("max_date"),
            F.count("*").alias("n_rows"),
            F.count_distinct("program_id").alias("n_programs"),
            F.count_if(is_full(rate)).alias("n_full"),
            F.count_if(rate.isNull()).alias("n_unlabelled"),
            F.count_if(F.col("model_cohort_adj") == 1).alias("n_eligible"),
            F.avg("occupied").alias("mean_occupied"),
        )
    )


def _filter_cohort_keys(history: DataFrame, cohort: Sequence[int]) -> DataFrame:
    """Prefilter the history by key prefix to avoid shuffling keys that have no version in the cohort.

    A correction may change a row's organization, so that column cannot be filtered before deduplication. The key's
    prefix also encodes the organization, so all versions of a key are kept if its prefix occurs in any cohort row.
    """
    with_prefix = history.withColumn("_opening", F.substring_index("pkey", "-", 1))
    cohort_prefixes = materialize(
        with_prefix.filter(in_cohort(cohort)).select("_opening").distinct()
    )
    return join_dimension(with_prefix, cohort_prefixes, ["_opening"], "left_semi").drop(
        "_opening"
    )
