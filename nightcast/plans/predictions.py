"""Post-processing, ranking and revision tracking for stored predictions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.dates import local_date, format_local_time
from nightcast.functions.occupancy import cap_at_capacity, round_half_even
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.operators.hot_keys import HOT_KEY_ROWS, lag_by_ranges, split_hot_keys
from nightcast.operators.ranking import with_row_numbers
from nightcast.schemas import NIGHT_KEY
from nightcast.settings import HORIZON_NIGHTS


def postprocess_predictions(predictions: DataFrame) -> DataFrame:
    """Derive the published columns from raw model outputs.

    The regressor's score is rounded and capped at capacity (``_adj``). Availability, the adjusted rate and a second
    fully-occupied label use the capped count, and ``flag`` indicates whether that label matches the classifier's.
    """
    capacity = F.col("pred_capacity_actual")
    count = round_half_even(F.col("occupied_score"))
    with_counts = predictions.withColumns(
        {"pred_occupied": count, "pred_occupied_adj": cap_at_capacity(count, capacity)}
    )
    available = F.abs(capacity - F.col("pred_occupied_adj"))
    label = F.when(available != 0, "No").otherwise("Yes")
    return with_counts.withColumns(
        {
            "pred_available": available,
            "pred_occupancy_rate": F.try_divide("pred_occupied", capacity),
            "pred_occupancy_rate_adj": F.try_divide("pred_occupied_adj", capacity),
            "pred_fully_occupied_adj": label,
            "flag": F.when(F.col("pred_fully_occupied") != label, "No Match").otherwise(
                "Match"
            ),
        }
    )


def with_local_run_time(predictions: DataFrame) -> DataFrame:
    """Add ``pred_time``, the run timestamp formatted in the local time zone."""
    return predictions.withColumn("pred_time", format_local_time(F.col("pred_ts")))


def lead_days() -> Column:
    """Return the number of days from a prediction's local run date to its occupancy date."""
    return F.datediff("occupancy_date", local_date(F.col("pred_ts"))).alias("lead_days")


def deduplicate_predictions(
    predictions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``prediction_id`` and ``columns``, then drop duplicate uploads. Projecting first reduces shuffle size."""
    return predictions.select("prediction_id", *columns).distinct()


def recency_order() -> list[Column]:
    """Return the latest-first sort order. It uses run time, so a late upload of an old run never outranks a newer run."""
    return [F.desc("pred_ts"), F.desc("prediction_id")]


def newest(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each program key and night."""
    return deduplicate_by_key(predictions, NIGHT_KEY, recency_order())


def rank_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct predictions with ``columns``, their recency rank and the count per program key and night."""
    projected = predictions.select("prediction_id", *NIGHT_KEY, "pred_ts", *columns)
    return with_row_numbers(projected, NIGHT_KEY, recency_order()).select(
        *projected.columns,
        F.col("position").cast("int").alias("pred_rank"),
        F.col("group_size").alias("n_predictions"),
    )


def summarize_run_agreement(predictions: DataFrame) -> DataFrame:
    """Summarize each run's date range, how often counts were capped at capacity and how often the models disagreed."""
    outcomes = deduplicate_predictions(
        postprocess_predictions(predictions),
        "pred_ts",
        "occupancy_date",
        (F.col("pred_occupied") > F.col("pred_capacity_actual")).alias("is_capped"),
        (F.col("flag") == "No Match").alias("disagrees"),
    )
    return outcomes.groupBy("pred_ts").agg(
        F.count("*").alias("n_predictions"),
        F.min("occupancy_date").alias("min_date"),
        F.max("occupancy_date").alias("max_date"),
        F.count_if("is_capped").alias("n_capped"),
        F.count_if("disagrees").alias("n_no_match"),
        (F.count_if("disagrees") / F.count("*")).alias("no_match_share"),
    )


def compute_revisions(
    predictions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Summarize how the published count changed across runs for each program key and night."""
    scored = postprocess_predictions(
        predictions.dropna(subset=["pkey", "occupied_score"])
    )
    counts = scored.select(
        *NIGHT_KEY,
        "pred_ts",
        "prediction_id",
        F.col("pred_occupied_adj").alias("units"),
    )
    regular_df, hot_df = split_hot_keys(counts, NIGHT_KEY, hot_key_rows)
    previous_count = F.lag("units").over(
        Window.partitionBy(*NIGHT_KEY).orderBy("pred_ts")
    )
    revisions = _aggregate_revisions(
        _deduplicate_per_run(regular_df).withColumn("previous", previous_count)
    )
    if hot_df is None:
        return revisions
    hot_runs = lag_by_ranges(
        _deduplicate_per_run(hot_df), NIGHT_KEY, [F.asc("pred_ts")], "units", "previous"
    )
    return revisions.unionByName(_aggregate_revisions(hot_runs))


def _deduplicate_per_run(predictions: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        predictions, [*NIGHT_KEY, "pred_ts"], [F.desc("prediction_id")]
    )


def _aggregate_revisions(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*NIGHT_KEY).agg(
        F.count("*").alias("n_runs"),
        F.min_by("units", "pred_ts").alias("first_occupied"),
        F.max_by("units", "pred_ts").alias("last_occupied"),
        F.min("units").alias("min_occupied"),
        F.max("units").alias("max_occupied"),
        F.max(F.abs(F.col("units") - F.col("previous"))).alias("largest_step"),
    )


def compute_night_coverage(
    predictions: DataFrame, as_of: date, horizon: int = HORIZON_NIGHTS
) -> DataFrame:
    """Count each program key's predicted nights from ``as_of`` onward and list those missing within ``horizon``."""
    occupancy_date = F.col("occupancy_date")
    coverage = predictions.groupBy("pkey").agg(
        F.collect_set(F.when(occupancy_date >= as_of, occupancy_date)).alias("nights"),
        F.max("pred_ts").alias("latest_pred_ts"),
    )
    expected_dates = F.lit(
        [as_of + timedelta(days=offset) for offset in range(horizon)]
    )
    return coverage.select(
        "pkey",
        F.array_size("nights").cast("bigint").alias("n_nights"),
        F.array_except(expected_dates, "nights").alias("missing_nights"),
        "latest_pred_ts",
    )
