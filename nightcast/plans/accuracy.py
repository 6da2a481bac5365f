"""Joins of predictions to actuals, and forecast accuracy metrics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.functions.dates import weekday_label
from nightcast.functions.occupancy import capacity_kind, full_label, is_full
from nightcast.ml.metrics import compute_threshold_curve
from nightcast.operators.columns import unpivot_columns
from nightcast.operators.hot_keys import (
    HOT_KEY_ROWS,
    row_number_by_ranges,
    row_number_by_window,
    split_hot_keys,
)
from nightcast.operators.joins import join_dimension
from nightcast.plans.history import actuals
from nightcast.plans.predictions import (
    deduplicate_predictions,
    lead_days,
    newest,
    recency_order,
    postprocess_predictions,
)
from nightcast.schemas import NIGHT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def join_actuals(
    predictions: DataFrame,
    history: DataFrame,
    since: date,
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rank the predictions of all runs by recency and left-join the actual counts from ``since`` onward."""
    actuals_df = actuals(_filter_since(history, since)).select(
        *NIGHT_KEY, "occupied", F.lit(True).alias("has_actual")
    )
    forecasts = postprocess_predictions(predictions).select(
        "prediction_id", *NIGHT_KEY, "pred_ts", "pred_occupied_adj"
    )
    regular_df, hot_df = split_hot_keys(forecasts, NIGHT_KEY, hot_key_threshold)
    # Regular keys reuse one partitioning for deduplication, ranking and the join. Only hot keys are reshuffled.
    ranked_df = row_number_by_window(regular_df.distinct(), NIGHT_KEY, recency_order())
    joined_df = ranked_df.join(actuals_df.hint("merge"), list(NIGHT_KEY), "left")
    if hot_df is not None:
        hot_ranked_df = row_number_by_ranges(
            hot_df.distinct(), NIGHT_KEY, recency_order()
        )
        joined_df = joined_df.unionByName(
            join_dimension(hot_ranked_df, actuals_df, NIGHT_KEY)
        )
    rank = F.col("position").cast("int").alias("pred_rank")
    return joined_df.fillna(False, ["has_actual"]).select(
        "prediction_id",
        *NIGHT_KEY,
        "pred_ts",
        rank,
        "pred_occupied_adj",
        "occupied",
        "has_actual",
    )


def pair_all_predictions(
    predictions: DataFrame, history: DataFrame, since: date
) -> DataFrame:
    """Join the predictions of all runs to their actuals, keeping the pairs with a non-null ``error``."""
    keyed_df = _filter_since(predictions, since).filter(F.col("pkey").isNotNull())
    forecasts = deduplicate_predictions(
        postprocess_predictions(keyed_df),
        *NIGHT_KEY,
        lead_days(),
        "pred_occupied_adj",
        "avg_occupied_l7d",
    )
    actuals_df = actuals(_filter_since(history, since)).select(*NIGHT_KEY, "occupied")
    return _filter_known_errors(
        join_dimension(forecasts, actuals_df, NIGHT_KEY, "inner")
    )


def pair_latest_predictions(
    predictions: DataFrame, history: DataFrame, since: date
) -> DataFrame:
    """Join each actual to its latest prediction, dropping actuals that have none."""
    forecasts = postprocess_predictions(
        newest(_filter_since(predictions, since))
    ).select(
        *NIGHT_KEY,
        "pred_occupied_adj",
        "pred_fully_occupied",
        "pred_fully_occupied_adj",
        "prob_yes",
    )
    # Both sides are already unique, partitioned and sorted by the join key, so a sort-merge join needs no shuffle.
    return actuals(_filter_since(history, since)).join(
        forecasts.hint("merge"), list(NIGHT_KEY)
    )


def compute_error_by_lead_time(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per lead time from ``pair_all_predictions``, with the weekly mean as a baseline."""
    baseline_error = F.col("avg_occupied_l7d") - F.col("occupied")
    pairs_with_baseline = pairs.filter(baseline_error.isNotNull())
    return pairs_with_baseline.groupBy("lead_days").agg(
        *_error_metrics(), F.avg(F.abs(baseline_error)).alias("baseline_mae")
    )


def compute_error_quantiles(
    pairs: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Approximate absolute error quantiles per lead time from ``pair_all_predictions``, using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        F.abs("error"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    by_lead = pairs.groupBy("lead_days").agg(
        F.count("*").alias("n_pairs"), approx_quantiles.alias("values")
    )
    return by_lead.select(
        "lead_days",
        "n_pairs",
        *(F.col("values")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def compute_error_by_program(pairs: DataFrame) -> DataFrame:
    """Compute error metrics and the classifier's hit rate per program key from ``pair_latest_predictions``."""
    is_correct = F.col("pred_fully_occupied") == full_label(F.col("occupancy_rate"))
    return (
        _filter_known_errors(pairs)
        .groupBy("pkey")
        .agg(*_error_metrics(), F.avg(is_correct.cast("int")).alias("hit_rate"))
    )


def compute_nightly_totals(pairs: DataFrame) -> DataFrame:
    """Sum predicted and actual counts from ``pair_latest_predictions`` per organization, night and capacity kind."""
    kind = capacity_kind(F.col("capacity_type")).alias("capacity_kind")
    return (
        _filter_known_errors(pairs)
        .groupBy("organization_id", "occupancy_date", kind)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("pred_occupied_adj").alias("predicted_total"),
            F.sum("occupied").alias("actual_total"),
            F.avg(F.abs("error")).alias("mae"),
        )
    )


def compute_confusion_matrices(pairs: DataFrame) -> DataFrame:
    """Compute confusion matrices for the full-occupancy labels of the classifier and the capped regressor."""
    labels = {
        "classifier": [F.coalesce("pred_fully_occupied", F.lit("unknown"))],
        "regressor": ["pred_fully_occupied_adj"],
    }
    label_pairs = pairs.filter(F.col("occupancy_rate").isNotNull()).select(
        unpivot_columns(labels, "label_source", "predicted_label"),
        full_label(F.col("occupancy_rate")).alias("actual_label"),
    )
    return label_pairs.groupBy(*label_pairs.columns).agg(F.count("*").alias("n_pairs"))


def compute_calibration(pairs: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the observed share of full nights and the Brier score per bin of predicted probability."""
    prob_bin = (
        F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("prob_bin")
    )
    by_bin = _labeled_probabilities(pairs).groupBy(prob_bin)
    return by_bin.agg(
        F.count("*").alias("n_pairs"),
        F.avg("score").alias("mean_prob"),
        F.avg("label").alias("full_share"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"),
    )


def compute_threshold_metrics(pairs: DataFrame) -> DataFrame:
    """Compute the trade-off between detected full nights and false positives at each probability threshold."""
    return compute_threshold_curve(_labeled_probabilities(pairs))


def compute_weekday_coverage(history: DataFrame, since: date) -> DataFrame:
    """Count the nights and actuals per weekday from ``since`` onward."""
    nightly_counts = (
        _filter_since(history, since)
        .groupBy("occupancy_date")
        .agg(F.count_distinct("pkey").alias("n_keys"))
    )
    night = F.col("occupancy_date")
    return nightly_counts.groupBy(
        weekday_label(night).alias("day_label"), F.dayofweek(night).alias("wday")
    ).agg(F.count("*").alias("n_nights"), F.sum("n_keys").alias("n_actuals"))


def find_most_predicted_key(predictions: DataFrame) -> str | None:
    """Return the program key with the most predictions, breaking ties by the lowest key."""
    keyed_df = predictions.filter(F.col("pkey").isNotNull())
    top_row = (
        deduplicate_predictions(keyed_df, "pkey")
        .groupBy("pkey")
        .count()
        .orderBy(F.desc("count"), "pkey")
        .first()
    )
    return top_row.pkey if top_row else None


def drilldown(
    predictions: DataFrame, history: DataFrame, pkey: str | None, since: date
) -> DataFrame:
    """Return one row per night for ``pkey``, with its latest prediction and its actuals from ``since`` onward."""
    key_filter = F.col("pkey") == pkey
    actuals_df = actuals(_filter_since(history, since).filter(key_filter)).select(
        *NIGHT_KEY, "capacity_actual", "occupied"
    )
    key_predictions = deduplicate_predictions(
        postprocess_predictions(predictions.filter(key_filter)),
        *NIGHT_KEY,
        "pred_ts",
        "pred_occupied_adj",
    )
    forecasts = key_predictions.groupBy(*NIGHT_KEY).agg(
        F.count("*").alias("n_predictions"),
        F.max("pred_ts").alias("pred_ts"),
        F.max_by("pred_occupied_adj", F.struct("pred_ts", "prediction_id")).alias(
            "pred_occupied_adj"
        ),
    )
    return (
        actuals_df.join(forecasts, list(NIGHT_KEY), "full")
        .fillna(0, ["n_predictions"])
        .orderBy("occupancy_date")
    )


def _filter_since(df: DataFrame, since: date) -> DataFrame:
    return df.filter(F.col("occupancy_date") >= since)


def _filter_known_errors(pairs: DataFrame) -> DataFrame:
    errors_df = pairs.withColumn(
        "error", F.col("pred_occupied_adj") - F.col("occupied")
    )
    return errors_df.filter(F.col("error").isNotNull())


def _labeled_probabilities(pairs: DataFrame) -> DataFrame:
    """Return the classifier's valid probabilities as ``score``, with ``label`` 1 for nights that were full."""
    label = is_full(F.col("occupancy_rate")).cast("double")
    labeled_df = pairs.select(F.col("prob_yes").alias("score"), label.alias("label"))
    return labeled_df.filter(F.col("label").isNotNull() & F.col("score").between(0, 1))


def _error_metrics() -> list[Column]:
    return [
        F.count("*").alias("n_pairs"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.avg("error").alias("bias"),
    ]
