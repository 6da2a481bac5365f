"""Out-of-sample evaluation of the count model: k-fold cross-validation and rolling-origin backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.concurrency import parallel_map
from nightcast.functions.occupancy import round_half_even
from nightcast.ml.learners import RIDGE, Candidate
from nightcast.ml.targets import Target
from nightcast.ml.training import assign_fold, prepare_training_views
from nightcast.operators.columns import union_by_name
from nightcast.schemas import KEY_ID_COLUMNS, NIGHT_KEY, TEMPERATURE_COLUMNS
from nightcast.settings import NUM_FOLDS, HORIZON_NIGHTS, SEED, NIGHTS_PER_WEEK
from nightcast.storage.scratch import materialize


def predict_out_of_fold_counts(
    df: DataFrame,
    candidate: Candidate = RIDGE,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Predict each labeled row's count, with both the preprocessing and the model fitted on the other folds."""
    required_columns = (
        "record_id",
        "occupancy_date",
        "occupied",
        *KEY_ID_COLUMNS,
        *TEMPERATURE_COLUMNS,
    )
    folds_df = materialize(
        df.dropna(subset="occupied").select(
            *required_columns, assign_fold(folds, seed).alias("fold")
        )
    )
    splits = [(F.col("fold") != fold, F.col("fold") == fold) for fold in range(folds)]
    predictions = _predict_held_out(
        folds_df, candidate, splits, keep=["record_id", "fold"]
    )
    return predictions.select(
        "record_id", "occupied", "fold", F.col("score").alias("oof_occupied")
    )


def backtest(
    df: DataFrame,
    origins: Sequence[date],
    candidate: Candidate = RIDGE,
    horizon: int = HORIZON_NIGHTS,
) -> DataFrame:
    """For each origin, retrain on the data up to and including that date and predict the next ``horizon`` nights.

    ``baseline_occupied`` is a naive baseline: the key's mean over the week ending at the origin.
    """
    night = F.col("occupancy_date")
    labeled_df = materialize(df.filter(F.col("occupied").isNotNull()))
    splits = [
        (night <= origin, F.datediff(night, F.lit(origin)).between(1, horizon))
        for origin in origins
    ]
    predictions = _predict_held_out(labeled_df, candidate, splits, keep=NIGHT_KEY)

    baseline_origins = F.filter(
        F.lit(list(origins)),
        lambda origin: F.datediff(origin, night).between(0, NIGHTS_PER_WEEK - 1),
    )
    baselines = (
        labeled_df.withColumn("origin", F.explode(baseline_origins))
        .groupBy("origin", "pkey")
        .agg(F.avg("occupied").alias("baseline_occupied"))
    )
    predictions_with_origin = predictions.withColumn(
        "origin", F.lit(list(origins))[F.col("view")]
    )
    return predictions_with_origin.join(baselines, ["origin", "pkey"], "left").select(
        "origin",
        *NIGHT_KEY,
        F.datediff(night, "origin").alias("horizon"),
        "occupied",
        "baseline_occupied",
        round_half_even(F.col("score")).alias("pred_occupied"),
    )


def compute_backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute model and baseline MAE on the same ``backtest`` rows, per origin and horizon."""
    by_horizon = backtest_df.dropna(subset="baseline_occupied").groupBy(
        "origin", "horizon"
    )
    return by_horizon.agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.abs(F.col("pred_occupied") - F.col("occupied"))).alias("mae"),
        F.avg(F.abs(F.col("baseline_occupied") - F.col("occupied"))).alias(
            "baseline_mae"
        ),
    )


def _predict_held_out(
    df: DataFrame,
    candidate: Candidate,
    splits: Sequence[tuple[Column, Column]],
    keep: Sequence[str],
) -> DataFrame:
    """Fit and score a model for each (train, test) pair of filters. The ``view`` column holds the split index."""
    train_filters, test_filters = zip(*splits)
    with prepare_training_views(df, [Target.OCCUPIED], train_filters, keep) as (
        views,
    ), views.training_sets([candidate]) as train_sets:
        models = parallel_map(
            df.sparkSession,
            lambda vectors: candidate.fit(vectors, Target.OCCUPIED),
            train_sets,
        )
        scored_df = union_by_name(
            views.score(view, test_filters[view], {"score": model}).withColumn(
                "view", F.lit(view)
            )
            for view, model in enumerate(models)
        )
        return materialize(scored_df.select(*keep, "occupied", "score", "view"))
