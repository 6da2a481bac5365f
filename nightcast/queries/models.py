"""Queries that train, compare, stack and validate the occupancy classifier and regressor."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.concurrency import parallel_map
from nightcast.functions.occupancy import full_label, round_half_even
from nightcast.jobs import training
from nightcast.ml import validation
from nightcast.ml.effects import with_fitted_counts
from nightcast.ml.leaderboard import get_best_per_family, build_leaderboard
from nightcast.ml.learners import BOOSTED, FOREST, LINEAR
from nightcast.ml.model import OccupancyModel
from nightcast.ml.search import (
    ALL_MODELS,
    BEST_OF_FAMILY,
    BUDGETED_SEARCH,
    search_models,
)
from nightcast.ml.targets import Target
from nightcast.operators.columns import union_by_name
from nightcast.plans.history import actuals, apply_by_program
from nightcast.plans.modeling import build_examples, in_training, build_window_examples
from nightcast.plans.weather import with_observed_weather
from nightcast.schemas import NIGHT_KEY
from nightcast.settings import MODELING_WINDOW
from nightcast.sources.tables import read_table, read_tables
from nightcast.storage.scratch import materialize
from nightcast.storage.warehouse import Warehouse

BACKTEST_ORIGINS = (date(2023, 6, 30), date(2023, 7, 31), date(2023, 8, 31))


def train_full_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model search for the full-occupancy classifier and score the test set with the saved best model."""
    datasets = _build_cohort_datasets(spark, data_dir)
    model = _get_searched_model(datasets, Target.FULL)
    return model.score(datasets.test, "prob_yes").select(
        "record_id",
        *NIGHT_KEY,
        _actual_label_column(),
        model.label(F.col("prob_yes")).alias("pred_fully_occupied"),
        (1 - F.col("prob_yes")).alias("prob_no"),
        "prob_yes",
    )


def train_occupied_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model search for the occupied-count regressor and score the test set with the saved best model."""
    datasets = _build_cohort_datasets(spark, data_dir)
    model = _get_searched_model(datasets, Target.OCCUPIED)
    pred_occupied = round_half_even(F.col("occupied_score")).alias("pred_occupied")
    return model.score(datasets.test, "occupied_score").select(
        "record_id", *NIGHT_KEY, "occupied", "occupied_score", pred_occupied
    )


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier in each model family with its cross-validation and out-of-time test AUC."""
    return _get_best_per_family(spark, data_dir, Target.FULL).select(
        "family",
        "settings",
        "n_train",
        "n_test",
        F.col("fold_scores").alias("fold_auc"),
        F.col("cv_score").alias("cv_auc"),
        F.col("cv_score_sd").alias("cv_auc_sd"),
        F.col("test_score").alias("test_auc"),
        "model_rank",
    )


def regressor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best regressor in each model family with the baseline RMSE of predicting the training mean."""
    return _get_best_per_family(spark, data_dir, Target.OCCUPIED).select(
        "family",
        "settings",
        "n_train",
        "n_test",
        F.col("fold_scores").alias("fold_rmse"),
        F.col("cv_score").alias("cv_rmse"),
        F.col("test_score").alias("test_rmse"),
        F.col("label_sd").alias("baseline_rmse"),
        "model_rank",
    )


def stacked_classifier_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a saved ensemble of all candidate classifiers and with each base model."""
    datasets = _build_cohort_datasets(spark, data_dir)
    model = _get_searched_model(datasets, Target.FULL, ALL_MODELS)
    base_probs = F.array(*model.member_columns).alias("base_probs")
    return model.score(datasets.test, "prob_yes").select(
        "record_id", _actual_label_column(), base_probs, "prob_yes"
    )


def stacked_regressor_best_of_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a saved ensemble of each family's best regressor and with each base model."""
    datasets = _build_cohort_datasets(spark, data_dir)
    model = _get_searched_model(datasets, Target.OCCUPIED, BEST_OF_FAMILY)
    score_by_family = {
        member.family: F.col(member.score_column) for member in model.members
    }
    return model.score(datasets.test, "pred_stacked").select(
        "record_id",
        "occupied",
        score_by_family[LINEAR].alias("pred_linear"),
        score_by_family[FOREST].alias("pred_forest"),
        score_by_family[BOOSTED].alias("pred_boosted"),
        "pred_stacked",
    )


def time_budgeted_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full leaderboard for each target: ten candidates, each with a time limit, and two ensembles."""
    datasets = _build_cohort_datasets(spark, data_dir)
    searches = search_models(datasets.train, list(Target), BUDGETED_SEARCH)
    return union_by_name(
        parallel_map(
            spark, lambda search: build_leaderboard(search, datasets.test), searches
        )
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every training row across all organizations."""
    training_window = replace(MODELING_WINDOW, end=MODELING_WINDOW.cut)
    return validation.predict_out_of_fold_counts(
        build_window_examples(
            *_read_model_inputs(spark, data_dir), cohort=None, window=training_window
        )
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the five-night forecast at three origin dates against the weekly-mean baseline."""
    return training.save_backtest(
        *_read_model_inputs(spark, data_dir), Warehouse.scratch(spark), BACKTEST_ORIGINS
    ).read()


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history of all organizations with a saved and reloaded classifier and regressor."""
    warehouse, (history, observations) = Warehouse.scratch(spark), _read_model_inputs(
        spark, data_dir
    )
    examples = materialize(
        build_examples(apply_by_program(history, actuals), observations)
    )
    training.train_linear_models(examples.filter(in_training()), warehouse.models)
    return training.score_history(examples, warehouse, warehouse.models).read()


def full_night_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of temperature, weekends and bed capacity on the log odds of full occupancy."""
    history, observations = _read_model_inputs(spark, data_dir)
    table = training.save_full_occupancy_odds(
        with_observed_weather(actuals(history), observations), Warehouse.scratch(spark)
    )
    return table.read().select("term", "coefficient", "n_rows")


def occupied_linear_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit program, month and weekday effects to occupied counts and return the actuals with fitted values."""
    labeled_actuals = actuals(read_table(spark, data_dir, "shelter_nights")).filter(
        F.col("occupied").isNotNull()
    )
    examples = materialize(
        labeled_actuals.select("record_id", "program_id", "occupancy_date", "occupied")
    )
    return with_fitted_counts(
        examples,
        training.save_program_effects(examples, Warehouse.scratch(spark)).read(),
    )


def _read_model_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "shelter_nights", "weather_history")


def _build_cohort_datasets(spark: SparkSession, data_dir: str) -> training.ModelingSets:
    return training.ModelingSets.build(*_read_model_inputs(spark, data_dir))


def _get_searched_model(
    datasets: training.ModelingSets, target: Target, keep: str | None = None
) -> OccupancyModel:
    """Run the full model search, then save and reload the model named by ``keep`` (default: the best model)."""
    warehouse = Warehouse.scratch(datasets.train.sparkSession)
    training.train(datasets, {target: keep}, warehouse)
    return OccupancyModel.load(warehouse.models, target)


def _get_best_per_family(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    datasets = _build_cohort_datasets(spark, data_dir)
    (search,) = search_models(datasets.train, [target])
    return get_best_per_family(build_leaderboard(search, datasets.test))


def _actual_label_column() -> Column:
    return full_label(F.col("occupancy_rate")).alias("fully_occupied")
