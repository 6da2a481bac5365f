"""Test the model queries on the provided tables for row coverage and accuracy on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from nightcast.queries import forecasts, models
from nightcast.queries.shared_sql import ACTUALS, IN_COHORT, TRAINING_PERIOD
from tests.comparing import connect_duckdb

# Minimum acceptable classifier AUC, and maximum acceptable regressor error relative to a mean-prediction baseline.
MIN_AUC = 0.7
MAX_RELATIVE_ERROR = 0.5


@pytest.fixture(scope="module")
def run(spark, medium_data):
    return lambda query: query(spark, medium_data).toArrow().to_pandas()


@pytest.fixture(scope="module")
def actuals(medium_data) -> pd.DataFrame:
    sql = f"""WITH {ACTUALS}
        SELECT record_id, pkey, program_id, occupancy_date, occupied, (occupancy_rate = 100)::DOUBLE AS is_full,
            coalesce({IN_COHORT}, false) AS in_cohort, {TRAINING_PERIOD} AS in_training,
            occupancy_date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30' AS in_test
        FROM actuals"""
    return connect_duckdb(medium_data).sql(sql).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def train(actuals) -> pd.DataFrame:
    return actuals.query("in_cohort and in_training")


@pytest.fixture(scope="module")
def test(actuals) -> pd.DataFrame:
    return actuals.query("in_cohort and in_test")


def _check_and_join_seen_programs(
    result: pd.DataFrame, expected_df: pd.DataFrame, train_df: pd.DataFrame
) -> pd.DataFrame:
    """Assert that ``result`` and ``expected_df`` have the same record IDs, then join them for programs seen in training."""
    assert sorted(result.record_id) == sorted(expected_df.record_id)
    return expected_df[expected_df.program_id.isin(train_df.program_id)].merge(
        result, on="record_id", suffixes=("", "_returned")
    )


def _auc(df: pd.DataFrame) -> float:
    labelled = df.dropna(subset="is_full")
    ranks = labelled.prob_yes.rank()
    n_full = labelled.is_full.sum()
    return (ranks[labelled.is_full == 1].mean() - (n_full + 1) / 2) / (
        len(labelled) - n_full
    )


def _relative_error(
    predicted: pd.Series, actual: pd.Series, train_df: pd.DataFrame
) -> float:
    return (predicted - actual).abs().mean() / (
        train_df.occupied.mean() - actual
    ).abs().mean()


def test_full_classifier(run, train, test):
    result = run(models.train_full_classifier)
    assert _auc(_check_and_join_seen_programs(result, test, train)) >= MIN_AUC
    assert result.prob_yes.between(0, 1).all() and np.allclose(
        result.prob_yes + result.prob_no, 1
    )
    probs_by_label = result.groupby("pred_fully_occupied").prob_yes
    assert probs_by_label.max()["No"] < probs_by_label.min()["Yes"]


def test_occupied_regressor(run, train, test):
    result = run(models.train_occupied_regressor)
    seen_df = _check_and_join_seen_programs(result, test, train)
    assert (
        _relative_error(seen_df.occupied_score, seen_df.occupied, train)
        <= MAX_RELATIVE_ERROR
    )
    assert (
        np.isfinite(result.occupied_score).all()
        and (result.pred_occupied == np.rint(result.occupied_score)).all()
    )


def test_stacked_classifier(run, train, test):
    result = run(models.stacked_classifier_all_models)
    base_probs = np.stack(result.base_probs)
    assert _auc(_check_and_join_seen_programs(result, test, train)) >= MIN_AUC
    assert (
        base_probs.shape[1] == 10
        and ((base_probs >= 0) & (base_probs <= 1)).all()
        and result.prob_yes.between(0, 1).all()
    )


def test_stacked_regressor(run, train, test):
    result = run(models.stacked_regressor_best_of_family)
    seen_df = _check_and_join_seen_programs(result, test, train)
    assert (
        _relative_error(seen_df.pred_stacked, seen_df.occupied, train)
        <= MAX_RELATIVE_ERROR
    )
    design = (
        result[["pred_linear", "pred_forest", "pred_boosted"]]
        .assign(intercept=1)
        .to_numpy()
    )
    assert np.allclose(
        design @ np.linalg.lstsq(design, result.pred_stacked)[0], result.pred_stacked
    )


def test_classifier_leaderboard(run, train, test):
    leaderboard = run(models.classifier_leaderboard).sort_values("model_rank")
    assert sorted(leaderboard.family) == [
        "boosted_trees",
        "linear",
        "random_forest",
    ] and list(leaderboard.model_rank) == [1, 2, 3]
    assert set(zip(leaderboard.n_train, leaderboard.n_test)) == {
        (train.is_full.count(), test.is_full.count())
    }
    fold_aucs = np.stack(leaderboard.fold_auc)
    assert fold_aucs.shape == (3, 5) and np.allclose(
        [fold_aucs.mean(1), fold_aucs.std(1, ddof=1)],
        [leaderboard.cv_auc, leaderboard.cv_auc_sd],
    )
    assert (
        leaderboard.cv_auc.is_monotonic_decreasing
        and leaderboard.cv_auc.max() >= MIN_AUC
    )


def test_regressor_leaderboard(run, train, test):
    leaderboard = run(models.regressor_leaderboard).sort_values("model_rank")
    assert set(zip(leaderboard.n_train, leaderboard.n_test)) == {
        (train.occupied.count(), test.occupied.count())
    }
    assert np.allclose(leaderboard.baseline_rmse, train.occupied.std(ddof=0))
    assert (
        leaderboard.cv_rmse.is_monotonic_increasing
        and leaderboard.cv_rmse.min()
        < MAX_RELATIVE_ERROR * leaderboard.baseline_rmse.min()
    )


def test_full_search_ranks_ten_models_and_two_ensembles(spark, small_data):
    leaderboards = (
        models.time_budgeted_model_search(spark, small_data)
        .toArrow()
        .to_pandas()
        .sort_values("model_rank")
    )
    full, occupied = (
        leaderboards[leaderboards.target == target] for target in ("full", "occupied")
    )
    assert list(full.model_rank) == list(occupied.model_rank) == list(range(1, 13))
    assert (
        full.cv_score.is_monotonic_decreasing
        and occupied.cv_score.is_monotonic_increasing
    )
    assert (
        leaderboards.family == "stacked_ensemble"
    ).sum() == 4 and leaderboards.test_score.notna().all()


def test_out_of_fold_predictions(run, actuals):
    result = run(models.out_of_fold_predictions)
    train_df = actuals.query("in_training").dropna(subset="occupied")
    assert (
        sorted(result.record_id) == sorted(train_df.record_id)
        and np.isfinite(result.oof_occupied).all()
    )
    assert (
        _relative_error(result.oof_occupied, result.occupied, train_df)
        <= MAX_RELATIVE_ERROR
    )
    assert result.fold.value_counts(normalize=True)[range(5)].between(0.17, 0.23).all()


def test_rolling_origin_backtest(run, actuals):
    result = run(models.rolling_origin_backtest)
    labelled_df = actuals.dropna(subset="occupied")
    first_origin_df = result[result.origin == date(2023, 6, 30)]
    prior_week_df = labelled_df[
        labelled_df.occupancy_date.between(date(2023, 6, 24), date(2023, 6, 30))
    ]
    assert (
        len(first_origin_df)
        == labelled_df.occupancy_date.between(date(2023, 7, 1), date(2023, 7, 5)).sum()
    )
    assert np.allclose(
        first_origin_df.baseline_occupied,
        first_origin_df.pkey.map(prior_week_df.groupby("pkey").occupied.mean()),
        equal_nan=True,
    )
    assert result.origin.nunique() == 3 and (result.pred_occupied % 1 == 0).all()
    with_baseline_df = result.dropna(subset="baseline_occupied")
    assert (
        _relative_error(
            with_baseline_df.pred_occupied,
            with_baseline_df.occupied,
            actuals.query("in_training"),
        )
        <= MAX_RELATIVE_ERROR
    )


def test_saved_model_scoring(run, actuals):
    result = run(models.saved_model_scoring)
    train_df = actuals.query("in_training")
    seen_df = _check_and_join_seen_programs(result, actuals, train_df)
    assert (
        seen_df.seen_program.all()
        and result.seen_program.sum() == len(seen_df)
        and result.notna().all(axis=None)
    )
    test_df = seen_df.query("in_test")
    assert (
        _relative_error(test_df.pred_occupied, test_df.occupied, train_df)
        <= MAX_RELATIVE_ERROR
    )
    assert _auc(test_df) >= MIN_AUC


def test_coefficient_fits(run, actuals):
    assert (
        run(models.full_night_logistic_fit).set_index("term").coefficient["temp_avg"]
        < 0
    )
    fitted_df = run(models.occupied_linear_effects_fit)
    assert len(fitted_df) == actuals.occupied.count()
    assert fitted_df.fitted_occupied.mean() == pytest.approx(actuals.occupied.mean())


def test_nightly_forecast(run, train, medium_data):
    features_sql = """SELECT * FROM (SELECT DISTINCT * FROM forecast_features WHERE organization_id IN (1, 15, 6))
        QUALIFY count(*) OVER (PARTITION BY pkey) <= 5"""
    features_df = (
        connect_duckdb(medium_data).sql(features_sql).to_arrow_table().to_pandas()
    )
    result = run(forecasts.nightly_forecast)
    joined_df = result.merge(features_df, on=["pkey", "occupancy_date", "program_id"])
    assert len(result) == len(features_df) == len(joined_df)
    assert (
        result[["pred_occupied", "pred_fully_occupied", "prob_yes"]]
        .notna()
        .all(axis=None)
    )
    assert np.array_equal(
        joined_df.pred_occupied_adj,
        np.fmin(joined_df.pred_occupied, joined_df.avg_capacity_actual_l7d),
    )
    assert set(result.pred_time) == {"2023-11-15 09:05 AM"}
    seen_df = joined_df[joined_df.program_id.isin(train.program_id)]
    assert (
        _relative_error(seen_df.pred_occupied, seen_df.avg_occupied_l7d, train)
        <= MAX_RELATIVE_ERROR
    )


def test_forecast_is_scored_by_both_reloaded_ensembles(run, train):
    result = run(forecasts.stacked_ensemble_forecast)
    base_probs = np.stack(result.base_probs)
    base_scores = np.stack(result.base_scores)
    assert base_probs.shape[1] == 10 and ((base_probs >= 0) & (base_probs <= 1)).all()
    design = np.column_stack([base_scores, np.ones(len(base_scores))])
    assert base_scores.shape[1] == 3
    assert np.allclose(
        design @ np.linalg.lstsq(design, result.occupied_score)[0],
        result.occupied_score,
    )
    seen_df = result[result.program_id.isin(train.program_id)]
    assert (
        _relative_error(seen_df.occupied_score, seen_df.avg_occupied_l7d, train)
        <= MAX_RELATIVE_ERROR
    )
