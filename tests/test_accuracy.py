"""Tests for forecast accuracy metrics, using a small dataset with hand-computed results."""

import pytest

from nightcast.plans import accuracy
from tests.building import nov_timestamp, nov_date
from tests.comparing import collect_sorted


@pytest.fixture(scope="module")
def history(make):
    columns = (
        "record_id",
        "pkey",
        "occupancy_date",
        "extract_date",
        "occupied",
        "occupancy_rate",
    )
    rows = [
        (1, "a", nov_date(5), nov_timestamp(6), 99, 50),
        (2, "a", nov_date(5), nov_timestamp(7), 10, 100),
        (3, "b", nov_date(5), nov_timestamp(6), None, 80),
        (4, "a", nov_date(1), nov_timestamp(2), 10, 100),
        (5, "never forecast", nov_date(5), nov_timestamp(6), 1, 100),
    ]
    return make.table("shelter_nights", *(dict(zip(columns, row)) for row in rows))


@pytest.fixture(scope="module")
def predictions(make):
    columns = (
        "prediction_id",
        "pkey",
        "occupancy_date",
        "pred_ts",
        "occupied_score",
        "prob_yes",
    )
    rows = [
        (1, "a", nov_date(5), nov_timestamp(5), 14, 1.0),
        (1, "a", nov_date(5), nov_timestamp(5), 14, 1.0),
        # Uploaded later, but predicted on the evening of the 4th in local time.
        (2, "a", nov_date(5), nov_timestamp(5, 1), 6.5, 0.2),
        (3, "b", nov_date(5), nov_timestamp(5), 3, 0.29),
        (4, "a", nov_date(1), nov_timestamp(1), 3, 0.5),
        (5, None, nov_date(5), nov_timestamp(5), 3, 0.5),
    ]
    common_fields = dict(
        pred_capacity_actual=12, avg_occupied_l7d=9, pred_fully_occupied="Yes"
    )
    return make.table(
        "model_predictions", *(dict(zip(columns, row), **common_fields) for row in rows)
    )


@pytest.mark.parametrize("hot_key_rows", [0, 2, 100])
def test_join_actuals_returns_one_row_per_prediction(
    predictions, history, hot_key_rows
):
    joined_df = accuracy.join_actuals(predictions, history, nov_date(2), hot_key_rows)
    assert collect_sorted(
        joined_df,
        "prediction_id",
        "pred_rank",
        "pred_occupied_adj",
        "occupied",
        "has_actual",
    ) == [
        (1, 1, 12, 10, True),
        (2, 2, 6, 10, True),
        (3, 1, 3, None, True),
        (4, 1, 3, None, False),
        (5, 1, 3, None, False),
    ]


def test_lead_time_uses_local_date(predictions, history):
    errors_df = accuracy.compute_error_by_lead_time(
        accuracy.pair_all_predictions(predictions, history, nov_date(2))
    )
    assert collect_sorted(
        errors_df, "lead_days", "n_pairs", "mae", "bias", "baseline_mae"
    ) == [(0, 1, 2, 2, 1), (1, 1, 4, -4, 1)]


def test_metrics_use_only_latest_prediction(predictions, history):
    pairs_df = accuracy.pair_latest_predictions(predictions, history, nov_date(2))
    assert collect_sorted(accuracy.compute_error_by_program(pairs_df)) == [
        ("a", 1, 2, 2, 2, 1)
    ]
    assert collect_sorted(
        accuracy.compute_calibration(pairs_df), "prob_bin", "full_share"
    ) == [(2, 0), (9, 1)]
    assert collect_sorted(
        accuracy.compute_threshold_metrics(pairs_df), "threshold", "precision"
    ) == [(0.29, 0.5), (1, 1)]
    assert collect_sorted(accuracy.compute_confusion_matrices(pairs_df)) == [
        ("classifier", "Yes", "No", 1),
        ("classifier", "Yes", "Yes", 1),
        ("regressor", "No", "No", 1),
        ("regressor", "Yes", "Yes", 1),
    ]


def test_drilldown_includes_dates_with_predictions_or_actuals(predictions, history):
    drilldown_df = accuracy.drilldown(predictions, history, "a", nov_date(2)).select(
        "occupancy_date", "occupied", "n_predictions"
    )
    assert [tuple(row) for row in drilldown_df.collect()] == [
        (nov_date(1), None, 1),
        (nov_date(5), 10, 2),
    ]
