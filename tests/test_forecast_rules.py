"""Tests for forecast pre- and post-processing against hand-computed results: rolling means, filters, weather imputation and capping."""

import pytest

from nightcast.plans import features, history, modeling, predictions, weather
from nightcast.settings import ModelingWindow
from tests.building import nov_timestamp, nov_date
from tests.comparing import collect_sorted


def _make_shelter_nights(make, *rows: dict):
    defaults = dict(
        pkey="a",
        program_id=1,
        location_id=1,
        model_cohort_adj=1,
        extract_date=nov_timestamp(20),
    )
    return make.table(
        "shelter_nights",
        *({**defaults, "record_id": n, **row} for n, row in enumerate(rows))
    )


def test_clean_actuals_keeps_latest_version_even_if_null(make):
    df = _make_shelter_nights(
        make,
        dict(occupancy_date=nov_date(1), occupied=1),
        dict(occupancy_date=nov_date(1), location_city="\xa0Vale\t"),
        dict(occupancy_date=nov_date(1), occupied=3, extract_date=nov_timestamp(2)),
    )
    cleaned_df = history.clean_actuals(df.union(df))
    assert collect_sorted(
        cleaned_df, "record_id", "occupied", "location_city", "n_versions"
    ) == [(1, None, "Vale", 3)]


def test_correction_updates_cohort_membership(make):
    versions = [("1-a", 1), ("1-a", 9), ("9-b", 9), ("9-b", 1), ("8-c", 8)]
    df = _make_shelter_nights(
        make,
        *(
            dict(pkey=pkey, organization_id=org_id, occupancy_date=nov_date(1))
            for pkey, org_id in versions
        )
    )
    window = ModelingWindow(nov_date(1), nov_date(1), nov_date(1))
    assert collect_sorted(
        modeling.build_window_examples(df, make.table("weather_history"), [1], window),
        "pkey",
    ) == [("9-b",)]


def test_missing_dates_reduce_trailing_window_row_count(make):
    occupied_by_day = {1: 10, 2: None, 7: 20, 8: 40}
    df = _make_shelter_nights(
        make,
        *(
            dict(occupancy_date=nov_date(day), occupied=count)
            for day, count in occupied_by_day.items()
        )
    )
    means = collect_sorted(
        features.compute_trailing_means(df),
        "occupancy_date",
        "n_nights",
        "avg_occupied_l7d",
    )
    assert means == [
        (nov_date(1), 1, 10),
        (nov_date(2), 2, 10),
        (nov_date(7), 3, 15),
        (nov_date(8), 3, 30),
    ]
    assert collect_sorted(history.find_reporting_gaps(df)) == [
        (1, nov_date(3), nov_date(6), 4)
    ]


def test_horizon_features_include_only_keys_reported_in_last_week(make):
    df = _make_shelter_nights(
        make,
        dict(occupancy_date=nov_date(8), occupied=4),
        dict(pkey="closed", occupancy_date=nov_date(1)),
    )
    horizon_rows = collect_sorted(
        features.build_horizon_features(df),
        "pkey",
        "occupancy_date",
        "avg_occupied_l7d",
    )
    assert horizon_rows == [("a", nov_date(day), 4) for day in range(9, 14)]
    assert (
        collect_sorted(features.build_horizon_features(_make_shelter_nights(make)))
        == []
    )


def test_reused_location_name_starts_new_period(make):
    names_by_day = {1: None, 2: "Inn", 5: "Inn", 6: "inn", 7: "Inn"}
    df = _make_shelter_nights(
        make,
        *(
            dict(occupancy_date=nov_date(day), location_name=name)
            for day, name in names_by_day.items()
        )
    )
    assert collect_sorted(
        history.find_location_name_periods(df).drop("location_id")
    ) == [
        (1, None, nov_date(1), nov_date(1), 1, False),
        (2, "Inn", nov_date(2), nov_date(5), 2, False),
        (3, "inn", nov_date(6), nov_date(6), 1, False),
        (4, "Inn", nov_date(7), nov_date(7), 1, True),
    ]


def test_drops_keys_with_more_rows_than_horizon_days(make):
    row_counts = {"kept": 5, "renamed": 6, None: 2}
    rows = [
        dict(pkey=pkey, occupancy_date=nov_date(15 + day))
        for pkey, count in row_counts.items()
        for day in range(count)
    ]
    filtered_df = features.drop_renamed_locations(
        make.table("forecast_features", *rows, *rows)
    )
    assert collect_sorted(filtered_df.groupBy("pkey").count()) == [
        ("kept", 5),
        (None, 2),
    ]


def test_missing_weather_is_imputed_with_city_means(make):
    forecasts_df = make.frame(
        "city_key bigint, forecast_date date, temp_min double, temp_max double, temp_avg double, fetched_at timestamp",
        (1, nov_date(14), 0, 0, 0, nov_timestamp(10)),
        (1, nov_date(15), 10, 20, 15, nov_timestamp(11)),
        (1, nov_date(15), 90, 90, 90, nov_timestamp(12)),
        (1, nov_date(16), None, 90, 90, nov_timestamp(12)),
        (1, nov_date(20), 30, 40, 35, nov_timestamp(15)),
    )
    city_dates = [
        (1, nov_date(15)),
        (1, nov_date(16)),
        (1, nov_date(17)),
        (1, nov_date(17)),
        (2, nov_date(15)),
        (None, nov_date(15)),
    ]
    nights_df = make.frame("city_key bigint, occupancy_date date", *city_dates)
    assert collect_sorted(
        weather.build_nightly_weather(nights_df, forecasts_df, nov_date(15)).drop(
            "temp_max", "temp_avg"
        )
    ) == [
        ("all", 1, nov_date(15), 10, "forecast"),
        ("all", 1, nov_date(16), 20, "imputed"),
        ("all", 1, nov_date(17), 20, "imputed"),
        ("all", 2, nov_date(15), None, "missing"),
        ("last", 1, nov_date(15), 10, "forecast"),
        ("last", 1, nov_date(16), None, "missing"),
        ("last", 1, nov_date(17), 20, "imputed"),
        ("last", 2, nov_date(15), None, "missing"),
    ]
    with pytest.raises(ValueError, match="fill modes"):
        weather.build_nightly_weather(nights_df, forecasts_df, nov_date(15), ["first"])


def test_postprocessing_reconciles_predictions_with_capacity(make):
    # Inputs: capacity, score, classifier label. Outputs: occupied, available, rate, count-based label, match flag.
    cases = [
        (70, 73.2, "Yes", 70, 0, 1.0, "Yes", "Match"),
        (70, 63.0, "Yes", 63, 7, 0.9, "No", "No Match"),
        (2.5, 2.5, "No", 2, 0.5, 0.8, "No", "Match"),
        (70, None, "No", None, None, None, "Yes", "No Match"),
        (None, 10, "No", 10, None, None, "Yes", "No Match"),
        (0, 2, None, 0, 0, None, "Yes", "Match"),
    ]
    input_columns = ("pred_capacity_actual", "occupied_score", "pred_fully_occupied")
    output_columns = (
        "pred_occupied_adj",
        "pred_available",
        "pred_occupancy_rate_adj",
        "pred_fully_occupied_adj",
        "flag",
    )
    raw_df = make.table(
        "model_predictions",
        *(
            dict(zip(input_columns, case), prediction_id=n)
            for n, case in enumerate(cases)
        )
    )
    assert [
        row[1:]
        for row in collect_sorted(
            predictions.postprocess_predictions(raw_df),
            "prediction_id",
            *input_columns,
            *output_columns
        )
    ] == cases


@pytest.mark.parametrize("hot_key_rows", [2, 100])
def test_revisions_are_ordered_by_run_time_not_upload_order(make, hot_key_rows):
    uploads = [
        ("a", 12, 50),
        ("a", 12, 14),
        ("a", 13, 11),
        ("a", 11, 10),
        ("a", 14, None),
        ("b", 11, 5),
        (None, 11, 1),
    ]
    rows = (
        dict(
            prediction_id=n,
            pkey=pkey,
            occupancy_date=nov_date(15),
            pred_ts=nov_timestamp(day),
            occupied_score=score,
        )
        for n, (pkey, day, score) in enumerate(uploads)
    )
    assert collect_sorted(
        predictions.compute_revisions(
            make.table("model_predictions", *rows), hot_key_rows
        )
    ) == [
        ("a", nov_date(15), 3, 10, 11, 10, 14, 4),
        ("b", nov_date(15), 1, 5, 5, 5, 5, None),
    ]
