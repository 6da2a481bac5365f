"""Test query plans against hand-computed results, using synthetic data with nulls, ties and duplicates."""

from datetime import date, timedelta

import pytest
from nightcast.ml.levels import count_unseen_levels
from nightcast.plans import (
    accuracy,
    features,
    geocode,
    loads,
    modeling,
    predictions,
    profiling,
    weather,
)
from tests.building import nov_timestamp, nov_date
from tests.comparing import collect_sorted


def table(make, name: str, columns: str, *rows: tuple):
    return make.table(
        name, *(dict(zip(columns.split(), row, strict=True)) for row in rows)
    )


@pytest.fixture(scope="module")
def history(make):
    """Occupancy history: record 1 is duplicated, record 2 corrects it in the same load, and record 4 arrives late."""
    columns = """record_id pkey occupancy_date extract_date organization_id location_id program_id occupied
        capacity_actual occupancy_rate model_cohort_adj"""
    duplicate_row = (1, "a", nov_date(1), nov_timestamp(3), 1, 10, 100, 4, 10, 40, 1)
    return table(
        make,
        "shelter_nights",
        columns,
        duplicate_row,
        duplicate_row,
        (2, "a", nov_date(1), nov_timestamp(3), 1, 10, 100, 10, 10, 100, 1),
        (3, "a", nov_date(2), nov_timestamp(3), 1, None, 100, 6, 10, None, 1),
        (4, "b", nov_date(1), nov_timestamp(9), 2, 20, 200, None, 5, None, None),
        (5, "c", nov_date(8), nov_timestamp(9), 3, 30, 300, 2, 0, 50, 0),
    )


@pytest.fixture(scope="module")
def forecasts(make):
    """Model predictions: 1 is duplicated, 2 has the same timestamp as 1, and 4 has a null key and score."""
    columns = "prediction_id pkey occupancy_date pred_ts occupied_score pred_capacity_actual pred_fully_occupied"
    duplicate_row = (1, "a", nov_date(1), nov_timestamp(1), 12.5, 10, "No")
    other_rows = [
        (2, "a", nov_date(1), nov_timestamp(1), 8.5, 10, "No"),
        (3, "a", nov_date(2), nov_timestamp(2), 9, 10, "Yes"),
    ]
    unscored_row = (4, None, nov_date(2), nov_timestamp(2), None, 5, None)
    return table(
        make,
        "model_predictions",
        columns,
        duplicate_row,
        duplicate_row,
        *other_rows,
        unscored_row
    )


@pytest.fixture(scope="module")
def receipts(make):
    noon_ms = int(nov_timestamp(1, 16).timestamp()) * 1000
    rows = [
        ("a", "DONE", str(noon_ms), str(noon_ms + 250)),
        ("b", None, str(noon_ms), "soon"),
        ("c", "DONE", None, None),
    ]
    return table(make, "upload_jobs", "job_id job_status creation_ms start_ms", *rows)


@pytest.fixture(scope="module")
def delivered(make):
    """Forecast features: key ``a`` has five nights plus a duplicate; the null key has six rows due to a location rename."""
    rows = [("a", nov_date(day), 1, "Inn", 100) for day in (1, 1, 2, 3, 4, 5)]
    rows += [
        (None, nov_date(day), 1, name, 90)
        for day in (1, 2, 3)
        for name in ("Old", None)
    ]
    columns = "pkey occupancy_date organization_id location_name avg_occupancy_rate_l7d"
    return table(
        make, "forecast_features", columns, *rows, ("z", nov_date(1), 2, "Z", None)
    )


@pytest.fixture(scope="module")
def observations(make):
    rows = [
        (1, 7, nov_date(2), 30),
        (1, 7, nov_date(2), 30),
        (2, 7, nov_date(2), 50),
        (3, 7, nov_date(2), 9999.9),
        (1, 7, nov_date(3), None),
    ]
    return table(
        make, "weather_history", "station_id city_key observed_date temp_avg", *rows
    )


@pytest.fixture(scope="module")
def fetched(make):
    rows = [
        (7, nov_date(2), nov_timestamp(1), temp_avg) for temp_avg in (43, 43, 39, None)
    ]
    rows += [(7, nov_date(2), nov_timestamp(2), 30), (7, None, nov_timestamp(1), 1)]
    return table(
        make, "weather_forecasts", "city_key forecast_date fetched_at temp_avg", *rows
    )


def test_summarize_loads(history):
    columns = (
        "extract_date",
        "n_rows",
        "n_repeats",
        "min_date",
        "max_date",
        "prior_watermark",
        "n_late",
    )
    assert collect_sorted(loads.summarize_loads(history), *columns) == [
        (nov_timestamp(3), 4, 1, nov_date(1), nov_date(2), None, 0),
        (nov_timestamp(9), 2, 0, nov_date(1), nov_date(8), nov_date(2), 1),
    ]


def test_format_upload_receipts(receipts):
    assert collect_sorted(
        loads.format_upload_receipts(receipts),
        "job_id",
        "started_ts",
        "creation_time",
        "wait_ms",
    ) == [
        (
            "a",
            nov_timestamp(1, 16) + timedelta(milliseconds=250),
            "2023-11-01 12:00 PM",
            250,
        ),
        ("b", None, "2023-11-01 12:00 PM", None),
        ("c", None, None, None),
    ]


def test_get_latest_uploads(receipts):
    assert collect_sorted(loads.get_latest_uploads(receipts)) == [
        (None, None, "b", None, nov_timestamp(1, 16), nov_timestamp(1, 16))
    ]


@pytest.mark.parametrize(
    ("mark", "n_new", "status"),
    [
        (None, 3, "new_data"),
        (nov_date(1), 2, "new_data"),
        (nov_date(2), 0, "no_new_data"),
    ],
)
def test_check_feed_freshness(make, mark, n_new, status):
    feed_df = make.feed(
        "OCCUPANCY_DATE", "2023-11-01", "2023-11-02", "2023-11-02", "never", None
    )
    assert collect_sorted(loads.check_feed_freshness(feed_df, mark)) == [
        (1, 4, nov_date(1), nov_date(2), mark, n_new, status)
    ]


def test_profile_nulls(history):
    profile = {
        name: counts
        for name, *counts in collect_sorted(profiling.profile_nulls(history))
    }
    assert profile["occupancy_rate"] == [6, 2, 4, 1]
    assert (profile["occupied"], profile["sector"]) == ([6, 1, 4, 0], [6, 6, 4, 4])


def test_rank_organizations(history):
    ranked_df = profiling.rank_organizations(history, nov_date(1))
    assert collect_sorted(
        ranked_df, "organization_id", "n_locations", "location_rank"
    ) == [(1, 2, 1), (2, 1, 2), (3, 1, 2)]


def test_get_first_forecasts(fetched):
    assert collect_sorted(
        weather.get_first_forecasts(fetched), "fetched_at", "temp_avg", "n_forecasts"
    ) == [(nov_timestamp(1), 39, 4)]


def test_compute_forecast_errors(fetched, observations):
    assert collect_sorted(weather.compute_forecast_errors(fetched, observations)) == [
        (7, 0, 1, 10, -10),
        (7, 1, 2, 2, 1),
    ]


def test_compute_occupancy_by_temperature_band(make, observations):
    rows = [
        (7, nov_date(2), 10, 10, 100),
        (7, nov_date(2), 5, 20, 25),
        (7, nov_date(2), 1, 0, None),
        (7, nov_date(3), 1, 4, None),
    ]
    actuals_df = table(
        make,
        "shelter_nights",
        "city_key occupancy_date occupied capacity_actual occupancy_rate",
        *rows
    )
    bands_df = weather.compute_occupancy_by_temperature_band(actuals_df, observations)
    assert collect_sorted(bands_df) == [(None, 40, 2, 0.5, 1), (None, None, 1, 0.25, 0)]


def test_summarize_splits(history):
    assert collect_sorted(
        modeling.summarize_splits(
            history, modeling.ModelingWindow(nov_date(1), nov_date(2), nov_date(7))
        )
    ) == [
        (1, "train", nov_date(1), nov_date(2), 2, 1, 1, 1, 2, 8),
        (2, "train", nov_date(1), nov_date(1), 1, 1, 0, 1, 0, None),
        (3, "unused", nov_date(8), nov_date(8), 1, 1, 0, 0, 0, 2),
    ]


def test_summarize_run_agreement(forecasts):
    assert collect_sorted(predictions.summarize_run_agreement(forecasts)) == [
        (nov_timestamp(1), 2, nov_date(1), nov_date(1), 1, 1, 0.5),
        (nov_timestamp(2), 2, nov_date(2), nov_date(2), 0, 1, 0.5),
    ]


def test_compute_night_coverage(forecasts):
    assert collect_sorted(
        predictions.compute_night_coverage(forecasts, nov_date(1), horizon=3)
    ) == [
        ("a", 2, [nov_date(3)], nov_timestamp(2)),
        (None, 1, [nov_date(1), nov_date(3)], nov_timestamp(2)),
    ]


def test_flag_renamed_locations(delivered):
    assert collect_sorted(features.flag_renamed_locations(delivered)) == [
        ("a", 5, 0, 5, 1),
        ("z", 1, 0, 1, 1),
        (None, 6, 1, 3, 2),
    ]


def test_select_cohort_features(delivered):
    cohort_rows = collect_sorted(
        features.select_cohort_features(delivered),
        "pkey",
        "occupancy_date",
        "organization_id",
        "occupancy_rate",
    )
    assert cohort_rows == [("a", nov_date(day), "1", "Yes") for day in range(1, 6)]


def test_find_unresolved_addresses(make):
    location_rows = [(1, "Elm"), (1, "Elm"), (2, "Elm"), (3, "Oak"), (None, None)]
    geocoder_rows = [
        ("Elm, NA, NA, NA", 1, None),
        ("Oak, NA, NA, NA", None, None),
        ("Oak, NA, NA, NA", 1, 2),
    ]
    predictions_df = table(
        make, "model_predictions", "location_id location_address", *location_rows
    )
    unresolved_df = geocode.find_unresolved_addresses(
        predictions_df,
        table(make, "geocoder_replies", "address lat lon", *geocoder_rows),
    )
    assert collect_sorted(unresolved_df) == [
        ("Elm, NA, NA, NA", "no_coordinates", 2),
        ("NA, NA, NA, NA", "never_asked", 1),
    ]


def test_compute_weekday_coverage(history):
    assert collect_sorted(accuracy.compute_weekday_coverage(history, nov_date(1))) == [
        ("Thu", 5, 1, 1),
        ("Wed", 4, 2, 3),
    ]


def test_count_unseen_levels(history):
    unseen_df = count_unseen_levels(
        history.filter("record_id >= 3"), history.filter("record_id <= 4")
    )
    assert collect_sorted(unseen_df.filter("predictor = 'location_id'")) == [
        ("location_id", 2, 2, 1, 3, 1)
    ]


def test_compute_nightly_totals(forecasts, history):
    totals_df = accuracy.compute_nightly_totals(
        accuracy.pair_latest_predictions(forecasts, history, nov_date(1))
    )
    assert collect_sorted(totals_df) == [
        (1, nov_date(1), "Room", 1, 8, 10, 2),
        (1, nov_date(2), "Room", 1, 9, 6, 3),
    ]
