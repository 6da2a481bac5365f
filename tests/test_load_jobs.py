"""Test that the load jobs neither lose nor duplicate rows when interrupted or rerun, using synthetic feeds."""

import json
from datetime import UTC, date, datetime

import pytest

from nightcast.jobs import corrections, marts, shelter, weather
from nightcast.jobs.log import JobLog
from nightcast.jobs.receipts import get_load_audit_table
from nightcast.plans.accuracy import pair_latest_predictions
from nightcast.plans.features import build_horizon_features
from nightcast.plans.loads import upload_panel
from nightcast.sources.feed import Feed
from tests.building import nov_timestamp, nov_date, stopped_at_write
from tests.comparing import collect_sorted

HEADER = "OCCUPANCY_DATE,PROGRAM_ID,OCCUPIED"
RECORD_COLUMNS = ("occupancy_date", "program_id", "occupied")


@pytest.fixture
def history(make):
    records = [(nov_date(1), 1, 10), (nov_date(2), 1, 11), (nov_date(2), 2, 20)]
    rows = (
        dict(zip(RECORD_COLUMNS, row), record_id=i, extract_date=nov_timestamp(3))
        for i, row in enumerate(records)
    )
    return make.table("shelter_nights", *rows)


@pytest.fixture
def feed(make):
    return make.feed(
        HEADER,
        "2023-11-02,1,12",
        "2023-11-03,1,13",
        "2023-11-03,1,13",
        "never,1,14",
        "cut,off",
    )


def _read_raw_rows(warehouse):
    return collect_sorted(
        shelter.get_raw_table(warehouse, 2023).read(), *RECORD_COLUMNS
    )


def test_appends_only_dates_after_watermark(make, feed, history, warehouse):
    first_entry = shelter.ingest_shelter(
        feed, history, warehouse, 2023, nov_timestamp(4)
    )
    assert (
        str(first_entry)
        == "shelter: done, 2 rows of 22 columns from 2023-11-03 to 2023-11-03"
    )
    assert (
        shelter.ingest_shelter(feed, history, warehouse, 2023, nov_timestamp(4))
        == first_entry
    )
    stale_entry = shelter.ingest_shelter(
        feed, history, warehouse, 2023, nov_timestamp(5)
    )
    assert (stale_entry.status, stale_entry.detail) == ("no_new_data", None)

    shelter.ingest_shelter(
        make.feed(HEADER, "2023-11-03,1,99", "2023-11-04,1,14"),
        history,
        warehouse,
        2023,
        nov_timestamp(6),
    )
    assert _read_raw_rows(warehouse) == [
        (nov_date(3), 1, 13),
        (nov_date(3), 1, 13),
        (nov_date(4), 1, 14),
    ]
    assert collect_sorted(JobLog(warehouse).read(), "run_ts", "n_rows") == [
        (nov_timestamp(4), 2),
        (nov_timestamp(5), 0),
        (nov_timestamp(6), 1),
    ]


def test_loads_all_dated_records_without_watermark(make, feed, warehouse):
    assert (
        shelter.ingest_shelter(
            feed, make.table("shelter_nights"), warehouse, 2023, nov_timestamp(4)
        ).n_rows
        == 3
    )


def test_missing_and_empty_resources_are_reported(make, feed, history, warehouse):
    assert (
        shelter.ingest_shelter(feed, history, warehouse, 2022, nov_timestamp(4)).detail
        == "missing_resource"
    )
    assert (
        shelter.ingest_shelter(
            make.feed(HEADER), history, warehouse, 2023, nov_timestamp(5)
        ).detail
        == "empty_resource"
    )
    assert _read_raw_rows(warehouse) == []


@pytest.mark.parametrize(
    ("write", "committed"), [(1, False), (1, True), (2, False), (3, False)]
)
def test_interrupted_load_resumes(feed, history, warehouse, write, committed):
    with stopped_at_write(write, committed):
        shelter.ingest_shelter(feed, history, warehouse, 2023, nov_timestamp(4))
    shelter.ingest_shelter(feed, history, warehouse, 2023, nov_timestamp(4))
    assert _read_raw_rows(warehouse) == [(nov_date(3), 1, 13), (nov_date(3), 1, 13)]
    assert collect_sorted(JobLog(warehouse).read(), "status", "n_rows") == [("done", 2)]


def test_run_timestamp_requires_time_zone(feed, history, warehouse):
    with pytest.raises(ValueError, match="time zone"):
        shelter.ingest_shelter(feed, history, warehouse, 2023, datetime(2023, 11, 4))


def test_repeated_backfill_preserves_later_loads(make, feed, warehouse):
    shelter.backfill(feed, warehouse, {2023: nov_date(2)}, nov_timestamp(4))
    shelter.ingest_shelter(
        feed, make.table("shelter_nights"), warehouse, 2023, nov_timestamp(5)
    )
    assert (
        shelter.backfill(feed, warehouse, {2023: nov_date(2)}, nov_timestamp(6)) == []
    )
    assert _read_raw_rows(warehouse) == [
        (nov_date(2), 1, 12),
        (nov_date(3), 1, 13),
        (nov_date(3), 1, 13),
    ]


def test_every_line_is_either_quarantined_or_valid(feed, warehouse):
    quarantine_table, valid_table = shelter.quarantine_invalid_lines(feed, warehouse)
    assert collect_sorted(quarantine_table.read(), "line_id", "reason") == [
        (4, "bad_date"),
        (5, "bad_shape"),
    ]
    assert collect_sorted(valid_table.read(), "line_id") == [(1,), (2,), (3,)]


def test_reload_overwrites_entire_dates_after_interruption(feed, history, warehouse):
    with stopped_at_write(2, committed=False):
        corrections.overwrite_nights(feed.current_csv(2023), history, warehouse)
    for _ in range(2):
        table = corrections.overwrite_nights(feed.current_csv(2023), history, warehouse)
        assert collect_sorted(table.read(), *RECORD_COLUMNS, "reloaded") == [
            (nov_date(1), 1, 10, False),
            (nov_date(2), 1, 12, True),
            (nov_date(3), 1, 13, True),
            (nov_date(3), 1, 13, True),
        ]


def test_merge_is_idempotent(make, history, warehouse):
    feed = make.feed(
        HEADER,
        "2023-11-01,1,10",
        "2023-11-02,1,12",
        "2023-11-02,1,",
        "2023-11-03,1,13",
        "2023-11-03,,1",
    )
    with stopped_at_write(2, committed=False):
        corrections.merge_corrections(
            feed.current_csv(2023), history, warehouse, nov_timestamp(4)
        )
    for run_ts in (nov_timestamp(4), nov_timestamp(5)):
        table = corrections.merge_corrections(
            feed.current_csv(2023), history, warehouse, run_ts
        )
        assert collect_sorted(
            table.read(), *RECORD_COLUMNS, "extract_date", "last_action"
        ) == [
            (nov_date(1), 1, 10, nov_timestamp(3), "unchanged"),
            (nov_date(2), 1, None, nov_timestamp(4), "updated"),
            (nov_date(2), 2, 20, nov_timestamp(3), "unchanged"),
            (nov_date(3), 1, 13, nov_timestamp(4), "inserted"),
        ]


def test_category_codes_are_stable_across_runs(make, warehouse):
    existing_codes = [
        ("Adults", 2),
        ("Adults", 3),
        (None, 7),
        ("Youth", None),
        ("Gone", None),
    ]
    history = make.table(
        "shelter_nights",
        *(dict(sector=text, sector_id=code) for text, code in existing_codes),
    )
    marts.assign_category_codes(
        history, make.feed("SECTOR", "adults", "Youth", "Adults").records(), warehouse
    )
    codes = marts.assign_category_codes(
        history, make.feed("SECTOR", "Couples", "adults").records(), warehouse
    )
    assert collect_sorted(codes.read(), "code", "category_text", "is_new") == [
        (2, "Adults", False),
        (8, "Youth", True),
        (9, "adults", True),
        (10, "Couples", True),
    ]


def test_newly_loaded_dates_extend_history(feed, history, warehouse):
    shelter.backfill(feed, warehouse, {2023: None}, nov_timestamp(4))
    extended_df = marts.read_extended_history(history, warehouse, 2023)
    assert collect_sorted(extended_df.distinct(), *RECORD_COLUMNS) == [
        (nov_date(1), 1, 10),
        (nov_date(2), 1, 11),
        (nov_date(2), 2, 20),
        (nov_date(3), 1, 13),
    ]


def test_weather_response_is_loaded_exactly_once(make, warehouse):
    payload = json.dumps({"DailyForecasts": [{"Date": "2023-11-05T07:00:00Z"}, {}]})
    responses = [
        dict(response_id=i, status_code=code, payload=payload)
        for i, code in enumerate([200, 401, 200])
    ]
    with stopped_at_write(1, committed=True):
        weather.ingest_weather(
            make.table("weather_responses", *responses[:2]), warehouse, nov_timestamp(4)
        )
    entry = weather.ingest_weather(
        make.table("weather_responses", *responses[:2]), warehouse, nov_timestamp(4)
    )
    assert (entry.n_rows, entry.min_date, entry.detail) == (
        2,
        nov_date(5),
        "http_error=1",
    )

    assert (
        weather.ingest_weather(
            make.table("weather_responses", *responses), warehouse, nov_timestamp(5)
        ).n_rows
        == 2
    )
    forecast_df = weather.get_forecast_table(warehouse).read()
    assert collect_sorted(forecast_df, "response_id", "day_no") == [
        (0, 1),
        (0, 2),
        (2, 1),
        (2, 2),
    ]
    for _ in range(2):
        log = weather.log_extracts(
            make.table("weather_responses", *responses), warehouse
        )
        assert collect_sorted(log.read(), "response_id") == [(0,), (2,)]


@pytest.mark.parametrize("archived_on", [2, 3])
def test_each_date_is_stored_once_across_year_boundary(make, warehouse, archived_on):
    def run_ingest(day: date, **files: list[str]) -> None:
        metadata = dict(
            file_format="csv", last_modified=day, header_line="OCCUPANCY_DATE"
        )
        resources = [
            dict(metadata, resource_id=i, resource_name=name)
            for i, name in enumerate(files)
        ]
        lines = [
            dict(resource_id=i, line_text=line)
            for i, dates in enumerate(files.values())
            for line in dates
        ]
        feed = Feed(
            make.table("feed_resources", *resources), make.table("feed_lines", *lines)
        )
        run_ts = datetime(day.year, day.month, day.day, 14, tzinfo=UTC)
        shelter.ingest_shelter(
            feed, make.table("shelter_nights"), warehouse, day.year, run_ts
        )

    december = ["2023-12-29", "2023-12-30", "2023-12-31"]
    january = ["2024-01-01", "2024-01-02"]
    run_ingest(date(2023, 12, 31), current=december[:1])
    run_ingest(date(2024, 1, 1), current=december[:2])
    for day in (2, 3):
        run_ingest(
            date(2024, 1, day),
            current=january[: day - 1],
            **({"of_2023": december} if day >= archived_on else {}),
        )
    stored_rows = collect_sorted(
        shelter.read_raw_records(warehouse, 2024), "occupancy_date"
    )
    assert [
        str(occupancy_date) for (occupancy_date,) in stored_rows
    ] == december + january


def test_history_and_merge_both_keep_last_line_per_key(make, history, warehouse):
    feed = make.feed(
        HEADER,
        *(
            f"2023-11-03,{program},{count}"
            for count in (7, 9, 8)
            for program in range(12)
        ),
    )
    shelter.ingest_shelter(feed, history, warehouse, 2023, nov_timestamp(4))
    extended_df = marts.read_extended_history(history, warehouse, 2023)
    merged_df = corrections.merge_corrections(
        feed.current_csv(2023), history, warehouse, nov_timestamp(4)
    ).read()
    assert collect_sorted(extended_df, *RECORD_COLUMNS) == collect_sorted(
        merged_df, *RECORD_COLUMNS
    ) and collect_sorted(merged_df, *RECORD_COLUMNS)[-1] == (nov_date(3), 11, 8)
    assert collect_sorted(extended_df, "record_id") == list(zip(range(15)))


def test_correction_propagates_to_weekly_mean_and_accuracy(make, warehouse):
    records = (
        dict(record_id=day, occupancy_date=nov_date(day), occupied=10 * day)
        for day in (1, 2, 9)
    )
    history = make.table(
        "shelter_nights",
        *(
            dict(row, pkey="a", program_id=1, extract_date=nov_timestamp(20))
            for row in records
        ),
    )
    forecast = dict(
        prediction_id=1,
        pkey="a",
        occupancy_date=nov_date(1),
        occupied_score=12.0,
        pred_ts=nov_timestamp(1),
    )
    predictions = make.table("model_predictions", forecast)
    feed = make.feed(
        HEADER,
        "2023-11-01,1,99",
        "2023-11-01,1,14",
        "2023-11-02,1,20",
        "2023-11-02,2,5",
    )

    def restate(run_ts: datetime) -> list[tuple]:
        restated_df = corrections.restate(
            feed, history, predictions, warehouse, run_ts, nov_date(1)
        )
        mean_cols = ("old_avg_occupied_l7d", "avg_occupied_l7d")
        error_cols = ("old_forecast_error", "forecast_error")
        return collect_sorted(restated_df, "cause", *mean_cols, *error_cols)

    with stopped_at_write(2, committed=True):
        restate(nov_timestamp(10))
    expected = [
        ("inserted", None, 5, None, None),
        ("same_week", 15, 17, None, None),
        ("updated", 10, 14, 2, -2),
    ]
    assert (
        restate(nov_timestamp(10)) == restate(nov_timestamp(10)) == expected
        and restate(nov_timestamp(11)) == []
    )

    corrected_df = marts.read_extended_history(history, warehouse, 2023).filter(
        "occupancy_date < '2023-11-09'"
    )
    assert collect_sorted(
        build_horizon_features(corrected_df, horizon=1),
        "program_id",
        "avg_occupied_l7d",
    ) == [(1, 17), (2, 5)]
    assert collect_sorted(
        pair_latest_predictions(predictions, corrected_df, nov_date(1)), "occupied"
    ) == [(14,)]


def test_load_writes_one_audit_record_per_city_after_interruption(
    make, history, warehouse
):
    feed = make.feed(
        "OCCUPANCY_DATE,CITY_KEY",
        "23-11-03,1",
        "23-11-03,1",
        "23-11-04,1",
        "23-11-04,",
        "23-11-04,2",
    )
    with stopped_at_write(1, committed=True):
        shelter.ingest_shelter(feed, history, warehouse, 2023, nov_timestamp(5))
    for run_ts in (nov_timestamp(5), nov_timestamp(5), nov_timestamp(6)):
        shelter.ingest_shelter(feed, history, warehouse, 2023, run_ts)

    failure_times = {1: nov_timestamp(5), 2: nov_timestamp(6)}
    failed_job = dict(job_id="z", upload_job="shelter", job_status="FAILED")
    existing_jobs = (
        dict(failed_job, city_key=city, creation_ms=f"{ts.timestamp():.0f}000")
        for city, ts in failure_times.items()
    )
    panel_df = upload_panel(
        make.table("upload_jobs", *existing_jobs),
        get_load_audit_table(warehouse).read(),
    )
    assert collect_sorted(panel_df.drop("job_id", "upload_job")) == [
        (
            1,
            2,
            "DONE",
            nov_timestamp(5),
            nov_timestamp(5),
            True,
            3,
            nov_date(3),
            nov_date(4),
        ),
        (2, 2, "FAILED", nov_timestamp(6), nov_timestamp(5), False, None, None, None),
    ]
