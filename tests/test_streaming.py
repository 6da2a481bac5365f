"""Streams reach the batch result however their rows are cut into files, and after stops and replays."""

from collections import Counter
from contextlib import nullcontext
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightcast.plans.predictions import postprocess_predictions
from nightcast.queries import streams, streams_sql
from nightcast.queries.snapshot import ACCURACY_SINCE
from nightcast.sources.tables import read_table, stream_table
from nightcast.streaming import occupancy, predictions, shelter, weather
from tests.building import (
    nov_timestamp,
    write_input_file,
    nov_date,
    set_mtime,
    stopped_at_write,
)
from tests.comparing import assert_same_result, connect_duckdb, collect_sorted


def _grade(forecasts, history, warehouse):
    return predictions.evaluate_forecasts(forecasts, history, warehouse, ACCURACY_SINCE)


# Per job, the tables that it streams and the statement of what it must arrive at.
JOBS = {
    weather.upsert_freshest: (["weather_responses"], streams_sql.STREAM_WEATHER_UPSERT),
    predictions.track_newest: (
        ["model_predictions"],
        streams_sql.STREAM_LATEST_PREDICTIONS,
    ),
    occupancy.track_last_week: (
        ["shelter_nights"],
        streams_sql.STREAM_TRAILING_FEATURES,
    ),
    occupancy.track_nightly_totals: (
        ["shelter_nights"],
        streams_sql.STREAM_NIGHTLY_OCCUPANCY,
    ),
    _grade: (
        ["model_predictions", "shelter_nights"],
        streams_sql.STREAM_FORECAST_VS_ACTUAL,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_that_was_stopped_twice_reaches_the_batch_result(
    spark, rough_data, warehouse, job
):
    inputs, statement = JOBS[job]

    def run():
        return job(
            *(
                stream_table(spark, rough_data, name, files_per_batch=1)
                for name in inputs
            ),
            warehouse,
        )

    with stopped_at_write(1, committed=True):
        run()
    with stopped_at_write(2, committed=False):
        run()
    stored = run().read()
    expected = connect_duckdb(rough_data).sql(statement).to_arrow_table()
    if job is predictions.track_newest:
        stored = postprocess_predictions(stored)
    assert expected.num_rows > 0
    assert_same_result(stored.select(*expected.column_names), expected)


def test_a_key_remembers_one_week_at_most(spark, small_data, warehouse):
    table = occupancy.track_last_week(
        stream_table(spark, small_data, "shelter_nights"), warehouse
    )
    assert collect_sorted(table.read(), F.max(F.array_size("week"))) == [(7,)]


def test_a_correction_moves_its_key_to_another_total(spark, tmp_path, warehouse):
    for version, organization in enumerate([1, 2]):
        row = dict(
            record_id=version,
            pkey="a",
            occupancy_date=nov_date(1),
            extract_date=nov_timestamp(2 + version),
            occupied=5,
        )
        write_input_file(
            tmp_path, "shelter_nights", [dict(row, organization_id=organization)]
        )
        totals = occupancy.track_nightly_totals(
            stream_table(spark, str(tmp_path), "shelter_nights"), warehouse
        )
        assert collect_sorted(totals.read(), "organization_id", "occupied") == [
            (organization, 5)
        ]


def test_resources_that_land_one_by_one_load_like_all_at_once(
    spark, small_data, tmp_path, warehouse
):
    database = connect_duckdb(small_data)
    lines = pq.read_table(f"{small_data}/feed_lines.parquet")
    in_landing_order = "SELECT resource_id FROM feed_resources ORDER BY last_modified NULLS LAST, resource_id"
    deliveries = [
        lines.filter(pc.field("resource_id") == one)
        for (one,) in database.sql(in_landing_order).fetchall()
    ]

    def run():
        landed = stream_table(spark, str(tmp_path), "feed_lines", files_per_batch=1)
        return shelter.ingest_line_stream(
            landed, read_table(spark, small_data, "feed_resources"), warehouse
        )

    for number, delivery in enumerate(filter(len, deliveries), start=1):
        write_input_file(tmp_path, "feed_lines", delivery)
        with stopped_at_write(1, committed=True) if number == 2 else nullcontext():
            run()
    assert_same_result(
        run().read(), database.sql(streams_sql.STREAM_SHELTER_INGEST).to_arrow_table()
    )


def test_downloads_add_only_their_newer_nights(tmp_path, warehouse):
    folder = tmp_path / "downloads"
    folder.mkdir()

    def download(day: int, nights: range) -> None:
        path = folder / f"feed-{day}.csv"
        path.write_text(
            "OCCUPANCY_DATE,OCCUPIED\n"
            + "".join(f"{nov_date(night)},{day}\n" for night in nights)
        )
        set_mtime(path, nov_timestamp(day))

    download(3, range(1, 3))
    download(4, range(1, 4))
    shelter.ingest_csv_files(str(folder), warehouse)
    download(5, range(2, 5))
    stored = shelter.ingest_csv_files(str(folder), warehouse).read()
    assert collect_sorted(stored, "occupancy_date", "occupied") == [
        (nov_date(1), 3),
        (nov_date(2), 3),
        (nov_date(3), 4),
        (nov_date(4), 5),
    ]


def test_each_city_and_date_is_passed_on_with_one_of_its_rows(spark, medium_data):
    plausible = connect_duckdb(medium_data).sql(
        """SELECT city_key, forecast_date, fetched_at, temp_min, temp_max, temp_avg FROM weather_forecasts
        WHERE forecast_date - timezone('UTC', fetched_at)::DATE BETWEEN 0 AND 6"""
    )
    offered = {tuple(row.values()) for row in plausible.to_arrow_table().to_pylist()}
    passed = collect_sorted(streams.stream_weather_dedup(spark, medium_data))
    assert set(passed) <= offered
    assert [row[:2] for row in passed] == sorted({row[:2] for row in offered})


def test_a_forecast_is_never_revised_and_old_keys_are_forgotten(
    spark, tmp_path, warehouse
):
    for day in (1, 2, 25):
        days = [nov_date(day) + timedelta(days=lead) for lead in (-1, 0, 0, 1, 7)]
        write_input_file(
            tmp_path,
            "weather_forecasts",
            [
                dict(city_key=1, fetched_at=nov_timestamp(day), forecast_date=one)
                for one in days
            ],
        )
        with stopped_at_write(1, committed=True) if day == 1 else nullcontext():
            table = weather.pass_on_once(
                stream_table(spark, str(tmp_path), "weather_forecasts"), warehouse
            )

    passed = [
        (nov_date(1), nov_timestamp(1)),
        (nov_date(2), nov_timestamp(1)),
        (nov_date(3), nov_timestamp(2)),
        (nov_date(25), nov_timestamp(25)),
        (nov_date(26), nov_timestamp(25)),
    ]
    assert collect_sorted(table.read(), "forecast_date", "fetched_at") == passed
    for operator in (0, 1):
        state = spark.read.load(
            table.home.child("_checkpoint").path, "statestore", operatorId=operator
        )
        assert collect_sorted(state, "key.forecast_date") == [
            (nov_date(25),),
            (nov_date(26),),
        ]


def _write_four_input_files(source: str, name: str, order: str, folder) -> None:
    rows = pq.read_table(f"{source}/{name}.parquet").sort_by([(order, "descending")])
    for part in range(4):
        write_input_file(
            folder, name, rows[part * len(rows) // 4 : (part + 1) * len(rows) // 4]
        )


def test_ordered_streams_do_not_depend_on_the_layout_of_files(
    spark, medium_data, tmp_path, warehouse
):
    _write_four_input_files(medium_data, "weather_forecasts", "city_key", tmp_path)
    _write_four_input_files(medium_data, "feed_lines", "line_text", tmp_path)
    forecasts, lines = (
        stream_table(spark, str(tmp_path), name, 1)
        for name in ("weather_forecasts", "feed_lines")
    )
    in_one_file = collect_sorted(
        streams.stream_weather_dedup(spark, medium_data), "city_key", "forecast_date"
    )
    assert (
        collect_sorted(
            weather.pass_on_once(forecasts, warehouse).read(),
            "city_key",
            "forecast_date",
        )
        == in_one_file
    )
    stored = shelter.ingest_line_stream(
        lines, read_table(spark, medium_data, "feed_resources"), warehouse
    ).read()
    assert_same_result(
        stored,
        connect_duckdb(medium_data)
        .sql(streams_sql.STREAM_SHELTER_INGEST)
        .to_arrow_table(),
    )


def test_rows_behind_the_watermark_are_reported(spark, tmp_path, warehouse, caplog):
    for day in (25, 1):
        write_input_file(
            tmp_path,
            "weather_forecasts",
            [
                dict(
                    city_key=1,
                    fetched_at=nov_timestamp(day),
                    forecast_date=nov_date(day),
                )
            ],
        )
        weather.pass_on_once(
            stream_table(spark, str(tmp_path), "weather_forecasts"), warehouse
        )
    assert "1 rows landed behind the watermark" in caplog.text


def test_a_stream_keeps_a_bounded_number_of_copies_of_its_state(
    spark, small_data, tmp_path, warehouse
):
    _write_four_input_files(small_data, "shelter_nights", "record_id", tmp_path)
    table = occupancy.track_last_week(
        stream_table(spark, str(tmp_path), "shelter_nights", 1), warehouse
    )
    old_copies_by_bucket = Counter(
        path.split("/")[-1] for path in table.superseded_paths()
    )
    assert set(old_copies_by_bucket.values()) == {1}


def test_a_batch_rewrites_only_the_state_buckets_of_its_keys(
    spark, tmp_path, warehouse
):
    def advance(keys: range, night: int):
        row = dict(
            occupancy_date=nov_date(night),
            extract_date=nov_timestamp(night + 1),
            occupied=10 * night,
        )
        write_input_file(
            tmp_path,
            "shelter_nights",
            [dict(row, record_id=100 * night + key, pkey=str(key)) for key in keys],
        )
        return occupancy.track_last_week(
            stream_table(spark, str(tmp_path), "shelter_nights"), warehouse
        )

    advance(range(10), night=1)
    table = advance(range(1), night=2)
    assert len(table.periods()) > 5 and len(table.superseded_paths()) == 1
    assert collect_sorted(table.read(), "pkey", "avg_occupied_l7d") == [
        ("0", 15),
        *((str(key), 10) for key in range(1, 10)),
    ]
