"""Integration tests for the scheduled jobs: failure recovery, model reuse and forecasting from newly ingested data."""

import json
from datetime import timedelta
from pathlib import Path

from nightcast.jobs.daily import run_daily_jobs
from nightcast.jobs.forecast import ForecastInputs, get_predictions_table, run_forecast
from nightcast.jobs.shelter import get_raw_table
from nightcast.jobs.weather import get_forecast_table
from nightcast.ml.search import LINEAR_SEARCH
from nightcast.ml.targets import Target
from nightcast.queries import feed_sql, forecasts, forecasts_sql
from nightcast.queries.shared_sql import ACTUALS
from nightcast.queries.snapshot import RUN_TS, TODAY
from nightcast.storage.commits import iter_commits
from nightcast.storage.upload import upload
from tests.building import nov_timestamp, write_input_file, nov_date, stopped_at_write
from tests.comparing import assert_same_result, connect_duckdb, collect_sorted


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, small_data, warehouse
):
    # The first attempt leaves the weather rows uncommitted. The second commits them with their receipts and job log
    # entry, followed by two leaderboards, two models and the forecast.
    for write_number, committed in ((4, False), (8, True)):
        with stopped_at_write(write_number, committed):
            run_daily_jobs(small_data, warehouse, RUN_TS, plan=LINEAR_SEARCH)
    expected = (
        connect_duckdb(small_data)
        .sql(forecasts_sql.DAILY_RUN_WITH_RESTART)
        .to_arrow_table()
    )
    assert_same_result(
        run_daily_jobs(small_data, warehouse, RUN_TS).select(*expected.column_names),
        expected,
    )

    inputs = ForecastInputs.from_tables(spark, small_data)
    table = get_predictions_table(warehouse)
    first_run_rows = collect_sorted(table.read())
    run_forecast(inputs, warehouse, TODAY, RUN_TS)
    assert collect_sorted(table.read()) == first_run_rows

    run_forecast(inputs, warehouse, TODAY, RUN_TS + timedelta(hours=1))
    pred_ts_by_id = dict(collect_sorted(table.read(), "prediction_id", "pred_ts"))
    assert len(pred_ts_by_id) == 2 * len(first_run_rows) and list(
        pred_ts_by_id.values()
    ) == sorted(pred_ts_by_id.values())
    assert [
        len(list(iter_commits(warehouse.models.child(target)))) for target in Target
    ] == [1, 1]


def test_forecast_without_features_does_not_require_models(make, warehouse):
    table_names = (
        "forecast_features",
        "weather_forecasts",
        "shelter_nights",
        "weather_history",
    )
    assert (
        run_forecast(
            ForecastInputs(*map(make.table, table_names)), warehouse, TODAY, RUN_TS
        ).status
        == "no_new_data"
    )


def test_outlook_covers_all_cohort_keys_from_last_loaded_week(spark, medium_data):
    query = f"""WITH {ACTUALS},
        nights AS (FROM actuals UNION ALL BY NAME FROM ({feed_sql.LOADED_NIGHTS_KEYED}))
        SELECT count(DISTINCT pkey) FILTER (organization_id IN (1, 15, 6)), max(occupancy_date) FROM nights
        WHERE occupancy_date >= (SELECT max(occupancy_date) - 6 FROM nights)"""
    [(n_keys, latest_date)] = connect_duckdb(medium_data).sql(query).fetchall()
    outlook_df = forecasts.feed_to_outlook(spark, medium_data)
    daily_counts_df = (
        outlook_df.selectExpr("occupancy_date", "n_green + n_orange + n_red AS n")
        .groupBy("occupancy_date")
        .sum()
    )
    assert collect_sorted(daily_counts_df) == [
        (latest_date + timedelta(days=lead_days), n_keys) for lead_days in range(1, 6)
    ]


def test_forecast_uses_ingested_weather_and_runs_after_uploads(
    small_data, warehouse, tmp_path
):
    for table in Path(small_data).iterdir():
        if table.stem not in ("weather_forecasts", "weather_responses"):
            (tmp_path / table.name).symlink_to(table)
    # These synthetic API responses are the only source of weather forecasts; no stored table contains them yet.
    temperature = {"Minimum": {"Value": -7}, "Maximum": {"Value": -1}}
    daily_forecasts = [
        {"Date": f"{nov_date(day)}T12:00:00Z", "Temperature": temperature}
        for day in range(15, 21)
    ]
    cities = (
        connect_duckdb(small_data)
        .sql("SELECT DISTINCT city_key FROM shelter_nights WHERE city_key IS NOT NULL")
        .fetchall()
    )
    response = dict(
        fetched_at=nov_timestamp(15),
        status_code=200,
        payload=json.dumps({"DailyForecasts": daily_forecasts}),
    )
    write_input_file(
        tmp_path,
        "weather_responses",
        [dict(response, response_id=city, city_key=city) for (city,) in cities],
    )
    write_input_file(tmp_path, "weather_forecasts", [])

    run_daily_jobs(
        str(tmp_path), warehouse, RUN_TS, derive_features=True, plan=LINEAR_SEARCH
    )
    assert set(
        collect_sorted(
            get_predictions_table(warehouse).read().dropna(subset="city_key"),
            "temp_avg",
        )
    ) == {(-4,)}

    for table in (
        get_raw_table(warehouse, 2023),
        get_forecast_table(warehouse),
        get_predictions_table(warehouse),
    ):
        assert upload(table.read().limit(1), warehouse, table.name).status == "written"
    next_day_statuses = collect_sorted(
        run_daily_jobs(str(tmp_path), warehouse, RUN_TS + timedelta(days=1)),
        "job",
        "status",
    )
    assert next_day_statuses == [
        ("forecast", "done"),
        ("shelter", "no_new_data"),
        ("weather", "no_new_data"),
    ]
