"""Tests for the CLI commands, run in the order a new deployment would use them."""

import pytest

from nightcast.cli import main
from nightcast.jobs.log import JobLog
from nightcast.queries import build_catalog
from tests.comparing import connect_duckdb, collect_sorted


@pytest.fixture
def run(small_data, warehouse, capsys):
    def run_command(command_line: str) -> str:
        main(
            [
                *command_line.split(),
                "--data",
                small_data,
                "--warehouse",
                warehouse.home.path,
                "--run-ts",
                "2023-11-15T14:05Z",
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_backfill_to_export(run, warehouse, tmp_path):
    run("backfill --years 2022 2023 --until 2023-10-09")
    run("ingest-shelter")
    run("ingest-weather")
    assert "best_of_family" in run(
        "train --max-models 1 --targets occupied --keep ridge"
    )
    run("forecast --derive-features --fill all --linear-only")
    assert "forecast" in run("daily")
    jobs = ("backfill_2022", "backfill_2023", "forecast", "shelter", "weather")
    assert collect_sorted(JobLog(warehouse).read(), "job", "status") == [
        (job, "done") for job in jobs
    ]

    assert "bed_rate" in run(f"report --date-from 2023-11-19 --export {tmp_path}")
    part_files = tmp_path.glob("prediction.2023-11-15.csv/*/request_id=0/part-*")
    exported_lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert {line[:10] for line in exported_lines} == {"2023-11-19"}
    run("maintain")
    assert "baseline_mae" in run("accuracy --since 2023-11-01")


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("quarantine", "passed_lines"),
        ("correct", "program_nights"),
        ("uploads", "upload_panel"),
        (
            "build-tables --cohort 1 --window 2023-01-01 2023-03-31 2023-04-30",
            "modeling_test",
        ),
        ("backtest --origins 2023-03-31", "backtest"),
        ("stream deliveries", "delivered_nights"),
        ("stream last-week --files-per-batch 1", "last_week"),
        ("stream forecast-grades --since 2023-11-01", "forecast_grades"),
    ],
)
def test_command_writes_output_table(run, warehouse, line, table):
    run(line)
    assert not warehouse.table(table).read().isEmpty()


def test_ingests_feed_from_downloaded_files(run, warehouse, tmp_path):
    (tmp_path / "places.csv").write_text(
        "OCCUPANCY_DATE,PROGRAM_ID\n2022-01-01,1\n2023-11-14,2\n"
    )
    run(f"ingest-shelter --downloads {tmp_path}")
    assert collect_sorted(warehouse.table("raw_2023").read(), "program_id") == [(2,)]
    run(f"quarantine --downloads {tmp_path}")
    assert [
        warehouse.table(name).read().count()
        for name in ("passed_lines", "quarantined_lines")
    ] == [2, 0]


def test_drilldown_accepts_any_program_key(run, small_data):
    [(pkey,)] = (
        connect_duckdb(small_data)
        .sql("SELECT max(pkey) FROM model_predictions")
        .fetchall()
    )
    assert run(f"drilldown {pkey} --since 2023-11-01").count(pkey) >= 5


def test_rejects_run_timestamp_without_timezone(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "daily",
                "--data",
                "in",
                "--warehouse",
                "out",
                "--run-ts",
                "2023-11-15T09:05",
            ]
        )
    assert "needs an offset" in capsys.readouterr().err
