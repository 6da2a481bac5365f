"""Tests for the partitioning and shuffle behavior that lets jobs scale to large inputs."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from nightcast.jobs import marts
from nightcast.jobs.corrections import overwrite_nights
from nightcast.operators.partitioning import (
    ADVISORY_PARTITION_SIZE_CONF,
    MIN_SCAN_PARTITIONS_CONF,
    INITIAL_PARTITIONS_CONF,
    configure_partition_counts,
)
from nightcast.plans.features import compute_trailing_means
from nightcast.plans.history import actuals, apply_by_program
from nightcast.plans.modeling import split_actuals
from nightcast.plans.weather import with_observed_weather
from nightcast.settings import ModelingWindow
from nightcast.sources.tables import read_table, stream_table
from nightcast.storage.export import read_partitioned_csv, write_csv
from nightcast.storage.maintenance import maintain, get_partition_stats
from nightcast.storage.table import BY_MONTH
from tests.building import nov_timestamp, write_input_file, nov_date
from tests.comparing import collect_sorted


@pytest.fixture
def tasks_of(spark):
    """Return a function that runs an action and returns the task count of each executed stage."""

    def count_tasks_per_stage(action) -> list[int]:
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info and info.numCompletedTasks
        ]

    return count_tasks_per_stage


def test_read_partitioned_csv_limits_file_listing_tasks(
    spark, make, tmp_path, tasks_of
):
    max_tasks = 4 * spark.sparkContext.defaultParallelism
    df = make.frame(
        "request_id bigint, text string",
        *((n, f"a, {n}") for n in [None, *range(-1, max_tasks + 32)]),
    )
    path = str(tmp_path / "day=1" / "export [1]")
    write_csv(df, path, "request_id")
    assert (
        max(
            tasks_of(lambda: read_partitioned_csv(spark, path, df.schema, "request_id"))
        )
        <= max_tasks
    )
    assert collect_sorted(
        read_partitioned_csv(spark, path, df.schema, "request_id")
    ) == collect_sorted(df)


@pytest.fixture
def history(make, configure):
    """Return twenty nights for two keys, with a duplicate and a correction of each row of the first key.

    Partition coalescing and automatic broadcast joins are disabled so shuffles behave as they would on large inputs.
    """
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        dict(
            pkey=key,
            occupancy_date=nov_date(day),
            record_id=100 * extract_day + day,
            extract_date=nov_timestamp(extract_day),
            city_key=1,
        )
        for key, extract_day in [("a", 21), ("a", 21), ("a", 22), ("b", 23)]
        for day in range(1, 21)
    ]
    return make.table("shelter_nights", *rows)


def _count_partitions_per_key(df) -> list[tuple]:
    return collect_sorted(
        df.withColumn("task", F.spark_partition_id())
        .groupBy("pkey")
        .agg(F.count_distinct("task"))
    )


@pytest.mark.parametrize("most", [0, 30, 100])
def test_apply_by_program_result_is_independent_of_skew_threshold(history, most):
    assert collect_sorted(apply_by_program(history, actuals, most)) == collect_sorted(
        actuals(history)
    )


def test_weather_join_keeps_each_program_month_in_one_partition(make, history):
    observations_df = make.table(
        "weather_history", dict(city_key=1, observed_date=nov_date(2), temp_avg=40.0)
    )
    joined_df = with_observed_weather(history, observations_df)
    assert len(set(collect_sorted(joined_df, "pkey", F.spark_partition_id()))) == 2
    actual = set(
        collect_sorted(
            joined_df, F.col("occupancy_date") == nov_date(2), "n_stations", "temp_avg"
        )
    )
    assert actual == {(True, 1, 40.0), (False, 0, None)} and joined_df.count() == 80


def test_split_actuals_keeps_each_program_in_one_partition(history):
    assert _count_partitions_per_key(
        split_actuals(history, ModelingWindow(nov_date(1), nov_date(10), nov_date(20)))
    ) == [("a", 1), ("b", 1)]


def test_current_actuals_writes_each_program_to_one_file(history, warehouse):
    stored_df = marts.build_current_actuals(history, warehouse).read()
    assert len(set(collect_sorted(stored_df, "pkey", "_metadata.file_path"))) == 2
    assert (
        collect_sorted(stored_df, "pkey", "n_versions")
        == [("a", 2)] * 20 + [("b", 1)] * 20
    )


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_partition_count_scales_with_row_count_for_large_inputs(
    spark, tmp_path, monkeypatch, read
):
    session = spark.newSession()
    config_keys = (MIN_SCAN_PARTITIONS_CONF, INITIAL_PARTITIONS_CONF)
    write_input_file(
        tmp_path, "shelter_nights", [dict(record_id=i) for i in range(3000)]
    )
    read(session, str(tmp_path), "shelter_nights")
    assert [session.conf.get(key, None) for key in config_keys] == [None, None]

    monkeypatch.setattr("nightcast.sources.tables.COUNTED_FROM_BYTES", 1)
    monkeypatch.setattr("nightcast.operators.partitioning.TASK_ROWS", 3)
    read(session, str(tmp_path), "shelter_nights")
    configure_partition_counts(session, 1500)
    assert [session.conf.get(key) for key in config_keys] == ["1000", "1000"]


@pytest.mark.parametrize(
    ("chosen", "used"),
    [("64MB", "16m"), ("1g", "16m"), ("67108864", "16m"), ("512k", "512k")],
)
def test_advisory_partition_size_is_capped_for_large_inputs(spark, chosen, used):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_CONF, chosen)
    configure_partition_counts(session, 1)
    assert session.conf.get(ADVISORY_PARTITION_SIZE_CONF) == chosen
    configure_partition_counts(session, 10**9)
    assert session.conf.get(ADVISORY_PARTITION_SIZE_CONF) == used


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_shuffle_partitions_scale_with_row_count_without_aqe_coalescing(
    spark, tmp_path, setting
):
    session = spark.newSession()
    session.conf.set(setting, "false")
    write_input_file(
        tmp_path,
        "shelter_nights",
        [dict(record_id=1, pkey="a", occupancy_date=nov_date(1))],
    )
    configure_partition_counts(session, 20_000_000)
    assert (
        compute_trailing_means(
            read_table(session, str(tmp_path), "shelter_nights")
        ).rdd.getNumPartitions()
        == 40
    )


def test_overwrite_nights_shuffles_by_week_and_writes_daily_partitions(
    history, warehouse
):
    table = overwrite_nights(history.limit(0), history, warehouse)
    week_task_pairs = collect_sorted(
        table.read(),
        F.weekofyear("occupancy_date"),
        F.substring("_metadata.file_name", 1, 10),
    )
    assert (
        len(week_task_pairs) == 80
        and len(set(week_task_pairs)) == 4
        and len(table.periods()) == 20
    )


def test_history_weather_writes_each_program_month_to_one_file(
    make, history, warehouse
):
    observations_df = make.table(
        "weather_history", dict(city_key=1, observed_date=nov_date(2))
    )
    key_file_pairs = collect_sorted(
        marts.build_history_weather(history, observations_df, warehouse).read(),
        "pkey",
        "_metadata.file_path",
    )
    assert len(key_file_pairs) == 40 and len(set(key_file_pairs)) == 2


def test_maintenance_shuffles_rows_once(history, warehouse, tasks_of):
    table = warehouse.table("nights", stored_by=BY_MONTH)
    key_columns = ["record_id"]
    table.append(history)
    stats_task_counts = tasks_of(
        lambda: get_partition_stats(table, key_columns).collect()
    )
    assert (
        len(tasks_of(lambda: maintain(table, key_columns)))
        == len(stats_task_counts) + 2
    )
    assert collect_sorted(table.read()) == collect_sorted(history.distinct())
