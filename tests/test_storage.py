"""Test atomic table writes, upload dispositions and export round trips."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from nightcast.operators.dedup import DuplicateKeyError
from nightcast.queries import forecasts
from nightcast.storage.export import read_csv, write_csv
from nightcast.storage.files import Folder
from nightcast.storage.maintenance import maintain, get_partition_stats
from nightcast.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
)
from nightcast.storage.table import BY_MONTH, BY_NIGHT
from nightcast.storage.upload import upload
from nightcast.storage.warehouse import Warehouse
from tests.building import nov_date, stopped_at_write
from tests.comparing import connect_duckdb, collect_sorted

SCHEMA = "occupancy_date date, n int"


@pytest.mark.parametrize("stored_by", [None, BY_NIGHT, BY_MONTH])
def test_append_is_idempotent_per_load_id(make, warehouse, stored_by):
    df = make.frame(SCHEMA, (nov_date(1), 1), (None, 2))
    table = warehouse.table("nights", df.schema, stored_by)
    assert not table.exists() and collect_sorted(table.read()) == []
    assert [table.append(df, load_id) for load_id in ("first", "first", "second")] == [
        True,
        False,
        True,
    ]
    assert collect_sorted(table.read()) == [
        (nov_date(1), 1),
        (nov_date(1), 1),
        (None, 2),
        (None, 2),
    ]
    assert collect_sorted(table.read(load="second")) == collect_sorted(df)


def test_uncommitted_write_is_not_visible(make, warehouse):
    table = warehouse.table("nights")
    table.append(make.frame(SCHEMA, (nov_date(1), 1)))
    with stopped_at_write(1, committed=False):
        table.replace(make.frame(SCHEMA, (nov_date(2), 2)), "run")
    assert collect_sorted(table.read()) == [(nov_date(1), 1)]
    assert table.replace(make.frame(SCHEMA, (nov_date(2), 2)), "run")
    assert collect_sorted(table.read()) == [(nov_date(2), 2)]


def test_partition_overwrite_leaves_other_partitions_untouched(make, warehouse):
    table = warehouse.table("nights", stored_by=BY_NIGHT)
    table.append(
        make.frame(SCHEMA, (nov_date(1), 1), (nov_date(2), 2), (nov_date(2), 3))
    )
    original_files = table.read(["2023-11-01"]).inputFiles()
    table.replace_periods(make.frame(SCHEMA, (nov_date(2), 4), (nov_date(3), 5)))
    assert collect_sorted(table.read()) == [
        (nov_date(1), 1),
        (nov_date(2), 4),
        (nov_date(3), 5),
    ]
    assert collect_sorted(warehouse.table("nights").read()) == collect_sorted(
        table.read()
    )
    assert table.read(["2023-11-01"]).inputFiles() == original_files
    assert table.latest_date() == nov_date(3)
    assert [Path(path).name for path in table.superseded_paths()] == [
        "night=2023-11-02"
    ]


def test_partition_read_raises_on_unpartitioned_data(make, warehouse):
    warehouse.table("nights").append(make.frame(SCHEMA, (nov_date(1), 1)))
    with pytest.raises(ValueError, match="not stored by night"):
        warehouse.table("nights", stored_by=BY_NIGHT).read(["2023-11-01"])


def test_failed_uniqueness_check_preserves_existing_data(make, warehouse):
    table = warehouse.table("nights")
    table.replace(make.frame(SCHEMA, (nov_date(1), 1)), unique=["occupancy_date"])
    with pytest.raises(DuplicateKeyError):
        table.replace(
            make.frame(SCHEMA, (nov_date(2), 1), (nov_date(2), 2)),
            unique=["occupancy_date"],
        )
    assert collect_sorted(table.read()) == [(nov_date(1), 1)]


def test_glob_characters_in_warehouse_path_are_literal(spark, make, tmp_path):
    table = Warehouse(spark, str(tmp_path / "a [b] {c}")).table(
        "nights", stored_by=BY_NIGHT
    )
    table.append(make.frame(SCHEMA, (nov_date(1), 1)))
    assert collect_sorted(table.read()) == [(nov_date(1), 1)]


@pytest.mark.parametrize(
    ("stored", "disposition", "status", "afterwards"),
    [
        (None, {"create": "create_if_needed"}, "written", [2]),
        (None, {"create": "create_never"}, "refused", []),
        ([1], {"create": "create_never", "write": "write_append"}, "written", [1, 2]),
        ([1], {"write": "write_truncate"}, "written", [2]),
        ([1], {"write": "write_empty"}, "refused", [1]),
        ([], {"write": "write_empty"}, "written", [2]),
    ],
)
def test_upload_dispositions(make, warehouse, stored, disposition, status, afterwards):
    if stored is not None:
        upload(make.frame("n int", *((n,) for n in stored)), warehouse, "target")
    result = upload(make.frame("N int", (2,)), warehouse, "target", **disposition)
    assert (
        result.status == status
        and result.job_id
        and result.created_at <= result.started_at
    )
    assert [
        n
        for (n,) in collect_sorted(
            warehouse.table("target", make.frame("n int").schema).read()
        )
    ] == afterwards


def test_invalid_uploads_raise_before_writing(make, warehouse):
    df = make.frame("n int", (1,))
    upload(df, warehouse, "target")
    with pytest.raises(ValueError, match="table name"):
        upload(df, warehouse, "../target")
    with pytest.raises(ValueError, match="overwrite"):
        upload(df, warehouse, "target", write="overwrite")
    with pytest.raises(ValueError, match="differ in the columns"):
        upload(make.frame("n string", ("one",)), warehouse, "target")
    with pytest.raises(TypeError):
        upload([1], warehouse, "target")
    assert collect_sorted(warehouse.table("target").read()) == [(1,)]


def test_csv_export_round_trips(spark, make, tmp_path):
    texts = [' a, "b" ', "é字\\", "two\nlines", "", None]
    df = make.frame(
        "text string, value double", *((text, 1 / 7) for text in texts), ("x", None)
    )
    write_csv(df, str(tmp_path / "export.csv"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "export.csv"), df.schema)
    ) == collect_sorted(df)
    assert "x,NA\n" in "".join(
        part_file.read_text() for part_file in (tmp_path / "export.csv").glob("part-*")
    )


def test_materialize_writes_to_checkpoint_dir(spark, make):
    materialized_df = materialize(make.frame("n int", (1,)))
    assert collect_sorted(materialized_df) == [(1,)]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)


def test_upload_respects_existing_partitioning_and_schema(make, warehouse):
    table = warehouse.table("nights", stored_by=BY_NIGHT)
    table.append(make.frame(SCHEMA, (nov_date(1), 1)))
    upload(
        make.frame(SCHEMA, (nov_date(2), 2)).select("n", "occupancy_date"),
        warehouse,
        "nights",
    )
    with pytest.raises(ValueError, match="differ in the columns"):
        upload(make.frame("n int", (3,)), warehouse, "nights", write="write_truncate")
    assert collect_sorted(table.read(["2023-11-02"])) == [
        (nov_date(2), 2)
    ] and table.latest_date() == nov_date(2)


def test_filesystem_calls_per_read_do_not_grow_with_commit_count(make, warehouse):
    table = warehouse.table("nights")
    table.append(make.frame(SCHEMA, (nov_date(1), 1)))
    (first_commit_dir,) = Path(table.home.path).iterdir()
    call_counts = []
    for versions in (range(2, 11), range(11, 1001)):
        for version in versions:  # Simulate the commits left by empty appends
            commit_dir = first_commit_dir.with_name(f"{version:08}_append_{version}")
            shutil.copytree(
                first_commit_dir, commit_dir, ignore=shutil.ignore_patterns("*=*")
            )
        with mock.patch.object(
            Folder, "_resolve", autospec=True, side_effect=Folder._resolve
        ) as mock_resolve:
            assert collect_sorted(table.read()) == [(nov_date(1), 1)]
        call_counts.append(mock_resolve.call_count)
    assert call_counts == [3, 3]


def test_expire_removes_only_files_written_by_current_run(make, warehouse):
    owned_table = warehouse.table("own")
    external_table = warehouse.table("foreign")
    owned_table.replace(make.frame(SCHEMA, (nov_date(1), 1)), "first")
    shutil.copytree(owned_table.home.path, external_table.home.path)
    for table in (owned_table, external_table):
        table.replace(make.frame(SCHEMA, (nov_date(2), 2)))
        table.expire()
        assert collect_sorted(table.read()) == [(nov_date(2), 2)] and table.has_load(
            "first"
        )
    assert [
        len(table.superseded_paths()) for table in (owned_table, external_table)
    ] == [0, 1]
    with pytest.raises(PermissionError):
        external_table.home.remove()


def test_maintenance_rewrites_only_partitions_with_duplicates_or_small_files(
    make, warehouse
):
    table = warehouse.table("nights", make.frame(SCHEMA).schema, BY_NIGHT)
    assert maintain(table, ["n"]) == []
    table.append(
        make.frame(
            SCHEMA,
            (nov_date(1), 1),
            (nov_date(2), 2),
            (nov_date(3), 3),
            (nov_date(3), 3),
            (None, 4),
            (None, 4),
        )
    )
    table.append(make.frame(SCHEMA, (nov_date(2), 5)))
    original_rows = collect_sorted(table.read())
    with stopped_at_write(1, committed=False):
        maintain(table, ["n"])
    assert collect_sorted(table.read()) == original_rows
    assert (
        maintain(table, ["n"]) == ["2023-11-02", "2023-11-03", "undated"]
        and maintain(table, ["n"]) == []
    )
    assert (
        collect_sorted(get_partition_stats(table, ["n"]), "n_files") == [(1,)] * 4
        and table.superseded_paths() == []
    )
    upload(make.frame(SCHEMA, (nov_date(1), 0)), warehouse, "nights")
    assert collect_sorted(table.read()) == [
        (nov_date(1), 0),
        *dict.fromkeys(original_rows),
    ]


def test_maintenance_deduplicates_predictions(spark, small_data):
    reference_sql = """SELECT occupancy_date, sum(copies), count(*), count(DISTINCT pred_ts), count(DISTINCT [pkey]),
            sum(occupied_score), count(DISTINCT timezone('UTC', pred_ts)::DATE), 1
        FROM (SELECT *, count(*) AS copies FROM model_predictions GROUP BY ALL) GROUP BY 1 ORDER BY 1"""
    expected = [
        (night, *map(pytest.approx, stats))
        for night, *stats in connect_duckdb(small_data).sql(reference_sql).fetchall()
    ]
    assert (
        collect_sorted(forecasts.predictions_table_maintenance(spark, small_data))
        == expected
    )
