"""Ingest the occupancy feed into the raw tables: initial backfill, daily incremental load and quarantine."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.jobs.log import JobLog, LogEntry, make_load_id, get_run_date
from nightcast.jobs.receipts import append_with_audit
from nightcast.operators.columns import union_by_name
from nightcast.plans.history import get_high_water_mark, is_after_watermark
from nightcast.schemas import FEED_FIELDS, FEED_POSITION_FIELDS, TIMESTAMP, build_schema
from nightcast.settings import FIRST_YEAR
from nightcast.sources.csv_feed import find_invalid_lines
from nightcast.sources.feed import Feed
from nightcast.sources.manifest import get_latest_resource_id
from nightcast.storage.table import Table
from nightcast.storage.warehouse import Warehouse

SHELTER_JOB = "shelter"
RAW_SCHEMA = build_schema(
    {**FEED_FIELDS, "extract_date": TIMESTAMP, **FEED_POSITION_FIELDS}
)


def get_raw_table(warehouse: Warehouse, year: int) -> Table:
    """Return the raw table for a data year, which stores each record with its position in the feed."""
    return warehouse.table(f"raw_{year}", RAW_SCHEMA)


def read_raw_records(warehouse: Warehouse, current_year: int) -> DataFrame:
    """Return the union of all yearly raw tables."""
    return union_by_name(
        get_raw_table(warehouse, year).read()
        for year in range(FIRST_YEAR, current_year + 1)
    )


def ingest_shelter(
    feed: Feed, history: DataFrame, warehouse: Warehouse, year: int, run_ts: datetime
) -> LogEntry:
    """Incrementally load new records from the year's latest resource.

    The source republishes the full year every day, so only nights past the high-water mark of ``history`` and
    all raw tables are new. They are committed atomically, so the watermark never passes a partially loaded night.
    At year rollover, the last December nights may exist only in the previous year's archive, so it is loaded first.
    """
    run_date = get_run_date(run_ts)
    watermark = _get_watermark(history, warehouse, run_date.year)
    if watermark and (
        watermark.year == year - 1 or (run_date.year, run_date.month) == (year, 1)
    ):
        _backfill_year(feed, history, warehouse, year - 1, run_ts)
        watermark = _get_watermark(history, warehouse, run_date.year)
    return _load_records(
        SHELTER_JOB, feed, warehouse, year, is_after_watermark(watermark), run_ts
    )


def backfill(
    feed: Feed,
    warehouse: Warehouse,
    cutoffs: Mapping[int, date | None],
    run_ts: datetime,
) -> list[LogEntry]:
    """Backfill each year's raw table through its cutoff date. With no cutoff, records with null dates are included.

    Non-empty tables are left unchanged, so a rerun neither duplicates rows nor overwrites later daily loads.
    """
    entries = []
    for year, cutoff in cutoffs.items():
        job = f"backfill_{year}"
        table = get_raw_table(warehouse, year)
        is_retry = table.has_load(make_load_id(job, run_ts))
        if is_retry or table.read().isEmpty():
            predicate = F.col("occupancy_date") <= cutoff if cutoff else F.lit(True)
            entries.append(_load_records(job, feed, warehouse, year, predicate, run_ts))
    return entries


def quarantine_invalid_lines(feed: Feed, warehouse: Warehouse) -> tuple[Table, Table]:
    """Split the CSV lines into a quarantine table, with failure reasons, and a table of valid lines."""
    quarantine_table = warehouse.table("quarantined_lines")
    valid_table = warehouse.table("passed_lines")
    quarantine_table.replace(find_invalid_lines(feed.resources, feed.lines))
    valid_table.replace(
        feed.lines.join(
            quarantine_table.read(), ["line_id", "resource_id"], "left_anti"
        )
    )
    return quarantine_table, valid_table


def _get_watermark(
    history: DataFrame, warehouse: Warehouse, current_year: int, until: date = date.max
) -> date | None:
    raw_watermarks = (
        get_raw_table(warehouse, year).latest_date(until)
        for year in range(FIRST_YEAR, current_year + 1)
    )
    watermarks = [
        get_high_water_mark(history.filter(F.col("occupancy_date") <= until)),
        *raw_watermarks,
    ]
    return max(filter(None, watermarks), default=None)


def _backfill_year(
    feed: Feed, history: DataFrame, warehouse: Warehouse, year: int, run_ts: datetime
) -> None:
    """Load a past year's records after that year's watermark, even if the new year already has data."""
    year_end = date(year, 12, 31)
    watermark = _get_watermark(history, warehouse, get_run_date(run_ts).year, year_end)
    if watermark and watermark < year_end:
        predicate = is_after_watermark(watermark) & (
            F.col("occupancy_date") <= year_end
        )
        _load_records(f"{SHELTER_JOB}_{year}", feed, warehouse, year, predicate, run_ts)


def _load_records(
    job: str,
    feed: Feed,
    warehouse: Warehouse,
    year: int,
    predicate: Column,
    run_ts: datetime,
) -> LogEntry:
    resource_id = get_latest_resource_id(
        feed.resources, year, get_run_date(run_ts).year
    )
    records = feed.records_of(resource_id)
    new_df = (
        records.filter(predicate)
        .withColumn("extract_date", F.lit(run_ts))
        .select(*RAW_SCHEMA.names)
    )
    stored_df = append_with_audit(
        new_df, warehouse, get_raw_table(warehouse, year), job, run_ts, "occupancy_date"
    )

    entry = LogEntry.describing(
        job, run_ts, stored_df.drop(*FEED_POSITION_FIELDS), "occupancy_date"
    )
    if entry.n_rows == 0 and records.isEmpty():
        entry = replace(
            entry,
            detail="missing_resource" if resource_id is None else "empty_resource",
        )
    return JobLog(warehouse).record(entry)
