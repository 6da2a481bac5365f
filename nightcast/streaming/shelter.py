"""Incremental streaming ingestion of the occupancy feed.

The checkpoint only tracks files, and every resource repeats earlier nights, so each one is filtered by the
high-water mark. A resource must arrive in full between two runs, but it may span any number of files, and
several resources may arrive together.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcast.operators.joins import join_dimension
from nightcast.operators.partitioning import repartition_small_scan
from nightcast.plans.history import is_after_watermark
from nightcast.schemas import BIGINT, FEED_FIELDS, build_schema
from nightcast.sources import landed
from nightcast.sources.csv_feed import csv_records
from nightcast.storage.table import BY_MONTH, Table
from nightcast.storage.warehouse import Warehouse
from nightcast.streaming.runner import as_single_batch, run_micro_batches

INGESTED_SCHEMA = build_schema(
    {"line_id": BIGINT, "resource_id": BIGINT, **FEED_FIELDS}
)


def ingest_line_stream(
    lines_df: DataFrame, resources_df: DataFrame, warehouse: Warehouse
) -> Table:
    """Append the records after the high-water mark from each resource in the ``lines_df`` stream."""
    table = warehouse.table("delivered_nights", INGESTED_SCHEMA, BY_MONTH)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        _append_new_records(
            table, resources_df, repartition_small_scan(batch_df, "line_id"), load_id
        )

    run_micro_batches(as_single_batch(lines_df, table), table, append_batch)
    return table


def ingest_csv_files(input_dir: str, warehouse: Warehouse) -> Table:
    """Append the records after the high-water mark from each new CSV file in ``input_dir``."""
    table = warehouse.table("downloaded_nights", INGESTED_SCHEMA, BY_MONTH)
    lines_df = landed.read_csv_lines(warehouse.spark.readStream, input_dir)
    run_micro_batches(
        lines_df,
        table,
        lambda batch_df, load_id: _append_new_records(
            table, *landed.split_csv_resources(batch_df), load_id
        ),
    )
    return table


def filter_incremental_records(
    records_df: DataFrame, resources_df: DataFrame, watermark: date | None
) -> DataFrame:
    """Return the records that would be appended by loading the resources sequentially, oldest first.

    After each load, the high-water mark is the latest night seen so far. Each resource's watermark is therefore a
    running maximum over the publisher's small resource list, so all resources can be filtered at once.
    """
    max_dates_df = records_df.groupBy("resource_id").agg(
        F.max("occupancy_date").alias("last_night")
    )
    load_order_window = Window.orderBy(F.asc_nulls_last("last_modified"), "resource_id")
    previous_max_date = F.max("last_night").over(
        load_order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = max_dates_df.join(resources_df, "resource_id").select(
        "resource_id",
        F.greatest(previous_max_date, F.lit(watermark).cast("date")).alias("mark"),
    )
    return (
        join_dimension(records_df, watermarks_df, ["resource_id"], "inner")
        .filter(is_after_watermark(F.col("mark")))
        .drop("mark")
    )


def _append_new_records(
    table: Table, resources_df: DataFrame, lines_df: DataFrame, load_id: str
) -> None:
    table.append(
        filter_incremental_records(
            csv_records(resources_df, lines_df), resources_df, table.latest_date()
        ),
        load_id,
    )
