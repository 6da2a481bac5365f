"""Load monitoring: feed freshness, per-load statistics and upload status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.functions.dates import format_local_time, utc_date
from nightcast.functions.parsing import parse_epoch_millis
from nightcast.operators.columns import union_by_name
from nightcast.operators.ranking import with_preceding_max
from nightcast.plans.history import is_after_watermark
from nightcast.sources.feed import Feed

_RECEIPT_DISPLAY_COLUMNS = ("job_id", "job_status", "created_ts")


def check_feed_freshness(feed: Feed, watermark: date | None) -> DataFrame:
    """Classify each resource as ``empty``, ``new_data`` or ``no_new_data`` relative to the watermark."""
    record_stats = (
        feed.records()
        .groupBy("resource_id")
        .agg(
            F.count("*").alias("n_records"),
            F.min("occupancy_date").alias("min_date"),
            F.max("occupancy_date").alias("max_date"),
            F.count_if(is_after_watermark(watermark)).alias("n_new"),
        )
    )
    resource_stats = feed.resources.join(record_stats, "resource_id", "left").fillna(
        0, ["n_records", "n_new"]
    )
    status = (
        F.when(F.col("n_records") == 0, "empty")
        .when(F.col("n_new") > 0, "new_data")
        .otherwise("no_new_data")
    )
    return resource_stats.select(
        "resource_id",
        "n_records",
        "min_date",
        "max_date",
        F.lit(watermark).cast("date").alias("watermark"),
        "n_new",
        status.alias("status"),
    )


def summarize_loads(history: DataFrame) -> DataFrame:
    """One row per load of the history, with its repeats and the records that came behind the watermark."""
    record_counts = history.groupBy("extract_date", "occupancy_date", "record_id").agg(
        F.count("*").alias("copies")
    )
    nightly_counts = record_counts.groupBy("extract_date", "occupancy_date").agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_records")
    )
    loads = nightly_counts.groupBy("extract_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_records")).alias("n_repeats"),
        F.min("occupancy_date").alias("min_date"),
        F.max("occupancy_date").alias("max_date"),
        # One entry per night, so the list size is bounded by the date range regardless of the load's row count.
        F.collect_list(F.struct("occupancy_date", "n_records")).alias("nights"),
    )
    with_watermark = with_preceding_max(
        loads,
        "max_date",
        "extract_date",
        utc_date(F.col("extract_date")),
        "prior_watermark",
    )
    late_nights = F.filter(
        "nights", lambda night: night["occupancy_date"] <= F.col("prior_watermark")
    )
    n_late = F.aggregate(
        late_nights,
        F.lit(0).cast("bigint"),
        lambda acc, night: acc + night["n_records"],
    )
    return with_watermark.withColumn("n_late", n_late).drop("nights")


def format_upload_receipts(receipts: DataFrame) -> DataFrame:
    """Return load job receipts with formatted local times and each job's wait time in milliseconds."""
    timestamped = _with_timestamps(receipts)
    return timestamped.select(
        "job_id",
        "upload_job",
        "job_status",
        "created_ts",
        "started_ts",
        format_local_time(F.col("created_ts")).alias("creation_time"),
        format_local_time(F.col("started_ts")).alias("start_time"),
        (F.unix_millis("started_ts") - F.unix_millis("created_ts")).alias("wait_ms"),
    )


def get_latest_uploads(receipts: DataFrame) -> DataFrame:
    """Return the latest receipt per city and upload job, with the creation time of the last successful upload."""
    display_columns = (f"latest.{name}" for name in _RECEIPT_DISPLAY_COLUMNS)
    return _get_latest_receipts(receipts, "job_id").select(
        "city_key", "upload_job", *display_columns, "last_done_ts"
    )


def upload_panel(existing_receipts: DataFrame, new_receipts: DataFrame) -> DataFrame:
    """Like ``get_latest_uploads``, over existing and new receipts. New ones win ties and include load statistics."""
    all_receipts = union_by_name(
        [
            existing_receipts.withColumn("is_new", F.lit(False)),
            new_receipts.withColumn("is_new", F.lit(True)),
        ]
    )
    return _get_latest_receipts(all_receipts, "is_new", "job_id").select(
        "city_key",
        "upload_job",
        "n_receipts",
        *(f"latest.{name}" for name in _RECEIPT_DISPLAY_COLUMNS),
        "last_done_ts",
        *(f"latest.{name}" for name in ("is_new", "n_rows", "min_date", "max_date")),
    )


def _get_latest_receipts(receipts: DataFrame, *tie_breakers: str) -> DataFrame:
    timestamped = _with_timestamps(receipts)
    return timestamped.groupBy("city_key", "upload_job").agg(
        F.count("*").alias("n_receipts"),
        F.max_by(
            F.struct(*timestamped.columns), F.struct("created_ts", *tie_breakers)
        ).alias("latest"),
        F.max(F.when(F.col("job_status") == "DONE", F.col("created_ts"))).alias(
            "last_done_ts"
        ),
    )


def _with_timestamps(receipts: DataFrame) -> DataFrame:
    source_columns = {"created_ts": "creation_ms", "started_ts": "start_ms"}
    return receipts.withColumns(
        {
            name: parse_epoch_millis(F.col(source))
            for name, source in source_columns.items()
        }
    )
