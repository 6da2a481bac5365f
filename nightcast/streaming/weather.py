"""Streaming weather jobs that upsert the latest forecast per city and date, or append only the first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.functions.dates import utc_date
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.operators.partitioning import repartition_small_scan
from nightcast.plans.weather import FORECAST_KEY
from nightcast.sources.weather_replies import EXTRACTED_COLUMNS, parse_responses
from nightcast.storage.table import PartitionSpec, Table
from nightcast.storage.warehouse import Warehouse
from nightcast.streaming.runner import as_single_batch, upsert_batch, run_micro_batches

DEDUP_WINDOW_DAYS = 7

# Salt buckets: up to this many tasks partially deduplicate a key before one task does the final deduplication.
NUM_BUCKETS = 256


def upsert_freshest(responses: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert the most recently fetched complete forecast per city and date, regardless of arrival order."""
    table = warehouse.table(
        "freshest_weather",
        parse_responses(responses).schema,
        PartitionSpec("night", "forecast_date"),
    )

    def upsert_forecasts(batch_df: DataFrame, load_id: str) -> None:
        forecasts_df = parse_responses(repartition_small_scan(batch_df, "response_id"))
        upsert_batch(
            forecasts_df.dropna(subset=list(EXTRACTED_COLUMNS)),
            table,
            _get_latest_forecasts,
            load_id,
        )

    run_micro_batches(responses, table, upsert_forecasts)
    return table


def pass_on_once(forecasts: DataFrame, warehouse: Warehouse) -> Table:
    """Deduplicate forecasts by city and date into an append-only table.

    A date is only forecast during the seven days ending on it; rows outside that horizon are ignored. Duplicates
    are therefore at most seven days apart in fetch time, after which a key's state is evicted. Files within a run
    may be in any order. Rows fetched more than seven days before those of an earlier run are dropped with a warning.
    """
    table = warehouse.table("unique_weather", forecasts.schema)
    lead_days = F.datediff("forecast_date", utc_date(F.col("fetched_at")))
    valid_df = as_single_batch(
        forecasts.filter(lead_days.between(0, DEDUP_WINDOW_DAYS - 1)), table
    )
    salted_df = valid_df.withColumn("lane", F.spark_partition_id() % NUM_BUCKETS)
    watermarked_df = salted_df.withWatermark("fetched_at", f"{DEDUP_WINDOW_DAYS} days")
    partially_deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
        [*FORECAST_KEY, "lane"]
    ).drop("lane")
    deduped_df = partially_deduped_df.dropDuplicatesWithinWatermark(list(FORECAST_KEY))

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        if not table.append(batch_df, load_id):
            # A replayed batch must be evaluated even if it is already written, so that Spark commits its state.
            batch_df.count()

    run_micro_batches(deduped_df, table, append_batch)
    return table


def _get_latest_forecasts(days: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        days,
        FORECAST_KEY,
        [F.desc("fetched_at"), F.desc("response_id"), F.desc("day_no")],
    )
