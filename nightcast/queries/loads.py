"""Queries for load and upload audit logs and for the table writer's create and write dispositions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.concurrency import parallel_map
from nightcast.jobs.receipts import get_load_audit_table
from nightcast.jobs.shelter import ingest_shelter
from nightcast.jobs.weather import ingest_weather
from nightcast.operators.columns import union_by_name
from nightcast.plans import loads
from nightcast.queries.snapshot import RUN_TS, TODAY
from nightcast.sources.feed import Feed
from nightcast.sources.tables import read_table, read_tables
from nightcast.storage.upload import CreateDisposition, Write, upload
from nightcast.storage.warehouse import Warehouse

NEW_FETCHES_FROM = datetime(2023, 11, 1, tzinfo=UTC)


def shelter_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past shelter loads, counting duplicates and late rows at or before the high-water mark."""
    return loads.summarize_loads(read_table(spark, data_dir, "shelter_nights"))


def upload_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format upload job audit records as readable log entries with local timestamps."""
    return loads.format_upload_receipts(read_table(spark, data_dir, "upload_jobs"))


def latest_upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest shelter upload and weather upload for each city."""
    return loads.get_latest_uploads(read_table(spark, data_dir, "upload_jobs"))


def daily_load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's shelter and weather loads, rerun them, and return the upload metadata panel."""
    warehouse = Warehouse.scratch(spark)
    feed = Feed.from_tables(spark, data_dir)
    history, responses, prior_uploads = read_tables(
        spark, data_dir, "shelter_nights", "weather_responses", "upload_jobs"
    )
    for _ in range(2):
        ingest_shelter(feed, history, warehouse, TODAY.year, RUN_TS)
        ingest_weather(responses, warehouse, RUN_TS)
    return loads.upload_panel(prior_uploads, get_load_audit_table(warehouse).read())


def table_write_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the weather forecasts fetched this month under each disposition and summarize the results.

    Create dispositions run against a missing table. Write dispositions run against a table of earlier fetches.
    """
    warehouse = Warehouse.scratch(spark)
    forecasts = read_table(spark, data_dir, "weather_forecasts")
    is_new = F.col("fetched_at") >= NEW_FETCHES_FROM

    def run_scenario(disposition: CreateDisposition | Write) -> DataFrame:
        table_name = str(disposition)
        if isinstance(disposition, CreateDisposition):
            result = upload(
                forecasts.filter(is_new), warehouse, table_name, create=disposition
            )
        else:
            upload(forecasts.filter(~is_new), warehouse, table_name)
            result = upload(
                forecasts.filter(is_new), warehouse, table_name, write=disposition
            )
        return (
            warehouse.table(table_name, forecasts.schema)
            .read()
            .agg(
                F.lit(table_name).alias("scenario"),
                F.lit(result.status).alias("status"),
                F.count("*").alias("n_rows"),
                F.min("forecast_date").alias("min_date"),
                F.max("forecast_date").alias("max_date"),
            )
        )

    return union_by_name(
        parallel_map(spark, run_scenario, [*CreateDisposition, *Write])
    )
