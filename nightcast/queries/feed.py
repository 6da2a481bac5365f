"""Queries that parse, validate and ingest the published occupancy feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.jobs import corrections, marts, shelter
from nightcast.operators.columns import union_by_name
from nightcast.plans.codes import with_program_key
from nightcast.plans.history import get_high_water_mark
from nightcast.plans.loads import check_feed_freshness
from nightcast.queries.snapshot import ACCURACY_SINCE, RUN_TS, TODAY
from nightcast.schemas import (
    CATEGORY_COLUMNS,
    FEED_POSITION_FIELDS,
    KEY_ID_COLUMNS,
    MEASURE_COLUMNS,
    NIGHT_KEY,
    SOURCE_ID_COLUMNS,
)
from nightcast.sources.csv_feed import csv_records, profile_headers
from nightcast.sources.feed import Feed
from nightcast.sources.geojson_feed import geojson_records
from nightcast.sources.manifest import get_latest_resources
from nightcast.sources.tables import read_table
from nightcast.storage.scratch import materialize
from nightcast.storage.warehouse import Warehouse

BACKFILL_CUTOFFS = {2022: None, 2023: date(2023, 10, 9)}


def latest_resource_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed resource for each archived year and for the current year."""
    return get_latest_resources(
        read_table(spark, data_dir, "feed_resources"), TODAY.year
    )


def feed_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column names and empty-value counts for each CSV resource."""
    feed = _read_csv_feed(spark, data_dir)
    return profile_headers(feed.resources, feed.lines)


def feed_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV resources into one typed DataFrame, handling differences in their headers."""
    feed = _read_csv_feed(spark, data_dir)
    return csv_records(feed.resources, feed.lines)


def feed_geojson_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the features of all GeoJSON pages using the same column types as the CSV records."""
    return geojson_records(read_table(spark, data_dir, "feed_geojson"))


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines and return them with their failure reasons."""
    quarantine_table, _ = shelter.quarantine_invalid_lines(
        _read_csv_feed(spark, data_dir), Warehouse.scratch(spark)
    )
    return quarantine_table.read()


def feed_freshness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed resource has records newer than the history's high-water mark."""
    watermark = get_high_water_mark(_read_history(spark, data_dir))
    return check_feed_freshness(Feed.from_tables(spark, data_dir), watermark)


def shelter_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's incremental load and return the records appended to the raw table."""
    warehouse = Warehouse.scratch(spark)
    history_df = _read_history(spark, data_dir)
    shelter.ingest_shelter(
        Feed.from_tables(spark, data_dir), history_df, warehouse, TODAY.year, RUN_TS
    )
    return (
        shelter.get_raw_table(warehouse, TODAY.year).read().drop(*FEED_POSITION_FIELDS)
    )


def shelter_initial_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the yearly raw tables and return their union by column name."""
    warehouse = Warehouse.scratch(spark)
    shelter.backfill(
        Feed.from_tables(spark, data_dir), warehouse, BACKFILL_CUTOFFS, RUN_TS
    )
    tables = [shelter.get_raw_table(warehouse, year) for year in BACKFILL_CUTOFFS]
    combined_df = union_by_name(
        table.read().select(F.lit(table.name).alias("target_table"), "*")
        for table in tables
    )
    return combined_df.drop(*FEED_POSITION_FIELDS)


def nights_reload_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all history rows for the nights in the current feed, then summarize the history by night."""
    records_df = _read_csv_feed(spark, data_dir).current_csv(TODAY.year)
    history_df = _read_history(spark, data_dir)
    updated_df = corrections.overwrite_nights(
        records_df, history_df, Warehouse.scratch(spark)
    ).read()
    return updated_df.groupBy("occupancy_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("program_id").alias("n_programs"),
        F.sum("occupied").alias("occupied"),
        F.bool_or("reloaded").alias("reloaded"),
    )


def shelter_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current feed's corrections and late-arriving rows into the history and return the result."""
    records_df = _read_csv_feed(spark, data_dir).current_csv(TODAY.year)
    history_df = _read_history(spark, data_dir)
    return corrections.merge_corrections(
        records_df, history_df, Warehouse.scratch(spark), RUN_TS
    ).read()


def corrections_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and restated weekly means and forecast errors affected by corrections and late-arriving rows."""
    feed = _read_csv_feed(spark, data_dir)
    predictions_df = read_table(spark, data_dir, "model_predictions")
    history_df = _read_history(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return corrections.restate(
        feed, history_df, predictions_df, warehouse, RUN_TS, ACCURACY_SINCE
    )


def category_codes_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ID to each category value, reusing IDs from the history and giving new values the next available."""
    history_df = _read_history(spark, data_dir)
    records_df = feed_csv_read(spark, data_dir)
    return marts.assign_category_codes(
        history_df, records_df, Warehouse.scratch(spark)
    ).read()


def program_key_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record with its nine IDs and the composite program key built from them."""
    key_cols = ("line_id", "occupancy_date")
    records_df = materialize(
        feed_csv_read(spark, data_dir).select(
            *key_cols, *SOURCE_ID_COLUMNS, *CATEGORY_COLUMNS
        )
    )
    codes_table = marts.assign_category_codes(
        _read_history(spark, data_dir), records_df, Warehouse.scratch(spark)
    )
    return with_program_key(records_df, codes_table.read()).select(
        *key_cols, *KEY_ID_COLUMNS, "pkey"
    )


def loaded_nights_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last newly ingested record per program and night, with IDs and keys consistent with the history."""
    warehouse = Warehouse.scratch(spark)
    history_df = _read_history(spark, data_dir)
    shelter.ingest_shelter(
        Feed.from_tables(spark, data_dir), history_df, warehouse, TODAY.year, RUN_TS
    )
    keyed_df = marts.build_keyed_nights(history_df, warehouse, TODAY.year).read()
    return keyed_df.select(
        *NIGHT_KEY,
        *KEY_ID_COLUMNS,
        *MEASURE_COLUMNS,
        "model_cohort_adj",
        "extract_date"
    )


def _read_csv_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed.from_tables(spark, data_dir, with_pages=False)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelter_nights")
