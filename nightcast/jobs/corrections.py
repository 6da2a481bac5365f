"""Apply revised and late-arriving records to the history, since incremental loads only pick up newer nights."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.jobs.log import make_load_id, get_run_date
from nightcast.jobs.marts import (
    CORRECTION_SCHEMA,
    assign_category_codes,
    get_corrections_table,
)
from nightcast.operators.ranking import with_sequential_ids
from nightcast.plans.history import actuals, last_lines
from nightcast.plans.restatement import compute_history_changes, restated_figures
from nightcast.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FEED_FIELDS,
    MEASURE_COLUMNS,
    NIGHT_KEY,
    PROGRAM_NIGHT_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from nightcast.sources.csv_feed import csv_records
from nightcast.sources.feed import Feed
from nightcast.storage.scratch import materialized_briefly
from nightcast.storage.table import BY_MONTH, BY_NIGHT, Table
from nightcast.storage.warehouse import Warehouse

RELOADED_SCHEMA = build_schema({**FEED_FIELDS, "reloaded": BOOLEAN})
MERGED_SCHEMA = build_schema(
    {
        "program_id": BIGINT,
        "occupancy_date": DATE,
        **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
        "extract_date": TIMESTAMP,
        "last_action": STRING,
    }
)

# Id of the initial load that seeds a target table from the history. Later runs skip it because it already exists.
SEED_LOAD = "seed"


def restate(
    feed: Feed,
    history_df: DataFrame,
    predictions_df: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    since: date,
) -> DataFrame:
    """Append the current feed's changes to ``history_df`` to the corrections table, and store the affected metrics.

    Returns this run's restated metrics. Both writes use a load id derived from ``run_ts``, so a retry only performs
    the missing writes. Later runs compare the feed with the corrected history and detect only new changes.
    """
    corrections_table = get_corrections_table(warehouse)
    load_id = make_load_id("restate", run_ts)
    prior_history_df = history_df.unionByName(
        corrections_table.read()
        .filter(F.col("run_ts") != run_ts)
        .select(*history_df.columns)
    )
    if not corrections_table.has_load(load_id):
        _write_changes(feed, prior_history_df, warehouse, run_ts, load_id)
    metrics_df = restated_figures(
        prior_history_df, corrections_table.read(load=load_id), predictions_df, since
    )
    restated_table = warehouse.table("restated_figures")
    restated_table.append(metrics_df.withColumn("run_ts", F.lit(run_ts)), load_id)
    return restated_table.read(load=load_id).drop("run_ts")


def overwrite_nights(
    records_df: DataFrame, history_df: DataFrame, warehouse: Warehouse
) -> Table:
    """Overwrite the partition of each night present in the feed ``records_df``. Other partitions are not rewritten."""
    table = warehouse.table("reloaded_nights", RELOADED_SCHEMA, BY_NIGHT)
    table.append(
        history_df.select(*FEED_FIELDS, F.lit(False).alias("reloaded")),
        SEED_LOAD,
        _cluster_by_week,
    )
    dated_df = records_df.filter(F.col("occupancy_date").isNotNull())
    table.replace_periods(dated_df.select(*FEED_FIELDS, F.lit(True).alias("reloaded")))
    return table


def merge_corrections(
    records_df: DataFrame, history_df: DataFrame, warehouse: Warehouse, run_ts: datetime
) -> Table:
    """Upsert the feed ``records_df`` by program and night, using the last feed line for each key."""
    table = warehouse.table("program_nights", MERGED_SCHEMA, BY_MONTH)
    seed_df = actuals(history_df, PROGRAM_NIGHT_KEY).withColumn(
        "last_action", F.lit("unchanged")
    )
    table.append(seed_df.select(*MERGED_SCHEMA.names), SEED_LOAD)

    source_df = last_lines(records_df).select(
        *PROGRAM_NIGHT_KEY, *MEASURE_COLUMNS, F.lit(run_ts).alias("extract_date")
    )
    table.merge(source_df, _apply_changes)
    return table


def _cluster_by_week(rows: DataFrame, _: str) -> DataFrame:
    """Rebalance by week. A program's names and address repeat across nights and compress better when co-located."""
    return (
        rows.withColumn("_week", F.trunc("occupancy_date", "week"))
        .hint("rebalance", "_week")
        .drop("_week")
    )


def _write_changes(
    feed: Feed,
    history_df: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    load_id: str,
) -> None:
    """Append the differences between the current feed and ``history_df`` to the corrections table.

    Each change must supersede every stored version of its night, even one loaded after this run started.
    """
    table = get_corrections_table(warehouse)
    codes_df = assign_category_codes(
        history_df, csv_records(feed.resources, feed.lines), warehouse
    ).read()
    max_extract_micros, max_record_id = history_df.agg(
        F.unix_micros(F.max("extract_date")), F.max("record_id")
    ).first()
    audit_columns = {
        "run_ts": F.lit(run_ts),
        "extract_date": F.greatest(
            F.lit(run_ts), F.timestamp_micros(F.lit(max_extract_micros))
        ),
    }
    with materialized_briefly(
        last_lines(feed.current_csv(get_run_date(run_ts).year))
    ) as source_df:
        changes_df = compute_history_changes(
            source_df, codes_df, history_df
        ).withColumns(audit_columns)
        numbered_df = with_sequential_ids(
            changes_df,
            "record_id",
            max(table.id_floor(), max_record_id or 0),
            NIGHT_KEY,
        )
    table.append(numbered_df.select(*CORRECTION_SCHEMA.names), load_id)


def _apply_changes(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``stored``. Existing rows are only updated if their measures differ from the source."""
    old_df = stored.select(
        *PROGRAM_NIGHT_KEY,
        F.struct(*MEASURE_COLUMNS).alias("old"),
        "extract_date",
        "last_action",
    )
    new_df = source.select(
        *PROGRAM_NIGHT_KEY,
        F.struct(*MEASURE_COLUMNS).alias("new"),
        F.col("extract_date").alias("merged_at"),
    )
    change_type = F.when(F.col("old").isNull(), "inserted").when(
        F.col("old") != F.col("new"), "updated"
    )
    merged_df = old_df.join(new_df, list(PROGRAM_NIGHT_KEY), "full").withColumn(
        "measures", F.coalesce("new", "old")
    )
    return merged_df.select(
        *PROGRAM_NIGHT_KEY,
        "measures.*",
        F.when(change_type.isNull(), F.col("extract_date"))
        .otherwise(F.col("merged_at"))
        .alias("extract_date"),
        F.coalesce(change_type, "last_action").alias("last_action"),
    )
