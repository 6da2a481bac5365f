"""Streaming aggregates over occupancy history, where corrections can arrive arbitrarily late.

No watermark can bound that lateness, so state is stored in tables instead of executor memory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcast.functions.occupancy import capacity_kind, is_full
from nightcast.plans.features import weekly_mean_aggregates
from nightcast.plans.history import VERSION_COLUMNS, actuals
from nightcast.schemas import MEASURE_COLUMNS, NIGHT_KEY
from nightcast.settings import NIGHTS_PER_WEEK
from nightcast.storage.table import BY_MONTH, PartitionSpec, Table
from nightcast.storage.warehouse import Warehouse
from nightcast.streaming.runner import run_micro_batches

STATE_BUCKETS = 32


def track_last_week(
    history: DataFrame, warehouse: Warehouse, buckets: int = STATE_BUCKETS
) -> Table:
    """Maintain trailing seven-night means for each program key.

    Each key's row also stores the actuals behind the means (at most seven). No other state is needed, because
    the window only moves forward. Keys are hash-partitioned into ``buckets``, a count fixed on the first run,
    and each batch reads and rewrites only the buckets that contain its keys.
    """
    stream_df = history.select(*NIGHT_KEY, *VERSION_COLUMNS, *MEASURE_COLUMNS)
    table = warehouse.table(
        "last_week",
        _aggregate_trailing_week(stream_df).schema,
        PartitionSpec("bucket", "pkey", buckets),
    )

    def merge_state(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _aggregate_trailing_week(
            existing_df.unionByName(updates_df).select("pkey", F.inline("week"))
        )

    run_micro_batches(
        stream_df,
        table,
        lambda batch_df, load_id: table.merge(
            _aggregate_trailing_week(batch_df), merge_state, load_id
        ),
    )
    return table


def track_nightly_totals(history: DataFrame, warehouse: Warehouse) -> Table:
    """Maintain bed and room totals per organization and night.

    A correction can move a key to another organization or capacity kind, so the nights affected by a batch are
    recomputed from their stored record versions. Totals for all other nights are carried over unchanged.
    """
    kind_col = capacity_kind(F.col("capacity_type")).alias("capacity_kind")
    stream_df = history.select(
        *NIGHT_KEY, *VERSION_COLUMNS, "organization_id", kind_col, *MEASURE_COLUMNS
    )
    versions_table = warehouse.table("nightly_versions", stream_df.schema, BY_MONTH)
    totals_table = warehouse.table(
        "nightly_totals", _aggregate_nightly_totals(stream_df).schema, BY_MONTH
    )

    def update_totals(batch_df: DataFrame, load_id: str) -> None:
        versions_table.append(batch_df, load_id)
        months = versions_table.periods(load_id)
        affected_dates_df = (
            versions_table.read(load=load_id).select("occupancy_date").distinct()
        )
        is_affected = F.col("occupancy_date").isin(
            [night for (night,) in affected_dates_df.collect()]
        )
        recomputed_df = _aggregate_nightly_totals(
            versions_table.read(months).filter(is_affected)
        )
        totals_table.replace_periods(
            totals_table.read(months).filter(~is_affected).unionByName(recomputed_df),
            load_id,
        )

    run_micro_batches(stream_df, totals_table, update_totals)
    return totals_table


def _aggregate_trailing_week(df: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("pkey").orderBy(F.desc("occupancy_date"))
    ranked_df = actuals(df).withColumn("recency", F.row_number().over(recency_window))
    recent_df = ranked_df.filter(F.col("recency") <= NIGHTS_PER_WEEK)
    with_age_df = recent_df.withColumn(
        "age",
        F.datediff(F.first("occupancy_date").over(recency_window), "occupancy_date"),
    )
    return (
        with_age_df.filter(F.col("age") < NIGHTS_PER_WEEK)
        .groupBy("pkey")
        .agg(
            F.max("occupancy_date").alias("last_night"),
            F.count("*").alias("n_nights"),
            *weekly_mean_aggregates(),
            F.collect_list(
                F.struct("occupancy_date", *VERSION_COLUMNS, *MEASURE_COLUMNS)
            ).alias("week"),
        )
    )


def _aggregate_nightly_totals(df: DataFrame) -> DataFrame:
    return (
        actuals(df)
        .groupBy("organization_id", "occupancy_date", "capacity_kind")
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("capacity_actual").alias("capacity_actual"),
            F.sum("occupied").alias("occupied"),
            F.count_if(is_full(F.col("occupancy_rate"))).alias("n_full"),
        )
    )
