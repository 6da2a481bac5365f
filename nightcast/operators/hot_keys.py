"""Ordered per-key operations for hot keys that have too many rows for one task.

A window function sends all rows of a key to one task. ``split_hot_keys`` isolates the hot keys so that the rest
can use a regular window. Rows of hot keys are range-partitioned and sorted across as many tasks as needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.operators.joins import join_dimension
from nightcast.storage.scratch import materialize

HOT_KEY_ROWS = 10_000

# The hot key list is broadcast, so it is capped at this many of the largest keys. Any remaining key holds less
# than 1 / MOST_HOT_KEYS of all rows, which a regular window handles well.
MOST_HOT_KEYS = 100_000


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], most: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular keys, repartitioned by key, and hot keys with more than ``most`` rows.

    The second result is ``None`` if there are no hot keys.
    """
    hot_key_counts = rows.groupBy(*keys).count().filter(F.col("count") > most)
    if hot_key_counts.count() == 0:
        return rows.repartition(*keys), None
    hot_keys = materialize(
        hot_key_counts.orderBy(F.desc("count")).limit(MOST_HOT_KEYS).select(*keys)
    )
    regular_df, hot_df = (
        join_dimension(rows, F.broadcast(hot_keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.repartition(*keys), hot_df


def row_number_by_window(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the key's ``group_size``."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(ordered_window).cast("bigint")
    return rows.withColumns(
        {"position": position, "group_size": F.count("*").over(unbounded_window)}
    )


def row_number_by_ranges(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Like ``row_number_by_window``, but uses range partitioning to support keys of any size.

    Rows are numbered within each partition, then offset by the key's row count in the preceding partitions.
    """
    # Materialize, because range boundaries and generated ids could change if recomputed after an executor loss.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    key_window = Window.partitionBy(*keys)
    range_stats = partitioned_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = range_stats.select(
        *keys,
        "_range",
        (F.sum("size").over(key_window.orderBy("_range")) - F.col("last")).alias(
            "_shift"
        ),
        F.sum("size").over(key_window).alias("group_size"),
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return join_dimension(partitioned_df, offsets, [*keys, "_range"]).select(
        *rows.columns, position, "group_size"
    )


def lag_by_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    output: str,
) -> DataFrame:
    """Add the previous row's ``value`` within each key as ``output``, or null for the key's first row."""
    numbered_df = row_number_by_ranges(rows, keys, order_by)
    lagged_df = numbered_df.select(
        *keys, (F.col("position") + 1).alias("position"), F.col(value).alias(output)
    )
    return join_dimension(numbered_df, lagged_df, [*keys, "position"]).select(
        *rows.columns, output
    )
