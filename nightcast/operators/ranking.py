"""Ranking and running aggregates that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcast.operators.hot_keys import (
    HOT_KEY_ROWS,
    row_number_by_ranges,
    row_number_by_window,
    split_hot_keys,
)
from nightcast.operators.joins import join_dimension


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Drop duplicate rows, then add each row's 1-based ``position`` within its key and the key's ``group_size``."""
    regular_df, hot_df = split_hot_keys(df, keys, hot_key_threshold)
    numbered_df = row_number_by_window(regular_df.distinct(), keys, order_by)
    return (
        numbered_df
        if hot_df is None
        else numbered_df.unionByName(
            row_number_by_ranges(hot_df.distinct(), keys, order_by)
        )
    )


def with_sequential_ids(
    df: DataFrame, output_col: str, offset: int, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive ids starting at ``offset`` + 1, in ``order_by`` order. Unlike hashes, they cannot collide."""
    numbered_df = row_number_by_ranges(df, [], [F.asc(column) for column in order_by])
    return numbered_df.withColumn(output_col, F.col("position") + offset).drop(
        "position", "group_size"
    )


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank rows by ``count_col`` in descending order; ties share a rank.

    Only the histogram of the counts is sorted. Counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    histogram = df.groupBy(count_col).agg(F.count("*").alias("ties"))
    rank = F.sum("ties").over(Window.orderBy(F.desc(count_col))) - F.col("ties") + 1
    return join_dimension(
        df, histogram.select(count_col, rank.alias(output_col)), [count_col]
    )


def with_preceding_max(
    df: DataFrame, value_col: str, order_col: str, bucket: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over all preceding rows by ``order_col``, which must be unique.

    ``bucket`` is a coarse grouping that increases with ``order_col``, such as the date of a timestamp. Buckets are
    processed in parallel, and only their maxima, one row per bucket, are processed sequentially.
    """
    bucketed_df = df.withColumn("_block", bucket)
    preceding_buckets = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_max_df = bucketed_df.groupBy("_block").agg(F.max(value_col).alias("highest"))
    prefix_max_df = bucket_max_df.select(
        "_block", F.max("highest").over(preceding_buckets).alias("_carried")
    )
    local_max_df = bucketed_df.withColumn(
        output_col, F.max(value_col).over(preceding_rows)
    )
    combined_df = join_dimension(local_max_df, prefix_max_df, ["_block"]).withColumn(
        output_col, F.greatest(output_col, "_carried")
    )
    return combined_df.drop("_block", "_carried")
