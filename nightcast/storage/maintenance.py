"""Compaction and deduplication to keep reads efficient on tables with daily appends."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.operators.dedup import deduplicate_by_key
from nightcast.storage.table import Table

ROWS_PER_FILE = 2_000_000


def get_partition_stats(table: Table, key: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_unique`` (distinct ``key`` values) and ``n_files`` for each ``period`` partition."""
    # A table without files has no file metadata to select.
    file_path = F.col("_metadata.file_path") if table.periods() else F.lit("")
    return (
        table.read()
        .select(table.period(), file_path.alias("file"), *key)
        .groupBy("period")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*key)).alias("n_unique"),
            F.count_distinct("file").alias("n_files"),
        )
    )


def maintain(
    table: Table, key: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Rewrite the partitions that have duplicates or too many files, and return their periods.

    Rows in a partition with the same ``key`` are duplicates. The rewrite is one atomic commit, so an interruption
    loses no data, and superseded data is expired only afterwards.
    """
    target_file_counts = {}
    partition_stats = get_partition_stats(table, key).collect()
    for stats in partition_stats:
        n_target_files = math.ceil(stats.n_unique / rows_per_file)
        if stats.n_rows > stats.n_unique or stats.n_files > n_target_files:
            target_file_counts[stats.period] = n_target_files

    def compact_and_deduplicate(df: DataFrame, period_col: str) -> DataFrame:
        """Bucket by key to compact and deduplicate in one shuffle, pre-deduplicating only under heavy duplication."""
        if any(
            stats.n_rows - stats.n_unique > rows_per_file for stats in partition_stats
        ):
            df = deduplicate_by_key(df, [period_col, *key], key)
        n_buckets = F.map_from_arrays(
            F.lit(list(target_file_counts)), F.lit(list(target_file_counts.values()))
        )[F.col(period_col)]
        bucketed = df.withColumn("_file", F.pmod(F.hash(*key), n_buckets)).repartition(
            period_col, "_file"
        )
        return deduplicate_by_key(bucketed, [period_col, "_file", *key], key).drop(
            "_file"
        )

    if target_file_counts:
        table.replace_periods(
            table.read(target_file_counts), arrange=compact_and_deduplicate
        )
    table.expire()
    return sorted(target_file_counts)
