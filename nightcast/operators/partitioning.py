"""Partition sizing for expensive per-row work and large tables."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 500_000
ADVISORY_PARTITION_SIZE = "16m"

MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores by the unique ``key`` if it would otherwise leave most of them idle.

    Spark sizes scan partitions by compressed bytes, and repetitive text compresses so well that one task may
    spend minutes parsing. A scan that already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def configure_partition_counts(spark: SparkSession, n_rows: int) -> None:
    """Configure the session to scan and shuffle ``n_rows`` rows in partitions of about ``TASK_ROWS`` rows.

    Spark sizes partitions by compressed bytes, but a row that takes ten bytes on disk takes hundreds in a sort.
    Partition counts are only ever increased, and AQE coalesces small shuffle partitions up to
    ``ADVISORY_PARTITION_SIZE``. A smaller advisory size in the session is kept; a larger one would undo the sizing.
    Spark ignores the initial partition count when coalescing is disabled, so ``spark.sql.shuffle.partitions`` is
    also increased in that case.
    """
    num_partitions = math.ceil(n_rows / TASK_ROWS)
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {
        MIN_SCAN_PARTITIONS_CONF: num_cores,
        INITIAL_PARTITIONS_CONF: spark.conf.get(SHUFFLE_PARTITIONS_CONF),
    }
    if any(
        spark.conf.get(conf_key).strip().lower() == "false"
        for conf_key in AQE_COALESCE_CONFS
    ):
        defaults[SHUFFLE_PARTITIONS_CONF] = defaults[INITIAL_PARTITIONS_CONF]
    for conf_key, default in defaults.items():
        if num_partitions > int(spark.conf.get(conf_key, None) or default):
            spark.conf.set(conf_key, num_partitions)
    if num_partitions > num_cores:
        current_size = (
            spark.conf.get(ADVISORY_PARTITION_SIZE_CONF, None)
            or ADVISORY_PARTITION_SIZE
        )
        spark.conf.set(
            ADVISORY_PARTITION_SIZE_CONF,
            min(current_size, ADVISORY_PARTITION_SIZE, key=_parse_byte_size),
        )


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``64MB`` into a number of bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
