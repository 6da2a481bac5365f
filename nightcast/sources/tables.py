"""Readers for the input tables at ``<folder>/<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from nightcast.operators.partitioning import (
    configure_partition_counts,
    repartition_small_scan,
)
from nightcast.schemas import INPUT_SCHEMAS
from nightcast.storage.files import Folder, escape_glob

# Tables of raw text that needs parsing, mapped to their ID columns.
_TEXT_TABLES = {
    "feed_lines": "line_id",
    "feed_geojson": "page_id",
    "weather_responses": "response_id",
}

# Tables that grow daily and get sorted. Once they reach the size threshold, their row count sets partition counts.
_LARGE_TABLES = ("shelter_nights", "model_predictions")
COUNTED_FROM_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A large table increases the session's partition counts."""
    _tune_partitions_for_table(spark, folder, name)
    df = _scan(spark, folder, name)
    return (
        repartition_small_scan(df, _TEXT_TABLES[name]) if name in _TEXT_TABLES else df
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files, oldest first. By default, a micro-batch includes all available files."""
    _tune_partitions_for_table(spark, folder, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source treats a plain path as a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{escape_glob(str(folder))}/{{{name}.parquet}}")


def _scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        escape_glob(f"{folder}/{name}.parquet")
    )


def _tune_partitions_for_table(spark: SparkSession, folder: str, name: str) -> None:
    if (
        name in _LARGE_TABLES
        and Folder(spark, folder).size_of(f"{name}.parquet") >= COUNTED_FROM_BYTES
    ):
        configure_partition_counts(spark, _scan(spark, folder, name).count())
