"""Read downloaded feed files into the resources, lines and pages that the feed parsers expect."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from nightcast.functions.dates import utc_date
from nightcast.operators.dedup import deduplicate_by_key
from nightcast.sources.geojson_blocks import extract_file_features
from nightcast.storage.files import escape_glob
from nightcast.storage.scratch import materialize

_RESOURCE_COLUMNS = ("resource_id", "resource_name", "file_format", "last_modified")

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def read_csv_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the lines of a folder's CSV files with their file metadata, via ``spark.read`` or ``spark.readStream``."""
    raw_lines = reader.options(**_build_reader_options("csv")).text(escape_glob(folder))
    block_start = F.col("_metadata.file_block_start").alias("block_start")
    return raw_lines.select(
        *_build_resource_columns("csv"), block_start, F.col("value").alias("line_text")
    )


def split_csv_resources(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from ``read_csv_lines`` into ``(resources, lines)``. Each file's first line is its header.

    Large files are read in parallel blocks, and lines are numbered without a shuffle: ``line_id`` is the block's
    byte offset plus the line's index within its task. Every block except a file's last has its own task and no
    more lines than bytes, so the IDs increase in file order and are unique within the file.
    """
    row_index = F.monotonically_increasing_id() % _IDS_PER_TASK
    numbered = raw_lines.withColumn("line_id", F.col("block_start") + row_index)
    headers = materialize(
        deduplicate_by_key(
            numbered.filter("block_start = 0"), ["resource_id"], [F.asc("line_id")]
        )
    )
    lines = numbered.join(headers, ["line_id", "resource_id"], "left_anti")
    resources = headers.select(
        *_RESOURCE_COLUMNS, F.col("line_text").alias("header_line")
    )
    return resources, lines.select("line_id", "resource_id", "line_text")


def read_geojson_resources(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read a folder's GeoJSON files into ``(resources, pages)``.

    Large files are read in parallel blocks. Each feature becomes a page, numbered in file order.
    """
    files = spark.read.options(**_build_reader_options("geojson")).load(
        escape_glob(folder), "binaryFile"
    )
    fragments = spark.read.options(**_build_reader_options("geojson")).text(
        escape_glob(folder), lineSep=","
    )
    block_cols = (
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    features = extract_file_features(
        fragments.select(
            *_build_resource_columns("geojson"),
            *block_cols,
            F.col("value").alias("text"),
        )
    )
    feature = F.when(F.col("text").startswith("{"), F.col("text")).otherwise("null")
    payload = F.concat(F.lit('{"features":['), feature, F.lit("]}")).alias("payload")
    pages = features.select(
        F.col("index").cast("bigint").alias("page_id"), "resource_id", payload
    )
    return files.select(*_build_resource_columns("geojson")), pages


def _build_reader_options(file_format: str) -> dict[str, str]:
    """Build reader options that find files of one format recursively, with partition discovery disabled."""
    return {
        "pathGlobFilter": f"*.{{{file_format},{file_format.upper()}}}",
        "recursiveFileLookup": "true",
    }


def _build_resource_columns(file_format: str) -> list[Column]:
    values = (
        F.xxhash64("_metadata.file_path"),
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))),
        F.lit(file_format),
        utc_date(F.col("_metadata.file_modification_time")),
    )
    return [
        value.alias(name) for value, name in zip(values, _RESOURCE_COLUMNS, strict=True)
    ]
