"""CSV exports that spreadsheets can open and Spark can read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcast.functions.text import NULL_PLACEHOLDER
from nightcast.storage.files import escape_glob

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_PLACEHOLDER,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_TASKS_PER_CORE = 4


def write_csv(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write CSV part files with headers to a new folder, partitioned by ``partition_cols``. Nulls become ``NA``."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_cols).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. The string ``NA`` is indistinguishable from a null and is read as one."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(escape_glob(path))
    )


def read_partitioned_csv(
    spark: SparkSession, path: str, schema: StructType, partition_col: str
) -> DataFrame:
    """Like ``read_csv``, for an export partitioned by the integer column ``partition_col``.

    By default, Spark lists each partition folder in a separate task and then infers partition values on the
    driver. This limits listing to a few tasks per core and parses the value from the file path in the read tasks.
    """
    data_schema = StructType([field for field in schema if field.name != partition_col])
    reader = spark.read.schema(data_schema).options(
        multiLine=True, recursiveFileLookup=True, **_CSV_OPTIONS
    )
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING,
        min(
            int(original_parallelism),
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
    try:
        df = reader.csv(escape_glob(path))
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)
    partition_value = F.regexp_extract(
        "_metadata.file_path", r"=(-?\d+)/[^/]+$", 1
    ).try_cast(schema[partition_col].dataType)
    return df.withColumn(partition_col, partition_value).select(*schema.names)
