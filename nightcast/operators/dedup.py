"""Deduplication by key and uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicates."""


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null is treated as a regular key value.

    Spark plans the rank filter as a window group limit on both sides of the shuffle. Each map task therefore
    emits at most one row per key, so even a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def drop_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Drop all rows of the keys that have more than ``max_rows`` rows.

    Detecting an oversized group takes only ``max_rows`` + 1 rows, so each task shuffles at most that many per key.
    """
    key_window = Window.partitionBy(*keys)
    numbered_df = df.withColumn(
        "_position", F.row_number().over(key_window.orderBy(*keys))
    )
    limited_df = numbered_df.filter(F.col("_position") <= max_rows + 1)
    sized_df = limited_df.withColumn("_size", F.max("_position").over(key_window))
    return sized_df.filter(F.col("_size") <= max_rows).drop("_position", "_size")


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example if any key appears more than once."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"expected one row per {', '.join(keys)}, found {duplicate.asDict()}"
        )
