"""Null-aware aggregates for reports that must surface missing values instead of ignoring them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_sum(value: Column) -> Column:
    """Return the sum, or null if any value is null."""
    return F.when(F.bool_and(value.isNotNull()), F.sum(value))


def strict_mean(value: Column) -> Column:
    """Return the mean, or null if any value is null."""
    return F.when(F.bool_and(value.isNotNull()), F.avg(value))


def count_distinct_with_null(value: Column) -> Column:
    """Count distinct values, treating null as a value."""
    return F.count_distinct(F.struct(value))
