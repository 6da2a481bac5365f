"""Schema and reshaping operators: renaming, casting, unioning and unpivoting."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcast.functions.text import SNAKE_CASE_RULES


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case. Duplicate names get the suffixes ``_2``, ``_3`` and so on."""
    name_counts: Counter[str] = Counter()
    names = []
    for name in df.columns:
        for pattern, replacement in SNAKE_CASE_RULES:
            name = re.sub(pattern, replacement, name)
        name = name.lower()
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return df.toDF(*names)


def find_matching_columns(df: DataFrame, *patterns: str) -> list[str]:
    """Return the column names that match any glob pattern, such as ``*_id`` or ``temp*``, in schema order."""
    return [
        name
        for name in df.columns
        if any(fnmatchcase(name, pattern) for pattern in patterns)
    ]


def strip_from_column_names(df: DataFrame, substring: str) -> DataFrame:
    """Remove ``substring`` from every column name. Raise ``ValueError`` if the resulting names collide."""
    names = [name.replace(substring, "") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"without {substring!r}, several columns would be named {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to string, so that numeric ids are treated as categorical downstream."""
    return df.withColumns({column: F.col(column).cast("string") for column in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(
    columns_by_key: Mapping[str, Sequence[Column | str]],
    key_column: str,
    *value_columns: str,
) -> Column:
    """Return a ``stack`` expression with one row per entry: its key in ``key_column``, the rest in ``value_columns``."""
    exprs = [
        expr
        for key, columns in columns_by_key.items()
        for expr in (F.lit(key), *columns)
    ]
    return F.stack(F.lit(len(columns_by_key)), *exprs).alias(key_column, *value_columns)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a log entry or a leaderboard, from literal expressions."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    structs = [F.struct(*(F.lit(value) for value in row)).cast(schema) for row in rows]
    struct_array = (
        F.array(*structs)
        if structs
        else F.array().cast(f"array<{schema.simpleString()}>")
    )
    return spark.range(1, numPartitions=1).select(F.inline(struct_array))
