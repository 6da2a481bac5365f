"""Helpers for comparing Spark results with expected rows and DuckDB results, ignoring row order."""

import math
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

import nightcast.queries
from nightcast.schemas import INPUT_SCHEMAS


def get_reference_sql() -> dict[str, str]:
    """Map query names to their reference SQL, if any: the same-named constant in the sibling ``_sql`` module."""
    sql_by_name = {}
    for name, query in nightcast.queries.build_catalog().items():
        try:
            sql_by_name[name] = getattr(
                import_module(f"{query.__module__}_sql"), name.upper()
            )
        except (ModuleNotFoundError, AttributeError):
            continue
    return sql_by_name


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_sorted(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect ``df``, or the given columns of it, as tuples in ascending order with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a tolerance for floating-point summation order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    if pa.types.is_struct(arrow_type):
        return ", ".join(
            f"{field.name} {_normalize_type(field.type)}" for field in arrow_type
        )
    return str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(_normalize_value(value) for value in row.values())
        for row in table.to_pylist()
    ]
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        float_keys = [
            (value is None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_keys, float_keys

    return sorted(rows, key=sort_key)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _close(actual, expected) -> bool:
    if isinstance(actual, tuple):
        return all(_close(*pair) for pair in zip(actual, expected, strict=True))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
