"""Helpers for building small test tables. Rows specify only the relevant columns; the rest default to null."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightcast.schemas import INPUT_SCHEMAS
from nightcast.sources.feed import Feed
from nightcast.storage.files import Folder


def nov_date(day: int) -> date:
    """Return a date in November 2023."""
    return date(2023, 11, day)


def nov_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a UTC timestamp in November 2023."""
    return datetime(2023, 11, day, hour, minute, tzinfo=UTC)


class DataFrameBuilder:
    """Builds small DataFrames from Python values."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def frame(self, schema_ddl: str, *rows: tuple) -> DataFrame:
        """Tuples under a schema such as ``key string, value int``."""
        schema = StructType.fromDDL(schema_ddl)
        return self._from_dicts(
            schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
        )

    def table(self, name: str, *rows: dict) -> DataFrame:
        """Build a DataFrame with the schema of the input table ``name``."""
        return self._from_dicts(INPUT_SCHEMAS[name], list(rows))

    def feed(self, header: str, *lines: str | None) -> Feed:
        """Build a feed whose only resource is the current CSV file."""
        resource = dict(
            resource_id=1,
            resource_name="current",
            file_format="CSV",
            last_modified=nov_date(15),
        )
        line_rows = [
            dict(line_id=line_id, resource_id=1, line_text=line)
            for line_id, line in enumerate(lines, start=1)
        ]
        resources_df = self.table("feed_resources", dict(resource, header_line=header))
        return Feed(resources_df, self.table("feed_lines", *line_rows))

    def _from_dicts(self, schema: StructType, rows: list[dict]) -> DataFrame:
        assert all(set(row) <= set(schema.names) for row in rows)
        return self.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )


def write_input_file(data_dir: Path, name: str, rows: pa.Table | list[dict]) -> None:
    """Add a Parquet file to the input table ``name``, with a later modification time than its existing files."""
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{number}.parquet"
    pq.write_table(rows, path)
    set_mtime(path, nov_timestamp(15, minute=number))


def set_mtime(path: Path, mtime: datetime) -> None:
    """Set a file's modification time, which determines the order in which streams read files."""
    os.utime(path, (mtime.timestamp(), mtime.timestamp()))


@contextmanager
def stopped_at_write(number: int, committed: bool) -> Iterator[None]:
    """Inject a failure at write ``number`` (1-based): just after its commit if ``committed``, else just before."""
    original_write_text = Folder.write_text
    commit_counter = count(1)

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        should_fail = name == "_COMMITTED" and next(commit_counter) == number
        if committed or not should_fail:
            original_write_text(folder, name, text)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(Folder, "write_text", failing_write_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
