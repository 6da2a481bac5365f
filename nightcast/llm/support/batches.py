"""Run NumPy and Arrow code on executors in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from nightcast.shipping import ship_library

SLICE_BYTES = 1 << 19
BATCH_BYTES = 1 << 22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each at most ``slice_bytes`` plus one text. Texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    )  # Fixed per-row overhead
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def make_text_udf(
    func: Callable[[pa.Array], Any], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column, returning one value per text."""
    _configure_session(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in slice_by_bytes(texts)
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(process_texts, data_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    size_column: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over the Arrow batches of ``df``, slicing each by the byte size of ``size_column`` if given."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in (
                slice_by_bytes(batch[size_column], slice_bytes)
                if size_column
                else [slice(None)]
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
            _release_memory()

    return df.mapInArrow(process_batches, schema)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured.

    Each batch is copied several times off-heap during transfer to Python, and executor off-heap memory is limited.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused and would otherwise retain each operator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
