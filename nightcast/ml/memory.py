"""Helpers for keeping a model search within executor memory.

Spark ML caches its own copy of the training data for each fit and scans it once per tree level. Copies that do not
fit in memory evict each other to disk, so every pass has to deserialize them again.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Approximate cached size of a row with 27 predictors, and the fraction of storage memory that all copies may use.
ROW_BYTES = 350
CACHE_FRACTION = 0.75


def max_cached_copies(spark: SparkSession, n_rows: int) -> int:
    """Return how many copies of ``n_rows`` training rows the executors can cache at the same time."""
    return int(CACHE_FRACTION * cache_bytes(spark) / (ROW_BYTES * n_rows))


def cache_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of all executors. The driver counts only if it runs the tasks itself."""
    jvm_context = spark._jsc.sc()
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm_context.getExecutorMemoryStatus()
    )
    driver_address = jvm_context.env().blockManager().blockManagerId().hostPort()
    bytes_by_address = {
        address: memory_status[address]._1() for address in memory_status
    }
    return sum(
        size for address, size in bytes_by_address.items() if address != driver_address
    ) or sum(bytes_by_address.values())


class SharedTrainingSet:
    """A training set shared by ``n_fits`` fits. Its cache is populated before the first and released after the last."""

    def __init__(self, train_df: DataFrame, n_fits: int) -> None:
        self._vectors, self._fits_left = train_df, n_fits
        self._must_load = train_df.is_cached
        self._lock = threading.Lock()

    @contextmanager
    def borrowed(self) -> Iterator[DataFrame]:
        """Yield the training DataFrame for the duration of one fit."""
        with self._lock:
            if self._must_load:
                self._vectors.count()
                self._must_load = False
        try:
            yield self._vectors
        finally:
            with self._lock:
                self._fits_left -= 1
                if not self._fits_left:
                    self._vectors.unpersist()
