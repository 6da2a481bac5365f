"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

Each query runs a plan or job on the input tables in ``data_dir`` at the fixed time defined in ``snapshot``. Queries
that write data use a scratch warehouse and return the data read back from it. Each module has a matching ``*_sql``
module with equivalent DuckDB SQL, and the tests compare their results.
"""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from nightcast.queries import (
    accuracy,
    features,
    feed,
    forecasts,
    history,
    loads,
    models,
    streams,
    weather,
)

QUERY_MODULES = (
    feed,
    loads,
    weather,
    history,
    features,
    models,
    forecasts,
    accuracy,
    streams,
)


def build_catalog(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in ``modules``, keyed by name and in pipeline order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
