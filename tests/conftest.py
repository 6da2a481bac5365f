"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from nightcast.ml import search
from nightcast.session import build_session
from nightcast.storage.warehouse import Warehouse
from tests.building import DataFrameBuilder
from tests.roughening import write_dirty_copy

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC and New York to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def shared_searches():
    """Memoize full hyperparameter searches, since many queries run the same search on the same data."""
    original_search, cache = search.search_views, {}

    def cached_search(views, plan):
        if plan is not search.FULL_SEARCH:
            return original_search(views, plan)
        key = (
            views.preparation.target,
            views.encoded.agg(F.bit_xor(F.xxhash64("record_id", "label"))).first()[0],
        )
        if key not in cache:
            cache[key] = original_search(views, plan)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "search_views", cached_search)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_data, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def make(spark) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
