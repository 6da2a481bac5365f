"""Check that each query with reference SQL matches DuckDB's result on the same tables."""

import pytest

from nightcast.queries import build_catalog
from tests.comparing import assert_same_result, connect_duckdb, get_reference_sql

REFERENCE_SQL = get_reference_sql()


@pytest.fixture(scope="module", params=["medium_data", "rough_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_result(
        build_catalog()[name](spark, data_dir),
        connect_duckdb(data_dir).sql(REFERENCE_SQL[name]).to_arrow_table(),
    )
