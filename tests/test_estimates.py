"""Tests that approximate queries stay within tolerance of the exact results."""

import pytest

from nightcast.queries import accuracy, history
from nightcast.queries.shared_sql import ACTUALS, PREDICTIONS
from tests.comparing import connect_duckdb, collect_sorted


@pytest.fixture(scope="module", params=["large", "rough"])
def data_dir(request, data_root, rough_data) -> str:
    return rough_data if request.param == "rough" else str(data_root / "sf0.1")


def test_approx_organization_reach_is_within_tolerance(spark, data_dir):
    query = """SELECT organization_id, time_span, count(*), count(DISTINCT location_id), count(DISTINCT program_id)
        FROM (SELECT *, unnest([strftime(occupancy_date, '%Y-%m'), 'all']) AS time_span FROM shelter_nights)
        GROUP BY ALL"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in connect_duckdb(data_dir).sql(query).fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in collect_sorted(history.approx_organization_reach(spark, data_dir))
    } == expected


def test_approx_predictor_cardinality_is_within_tolerance(spark, data_dir):
    connection = connect_duckdb(data_dir)
    estimates = collect_sorted(history.approx_predictor_cardinality(spark, data_dir))
    assert len(estimates) == 12
    for column, *actual in estimates:
        query = f"SELECT count({column}), count(DISTINCT {column}) FROM shelter_nights"
        [(non_null_count, distinct_count)] = connection.sql(query).fetchall()
        assert actual == [
            non_null_count,
            pytest.approx(distinct_count, rel=0.05),
            distinct_count < 2,
        ]


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    query = f"""WITH {ACTUALS}, {PREDICTIONS}
        SELECT lead_days, list(abs(adjusted - occupied)) FROM predictions JOIN actuals USING (pkey, occupancy_date)
        WHERE occupancy_date >= DATE '2023-11-01' AND adjusted - occupied IS NOT NULL GROUP BY ALL ORDER BY lead_days"""
    exact_errors = connect_duckdb(data_dir).sql(query).fetchall()
    estimates_df = accuracy.approx_error_quantiles(spark, data_dir)
    for (lead_days, errors), actual in zip(
        exact_errors, collect_sorted(estimates_df), strict=True
    ):
        assert actual[:2] == (lead_days, len(errors))
        for quantile, value in zip((0.5, 0.9, 0.99), actual[2:], strict=True):
            n_below = sum(error < value for error in errors)
            n_at_or_below = sum(error <= value for error in errors)
            assert (
                n_below < n_at_or_below
                and n_below / len(errors) - 0.005
                <= quantile
                <= n_at_or_below / len(errors) + 0.005
            )
