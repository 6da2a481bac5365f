"""Check physical plans for scalability problems that results on small tables would not reveal."""

import re

import pytest

from nightcast.queries import accuracy, features, feed, forecasts, history, weather

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|BroadcastExchange|Exchange SinglePartition"
)


@pytest.fixture
def plan_of(spark, small_data, configure, capsys):
    """Return a function that gets a query's physical plan as if no table were small enough to auto-broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(query) -> str:
        query(spark, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        accuracy.forecast_vs_actual,
        accuracy.accuracy_by_lead_day,
        features.novel_level_mapping,
        features.scoring_frame,
        feed.feed_geojson_read,
        feed.program_key_build,
        history.location_name_history,
        weather.occupancy_by_temperature,
    ],
)
def test_plan_has_no_unscalable_operators(plan_of, query):
    assert not UNSCALABLE_PLAN_PATTERN.findall(plan_of(query))


def test_versions_are_partially_deduplicated_before_shuffle(plan_of):
    plan = plan_of(features.trailing_week_averages)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_feed_with_enough_partitions_is_parsed_once_without_shuffle(plan_of, configure):
    configure("spark.sql.files.maxPartitionBytes", "64")
    plan = plan_of(feed.feed_csv_read)
    assert (
        plan.count("concat(line_text") == 1 and "Exchange hashpartitioning" not in plan
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (forecasts.prediction_ranks, 1),
        (forecasts.forecast_revisions, 1),
        (accuracy.forecast_vs_actual, 2),
    ],
)
def test_operations_on_same_key_shuffle_each_table_once(plan_of, query, tables):
    assert plan_of(query).count("Exchange") == tables
