"""Test the generic operators against plain Python, using skewed data where one key has a third of the rows."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from nightcast.operators import hot_keys
from nightcast.operators.columns import (
    normalize_column_names,
    find_matching_columns,
    strip_from_column_names,
    create_literal_df,
)
from nightcast.operators.dedup import (
    DuplicateKeyError,
    deduplicate_by_key,
    require_unique_keys,
    drop_oversized_groups,
)
from nightcast.operators.hot_keys import lag_by_ranges, split_hot_keys
from nightcast.operators.joins import join_dimension
from nightcast.operators.partitioning import repartition_small_scan
from nightcast.operators.ranking import (
    with_preceding_max,
    with_row_numbers,
    rank_by_count,
    with_sequential_ids,
)
from tests.comparing import collect_sorted

_chance = random.Random(1)
_KEYS = (
    [None] * 100 + ["large"] * 60 + [f"key{_chance.randrange(40)}" for _ in range(140)]
)
KEY_VALUE_PAIRS = list(zip(_KEYS, _chance.sample(range(10_000), len(_KEYS))))
VALUES_BY_KEY = {
    key: sorted(value for _, value in group)
    for key, group in groupby(
        sorted(KEY_VALUE_PAIRS, key=str), key=lambda pair: pair[0]
    )
}


@pytest.fixture
def skewed(make, configure):
    # Disable AQE coalescing so that even this small dataset spans several range partitions.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return make.frame("key string, value int", *KEY_VALUE_PAIRS)


def test_deduplicate_keeps_first_row_per_key(skewed):
    deduplicated_df = deduplicate_by_key(skewed, ["key"], [F.desc("value")])
    assert Counter(collect_sorted(deduplicated_df)) == Counter(
        (key, values[-1]) for key, values in VALUES_BY_KEY.items()
    )


def test_oversized_groups_are_dropped_entirely(skewed):
    filtered_df = drop_oversized_groups(skewed, ["key"], 3)
    assert Counter(collect_sorted(filtered_df)) == Counter(
        pair for pair in KEY_VALUE_PAIRS if len(VALUES_BY_KEY[pair[0]]) <= 3
    )


def test_split_hot_keys_preserves_all_rows(skewed):
    regular_df, hot_df = split_hot_keys(skewed, ["key"], most=50)
    assert {key for key, _ in collect_sorted(hot_df)} == {None, "large"}
    assert Counter(collect_sorted(regular_df) + collect_sorted(hot_df)) == Counter(
        KEY_VALUE_PAIRS
    )
    assert split_hot_keys(skewed, ["key"], most=100)[1] is None


def test_split_hot_keys_selects_largest_keys_when_over_limit(skewed, monkeypatch):
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", 1)
    regular_df, hot_df = split_hot_keys(skewed, ["key"], most=50)
    assert {key for key, _ in collect_sorted(hot_df)} == {None}
    assert Counter(collect_sorted(regular_df) + collect_sorted(hot_df)) == Counter(
        KEY_VALUE_PAIRS
    )


@pytest.mark.parametrize("hot_key_rows", [0, 50, 1_000])
def test_row_numbers_are_independent_of_hot_key_threshold(skewed, hot_key_rows):
    numbered_df = with_row_numbers(
        skewed.union(skewed), ["key"], [F.desc("value")], hot_key_rows
    )
    assert Counter(collect_sorted(numbered_df)) == Counter(
        (key, value, row_number, len(values))
        for key, values in VALUES_BY_KEY.items()
        for row_number, value in enumerate(reversed(values), start=1)
    )


def test_lag_crosses_range_partition_boundaries(skewed):
    lagged_df = lag_by_ranges(skewed, ["key"], [F.asc("value")], "value", "previous")
    assert Counter(collect_sorted(lagged_df)) == Counter(
        (key, *pair)
        for key, values in VALUES_BY_KEY.items()
        for pair in zip(values, [None, *values])
    )


def test_ties_share_a_rank(make):
    counts_df = make.frame(
        "name string, n bigint", ("a", 5), ("b", 9), ("c", 5), ("d", 1)
    )
    assert collect_sorted(rank_by_count(counts_df, "n", "rank"), "name", "rank") == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
        ("d", 4),
    ]


def test_running_maximum_carries_across_blocks(make):
    values = [value for _, value in KEY_VALUE_PAIRS]
    df = make.frame("turn int, value int", *enumerate(values))
    running_max_df = with_preceding_max(
        df, "value", "turn", F.floor(F.col("turn") / 7), "highest"
    )
    expected = [(i, max(values[:i], default=None)) for i in range(len(values))]
    assert collect_sorted(running_max_df, "turn", "highest") == expected


def test_dimension_join_is_null_safe(make):
    df = make.frame("key int", (0,), (1,), (None,))
    dimension_df = make.frame("key int, name string", (1, "one"), (None, "none"))
    assert collect_sorted(join_dimension(df, dimension_df, ["key"])) == [
        (0, None),
        (1, "one"),
        (None, "none"),
    ]


def test_duplicate_key_error_includes_key(make):
    df = make.frame("key string, value int", ("a", 1), ("b", 1), ("b", 2))
    require_unique_keys(df, ["key", "value"])
    with pytest.raises(DuplicateKeyError, match="'key': 'b'"):
        require_unique_keys(df, ["key"])


def test_normalize_column_names_adds_suffix_on_collision(make):
    df = make.frame("ProgramID int, `Program Id` int, `2023` int", (1, 2, 3))
    assert normalize_column_names(df).columns == ["program_id", "program_id_2", "x2023"]


def test_strip_from_column_names_raises_on_collision(make):
    assert strip_from_column_names(
        make.frame("rate_adj int, fmt int"), "_adj"
    ).columns == ["rate", "fmt"]
    with pytest.raises(ValueError, match="rate"):
        strip_from_column_names(make.frame("rate_adj int, rate int"), "_adj")


def test_literal_df_preserves_types_and_nulls(spark):
    schema = "name string, scores array<double>"
    assert collect_sorted(
        create_literal_df(spark, [("a", [1.5]), (None, None)], schema)
    ) == [("a", [1.5]), (None, None)]
    assert create_literal_df(spark, [], schema).dtypes == [
        ("name", "string"),
        ("scores", "array<double>"),
    ]


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df, single_partition_df = (
        spark.range(100, numPartitions=n_partitions) for n_partitions in (cores, 1)
    )
    assert repartition_small_scan(parallel_df, "id") is parallel_df
    assert (
        2 * repartition_small_scan(single_partition_df, "id").rdd.getNumPartitions()
        >= cores
    )


def test_sequential_ids_follow_sort_order(make):
    df = make.frame("name string", ("b",), ("a",), ("b",), (None,)).repartition(3)
    assert collect_sorted(with_sequential_ids(df, "id", 10, ["name"])) == [
        ("a", 12),
        ("b", 13),
        ("b", 14),
        (None, 11),
    ]


def test_finds_columns_by_glob_pattern(make):
    assert find_matching_columns(
        make.frame("temp_min int, idle int, shelter_id int, attempt int"),
        "*_id",
        "temp*",
    ) == [
        "temp_min",
        "shelter_id",
    ]
