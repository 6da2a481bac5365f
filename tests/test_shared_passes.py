"""Test the optimizations for model search on large datasets, using synthetic program data."""

import math
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from nightcast.ml import blocks, growth, ridge
from nightcast.ml.bundles import bundled, bundle_features_with_limit, unbundled
from nightcast.ml.learners import (
    BOOSTED,
    CANDIDATES,
    FOREST,
    LINEAR,
    RIDGE,
    Candidate,
    assemble_feature_vector,
)
from nightcast.ml.preparation import Preparation, encode
from nightcast.ml.search import BEST_OF_FAMILY, SearchConfig, search_models
from nightcast.ml.targets import Target
from nightcast.ml.trees import SplitCandidates, TreeBuilder, bootstrap_weights
from nightcast.schemas import KEY_ID_COLUMNS, TEMPERATURE_COLUMNS
from nightcast.session import METHOD_LIMIT_SETTING
from nightcast.storage.scratch import materialize

N_ROWS = 3000
FEATURES = ["program_id", "temp_avg", "temp_avg", "sector_id", "year(occupancy_date)"]
RIDGE_CANDIDATES = [candidate for candidate in CANDIDATES if candidate.family == LINEAR]
SMALL_CANDIDATES = [
    RIDGE,
    Candidate("forest", FOREST, {"numTrees": 2, "maxDepth": 2}),
    Candidate("boosted", BOOSTED, {"maxIter": 2, "maxDepth": 2}),
]


@pytest.fixture(scope="module")
def nights(spark):
    """Return data for 20 programs across a year boundary. Occupancy rises with program size and colder weather."""
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS record_id",
        "id % 20 AS program_id",
        "string(program_id) AS pkey",
        "date_add(DATE '2022-11-01', int(id div 20)) AS occupancy_date",
        *(f"1L AS {name}" for name in KEY_ID_COLUMNS if name != "program_id"),
        *(
            f"double(pmod(hash(id, '{name}'), 12)) AS {name}"
            for name in TEMPERATURE_COLUMNS
        ),
        "5.1D * program_id - 2 * temp_avg + pmod(hash(id, 1), 60) AS occupied",
        "if(pmod(hash(id, 2), 100) < 5 * program_id - 2 * temp_avg, 100D, 90D) AS occupancy_rate",
        "pmod(hash(id, 3), 10) = 0 AS aside",
    )
    return materialize(df)


def _fit_ridge_models(df, target) -> list:
    return [
        learner
        for _, learner, _ in growth.train_trees_jointly(
            df, N_ROWS, FEATURES, RIDGE_CANDIDATES, target, 123, 2
        )
    ]


def test_feature_bundles_are_lossless_and_stay_small_for_distinct_rows():
    columns = np.random.default_rng(1).integers(6, size=(7, 5000)).astype(np.uint8)
    bundles = bundle_features_with_limit(columns, 300)
    assert [len(bundle.table) for bundle in bundles] == [2, 2, 3]
    np.testing.assert_array_equal(unbundled(bundles), columns)


def test_bundled_histograms_match_row_by_row_tree_traversal(monkeypatch):
    monkeypatch.setattr(blocks, "RUN_ROWS", 7000)
    rng = np.random.default_rng(2)
    bin_counts = [8] * 6
    bins = rng.integers(8, size=(6, 20_000)).astype(np.uint8)
    labels = rng.integers(9, size=20_000)
    labels = (labels + bins.sum(axis=0)).astype(float)
    row_keys = np.arange(20_000, dtype=np.uint32)
    block = blocks.Block(
        list(map(bundled, np.split(bins, [3, 4]))),
        labels,
        row_keys % 10 == 0,
        row_keys,
        {},
    )
    splits = SplitCandidates(*np.divmod(np.arange(42), 7))
    row_stats = bootstrap_weights(row_keys, 5) * (1 + 1j * labels)
    split_masks = np.vstack(
        [bins[splits.feature] <= splits.bin[:, None], np.ones(20_000)]
    )
    builder = TreeBuilder(splits, 9, 1, 6, 6, rng)
    max_active_nodes = 0
    while len(builder.wanted):
        request = builder.tree, builder.wanted, splits, partial(blocks.drawn_labels, 5)
        ((sums,),) = blocks.level_sums([request], bin_counts, [block, block])
        node_masks = builder.tree.leaves(bins) == builder.wanted[:, None]
        np.testing.assert_array_equal(
            sums, 2 * (node_masks * row_stats) @ split_masks.T
        )
        max_active_nodes = max(max_active_nodes, len(builder.wanted))
        builder.grow(sums)
    assert max_active_nodes > 64
    margins = blocks.advanced({"one": builder.tree}, bin_counts, block).margins
    np.testing.assert_array_equal(
        margins["one"], builder.tree.predict(bins).astype(np.float32)
    )


def test_jointly_trained_ridge_coefficients_match_spark_ml(nights):
    labeled_df = Target.OCCUPIED.labelled(nights)
    for candidate, actual in zip(
        RIDGE_CANDIDATES, _fit_ridge_models(labeled_df, Target.OCCUPIED), strict=True
    ):
        expected = candidate.fit(
            labeled_df.select("*", assemble_feature_vector(FEATURES)), Target.OCCUPIED
        )
        assert [actual.intercept, *actual.weights] == pytest.approx(
            [expected.intercept, *expected.weights], rel=1e-5
        )


def test_large_regression_search_fits_no_candidate_separately(
    spark, nights, monkeypatch
):
    config = SearchConfig(SMALL_CANDIDATES, [BEST_OF_FAMILY], folds=2)
    monkeypatch.setattr(growth, "SHARED_FROM_ROWS", N_ROWS)
    (expected,), cached_rdd_ids = search_models(nights, [Target.OCCUPIED], config), set(
        spark._jsc.getPersistentRDDs()
    )
    monkeypatch.setattr(ridge, "SOLVED_FROM_ROWS", N_ROWS)
    monkeypatch.delattr(Candidate, "fit")
    (actual,) = search_models(nights, [Target.OCCUPIED], config)
    assert [entry.name for entry in actual.entries] == [
        entry.name for entry in expected.entries
    ]
    assert np.allclose(
        *(
            [entry.fold_scores for entry in search.entries]
            for search in (actual, expected)
        ),
        rtol=1e-7,
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_encode_sets_codegen_method_limit_only_when_unset(spark, nights, configure):
    preparations = Preparation.fit(nights, [Target.OCCUPIED], [~nights.aside])
    configure(METHOD_LIMIT_SETTING, "9000")
    encode(nights, *preparations)
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "9000"
    spark.conf.unset(METHOD_LIMIT_SETTING)
    encode(nights, *preparations)
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"


def test_jointly_trained_logistic_coefficients_match_spark_ml(nights):
    labeled_df = Target.FULL.labelled(nights)
    for candidate, actual in zip(
        RIDGE_CANDIDATES, _fit_ridge_models(labeled_df, Target.FULL), strict=True
    ):
        estimator = LogisticRegression(tol=1e-12, **candidate.settings)
        expected = estimator.fit(
            labeled_df.select("label", assemble_feature_vector(FEATURES))
        )
        assert actual.weights == pytest.approx(list(expected.coefficients), abs=1e-5)
        assert actual.intercept == pytest.approx(expected.intercept, rel=1e-3)


@pytest.mark.parametrize(
    ("target", "label", "intercept"),
    [(Target.FULL, 0, -math.inf), (Target.FULL, 1, math.inf), (Target.OCCUPIED, 7, 7)],
)
def test_constant_label_yields_intercept_only_model(nights, target, label, intercept):
    for model in _fit_ridge_models(
        nights.selectExpr("*", f"{label}D AS label"), target
    ):
        assert (model.intercept, model.weights) == (intercept, [0] * len(FEATURES))
