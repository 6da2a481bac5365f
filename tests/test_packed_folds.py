"""Test that a large model search packs its rows once for all folds and targets, using synthetic programs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightcast.ml import growth, ridge, search, stretches
from nightcast.ml.bundles import unbundled
from nightcast.ml.folds import packed_folds
from nightcast.ml.leaderboard import build_leaderboard
from nightcast.ml.learners import FOREST, RIDGE, Candidate, LinearLearner
from nightcast.ml.targets import Target
from nightcast.ml.training import assign_fold, prepare_training_views
from nightcast.schemas import KEY_ID_COLUMNS, TEMPERATURE_COLUMNS
from nightcast.storage.scratch import materialize
from tests.comparing import collect_sorted

SMALL_FOREST = Candidate("forest", FOREST, {"numTrees": 2, "maxDepth": 2})


@pytest.fixture(scope="module")
def nights(spark):
    """Generate rows for 20 programs across a year boundary, with some null IDs, temperatures and labels."""
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id AS record_id",
        "id % 20 AS program_id",
        "nullif(id % 5, 1) AS location_id",
        "string(program_id) AS pkey",
        "date_add(DATE '2022-11-01', int(id div 20)) AS occupancy_date",
        *(
            f"1L AS {name}"
            for name in KEY_ID_COLUMNS
            if name not in ("program_id", "location_id")
        ),
        *(
            f"1.1D * nullif(pmod(hash(id, '{name}'), 12), 3) AS {name}"
            for name in TEMPERATURE_COLUMNS
        ),
        "5.1D * program_id + nullif(pmod(hash(id, 1), 30), 7) AS occupied",
        "if(id % 17 = 0, NULL, if(pmod(hash(id, 2), 100) < 5 * program_id, 100D, 90D)) AS occupancy_rate",
    )
    return materialize(df.withColumn("fold", assign_fold(2)))


@pytest.fixture(scope="module")
def both_ways(nights):
    with prepare_training_views(
        nights, list(Target), [F.col("fold") != fold for fold in range(3)], ["fold"]
    ) as row_views:
        with packed_folds(
            nights, [views.preparation for views in row_views], 123
        ) as packed_views:
            yield dict(zip(Target, zip(row_views, packed_views)))


def test_packed_classifier_search_produces_exact_leaderboard(nights, monkeypatch):
    monkeypatch.setattr(ridge, "SOLVED_FROM_ROWS", 1)
    monkeypatch.setattr(search, "TALLIED_FROM_ROWS", 1)
    (result,) = search.search_models(
        nights,
        [Target.FULL],
        search.SearchConfig([RIDGE], [search.ALL_MODELS], folds=2),
    )
    assert [len(entry.fold_scores) for entry in result.entries] == [2, 2]
    assert all(entry.cv_score > 0.7 for entry in result.entries)
    leaderboard_rows = collect_sorted(
        build_leaderboard(result, nights), "model", "test_score", "n_test"
    )
    monkeypatch.setattr(search, "TALLIED_FROM_ROWS", 10**6)
    assert leaderboard_rows == collect_sorted(
        build_leaderboard(result, nights), "model", "test_score", "n_test"
    )


def test_large_search_encodes_each_program_once_for_both_targets(nights, monkeypatch):
    monkeypatch.setattr(growth, "SHARED_FROM_ROWS", 1)
    monkeypatch.setattr(ridge, "SOLVED_FROM_ROWS", 1)
    monkeypatch.setattr(
        search,
        "search_views",
        lambda views, _: (views.encoded.count(), views.encoded.inputFiles()),
    )
    full, occupied = search.search_models(
        nights, list(Target), search.SearchConfig([RIDGE, SMALL_FOREST], folds=2)
    )
    assert full == occupied and full[0] == 20


@pytest.mark.parametrize("target", Target)
def test_packed_folds_and_encoded_rows_produce_same_trees(both_ways, target):
    expected, actual = (
        [model.trees for _, model, _ in views.grow(1, [SMALL_FOREST], 123)]
        for views in both_ways[target]
    )
    np.testing.assert_equal(actual, expected)


@pytest.mark.parametrize("target", Target)
def test_packed_folds_score_every_labelled_row_with_fold_specific_features(
    both_ways, target
):
    preparation = both_ways[target][0].preparation
    rng = np.random.default_rng(3)
    weights = [
        rng.uniform(-1e-3, 1e-3, len(preparation.features(fold))).tolist()
        for fold in range(2)
    ]
    learners_by_fold = [
        {"score": LinearLearner(target, 0.5, fold_weights)} for fold_weights in weights
    ]
    expected, actual = (
        sorted(views.held_out(learners_by_fold).collect())
        for views in both_ways[target]
    )
    assert len(actual) == preparation.views[-1].n_rows
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_null_id_differs_from_zero_and_rows_without_predictors_get_constant_feature(
    monkeypatch,
):
    monkeypatch.setattr(stretches, "RUN_ROWS", 2)
    columns = dict.fromkeys((*KEY_ID_COLUMNS, *stretches.NIGHT.names), [1] * 4) | {
        "location_id": [0, None, None, 0]
    }
    (batch,) = stretches.stretched([pa.record_batch(columns)])
    assert batch["location_id"].to_pylist() == [0, None, 0]
    feature_spec = stretches.FeatureSpec(
        Target.FULL, 0, {}, np.ones(1), np.zeros((0, 1))
    )
    blocks = stretches.training_blocks(
        feature_spec, 0, zip(batch["nights"].to_pylist())
    )
    assert [unbundled(block.bundles).tolist() for block in blocks] == [
        [[0, 0, 0]],
        [[0]],
    ]
    assert not list(
        stretches.training_blocks(feature_spec, 1, zip(batch["nights"].to_pylist()))
    )
