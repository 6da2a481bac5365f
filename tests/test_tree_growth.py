"""Test joint tree training for large datasets against Spark ML estimators, using synthetic program data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightcast.ml import growth
from nightcast.ml.learners import (
    BOOSTED,
    CANDIDATES,
    FOREST,
    LINEAR,
    RIDGE,
    Candidate,
    assemble_feature_vector,
)
from nightcast.ml.model import OccupancyModel
from nightcast.ml.search import ALL_MODELS, BEST_OF_FAMILY, SearchConfig, search_models
from nightcast.ml.targets import Target
from nightcast.ml.trees import bootstrap_weights
from nightcast.schemas import KEY_ID_COLUMNS
from nightcast.storage.scratch import materialize
from tests.comparing import collect_sorted

N_ROWS = 3000
FEATURES = ["program_id", "temp_avg", "temp_min"]
SMALL_FOREST = Candidate(
    "forest", FOREST, {"numTrees": 3, "maxDepth": 2, "featureSubsetStrategy": "0.7"}
)
SMALL_BOOSTED = Candidate(
    "boosted", BOOSTED, {"maxIter": 2, "maxDepth": 2, "maxBins": 8}
)


@pytest.fixture(scope="module")
def nights(spark):
    """Return data for 20 programs. Occupancy rises with program size and colder weather."""
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS record_id",
        "id % 20 AS program_id",
        "string(program_id) AS pkey",
        "date_add(DATE '2023-01-01', int(id div 20)) AS occupancy_date",
        *(f"1L AS {name}" for name in KEY_ID_COLUMNS if name != "program_id"),
        *(
            f"double(pmod(hash(id, '{name}'), 12)) AS {name}"
            for name in ("temp_min", "temp_max", "temp_avg")
        ),
        "5 * program_id - 2 * temp_avg + pmod(hash(id, 1), 60) AS occupied",
        "if(pmod(hash(id, 2), 100) < 5 * program_id - 2 * temp_avg, 100D, 90D) AS occupancy_rate",
        "pmod(hash(id, 3), 10) = 0 AS aside",
    )
    return materialize(df)


def _fit_candidates(df, target, *candidates) -> list:
    results = growth.train_trees_jointly(
        target.labelled(df), N_ROWS, FEATURES, candidates, target, 123
    )
    learners = {
        candidate.name: learner
        for candidate, learner, is_complete in results
        if is_complete
    }
    return [learners[candidate.name] for candidate in candidates]


def _collect_scores(learner, df) -> np.ndarray:
    return np.array(
        collect_sorted(learner.score(df, FEATURES, "score"), "record_id", "score")
    )


def test_default_tree_candidates_train_jointly_on_large_datasets():
    assert all(
        growth.should_train_jointly(candidate, 10**6) == (candidate.family != LINEAR)
        for candidate in CANDIDATES
    )
    assert not growth.should_train_jointly(
        replace(SMALL_FOREST, settings={"subsamplingRate": 0.5}), 10**6
    )


@pytest.mark.parametrize("target", Target)
def test_boosting_rounds_and_scores_match_spark_ml(nights, target):
    boosted = Candidate(
        "boosted",
        BOOSTED,
        {"maxIter": 30, "maxDepth": 3, "stepSize": 0.4, "minInstancesPerNode": 90},
    )
    training_df = target.labelled(nights).select("*", assemble_feature_vector(FEATURES))
    (actual,), expected = _fit_candidates(nights, target, boosted), boosted.fit(
        training_df, target
    )
    assert 1 < len(actual.trees) == expected.model.getNumTrees < 30
    assert np.allclose(
        _collect_scores(actual, nights), _collect_scores(expected, nights), atol=1e-5
    )


def test_forest_scores_without_bootstrap_match_spark_ml(nights):
    forest = Candidate(
        "forest", FOREST, {"numTrees": 1, "maxDepth": 5, "bootstrap": False}
    )
    target = Target.OCCUPIED
    expected = forest.fit(
        target.labelled(nights).select("*", assemble_feature_vector(FEATURES)), target
    )
    assert np.allclose(
        _collect_scores(*_fit_candidates(nights, target, forest), nights),
        _collect_scores(expected, nights),
    )


def test_trees_are_independent_of_row_order_and_partitioning(nights, monkeypatch):
    expected = _fit_candidates(nights, Target.FULL, SMALL_FOREST, SMALL_BOOSTED)
    monkeypatch.setattr(growth, "TASK_ROWS", N_ROWS // 3)
    monkeypatch.setattr(growth, "_DIRECT_TASKS", 1)
    actual = _fit_candidates(
        nights.repartition(5).sortWithinPartitions("temp_max"),
        Target.FULL,
        SMALL_FOREST,
        SMALL_BOOSTED,
    )
    np.testing.assert_equal(
        [learner.trees for learner in expected], [learner.trees for learner in actual]
    )


def test_bootstrap_samples_are_independent_poisson_draws():
    first, second = (
        bootstrap_weights(np.arange(200_000, dtype=np.uint32), salt)
        for salt in (1 << 20, 3 << 28)
    )
    assert [first.mean(), first.var(), (first == 0).mean()] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@pytest.mark.parametrize(
    ("target", "ensemble"),
    [(Target.FULL, ALL_MODELS), (Target.OCCUPIED, BEST_OF_FAMILY)],
)
def test_large_search_trains_trees_jointly_and_saved_model_reloads(
    spark, nights, warehouse, monkeypatch, target, ensemble
):
    original_fit = Candidate.fit
    separately_fit_families = set()
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(growth, "SHARED_FROM_ROWS", N_ROWS)
    monkeypatch.setattr(
        Candidate,
        "fit",
        lambda candidate, *args: separately_fit_families.add(candidate.family)
        or original_fit(candidate, *args),
    )
    (search,) = search_models(
        nights,
        [target],
        SearchConfig([RIDGE, SMALL_FOREST, SMALL_BOOSTED], [ensemble], folds=2),
    )
    assert (
        separately_fit_families == {LINEAR}
        and len(search.entries) == 4
        and not search.shortened
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    score_threshold = (
        0.7 if target is Target.FULL else 0.8 * search.preparation.views[0].label_sd
    )
    assert all(
        target.loss(entry.cv_score) < target.loss(score_threshold)
        for entry in search.entries
    )

    model = search.model(ensemble)
    sample_df = nights.filter(F.col("record_id") < 100)
    model.save(warehouse.models)
    reloaded_model = OccupancyModel.load(warehouse.models, target)
    assert collect_sorted(reloaded_model.score(sample_df, "score")) == collect_sorted(
        model.score(sample_df, "score")
    )


def test_timeout_keeps_completed_boosting_rounds_without_retraining(
    nights, monkeypatch
):
    original_plant = growth._BoostingTrainer.plant
    started_rounds = []

    def start_round_or_time_out(trainer):
        if len(trainer.trees) == 2:
            raise TimeoutError
        started_rounds.append(len(trainer.trees))
        return original_plant(trainer)

    monkeypatch.setattr(growth, "SHARED_FROM_ROWS", N_ROWS)
    monkeypatch.setattr(growth._BoostingTrainer, "plant", start_round_or_time_out)
    candidates = [
        SMALL_FOREST,
        Candidate("long", BOOSTED, {"maxIter": 100, "maxDepth": 1}),
    ]
    (search,) = search_models(
        nights,
        [Target.OCCUPIED],
        SearchConfig(candidates, seconds_per_model=300, folds=2),
    )
    assert search.shortened == {"long"} and sorted(started_rounds) == [0, 0, 0, 1, 1, 1]
    assert {name: len(learner.trees) for name, learner in search.learners.items()} == {
        "forest": 3,
        "long": 2,
    }
