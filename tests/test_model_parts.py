"""Test metrics, feature preparation, model search and coefficient fits on synthetic programs with known effects."""

import math
import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightcast.concurrency import time_limit
from nightcast.ml import metrics
from nightcast.ml.effects import (
    fit_full_occupancy_logit,
    fit_program_effects,
    with_fitted_counts,
)
from nightcast.ml.leaderboard import build_leaderboard
from nightcast.ml.learners import (
    BOOSTED,
    CANDIDATES,
    FOREST,
    LINEAR,
    MAX_ROUNDS,
    RIDGE,
    Candidate,
)
from nightcast.ml.levels import get_known_levels, map_novel_levels
from nightcast.ml.model import OccupancyModel
from nightcast.ml.preparation import Preparation
from nightcast.ml.search import (
    ALL_MODELS,
    FULL_SEARCH,
    LINEAR_SEARCH,
    SearchConfig,
    _fit_candidates_separately,
    search_models,
)
from nightcast.ml.targets import Target
from nightcast.ml.training import (
    _repartition_deterministically,
    fit_model,
    fit_models,
    assign_fold,
    prepare_training_views,
)
from nightcast.ml.validation import backtest, predict_out_of_fold_counts
from nightcast.schemas import KEY_ID_COLUMNS
from nightcast.storage import scratch
from nightcast.storage.scratch import materialize
from tests.building import stopped_at_write
from tests.comparing import collect_sorted

FIRST_NIGHT = date(2023, 1, 1)
SMALL_FOREST = Candidate("forest", FOREST, {"numTrees": 3, "maxDepth": 3})
SMALL_BOOSTED = Candidate("boosted", BOOSTED, {"maxIter": 2, "maxDepth": 2})


@pytest.fixture(scope="module")
def examples(make):
    """Generate 60 nights for 12 programs of increasing size. Larger programs and colder nights are full more often."""
    rng, rows = random.Random(5), []
    for day in range(60):
        temperature = rng.uniform(0, 60)
        for program in range(12):
            is_full = rng.random() < 1 / (
                1 + math.exp(3 - 0.8 * program + 0.05 * temperature)
            )
            measures = [
                10.0 * program + rng.randint(0, 4),
                100.0 if is_full else 90.0,
                temperature,
            ]
            measures = [None if rng.random() < 0.03 else value for value in measures]
            rows.append(
                (
                    len(rows),
                    f"key{program}",
                    FIRST_NIGHT + timedelta(days=day),
                    program,
                    *measures,
                )
            )
    schema = """record_id bigint, pkey string, occupancy_date date, program_id bigint,
        occupied double, occupancy_rate double, temp_avg double"""
    derived_columns = {
        **{
            name: F.lit(1).cast("bigint")
            for name in KEY_ID_COLUMNS
            if name != "program_id"
        },
        "location_id": F.nullifzero(F.col("program_id") % 3),
        "capacity_type": F.lit("Bed"),
        "temp_min": F.col("temp_avg") - 5,
        "temp_max": F.lit(None).cast("double"),
    }
    return materialize(make.frame(schema, *rows).withColumns(derived_columns))


@pytest.fixture(scope="module")
def graded() -> list[tuple[float, float]]:
    rng = random.Random(2)
    scores = [rng.randint(0, 100) / 100 for _ in range(300)]
    return [(score, float(rng.random() < score)) for score in scores]


def test_auc_equals_fraction_of_concordant_pairs(make, graded):
    positives, negatives = (
        [score for score, label in graded if label == class_label]
        for class_label in (1, 0)
    )
    expected = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )
    scored_df = make.frame("score double, label double", *graded)
    assert collect_sorted(metrics.auc(scored_df, [])) == [
        (pytest.approx(expected), 300)
    ]
    assert collect_sorted(metrics.auc(scored_df.filter("label = 1"), []), "value") == [
        (0.5,)
    ]


def test_best_threshold_maximizes_f1(make, graded):
    def f1(threshold: float) -> float:
        labels_at_or_above = [label for score, label in graded if score >= threshold]
        return (
            2
            * sum(labels_at_or_above)
            / (len(labels_at_or_above) + sum(label for _, label in graded))
        )

    scored_df = make.frame("score double, label double", *graded)
    assert metrics.find_best_threshold(scored_df) == max(
        sorted(score for score, _ in graded), key=f1
    )
    assert (
        metrics.find_best_threshold(scored_df.filter("label = 0"))
        == metrics.DEFAULT_THRESHOLD
    )


def test_constant_predictors_are_dropped(examples):
    (preparation,) = Preparation.fit(
        examples, [Target.OCCUPIED], [F.lit(True), F.col("program_id") == 1]
    )
    all_rows_view, single_program_view = preparation.views
    assert {"program_id", "location_id", "temp_avg", "occupancy_date_wday"} <= set(
        all_rows_view.predictors
    )
    assert not {"sector_id", "temp_max", "occupancy_date_year", "occupancy_rate"} & set(
        all_rows_view.predictors
    )
    assert "program_id" not in single_program_view.predictors


def test_training_without_labels_raises(examples):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_model(examples.filter("occupied IS NULL"), Target.OCCUPIED)


def test_unseen_ids_map_to_single_novel_level(examples):
    train_df = examples.filter("program_id < 6")
    first_night_df = examples.filter(F.col("occupancy_date") == FIRST_NIGHT)
    mapped_df = map_novel_levels(
        first_night_df.filter("program_id IN (1, 6, 7)"), get_known_levels(train_df)
    )
    assert collect_sorted(mapped_df, "program_id", "location_id", "n_new") == [
        ("1", "1", 0),
        ("new", "1", 1),
        ("new", None, 1),
    ]

    unseen_df = first_night_df.filter("program_id IN (7, 10)").withColumns(
        {"temp_avg": F.lit(30.0), "temp_min": F.lit(25.0)}
    )
    first, second = collect_sorted(
        fit_model(train_df, Target.OCCUPIED).score(unseen_df, "score"), "score"
    )
    assert first == second


@pytest.mark.parametrize(
    "candidate",
    [RIDGE, SMALL_FOREST, SMALL_BOOSTED],
    ids=lambda candidate: candidate.name,
)
def test_classifier_trained_without_positives_predicts_negative(examples, candidate):
    model = fit_model(examples.filter("occupancy_rate < 100"), Target.FULL, candidate)
    assert all(
        0 <= score < 0.5
        for (score,) in collect_sorted(model.score(examples, "score"), "score")
    )


def test_forest_is_invariant_to_row_order_and_floating_point_noise(examples):
    noisy_df = examples.withColumn(
        "temp_avg", F.col("temp_avg") + F.col("record_id") % 3 * 1e-13
    )
    reordered_df = noisy_df.repartition(5).sortWithinPartitions(F.desc("record_id"))
    forest = Candidate("forest", FOREST, {"numTrees": 5, "maxDepth": 6})
    first, second = (
        fit_model(df, Target.FULL, forest) for df in (examples, reordered_df)
    )
    assert collect_sorted(first.score(examples, "score")) == collect_sorted(
        second.score(examples, "score")
    )


@pytest.mark.parametrize("target", Target)
def test_reloaded_ensemble_produces_same_scores(examples, warehouse, target):
    config = SearchConfig([RIDGE, SMALL_FOREST, SMALL_BOOSTED], [ALL_MODELS], folds=2)
    (search,) = search_models(examples, [target], config)
    model = search.model(ALL_MODELS)
    with pytest.raises(FileNotFoundError):
        OccupancyModel.load(warehouse.models, target)
    model.save(warehouse.models)
    with stopped_at_write(1, committed=False):
        search.model(RIDGE.name).save(warehouse.models)

    reloaded = OccupancyModel.load(warehouse.models, target)
    expected = collect_sorted(model.score(examples, "score"))
    assert reloaded.threshold == model.threshold
    assert collect_sorted(reloaded.score(examples, "score")) == expected
    assert (
        collect_sorted(reloaded.score(examples.filter("record_id = 0"), "score"))
        == expected[:1]
    )


class _HangingCandidate(Candidate):
    def fit(self, training, target, seed):
        while True:
            training.sparkSession.range(10**13, numPartitions=1).agg(
                F.max(F.hash("id"))
            ).collect()


def test_timed_out_candidate_is_excluded_from_ranking(examples):
    config = SearchConfig(
        [RIDGE, _HangingCandidate("endless", LINEAR, {})], seconds_per_model=10, folds=2
    )
    leaderboard = build_leaderboard(
        *search_models(examples, [Target.OCCUPIED], config), examples.limit(0)
    )
    assert collect_sorted(leaderboard, "model", "status", "model_rank") == [
        ("endless", "timed_out", None),
        ("ridge", "fitted", 1),
    ]
    with pytest.raises(TimeoutError, match="no candidate"):
        search_models(examples, [Target.OCCUPIED], replace(config, seconds_per_model=0))


class _SlowWhenLargeCandidate(_HangingCandidate):
    def fit(self, training, target, seed):
        return (_HangingCandidate if self.settings["numTrees"] > 4 else Candidate).fit(
            self, training, target, seed
        )


def test_time_budget_keeps_largest_completed_model(examples):
    slow_candidate = _SlowWhenLargeCandidate(
        "slow", FOREST, {"numTrees": 16, "maxDepth": 1}
    )
    (search,) = search_models(
        examples,
        [Target.OCCUPIED],
        SearchConfig([slow_candidate], seconds_per_model=24, folds=2),
    )
    assert search.learners["slow"].model.getNumTrees == 4
    assert collect_sorted(
        build_leaderboard(search, examples.limit(0)), "status", "model_rank"
    ) == [("shortened", 1)]


@pytest.fixture
def fit_slowly(spark, monkeypatch):
    """Provide a function that fits a search config on a simulated clock.

    The function returns each candidate's tree count and the names of the candidates shortened by the time budget.
    """
    clock = SimpleNamespace(now=0, deadline=math.inf)

    @contextmanager
    def fake_time_limit(_, seconds):
        clock.deadline = clock.now + seconds
        yield

    def run(config, seconds_per_tree, early_stop_round=MAX_ROUNDS):
        def fake_fit(candidate, *_):
            n_trees = candidate.settings.get(
                "numTrees", min(candidate.settings.get("maxIter", 1), early_stop_round)
            )
            clock.now = min(clock.now + n_trees * seconds_per_tree, clock.deadline)
            if clock.now == clock.deadline:
                raise TimeoutError
            return SimpleNamespace(model=SimpleNamespace(getNumTrees=n_trees))

        monkeypatch.setattr(Candidate, "fit", fake_fit)
        fits, shortened = _fit_candidates_separately(
            [spark.range(1)], Target.OCCUPIED, config
        )
        return {
            name: learner.model.getNumTrees for name, (learner,) in fits.items()
        }, shortened

    monkeypatch.setattr(
        "nightcast.ml.search.time", SimpleNamespace(monotonic=lambda: clock.now)
    )
    monkeypatch.setattr("nightcast.ml.search.time_limit", fake_time_limit)
    monkeypatch.setattr("nightcast.concurrency.CONCURRENT_JOBS", 1)
    return run


@pytest.mark.parametrize("plan", [FULL_SEARCH, LINEAR_SEARCH])
def test_standard_search_keeps_all_candidates_when_fits_are_slow(fit_slowly, plan):
    tree_counts, shortened = fit_slowly(plan, seconds_per_tree=3600)
    assert (
        list(tree_counts) == [candidate.name for candidate in plan.candidates]
        and not shortened
    )


@pytest.mark.parametrize(
    "seconds_per_tree, trees", [(250, 1), (40, 6), (9, 25), (2, 100)]
)
def test_tree_count_is_limited_by_time_budget(fit_slowly, seconds_per_tree, trees):
    config = SearchConfig(
        [Candidate("boosted", BOOSTED, {"maxIter": 100})], seconds_per_model=300
    )
    assert fit_slowly(config, seconds_per_tree) == (
        {"boosted": trees},
        {"boosted"} if trees < 100 else set(),
    )


def test_early_stopped_fits_are_not_marked_shortened(fit_slowly):
    config = SearchConfig(
        [Candidate("boosted", BOOSTED, {"maxIter": 100})], seconds_per_model=300
    )
    assert fit_slowly(config, seconds_per_tree=10, early_stop_round=21) == (
        {"boosted": 21},
        set(),
    )


def test_early_stopping_determines_boosting_rounds(examples):
    boosted = Candidate(
        "boosted", BOOSTED, {"maxIter": MAX_ROUNDS, "maxDepth": 2, "stepSize": 0.6}
    )
    noise_df = examples.withColumn("occupied", F.hash("record_id") % 10 * 1.0)
    signal_model, noise_model = (
        fit_model(df, Target.OCCUPIED, boosted).learners[0].model
        for df in (examples, noise_df)
    )
    assert noise_model.getNumTrees < 3 < signal_model.getNumTrees < MAX_ROUNDS


def test_targets_share_encoded_files_that_are_deleted_on_exit(examples):
    with prepare_training_views(examples, list(Target), [F.lit(True)]) as (
        full,
        occupied,
    ):
        files = [
            Path(name.removeprefix("file://")) for name in full.encoded.inputFiles()
        ]
        assert full.encoded.inputFiles() == occupied.encoded.inputFiles() and all(
            map(Path.exists, files)
        )
    assert not any(map(Path.exists, files))
    joint_fit = fit_models(examples, list(Target))[1]
    separate_fit = fit_model(examples, Target.OCCUPIED)
    assert joint_fit.learners[0].weights == pytest.approx(
        separate_fit.learners[0].weights
    )


def test_low_memory_search_caches_one_training_set_at_a_time(
    spark, examples, monkeypatch
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    cached_counts = []

    class CacheTrackingCandidate(Candidate):
        def fit(self, training, target, seed):
            cached_counts.append(len(get_cached_rdd_ids() - initial_ids))
            return super().fit(training, target, seed)

    monkeypatch.setattr("nightcast.ml.memory.cache_bytes", lambda _: 1)
    searches = search_models(
        examples,
        list(Target),
        SearchConfig(
            [CacheTrackingCandidate("stump", FOREST, {"maxDepth": 1})], folds=2
        ),
    )
    assert (
        cached_counts == [1] * 6
        and [list(search.learners) for search in searches] == [["stump"]] * 2
    )


@pytest.mark.parametrize(
    ("n_rows", "tasks"), [(700_000, 7), (6_000_000, 12), (40_000_000, 80)]
)
def test_large_training_sets_use_larger_partitions(examples, n_rows, tasks):
    assert (
        _repartition_deterministically(examples, n_rows).rdd.getNumPartitions() == tasks
    )


def test_time_limit_propagates_other_errors(spark):
    with pytest.raises(KeyError), time_limit(spark, 60):
        raise KeyError("other")


@pytest.mark.parametrize(
    "arguments",
    [
        ([],),
        ([RIDGE, RIDGE],),
        ([*CANDIDATES, replace(RIDGE, name="eleventh")],),
        ([RIDGE], ["other"]),
    ],
)
def test_invalid_search_config_raises(arguments):
    with pytest.raises(ValueError):
        SearchConfig(*arguments)


def test_fold_labels_do_not_leak_into_own_predictions(examples):
    perturbed_df = examples.withColumn(
        "occupied", F.col("occupied") + F.when(assign_fold() == 2, 500).otherwise(0)
    )
    before, after = (
        np.array(collect_sorted(predict_out_of_fold_counts(df).drop("occupied")))
        for df in (examples, perturbed_df)
    )
    assert np.array_equal(np.isclose(before[:, 2], after[:, 2]), before[:, 1] == 2)


def test_cross_validation_writes_only_required_rows_and_columns(examples, monkeypatch):
    original_write = scratch._written
    recorded_writes = []

    def spy_write(df, directory):
        written_df = original_write(df, directory)
        if "record_id" in df.columns:
            recorded_writes.append(
                (
                    written_df.count(),
                    {"pkey", "occupancy_rate", "capacity_type"} & set(df.columns),
                )
            )
        return written_df

    monkeypatch.setattr(scratch, "_written", spy_write)
    predict_out_of_fold_counts(examples, folds=2)
    assert (
        recorded_writes
        == [(examples.filter("occupied IS NOT NULL").count(), set())] * 3
    )


def test_backtest_does_not_leak_labels_after_origin(examples):
    origin = FIRST_NIGHT + timedelta(days=40)
    is_after_origin = (F.col("occupancy_date") > origin).cast("int")
    before, after = (
        collect_sorted(backtest(df, [origin]).drop("occupied"))
        for df in (
            examples,
            examples.withColumn("occupied", F.col("occupied") + 500 * is_after_origin),
        )
    )
    assert before == after and len(before) > 50


def test_program_effects_match_closed_form_ridge_solution(examples):
    labelled_df = examples.filter("occupied IS NOT NULL").select(
        "program_id", "occupancy_date", "occupied"
    )
    fit = fit_program_effects(labelled_df)
    programs, dates, counts, fitted = zip(
        *collect_sorted(with_fitted_counts(labelled_df, fit.coefficients))
    )

    factors = (programs, [day.month for day in dates], [day.weekday() for day in dates])
    design = np.hstack(
        [
            np.ones((len(counts), 1)),
            *(np.equal.outer(factor, np.unique(factor)) for factor in factors),
        ]
    )
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    optimum = np.linalg.solve(design.T @ design + penalty, design.T @ counts)
    assert fit.converged and np.allclose(fitted, design @ optimum, atol=1e-6)


def test_full_occupancy_logit_maximizes_likelihood(examples):
    fit = fit_full_occupancy_logit(examples)
    coefs = dict(collect_sorted(fit.coefficients, "term", "coefficient"))
    rows = examples.dropna(subset=["temp_avg", "occupancy_rate"]).collect()
    design = np.array(
        [(1, row.temp_avg, row.occupancy_date.isoweekday() in (5, 6)) for row in rows]
    )
    probabilities = 1 / (
        1 + np.exp(-design @ [coefs["intercept"], coefs["temp_avg"], coefs["weekend"]])
    )
    gradient = design.T @ ([row.occupancy_rate == 100 for row in rows] - probabilities)
    assert fit.converged and coefs["bed"] == 0 and coefs["temp_avg"] < 0
    assert np.allclose(gradient, 0, atol=1e-5)


def test_full_occupancy_logit_is_intercept_only_with_constant_predictors(examples):
    first_night_df = examples.filter(F.col("occupancy_date") == FIRST_NIGHT).dropna(
        subset=["temp_avg", "occupancy_rate"]
    )
    base_rate = np.mean(
        [rate == 100 for (rate,) in collect_sorted(first_night_df, "occupancy_rate")]
    )
    coefs = dict(
        collect_sorted(
            fit_full_occupancy_logit(first_night_df).coefficients, "term", "coefficient"
        )
    )
    assert coefs == pytest.approx(
        {
            "intercept": math.log(base_rate / (1 - base_rate)),
            "temp_avg": 0,
            "weekend": 0,
            "bed": 0,
        }
    )
