"""Model search: compare candidates and their stacked ensembles on the same cross-validation folds."""

import logging
import math
import statistics
import time
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.concurrency import (
    CONCURRENT_JOBS,
    parallel_map,
    run_concurrently,
    time_limit,
)
from nightcast.ml.folds import PackedFolds, packed_folds
from nightcast.ml.growth import should_train_jointly, packed_blocks, compute_task_count
from nightcast.ml.learners import (
    CANDIDATES,
    FAMILIES,
    LINEAR,
    Candidate,
    Learner,
    LinearLearner,
    assemble_feature_vector,
)
from nightcast.ml.memory import SharedTrainingSet, max_cached_copies
from nightcast.ml.metrics import compute_auc_by_model, find_best_threshold
from nightcast.ml.model import META_LEARNER, OccupancyModel, meta_learner_inputs
from nightcast.ml.preparation import Preparation
from nightcast.ml.ridge import solve_together, should_solve_jointly
from nightcast.ml.targets import Target
from nightcast.ml.training import TrainingViews, encoded_views, assign_fold
from nightcast.operators.columns import unpivot_columns
from nightcast.settings import NUM_FOLDS, MAX_MODELS, SECONDS_PER_MODEL, SEED
from nightcast.storage.scratch import materialize

logger = logging.getLogger(__name__)

STACKED = "stacked_ensemble"
ALL_MODELS = "all_models"
BEST_OF_FAMILY = "best_of_family"

# Search targets concurrently only if each can cache this many copies of its data: one training set and two fits.
COPIES_PER_SEARCH = 3

# Each view is idle between passes, so this many tasks per core are needed to keep the cores busy.
TASKS_PER_CORE = 4

# Minimum training row count at which array-based AUC computation outweighs the startup overhead of Python tasks.
TALLIED_FROM_ROWS = 100_000


@dataclass(frozen=True)
class SearchConfig:
    """Candidates, ensembles, time limit and cross-validation settings for a model search."""

    candidates: Sequence[Candidate]
    ensembles: Sequence[str] = ()
    seconds_per_model: float = math.inf
    folds: int = NUM_FOLDS
    seed: int = SEED

    def __post_init__(self) -> None:
        names = {candidate.name for candidate in self.candidates}
        if not 1 <= len(names) == len(self.candidates) <= MAX_MODELS:
            raise ValueError(
                f"a search takes 1 to {MAX_MODELS} candidates with different names"
            )
        if not set(self.ensembles) <= {ALL_MODELS, BEST_OF_FAMILY}:
            raise ValueError(
                f"ensembles must be {ALL_MODELS} or {BEST_OF_FAMILY}, not {self.ensembles}"
            )
        if self.folds < 2:
            raise ValueError("cross-validation takes at least two folds")


FULL_SEARCH = SearchConfig(CANDIDATES, (ALL_MODELS, BEST_OF_FAMILY))
BUDGETED_SEARCH = replace(FULL_SEARCH, seconds_per_model=SECONDS_PER_MODEL)
LINEAR_SEARCH = replace(
    FULL_SEARCH,
    candidates=[candidate for candidate in CANDIDATES if candidate.family == LINEAR],
)


@dataclass(frozen=True, eq=False)
class SearchEntry:
    """A single candidate or an ensemble, with its metric on each held-out fold.

    ``held_out_score`` is the expression for its out-of-fold prediction on ``SearchResult.held_out``.
    """

    name: str
    members: Sequence[Candidate]
    held_out_score: Column
    combiner: LinearLearner | None = None
    fold_scores: Sequence[float] = ()

    @property
    def family(self) -> str:
        """The candidate's model family, or ``STACKED`` for an ensemble."""
        return STACKED if self.combiner else self.members[0].family

    @property
    def cv_score(self) -> float:
        """The mean metric across folds, used to rank entries."""
        return statistics.fmean(self.fold_scores)

    def describe(self) -> str:
        """Describe the candidate's settings or list the ensemble's members."""
        return (
            ", ".join(member.name for member in self.members)
            if self.combiner
            else self.members[0].describe()
        )


@dataclass(frozen=True)
class SearchResult:
    """The result of a search: ``entries`` ranked from best to worst, and learners fitted on all training rows.

    ``shortened`` names the candidates for which the time limit reduced the number of trees in at least one fit.
    """

    preparation: Preparation
    learners: Mapping[str, Learner]
    held_out: DataFrame
    entries: Sequence[SearchEntry]
    timed_out: Sequence[Candidate]
    shortened: Collection[str]

    def model(self, name: str | None = None) -> OccupancyModel:
        """Build the model for entry ``name``, defaulting to the best entry.

        Classifiers use the threshold that maximizes held-out F1.
        """
        entry = (
            {entry.name: entry for entry in self.entries}[name]
            if name
            else self.entries[0]
        )
        model = self.assemble(entry.members, entry.combiner)
        if self.preparation.target is Target.OCCUPIED:
            return model
        return replace(
            model,
            threshold=find_best_threshold(
                self.held_out.withColumn("score", entry.held_out_score)
            ),
        )

    def assemble(
        self, members: Sequence[Candidate], combiner: LinearLearner | None = None
    ) -> OccupancyModel:
        """Build a model from any subset of the fitted candidates."""
        return OccupancyModel(
            self.preparation,
            members,
            [self.learners[member.name] for member in members],
            combiner,
        )


def search_models(
    training_df: DataFrame, targets: Sequence[Target], plan: SearchConfig = FULL_SEARCH
) -> list[SearchResult]:
    """For each target, cross-validate the plan's candidates, stack them and fit each on all of ``training_df``.

    Preprocessing is fitted per fold, so a held-out row's label never leaks into its encoding. Fewer fits run
    concurrently as the data grows relative to executor memory.
    """
    spark = training_df.sparkSession
    folds_df = training_df.withColumn("fold", assign_fold(plan.folds, plan.seed))
    conditions = _fold_training_filters(plan.folds)
    preparations = Preparation.fit(folds_df, targets, conditions)
    if all(
        _should_fit_jointly(candidate, prep.views[-1].n_rows)
        for candidate in plan.candidates
        for prep in preparations
    ):
        views_context = packed_folds(folds_df, preparations, plan.seed)
    else:
        views_context = encoded_views(
            folds_df, preparations, conditions, ["fold"], plan.candidates
        )
    with views_context as views_by_target:
        max_copies = max_cached_copies(
            spark, max(views.preparation.views[-1].n_rows for views in views_by_target)
        )
        parallelism = max(1, min(len(views_by_target), max_copies // COPIES_PER_SEARCH))
        throttled_views = [
            replace(views, fits_at_once=max(1, max_copies // parallelism - 1))
            for views in views_by_target
        ]
        return parallel_map(
            spark, lambda views: search_views(views, plan), throttled_views, parallelism
        )


def search_views(
    views: TrainingViews | PackedFolds, plan: SearchConfig
) -> SearchResult:
    """Run the search for one target, given one training view per fold followed by a view of all rows."""
    target = views.preparation.target
    n_rows = views.preparation.views[-1].n_rows
    fits, truncated = _fit_all_candidates(views, plan)
    finished = [candidate for candidate in plan.candidates if candidate.name in fits]
    learners_by_fold = [
        {candidate.score_column: fits[candidate.name][fold] for candidate in finished}
        for fold in range(plan.folds)
    ]
    held_out = materialize(views.held_out(learners_by_fold))

    base_entries = _rank_entries(
        [SearchEntry(c.name, [c], F.col(c.score_column)) for c in finished],
        held_out,
        target,
        n_rows,
    )
    best_by_family = {
        entry.family: entry.members[0] for entry in reversed(base_entries)
    }
    members = {
        ALL_MODELS: finished,
        BEST_OF_FAMILY: [
            best_by_family[family] for family in FAMILIES if family in best_by_family
        ],
    }
    ensembles = parallel_map(
        held_out.sparkSession,
        lambda name: _stack(name, members[name], held_out, target, plan.folds, n_rows),
        plan.ensembles,
    )
    return SearchResult(
        preparation=views.preparation.only(plan.folds),
        learners={
            name: learners_by_view[plan.folds]
            for name, learners_by_view in fits.items()
        },
        held_out=held_out,
        entries=_rank_entries([*base_entries, *ensembles], held_out, target, n_rows),
        timed_out=[
            candidate for candidate in plan.candidates if candidate.name not in fits
        ],
        shortened=truncated,
    )


def unpivot_scores(
    rows: DataFrame, scores: Mapping[str, Column], *columns: str
) -> DataFrame:
    """Unpivot ``scores`` into ``model`` and ``score`` columns, keeping ``label`` and ``columns``."""
    unpivot_expr = unpivot_columns(
        {name: [score] for name, score in scores.items()}, "model", "score"
    )
    return rows.select("label", *columns, unpivot_expr)


def evaluate_models(
    rows: DataFrame,
    scores: Mapping[str, Column],
    target: Target,
    n_train: int,
    fold: Column,
) -> DataFrame:
    """Compute the target's metric (``value``) and ``n_rows`` for each ``model`` in ``scores`` and each ``fold``."""
    if target is Target.FULL and n_train >= TALLIED_FROM_ROWS:
        return compute_auc_by_model(rows, scores, fold)
    return target.measure(
        unpivot_scores(rows.withColumn("fold", fold), scores, "fold"), ["model", "fold"]
    )


def _fold_training_filters(folds: int) -> list[Column]:
    """Return one training filter per fold, plus a last one that matches all rows because no row has fold ``folds``."""
    return [F.col("fold") != fold for fold in range(folds + 1)]


def _should_fit_jointly(candidate: Candidate, n_rows: int) -> bool:
    return should_train_jointly(candidate, n_rows) or should_solve_jointly(
        candidate, n_rows
    )


def _fit_all_candidates(
    views: TrainingViews | PackedFolds, plan: SearchConfig
) -> tuple[dict[str, list[Learner]], set[str]]:
    """Fit every candidate on every view: jointly where supported on large datasets, and separately otherwise."""
    n_rows = views.preparation.views[-1].n_rows
    joint_candidates = [
        candidate
        for candidate in plan.candidates
        if _should_fit_jointly(candidate, n_rows)
    ]
    separate_candidates = [
        candidate for candidate in plan.candidates if candidate not in joint_candidates
    ]

    def fit_separately() -> tuple[dict[str, list[Learner]], set[str]]:
        with views.training_sets(separate_candidates) as training_sets:
            return _fit_candidates_separately(
                training_sets,
                views.preparation.target,
                replace(plan, candidates=separate_candidates),
                views.fits_at_once,
            )

    (joint_fits, joint_truncated), (separate_fits, separate_truncated) = (
        run_concurrently(
            views.encoded.sparkSession,
            lambda: (
                _fit_candidates_jointly(views, joint_candidates, plan)
                if joint_candidates
                else ({}, set())
            ),
            lambda: fit_separately() if separate_candidates else ({}, set()),
        )
    )
    if not joint_fits and not separate_fits:
        raise TimeoutError(
            f"no candidate finished within {plan.seconds_per_model} seconds"
        )
    return joint_fits | separate_fits, joint_truncated | separate_truncated


def _fit_candidates_separately(
    training_sets: Sequence[DataFrame],
    target: Target,
    plan: SearchConfig,
    parallelism: int = CONCURRENT_JOBS,
) -> tuple[dict[str, list[Learner]], set[str]]:
    """Return each candidate's learner per training set, and the names of candidates truncated by the time limit.

    Fits are ordered by training set, so only the sets currently in use occupy memory.
    """

    def fit_candidate(
        shared_set: SharedTrainingSet, candidate: Candidate
    ) -> tuple[Candidate | None, Learner | None]:
        with shared_set.borrowed() as features_df:
            return _fit_with_time_limit(candidate, features_df, target, plan)

    tasks = list(
        product(
            [
                SharedTrainingSet(features_df, len(plan.candidates))
                for features_df in training_sets
            ],
            plan.candidates,
        )
    )
    results = parallel_map(
        training_sets[0].sparkSession,
        lambda task: fit_candidate(*task),
        tasks,
        parallelism,
    )
    fits, truncated = defaultdict(list), set()
    for (_, candidate), (variant, learner) in zip(tasks, results, strict=True):
        fits[candidate.name].append(learner)
        if variant != candidate:
            truncated.add(candidate.name)
    return {
        name: learners for name, learners in fits.items() if all(learners)
    }, truncated


def _fit_candidates_jointly(
    views: TrainingViews | PackedFolds,
    candidates: Sequence[Candidate],
    plan: SearchConfig,
) -> tuple[dict[str, list[Learner]], set[str]]:
    """Like ``_fit_candidates_separately``, but the candidates share their passes over each view.

    A view's fits start together and share one deadline. On timeout, each keeps the trees built so far. Only enough
    views run concurrently to keep the cores busy, which bounds cache usage and avoids spending the time budget queued.
    """
    spark = views.encoded.sparkSession
    truncated = set()

    def fit_view(view: int) -> dict[str, Learner]:
        learners, complete_by_name = {}, {}
        try:
            with time_limit(spark, plan.seconds_per_model):
                for candidate, learner, is_complete in views.grow(
                    view, candidates, plan.seed
                ):
                    learners[candidate.name], complete_by_name[candidate.name] = (
                        learner,
                        is_complete,
                    )
        except TimeoutError:
            logger.warning("the fits of view %d ran out of time", view)
        truncated.update(
            candidate.name
            for candidate in candidates
            if not complete_by_name.get(candidate.name)
        )
        return learners

    tasks_per_view = compute_task_count(spark, views.preparation.views[-1].n_rows)
    parallelism = math.ceil(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism / tasks_per_view
    )
    learners_by_view = parallel_map(
        spark, fit_view, range(len(views.preparation.views)), parallelism
    )
    fits = {
        candidate.name: [learners.get(candidate.name) for learners in learners_by_view]
        for candidate in candidates
    }
    return {
        name: learners for name, learners in fits.items() if all(learners)
    }, truncated


def _fit_with_time_limit(
    candidate: Candidate, features_df: DataFrame, target: Target, plan: SearchConfig
) -> tuple[Candidate | None, Learner | None]:
    """Return the largest variant of ``candidate`` that finishes within the per-fit time limit, and its learner.

    Spark ML cannot return a partially trained model, so under a time limit the variants are fitted from smallest to
    largest, each with all the remaining time. Without a limit the candidate is fitted once, at full size.
    """
    if plan.seconds_per_model == math.inf:
        return candidate, candidate.fit(features_df, target, plan.seed)
    deadline = time.monotonic() + plan.seconds_per_model
    largest_fit = (None, None)
    for variant in reversed(candidate.sizes()):
        try:
            with time_limit(features_df.sparkSession, deadline - time.monotonic()):
                learner = variant.fit(features_df, target, plan.seed)
        except TimeoutError:
            logger.warning(
                "%s ran out of time with %s", variant.name, variant.describe()
            )
            break
        if variant.stopped_early(learner):
            return candidate, learner
        largest_fit = variant, learner
    return largest_fit


def _stack(
    name: str,
    members: Sequence[Candidate],
    held_out: DataFrame,
    target: Target,
    folds: int,
    n_rows: int,
) -> SearchEntry:
    """Fit a stacked ensemble on out-of-fold scores. The meta-learner is also cross-validated, for a fair ranking."""
    input_exprs = meta_learner_inputs(members, target)
    if should_solve_jointly(META_LEARNER, n_rows):
        feature_exprs = (
            f"double({expr}) AS x{index}" for index, expr in enumerate(input_exprs)
        )
        features_df = held_out.selectExpr(
            "label", "false AS aside", "fold AS key", *feature_exprs
        )
        with packed_blocks(
            features_df, n_rows, [len(input_exprs)], core_share=1
        ) as blocks:
            *fold_learners, meta_learner = solve_together(
                blocks, [(META_LEARNER, fold) for fold in range(folds + 1)], target
            )
    else:
        features_df = held_out.select("*", assemble_feature_vector(input_exprs))
        *fold_learners, meta_learner = parallel_map(
            features_df.sparkSession,
            lambda condition: META_LEARNER.fit(features_df.filter(condition), target),
            _fold_training_filters(folds),
        )
    score = F.coalesce(
        *(
            F.when(F.col("fold") == fold, learner.expression(input_exprs))
            for fold, learner in enumerate(fold_learners)
        )
    )
    return SearchEntry(name, members, score, meta_learner)


def _rank_entries(
    entries: Sequence[SearchEntry], held_out: DataFrame, target: Target, n_rows: int
) -> list[SearchEntry]:
    """Sort entries from best to worst, first evaluating any without fold scores in a single pass."""
    evaluated = [entry for entry in entries if entry.fold_scores]
    pending = [entry for entry in entries if not entry.fold_scores]
    if pending:
        scores = {entry.name: entry.held_out_score for entry in pending}
        fold_metrics = sorted(
            evaluate_models(held_out, scores, target, n_rows, F.col("fold")).collect()
        )
        for entry in pending:
            evaluated.append(
                replace(
                    entry,
                    fold_scores=[
                        row.value for row in fold_metrics if row.model == entry.name
                    ],
                )
            )
    return sorted(
        evaluated,
        key=lambda entry: (target.loss(entry.cv_score), entry.family, entry.name),
    )
