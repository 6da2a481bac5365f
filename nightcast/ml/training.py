"""Fit learners on multiple views of the same rows, preprocessing the data only once."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.concurrency import CONCURRENT_JOBS, parallel_map
from nightcast.ml.growth import train_trees_jointly, should_train_jointly
from nightcast.ml.learners import (
    LINEAR,
    RIDGE,
    VALIDATION_MODULUS,
    Candidate,
    Learner,
    assemble_feature_vector,
)
from nightcast.ml.model import OccupancyModel
from nightcast.ml.preparation import Preparation, encode
from nightcast.ml.targets import Target
from nightcast.operators.columns import union_by_name
from nightcast.schemas import KEY_ID_COLUMNS, TEMPERATURE_COLUMNS
from nightcast.settings import NUM_FOLDS, SEED
from nightcast.storage.scratch import cached, materialized_briefly

# Tree training makes many passes, and in each one every task shuffles the histograms of all nodes, regardless of its
# row count. Keep partitions small until there are TARGET_TASK_COUNT, then grow them to a size executors cache easily.
SMALL_TASK_ROWS = 100_000
LARGE_TASK_ROWS = 500_000
TARGET_TASK_COUNT = 12


def assign_fold(n_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Assign a fold by hashing the key and date, so the result is independent of row order and cluster size."""
    return F.pmod(
        F.xxhash64(F.lit(seed), "pkey", "occupancy_date"), F.lit(n_folds)
    ).cast("int")


@dataclass(frozen=True)
class TrainingViews:
    """Labelled rows ``encoded`` for multiple views, with the filter condition selecting each view's training rows.

    ``fits_at_once`` is the maximum number of concurrent fits.
    """

    preparation: Preparation
    encoded: DataFrame
    conditions: Sequence[Column]
    fits_at_once: int = CONCURRENT_JOBS

    @contextmanager
    def training_sets(
        self, candidates: Sequence[Candidate]
    ) -> Iterator[list[DataFrame]]:
        """Yield each view's labels and feature vectors, lazily cached if ``candidates`` includes tree models."""
        view_dfs = [self.encoded.filter(condition) for condition in self.conditions]
        if all(candidate.family == LINEAR for candidate in candidates):
            yield self._vectors(view_dfs)
            return
        repartitioned_dfs = [
            _repartition_deterministically(df, view.n_rows)
            for df, view in zip(view_dfs, self.preparation.views)
        ]
        with ExitStack() as stack:
            yield [
                stack.enter_context(cached(features_df))
                for features_df in self._vectors(repartitioned_dfs)
            ]

    def grow(
        self, view: int, candidates: Sequence[Candidate], seed: int
    ) -> Iterator[tuple[Candidate, Learner, bool]]:
        """Run ``train_trees_jointly`` for ``candidates`` on one view and return an iterator of per-round results."""
        view_df = self.encoded.filter(self.conditions[view]).select(
            "*", is_validation_row()
        )
        preparation = self.preparation
        n_rows = preparation.views[view].n_rows
        features = preparation.features(view)
        n_ids = len(set(KEY_ID_COLUMNS) & set(preparation.views[view].predictors))
        return train_trees_jointly(
            view_df,
            n_rows,
            features,
            candidates,
            preparation.target,
            seed,
            max(n_ids, 1),
        )

    def score(
        self, view: int, condition: Column, learners: Mapping[str, Learner]
    ) -> DataFrame:
        """Score the rows matching ``condition`` with the view's ``learners``, which are keyed by output column name."""
        scored_df = self.encoded.filter(condition)
        for output_column, learner in learners.items():
            scored_df = learner.score(
                scored_df, self.preparation.features(view), output_column
            )
        return scored_df

    def held_out(self, learners_by_fold: Sequence[Mapping[str, Learner]]) -> DataFrame:
        """Return each row's ``fold``, ``label`` and one out-of-fold score column per learner."""

        def score_fold(fold: int) -> DataFrame:
            return self.score(
                fold, F.col("fold") == fold, learners_by_fold[fold]
            ).select("fold", "label", *learners_by_fold[fold])

        return union_by_name(
            parallel_map(
                self.encoded.sparkSession, score_fold, range(len(learners_by_fold))
            )
        )

    def _vectors(self, view_dfs: Sequence[DataFrame]) -> list[DataFrame]:
        get_features = self.preparation.features
        return [
            df.select(
                "label",
                assemble_feature_vector(get_features(view)),
                is_validation_row(),
            )
            for view, df in enumerate(view_dfs)
        ]


def prepare_training_views(
    rows: DataFrame,
    targets: Sequence[Target],
    conditions: Sequence[Column],
    keep: Sequence[str] = (),
    candidates: Sequence[Candidate] = (),
) -> AbstractContextManager[list[TrainingViews]]:
    """Prepare one view per target and condition. ``keep`` lists extra columns needed by the conditions or results.

    ``rows`` is scanned several times, so it should be materialized.
    """
    return encoded_views(
        rows, Preparation.fit(rows, targets, conditions), conditions, keep, candidates
    )


@contextmanager
def encoded_views(
    rows: DataFrame,
    preparations: Sequence[Preparation],
    conditions: Sequence[Column],
    keep: Sequence[str],
    candidates: Sequence[Candidate],
) -> Iterator[list[TrainingViews]]:
    """Like ``prepare_training_views``, but for already fitted ``preparations``.

    The join with the level tables is materialized once for all targets, rather than repeated by every fit, and
    deleted when the context exits. If any ``candidates`` are trained jointly, rows are clustered by program so that
    each block contains few programs.
    """
    source_columns = (prep.target.source for prep in preparations)
    columns = (
        "record_id",
        "occupancy_date",
        *source_columns,
        *TEMPERATURE_COLUMNS,
        *KEY_ID_COLUMNS,
        *keep,
    )
    selected_df = rows.select(*dict.fromkeys(columns))
    if any(
        should_train_jointly(candidate, prep.views[-1].n_rows)
        for candidate in candidates
        for prep in preparations
    ):
        selected_df = selected_df.repartition(*KEY_ID_COLUMNS).sortWithinPartitions(
            "program_id", "occupancy_date"
        )
    with materialized_briefly(
        encode(selected_df, *preparations).drop(*KEY_ID_COLUMNS)
    ) as encoded_df:
        yield [
            TrainingViews(prep, prep.target.labelled(encoded_df), conditions)
            for prep in preparations
        ]


def fit_models(
    training_df: DataFrame, targets: Sequence[Target], candidate: Candidate = RIDGE
) -> list[OccupancyModel]:
    """Fit one candidate and its feature preprocessing for each target, without a model search."""

    def fit_target(views: TrainingViews) -> OccupancyModel:
        with views.training_sets([candidate]) as (features_df,):
            return OccupancyModel(
                views.preparation,
                [candidate],
                [candidate.fit(features_df, views.preparation.target)],
            )

    with prepare_training_views(training_df, targets, [F.lit(True)]) as views_by_target:
        return parallel_map(training_df.sparkSession, fit_target, views_by_target)


def fit_model(
    training_df: DataFrame, target: Target, candidate: Candidate = RIDGE
) -> OccupancyModel:
    """Run ``fit_models`` for a single target."""
    return fit_models(training_df, [target], candidate)[0]


def is_validation_row() -> Column:
    return (F.pmod(F.xxhash64("record_id"), VALIDATION_MODULUS) == 0).alias("aside")


def _repartition_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by record ID so trees' position-based sampling is reproducible across clusters and retries."""
    n_partitions = max(
        min(math.ceil(n_rows / SMALL_TASK_ROWS), TARGET_TASK_COUNT),
        math.ceil(n_rows / LARGE_TASK_ROWS),
    )
    return rows.repartition(n_partitions, "record_id").sortWithinPartitions("record_id")
