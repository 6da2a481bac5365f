"""Cross-validation folds for large model searches, where all candidates share each pass over the data.

Rows are packed into segments ("stretches") once for all folds and targets. Each training view builds its blocks from
those segments, and a single pass scores every row with the learners of its fold.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcast.concurrency import CONCURRENT_JOBS
from nightcast.functions.calendar import CALENDAR_FEATURES
from nightcast.ml.growth import (
    collect_calendar_features,
    sampling_key,
    train_trees_on_blocks,
    compute_task_count,
)
from nightcast.ml.learners import Candidate, Learner
from nightcast.ml.preparation import Preparation, encode
from nightcast.ml.stretches import (
    FeatureSpec,
    held_out_scores,
    stretched,
    training_blocks,
)
from nightcast.ml.targets import Target
from nightcast.ml.training import is_validation_row
from nightcast.schemas import KEY_ID_COLUMNS, TEMPERATURE_COLUMNS
from nightcast.shipping import ship_library
from nightcast.storage.scratch import materialized_briefly


@dataclass(frozen=True)
class PackedFolds:
    """Segments ``encoded`` for one target's training views: one view excluding each fold, then one with all rows."""

    preparation: Preparation
    encoded: DataFrame
    days: np.ndarray
    calendar: np.ndarray
    fits_at_once: int = CONCURRENT_JOBS

    def grow(
        self, view: int, candidates: Sequence[Candidate], seed: int
    ) -> Iterator[tuple[Candidate, Learner, bool]]:
        """Train the ``candidates`` on one view's rows, yielding each round of ``train_trees_on_blocks``."""
        n_rows = self.preparation.views[view].n_rows
        segments = self.encoded.select("nights", *self._encodings(view))
        repartitioned = segments.repartition(
            compute_task_count(segments.sparkSession, n_rows)
        )
        blocks = repartitioned.rdd.mapPartitions(
            partial(training_blocks, self._recipe(view), view)
        )
        try:
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            yield from train_trees_on_blocks(
                blocks, n_rows, candidates, self.preparation.target, seed
            )
        finally:
            blocks.unpersist()

    def held_out(self, learners_by_fold: Sequence[Mapping[str, Learner]]) -> DataFrame:
        """Return out-of-fold predictions: each labelled row's fold, its label and one score column per learner."""
        folds = [
            (
                self._recipe(fold),
                {name: learner.predictor() for name, learner in learners.items()},
            )
            for fold, learners in enumerate(learners_by_fold)
        ]
        encoded_columns = (
            name for fold in range(len(folds)) for name in self._encodings(fold)
        )
        schema = ", ".join(
            [
                "fold int",
                "label double",
                *(f"`{name}` double" for name in learners_by_fold[0]),
            ]
        )
        return self.encoded.select("nights", *encoded_columns).mapInArrow(
            partial(held_out_scores, folds), schema
        )

    def _encodings(self, view: int) -> list[str]:
        predictors = self.preparation.views[view].predictors
        return [
            feature
            for name, feature in zip(predictors, self.preparation.features(view))
            if name in KEY_ID_COLUMNS
        ]

    def _recipe(self, view: int) -> FeatureSpec:
        summary = self.preparation.views[view]
        n_ids = len(self._encodings(view))
        calendar = self.calendar[
            [name in summary.predictors for name in CALENDAR_FEATURES]
        ]
        return FeatureSpec(
            self.preparation.target,
            n_ids,
            summary.temperature_means,
            self.days,
            calendar,
        )


@contextmanager
def packed_folds(
    rows: DataFrame, preparations: Sequence[Preparation], seed: int
) -> Iterator[list[PackedFolds]]:
    """Yield a list with one ``PackedFolds`` per preparation. ``rows`` must have a ``fold`` column.

    All of them share one materialized copy of the data, which is released when the context exits.
    """
    ship_library(rows.sparkSession)
    targets = [preparation.target for preparation in preparations]
    projected = rows.select(
        *KEY_ID_COLUMNS,
        *(
            (target.label() if target in targets else F.lit(None))
            .cast("double")
            .alias(str(target))
            for target in Target
        ),
        *(F.col(name).cast("float") for name in TEMPERATURE_COLUMNS),
        F.unix_date("occupancy_date").alias("day"),
        "fold",
        sampling_key(seed),
        is_validation_row(),
    )
    schema = StructType([rows.schema[name] for name in KEY_ID_COLUMNS]).add(
        "nights", "binary"
    )
    segments = (
        projected.repartition(*KEY_ID_COLUMNS)
        .sortWithinPartitions("program_id", "day")
        .mapInArrow(stretched, schema)
    )
    calendar = collect_calendar_features(rows, list(CALENDAR_FEATURES.values()))
    with materialized_briefly(segments) as packed, materialized_briefly(
        encode(packed, *preparations)
    ) as encoded:
        yield [
            PackedFolds(preparation, encoded, *calendar) for preparation in preparations
        ]
