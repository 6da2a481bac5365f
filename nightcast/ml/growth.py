"""Joint training of all random forests and gradient-boosted trees on a large training set.

Spark ML re-bins and re-caches the rows for each fit, as several objects per row, and scans them for every level of
every tree. Here the rows are binned once into compact blocks, and one Spark job aggregates the next level's histograms
for all candidates. Hyperparameters, split criterion, losses and early stopping match Spark ML's estimators.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import takewhile

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.functions.calendar import CALENDAR_FEATURES
from nightcast.ml.blocks import (
    advanced,
    binned,
    drawn_labels,
    level_sums,
    losses_aside,
    packed,
    residuals,
    surveyed,
    unpacked,
    with_nights,
)
from nightcast.ml.learners import (
    BOOSTED,
    FOREST,
    MIN_ROUND_GAIN,
    Candidate,
    HistogramTreeLearner,
    Learner,
)
from nightcast.ml.ridge import solve_together
from nightcast.ml.targets import Target
from nightcast.ml.trees import SplitCandidates, TreeBuilder, Tree
from nightcast.operators.partitioning import TASK_ROWS
from nightcast.shipping import ship_library

# Minimum row count at which sharing passes over the data outweighs the startup cost of Python tasks.
SHARED_FROM_ROWS = 100_000

# Every task in every pass returns histograms, regardless of its row count. Several training sets are fitted
# concurrently, so tasks stay small only until a set uses this fraction of the cores, then grow up to this many rows.
CORE_SHARE = 0.25
MOST_TASK_ROWS = 4_000_000

# Above this many tasks, histograms are first merged on the executors with treeReduce.
_DIRECT_TASKS = 16

_DAY = "unix_date(occupancy_date)"

_SHAPE = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1}
_DEFAULTS = {
    FOREST: {
        **_SHAPE,
        "numTrees": 20,
        "featureSubsetStrategy": "auto",
        "bootstrap": True,
    },
    BOOSTED: {**_SHAPE, "maxIter": 20, "featureSubsetStrategy": "all", "stepSize": 0.1},
}


def should_train_jointly(candidate: Candidate, n_rows: int) -> bool:
    """Return whether ``train_trees_jointly`` supports the candidate's settings and pays off at this row count."""
    defaults = _DEFAULTS.get(candidate.family)
    return (
        n_rows >= SHARED_FROM_ROWS
        and defaults is not None
        and candidate.settings.keys() <= defaults.keys()
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, core_share: float = CORE_SHARE
) -> int:
    """Return the number of tasks for a pass over ``n_rows`` rows that is allotted ``core_share`` of the cores."""
    allotted_cores = math.ceil(core_share * spark.sparkContext.defaultParallelism)
    return max(
        min(math.ceil(n_rows / TASK_ROWS), allotted_cores),
        math.ceil(n_rows / MOST_TASK_ROWS),
    )


@contextmanager
def packed_blocks(
    rows: DataFrame,
    n_rows: int,
    bundle_sizes: Sequence[int],
    core_share: float = CORE_SHARE,
) -> Iterator[RDD]:
    """Pack rows of label, aside, key and features into cached blocks, bundling the features by ``bundle_sizes``."""
    ship_library(rows.sparkSession)
    serialized_df = rows.mapInArrow(partial(packed, bundle_sizes), "block binary")
    blocks = serialized_df.repartition(
        compute_task_count(rows.sparkSession, n_rows, core_share)
    ).rdd.map(unpacked)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def train_trees_jointly(
    rows: DataFrame,
    n_rows: int,
    features: Sequence[str],
    candidates: Sequence[Candidate],
    target: Target,
    seed: int,
    n_bundled: int = 1,
) -> Iterator[tuple[Candidate, Learner, bool]]:
    """Fit ``label`` on all ``rows``. Boosting uses the ``aside`` rows for early stopping; forests sample by ``record_id``.

    After each round, yield every participating candidate, its learner and whether its training is complete.
    Linear candidates are solved from the same scan and yielded first. The first ``n_bundled`` features are bundled,
    and trailing calendar features are computed once per date. Both optimizations leave the trees unchanged.
    """
    calendar_features = list(
        takewhile(
            lambda feature: feature in CALENDAR_FEATURES.values(), reversed(features)
        )
    )[::-1]
    packed_features = [
        *features[: len(features) - len(calendar_features)],
        *([_DAY] if calendar_features else []),
    ]
    columns = (
        F.expr(f"double({feature}) AS x{index}")
        for index, feature in enumerate(packed_features)
    )
    projected_df = rows.select("label", "aside", sampling_key(seed), *columns)
    with packed_blocks(
        projected_df, n_rows, [n_bundled, *[1] * (len(packed_features) - n_bundled)]
    ) as cached:
        values = (
            cached.map(
                partial(
                    with_nights, *collect_calendar_features(rows, calendar_features)
                )
            )
            if calendar_features
            else cached
        )
        yield from train_trees_on_blocks(values, n_rows, candidates, target, seed)


def train_trees_on_blocks(
    values: RDD, n_rows: int, candidates: Sequence[Candidate], target: Target, seed: int
) -> Iterator[tuple[Candidate, Learner, bool]]:
    """Like ``train_trees_jointly``, for rows already packed into cached blocks of feature ``values``."""
    tree_candidates = [
        candidate for candidate in candidates if candidate.family in _DEFAULTS
    ]
    if linear_candidates := [
        candidate for candidate in candidates if candidate not in tree_candidates
    ]:
        for candidate, learner in zip(
            linear_candidates,
            solve_together(values, [(c, None) for c in linear_candidates], target),
        ):
            yield candidate, learner, True
    if tree_candidates:
        yield from _train_rounds(values, n_rows, tree_candidates, target, seed)


def sampling_key(seed: int) -> Column:
    """Return the seeded hash that determines a row's membership in every sample."""
    return F.hash("record_id", F.lit(seed)).alias("key")


def collect_calendar_features(
    rows: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct dates as epoch days, and a matrix with one row per calendar feature."""
    calendar_df = rows.select("occupancy_date").distinct().selectExpr(_DAY, *features)
    days, *feature_values = np.array(sorted(calendar_df.collect()), float).T
    return days, np.array(feature_values)


def _train_rounds(
    values: RDD, n_rows: int, candidates: Sequence[Candidate], target: Target, seed: int
) -> Iterator[tuple[Candidate, HistogramTreeLearner, bool]]:
    """Train the tree ``candidates`` round by round on blocks of feature ``values``."""
    settings = [
        _DEFAULTS[candidate.family] | dict(candidate.settings)
        for candidate in candidates
    ]
    max_bins_values = {params["maxBins"] for params in settings}
    samples, validation_flags = zip(
        *values.mapPartitions(
            partial(surveyed, n_rows, max(max(max_bins_values) ** 2, 10_000))
        ).collect()
    )
    edges, splits = _compute_bin_edges(np.hstack(samples), max_bins_values)
    use_validation = len(set.union(*validation_flags)) == 2
    bins_per_feature = [len(e) + 1 for e in edges]
    active_trainers = [
        (_ForestTrainer if c.family == FOREST else _BoostingTrainer)(
            c, params, target, edges, splits[params["maxBins"]], seed, use_validation
        )
        for c, params in zip(candidates, settings, strict=True)
    ]
    blocks = previous_blocks = values.mapPartitions(partial(binned, edges)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        while active_trainers:
            pending_trees = [
                (trainer, *pending)
                for trainer in active_trainers
                for pending in trainer.plant()
            ]
            _grow_trees_by_level(
                blocks, [pending[1:] for pending in pending_trees], bins_per_feature
            )
            for trainer, builder, _ in pending_trees:
                trainer.add(builder.tree)
            if boosting_trainers := [
                trainer
                for trainer in active_trainers
                if isinstance(trainer, _BoostingTrainer)
            ]:
                latest_trees = {
                    trainer.candidate.name: trainer.trees[-1]
                    for trainer in boosting_trainers
                }
                previous_blocks, blocks = blocks, blocks.map(
                    partial(advanced, latest_trees, bins_per_feature)
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                n_validation, *losses = blocks.map(
                    partial(losses_aside, target)
                ).reduce(operator.add)
                previous_blocks.unpersist()
                for trainer, loss in zip(boosting_trainers, losses, strict=True):
                    trainer.judge(loss / max(n_validation, 1))
            for trainer in active_trainers:
                yield trainer.candidate, trainer.learner(), trainer.complete
            active_trainers = [
                trainer for trainer in active_trainers if not trainer.complete
            ]
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()


class _EnsembleTrainer:
    """A candidate's training state. ``plant`` returns the next tree builders, each with its weight/response function."""

    def __init__(
        self,
        candidate: Candidate,
        settings: dict,
        target: Target,
        edges: list,
        splits: SplitCandidates,
        seed: int,
        use_validation: bool,
    ) -> None:
        self.candidate = candidate
        self.trees = []
        self.complete = False
        self._settings = settings
        self._target = target
        self._edges = edges
        self._cuts = splits
        self._chance = np.random.default_rng(seed % 2**64)
        self._validated = use_validation
        self._loss = math.inf

    def learner(self) -> HistogramTreeLearner:
        """Build a learner from the current trees, converting thresholds from bin indices to feature values."""
        flat_edges = np.concatenate([*self._edges, [np.inf]])
        offsets = np.cumsum([0, *map(len, self._edges)])
        edge_indices = (
            np.minimum(offsets[tree.feature] + tree.threshold, offsets[-1]).astype(int)
            for tree in self.trees
        )
        trees = [
            tree._replace(threshold=flat_edges[indices])
            for tree, indices in zip(self.trees, edge_indices)
        ]
        return HistogramTreeLearner(self._target, self.candidate.family, trees)

    def _sapling(self) -> TreeBuilder:
        settings = self._settings
        n_features = len(self._edges)
        subset_sizes = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "onethird": n_features / 3,
            "log2": max(1, math.log2(n_features)),
        }
        subset_sizes["auto"] = subset_sizes[
            "sqrt" if self._target is Target.FULL else "onethird"
        ]
        if settings.get("numTrees", 1) == 1:
            subset_sizes["auto"] = n_features
        strategy = settings["featureSubsetStrategy"].lower()
        subset_size = math.ceil(
            subset_sizes.get(strategy)
            or (int(strategy) if strategy.isdigit() else float(strategy) * n_features)
        )
        (rng,) = self._chance.spawn(1)
        return TreeBuilder(
            self._cuts,
            settings["maxDepth"],
            settings["minInstancesPerNode"],
            n_features,
            subset_size,
            rng,
        )


class _ForestTrainer(_EnsembleTrainer):
    TREES_PER_ROUND = 2

    def plant(self) -> list[tuple[TreeBuilder, partial]]:
        n_trees = min(
            self.TREES_PER_ROUND, self._settings["numTrees"] - len(self.trees)
        )
        salts = (
            self._chance.integers(2**32, size=n_trees).tolist()
            if self._settings["bootstrap"]
            else [None] * n_trees
        )
        return [(self._sapling(), partial(drawn_labels, salt)) for salt in salts]

    def add(self, tree: Tree) -> None:
        self.trees.append(tree)
        self.complete = len(self.trees) >= self._settings["numTrees"]


class _BoostingTrainer(_EnsembleTrainer):
    def plant(self) -> list[tuple[TreeBuilder, partial]]:
        return [
            (
                self._sapling(),
                partial(residuals, self.candidate.name, self._target, self._validated),
            )
        ]

    def add(self, tree: Tree) -> None:
        self.trees.append(
            tree._replace(value=tree.value * self._settings["stepSize"])
            if self.trees
            else tree
        )
        self.complete = len(self.trees) >= self._settings["maxIter"]

    def judge(self, loss: float) -> None:
        """Stop early and drop the latest tree if it did not reduce the mean validation ``loss`` enough."""
        if self._validated and self._loss - loss < MIN_ROUND_GAIN * max(loss, 0.01):
            self.trees.pop()
            self.complete = True
        self._loss = loss


def _compute_bin_edges(
    sample: np.ndarray, max_bins_values: set[int]
) -> tuple[list[np.ndarray], dict[int, SplitCandidates]]:
    """Return each feature's bin edges merged across ``max_bins_values``, and the split candidates for each value.

    The edges are quantiles of a sample of the same size as Spark ML's. Binning and training then use every row.
    """
    edges_by_max_bins = {
        max_bins: [_quantile_edges(column, max_bins) for column in sample]
        for max_bins in max_bins_values
    }
    edges = [
        np.unique(np.concatenate(feature_edges))
        for feature_edges in zip(*edges_by_max_bins.values())
    ]

    def build_splits(selected_edges: list[np.ndarray]) -> SplitCandidates:
        bins = list(map(np.searchsorted, edges, selected_edges))
        return SplitCandidates(
            np.repeat(np.arange(len(bins)), list(map(len, bins))), np.concatenate(bins)
        )

    return edges, {
        max_bins: build_splits(selected_edges)
        for max_bins, selected_edges in edges_by_max_bins.items()
    }


def _quantile_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    # Shift edges that land on the same frequent value to neighboring values, so that no bin is lost.
    edge_indices = np.arange(max_bins - 1)
    positions = np.searchsorted(
        counts.cumsum(), (edge_indices + 1) * len(sample) / max_bins
    )
    return midpoints[
        np.minimum(
            np.maximum.accumulate(positions - edge_indices), len(values) - max_bins
        )
        + edge_indices
    ]


def _grow_trees_by_level(
    blocks: RDD,
    pending_trees: Sequence[tuple[TreeBuilder, partial]],
    bins_per_feature: Sequence[int],
) -> None:
    """Grow the trees to full depth, with one pass over the blocks per level."""
    while pending_trees := [
        (builder, response_fn)
        for builder, response_fn in pending_trees
        if len(builder.wanted)
    ]:
        requests = [
            (builder.tree, builder.wanted, builder.cuts, response_fn)
            for builder, response_fn in pending_trees
        ]
        partition_histograms = blocks.mapPartitions(
            partial(level_sums, requests, bins_per_feature)
        )
        reduce_fn = (
            partition_histograms.reduce
            if blocks.getNumPartitions() <= _DIRECT_TASKS
            else partition_histograms.treeReduce
        )
        for (builder, _), histograms in zip(
            pending_trees,
            reduce_fn(lambda acc, x: list(map(np.add, acc, x))),
            strict=True,
        ):
            builder.grow(histograms)
