"""Histogram-based decision tree training, and the per-task aggregation that builds the histograms."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from nightcast.ml.bundles import FeatureBundle

# Responses are quantized to this step so that their sums are exact and row order cannot affect tie-breaking.
_QUANTIZATION_STEP = 2.0**-20

# Poisson(1) CDF of a row's count in a bootstrap sample, scaled to thresholds on a 32-bit hash.
_POISSON_CDF_BOUNDS = (
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 10)])) * 2**32
).astype(np.uint32)

_MASK_BITS = 64


class Tree(NamedTuple):
    """A decision tree stored as node arrays in level order.

    Rows above a node's ``threshold`` go to ``left`` + 1, and the rest to ``left``. A leaf's ``left`` points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. ``columns`` has shape (n_features, n_rows)."""
        row_indices = np.arange(columns.shape[1])
        offsets = self.feature * columns.shape[1]
        nodes = self.left[0] + (columns[self.feature[0]] > self.threshold[0])
        for _ in range(self.depth - 1):
            nodes = self.left.take(nodes) + (
                columns.take(offsets.take(nodes) + row_indices)
                > self.threshold.take(nodes)
            )
        return nodes

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(self.leaves(columns))


class SplitCandidates(NamedTuple):
    """Candidate splits, each defined by a ``feature`` and the last ``bin`` that goes to the left child."""

    feature: np.ndarray
    bin: np.ndarray


class Sieve(NamedTuple):
    """Bitmask filter that assigns rows to ``size`` disjoint nodes without traversing the tree.

    ``masks`` holds a lookup table per relevant column, mapping each value to a bitmask of the nodes that accept it.
    """

    size: int
    masks: dict[int, np.ndarray]

    def for_bundles(self, bundles: Sequence[FeatureBundle]) -> "Sieve":
        """Convert this filter on feature bins to an equivalent filter on the codes of ``bundles``."""
        bin_lookups = [
            (bundle_index, bins)
            for bundle_index, bundle in enumerate(bundles)
            for bins in bundle.table
        ]
        masks = {}
        for feature, bin_masks in self.masks.items():
            bundle_index, bins = bin_lookups[feature]
            code_masks = bin_masks.take(bins)
            masks[bundle_index] = masks.get(bundle_index, code_masks) & code_masks
        return Sieve(self.size, masks)

    def sift(self, columns: Sequence[np.ndarray]) -> np.ndarray | None:
        """Return the bit of each row's node, or zero if none matches. Return ``None`` for the root (all rows match)."""
        column_masks = (
            take_rows(masks, columns[column_index])
            for column_index, masks in self.masks.items()
        )
        node_bits = next(column_masks, None)
        for bits in column_masks:
            node_bits &= bits
        return node_bits


def take_rows(values: np.ndarray, indices: np.ndarray | None) -> np.ndarray:
    """Return ``values`` at ``indices``, or all values if ``indices`` is ``None``.

    Indices must be in range: wrap mode is used only because it has NumPy's cheapest bounds handling.
    """
    return values if indices is None else values.take(indices, mode="wrap")


def get_node_indices(node_bits: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Convert ``node_bits`` to node indices within the filter. Every row in ``row_indices`` must match a node."""
    return np.bitwise_count(take_rows(node_bits, row_indices) - 1)


def iter_node_filters(
    tree: Tree, nodes: np.ndarray, bin_counts: Sequence[int]
) -> Iterator[tuple[slice, Sieve]]:
    """Yield a slice and a filter for each batch of ``nodes``. ``bin_counts`` is the number of bins per feature."""
    lower, upper = (
        np.full((len(tree.left), len(bin_counts)), bound) for bound in (-np.inf, np.inf)
    )
    level = np.zeros(1, int)
    while len(parents := level[tree.left[level] != level]):
        left = tree.left[parents]
        features = tree.feature[parents]
        level = np.concatenate([left, left + 1])
        lower[level], upper[level] = (
            lower[np.tile(parents, 2)],
            upper[np.tile(parents, 2)],
        )
        upper[left, features] = lower[left + 1, features] = tree.threshold[parents]
    for start in range(0, len(nodes), _MASK_BITS):
        batch = nodes[start : start + _MASK_BITS]
        bits = 1 << np.arange(len(batch), dtype=np.min_scalar_type(2 ** len(batch) - 1))
        masks = {}
        for feature in np.flatnonzero(
            (np.isfinite(lower[batch]) | np.isfinite(upper[batch])).any(axis=0)
        ):
            bins = np.arange(bin_counts[feature])[:, None]
            masks[feature] = (
                (lower[batch, feature] < bins) & (bins <= upper[batch, feature])
            ) @ bits
        yield slice(start, start + _MASK_BITS), Sieve(len(batch), masks)


class NodeHistogram:
    """Histogram of one block of rows by node and bundle code. Each cell is a complex number: weight + 1j * sum."""

    def __init__(self, node_filter: Sieve, bundles: Sequence[FeatureBundle]) -> None:
        self.sieve = node_filter.for_bundles(bundles)
        self._tables = [bundle.table for bundle in bundles]
        self._starts = np.cumsum([0, *(table.shape[1] for table in self._tables)])
        self._cells = np.zeros(node_filter.size * self._starts[-1], complex)

    def add(
        self,
        codes: Sequence[np.ndarray],
        row_indices: np.ndarray,
        node_indices: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate ``stats`` for the selected rows of ``codes`` into the nodes at ``node_indices``."""
        node_offsets = (node_indices * np.uint32(self._starts[-1])).astype(np.intp)
        cell_indices = np.empty_like(node_offsets)
        for start, column in zip(self._starts, codes):
            np.add.at(
                self._cells[start:],
                np.add(node_offsets, take_rows(column, row_indices), out=cell_indices),
                stats,
            )

    def add_to_root(self, codes: Sequence[np.ndarray], stats: np.ndarray) -> None:
        """Accumulate ``stats`` for all rows of ``codes`` into the root node."""
        for start, column in zip(self._starts, codes):
            np.add.at(self._cells[start:], column, stats)

    def spread(self, histograms: np.ndarray, bin_counts: Sequence[int]) -> None:
        """Add each bundle code's sums to its feature bins in ``histograms``, of shape (n_nodes, total_bins)."""
        node_cells = self._cells.reshape(self.sieve.size, -1)
        feature_offsets = iter(np.cumsum([0, *bin_counts]))
        for table, cells in zip(
            self._tables, np.split(node_cells, self._starts[1:-1], axis=1)
        ):
            node_indices, codes = np.divmod(
                np.flatnonzero(cells.real > 0), table.shape[1]
            )
            node_offsets = node_indices * histograms.shape[1]
            stats = cells[node_indices, codes]
            for bins in table:
                np.add.at(
                    histograms.reshape(-1)[next(feature_offsets) :],
                    node_offsets + take_rows(bins, codes),
                    stats,
                )


def pack_weighted_responses(
    weights: np.ndarray | None, responses: np.ndarray
) -> np.ndarray:
    """Pack each row's weight and weighted, quantized response into a complex number. Weights default to 1."""
    packed = np.empty(len(responses), complex)
    quantized = np.multiply(responses, 1 / _QUANTIZATION_STEP, dtype=float)
    packed.real = weights = 1.0 if weights is None else weights.astype(float)
    np.multiply(
        np.rint(quantized, out=quantized), weights * _QUANTIZATION_STEP, out=packed.imag
    )
    return packed


def compute_left_sums(
    splits: SplitCandidates, histograms: np.ndarray, bin_counts: Sequence[int]
) -> np.ndarray:
    """Return each node's left-child sums for every candidate split, with the node total in the last column."""
    cumulative = histograms.cumsum(axis=1)
    offsets = np.cumsum([0, *bin_counts])
    total = cumulative[:, [offsets[1] - 1]]
    return np.hstack(
        [
            cumulative[:, offsets[splits.feature] + splits.bin]
            - splits.feature * total,
            total,
        ]
    )


@dataclass
class TreeBuilder:
    """Grows a ``tree`` on binned features one level at a time, from the sums for the nodes in ``wanted``.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived from the parent.
    """

    cuts: SplitCandidates
    max_depth: int
    min_rows: int
    n_features: int
    features_per_node: int
    chance: np.random.Generator

    def __post_init__(self) -> None:
        self.tree = Tree(
            np.zeros(1, int), np.full(1, np.inf), np.zeros(1, int), np.zeros(1), 0
        )
        self.wanted, self._siblings, self._parent_sums = (
            np.zeros(1, int),
            np.zeros(0, int),
            None,
        )

    def grow(self, sums: np.ndarray) -> None:
        """Split each node of the deepest level to minimize squared error (equivalent to Gini for two classes)."""
        nodes = np.concatenate([self.wanted, self._siblings])
        tree = self.tree
        if self._parent_sums is not None:
            sums = np.vstack([sums, self._parent_sums - sums])
        tree.value[nodes] = _mean_response(sums[:, -1])
        left = sums[:, :-1]
        right = sums[:, -1:] - sums[:, :-1]
        feature_mask = (
            self.chance.random((len(nodes), self.n_features)).argsort(axis=1)
            < self.features_per_node
        )
        is_valid = feature_mask[:, self.cuts.feature] & (
            np.minimum(left.real, right.real) >= self.min_rows
        )
        gains = (
            is_valid
            * left.real
            * right.real
            * (_mean_response(left) - _mean_response(right)) ** 2
        )
        splittable = np.flatnonzero(gains.max(axis=1, initial=0) > 0)
        self.wanted = nodes[:0]
        if not len(splittable) or tree.depth == self.max_depth:
            return

        best_splits = gains[splittable].argmax(axis=1)
        parents = nodes[splittable]
        child_sums = np.column_stack(
            [left[splittable, best_splits], right[splittable, best_splits]]
        )
        children = len(tree.left) + np.arange(child_sums.size)
        tree.feature[parents], tree.threshold[parents] = (
            self.cuts.feature[best_splits],
            self.cuts.bin[best_splits],
        )
        tree.left[parents] = children[::2]
        leaves = (
            np.zeros_like(children),
            np.full(child_sums.size, np.inf),
            children,
            _mean_response(child_sums.ravel()),
        )
        self.tree = Tree(*map(np.concatenate, zip(tree, leaves)), tree.depth + 1)
        if self.tree.depth < self.max_depth:
            smaller_child = child_sums.real.argmin(axis=1)
            self.wanted, self._siblings = (
                children[::2] + smaller_child,
                children[1::2] - smaller_child,
            )
            self._parent_sums = sums[splittable]


def bootstrap_weights(keys: np.ndarray, salt: int) -> np.ndarray:
    """Return Poisson bootstrap weights by hashing each row's 32-bit key with ``salt``, independent of row order."""
    hashes = keys ^ np.uint32(salt)
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        hashes ^= hashes >> 15
        hashes *= np.uint32(multiplier)
    return (
        (hashes > _POISSON_CDF_BOUNDS[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def _mean_response(sums: np.ndarray) -> np.ndarray:
    return sums.imag / np.maximum(sums.real, 1)
