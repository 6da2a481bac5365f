"""Executor-side operations on blocks of training rows. Avoids importing Spark ML so that workers start quickly."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightcast.ml.bundles import (
    FeatureBundle,
    bundled,
    bundle_features_with_limit,
    unbundled,
)
from nightcast.ml.targets import Target
from nightcast.ml.trees import (
    NodeHistogram,
    Tree,
    bootstrap_weights,
    get_node_indices,
    take_rows,
    iter_node_filters,
    compute_left_sums,
    pack_weighted_responses,
)

# Rows are packed and aggregated in chunks ("runs") that fit in the CPU cache. Unbundled rows are wider, so fewer fit.
RUN_ROWS = 30_000
UNBUNDLED_RUN_ROWS = 3_000

# Chunks per binned block, and the cardinality limit per bundle: a node's histogram has one cell per bundle code.
RUNS_PER_BLOCK = 16
MOST_COMBINATIONS = 8_192


class Block(NamedTuple):
    """A block of rows with raw or binned features and each candidate's current boosting margin.

    ``aside`` is the validation mask, and ``key`` is used for sampling or excluding rows.
    """

    bundles: list[FeatureBundle]
    label: np.ndarray
    aside: np.ndarray
    key: np.ndarray
    margins: dict[str, np.ndarray]

    def runs(self) -> Iterator[tuple["Block", list[np.ndarray]]]:
        """Yield each chunk as a zero-copy view of this block, along with its bundle codes cast to ``np.intp``."""
        for start in range(0, len(self.label), RUN_ROWS):
            chunk = slice(start, start + RUN_ROWS)
            bundles = [
                FeatureBundle(table, codes[chunk]) for table, codes in self.bundles
            ]
            margins = {name: margin[chunk] for name, margin in self.margins.items()}
            indices = [bundle.codes.astype(np.intp) for bundle in bundles]
            yield Block(
                bundles, self.label[chunk], self.aside[chunk], self.key[chunk], margins
            ), indices


def packed(
    bundle_sizes: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of label, validation flag, key and features into pickled blocks of about one chunk each."""

    def serialize_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        label, is_validation, key, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        bundles = list(
            map(bundled, np.split(np.array(columns), np.cumsum(bundle_sizes)[:-1]))
        )
        if np.array_equal(label, label_float32 := label.astype(np.float32)):
            label = label_float32
        return pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        Block(bundles, label, is_validation, key.astype(np.uint32), {})
                    )
                ]
            }
        )

    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= RUN_ROWS:
            yield serialize_block(buffered)
            buffered = []
    if buffered:
        yield serialize_block(buffered)


def unpacked(row: tuple[bytes]) -> Block:
    """Deserialize the block in a row produced by ``packed``."""
    return pickle.loads(row[0])


def with_nights(days: np.ndarray, calendar: np.ndarray, block: Block) -> Block:
    """Replace the day numbers in the last bundle with their ``calendar`` features, looked up in the sorted ``days``."""
    *others, (table, codes) = block.bundles
    return block._replace(
        bundles=[
            *others,
            FeatureBundle(
                calendar.take(np.searchsorted(days, table[0]), axis=1), codes
            ),
        ]
    )


def surveyed(
    n_rows: int, wanted: int, blocks: Iterable[Block]
) -> Iterator[tuple[np.ndarray, set[bool]]]:
    """Yield a partition's features sampled at about ``wanted / n_rows``, and the distinct ``aside`` values of all its rows."""
    samples, validation_flags = [], set()
    for block in blocks:
        is_sampled = block.key.view(np.int32).astype(np.int64) % n_rows < wanted
        samples.append(unbundled(block.bundles, is_sampled))
        validation_flags |= {bool(block.aside.all()), bool(block.aside.any())}
    if samples:
        yield np.hstack(samples), validation_flags


def binned(edges: Sequence[np.ndarray], runs: Iterable[Block]) -> Iterator[Block]:
    """Merge the ``runs`` into larger blocks, replacing each feature value with its bin index."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def bin_features(bundles: list[FeatureBundle]) -> Iterator[np.ndarray]:
        edges_iter = iter(edges)
        for table, codes in bundles:
            yield np.array(
                [np.searchsorted(next(edges_iter), values) for values in table],
                bin_dtype,
            ).take(codes, axis=1)

    for chunks in batched(runs, RUNS_PER_BLOCK):
        bundles_by_chunk, *other_fields, _ = zip(*chunks)
        merged = map(np.hstack, zip(*map(bin_features, bundles_by_chunk)))
        bundles = [
            bundle
            for columns in merged
            for bundle in bundle_features_with_limit(columns, MOST_COMBINATIONS)
        ]
        yield Block(bundles, *map(np.concatenate, other_fields), {})


def level_sums(
    requests: Sequence[tuple], widths: Sequence[int], blocks: Iterable[Block]
) -> Iterator[list]:
    """Yield one partition's split statistics for each ``(tree, nodes, splits, response_fn)`` request."""
    histograms = [
        np.zeros((len(nodes), sum(widths)), complex) for _, nodes, _, _ in requests
    ]
    node_groups = [
        (node_filter, response_fn, histogram[positions])
        for (tree, nodes, _, response_fn), histogram in zip(requests, histograms)
        for positions, node_filter in iter_node_filters(tree, nodes, widths)
    ]
    for block in blocks:
        accumulators = [
            NodeHistogram(node_filter, block.bundles)
            for node_filter, _, _ in node_groups
        ]
        for chunk, indices in block.runs():
            codes = [bundle.codes for bundle in chunk.bundles]
            for accumulator, (_, response_fn, _) in zip(accumulators, node_groups):
                if (node_masks := accumulator.sieve.sift(indices)) is None:
                    accumulator.add_to_root(indices, response_fn(chunk, None)[1])
                else:
                    rows, responses = response_fn(chunk, node_masks != 0)
                    accumulator.add(
                        codes, rows, get_node_indices(node_masks, rows), responses
                    )
        for accumulator, (_, _, histogram) in zip(accumulators, node_groups):
            accumulator.spread(histogram, widths)
    yield [
        compute_left_sums(splits, histogram, widths)
        for (_, _, splits, _), histogram in zip(requests, histograms)
    ]


def drawn_labels(
    salt: int | None, block: Block, wanted: np.ndarray | None
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return a random forest tree's labels for the bootstrap sample seeded by ``salt``, or for all rows if it is ``None``.

    Like every response function, this returns the indices of the contributing rows in the ``wanted`` mask, and their
    weighted responses. For both the mask and the indices, ``None`` means all rows.
    """
    rows = None if wanted is None else wanted.nonzero()[0]
    weights = (
        None if salt is None else bootstrap_weights(take_rows(block.key, rows), salt)
    )
    if rows is not None and weights is not None:
        (in_bag,) = (weights > 0).nonzero()
        rows = take_rows(rows, in_bag)
        weights = take_rows(weights, in_bag)
    return rows, pack_weighted_responses(weights, take_rows(block.label, rows))


def residuals(
    name: str, target: Target, validated: bool, block: Block, wanted: np.ndarray | None
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return boosting responses: labels for the first tree (-1 or 1 for a classifier), then negative loss gradients."""
    rows = None
    weights = ~block.aside if validated else None
    if wanted is not None:
        (rows,), weights = (wanted & weights if validated else wanted).nonzero(), None
    label = take_rows(block.label, rows).astype(float)
    if target is Target.FULL:
        label = 2 * label - 1
    if name not in block.margins:
        return rows, pack_weighted_responses(weights, label)
    margin = take_rows(block.margins[name], rows)
    neg_gradient = (
        4 * label / (1 + np.exp(2 * label * margin))
        if target is Target.FULL
        else 2 * (label - margin)
    )
    return rows, pack_weighted_responses(weights, neg_gradient)


def advanced(newest: dict[str, Tree], widths: Sequence[int], block: Block) -> Block:
    """Return the block with the predictions of each candidate's ``newest`` tree added to its margin."""
    margins = {
        name: block.margins.get(name, 0) + _predict_block(tree, widths, block)
        for name, tree in newest.items()
    }
    return block._replace(
        margins={name: margin.astype(np.float32) for name, margin in margins.items()}
    )


def losses_aside(target: Target, block: Block) -> np.ndarray:
    """Return the number of validation rows, followed by each candidate's total validation loss."""
    rows = np.flatnonzero(block.aside)
    label = block.label[rows].astype(float)
    margins = np.array([margin[rows] for margin in block.margins.values()])
    losses = (
        2 * np.logaddexp(0, (2 - 4 * label) * margins)
        if target is Target.FULL
        else (label - margins) ** 2
    )
    return np.array([len(label), *losses.sum(axis=1)])


def extremes(left_out: Sequence[int | None], block: Block) -> np.ndarray:
    """Return the max and negated min of the label and features, excluding the rows of each ``left_out`` key in turn."""
    if set(left_out) == {None}:
        arrays = [
            block.label,
            *(values for bundle in block.bundles for values in bundle.table),
        ]
        return np.array(
            [[[array.max() for array in arrays], [-array.min() for array in arrays]]]
            * len(left_out)
        )
    columns = np.vstack([block.label, unbundled(block.bundles)])
    subsets = (columns.compress(block.key != key, axis=1) for key in left_out)
    return np.array(
        [
            [subset.max(axis=1, initial=-np.inf), -subset.min(axis=1, initial=np.inf)]
            for subset in subsets
        ]
    )


def newton_sums(
    target: Target, origin: np.ndarray, requests: Sequence[tuple], block: Block
) -> np.ndarray:
    """Return the sums ``[[hessian, -gradient], [-gradient, loss]]`` for each ``(coefficients, excluded_key)`` request.

    Features are centered on ``origin``, and the first coefficient is the intercept. The widest bundle is never decoded
    row by row: the other features are aggregated by its codes, and those sums are multiplied by its table.
    """
    feature_ids = np.split(
        np.arange(len(origin)),
        np.cumsum([len(bundle.table) for bundle in block.bundles])[:-1],
    )
    bundles = [
        FeatureBundle(table - origin[ids, None], codes)
        for (table, codes), ids in zip(block.bundles, feature_ids)
    ]
    widest = np.argmax(list(map(len, feature_ids)))
    (table, codes), wide_ids = bundles.pop(widest), feature_ids.pop(widest) + 1
    narrow_ids = np.concatenate([[-1], *feature_ids]) + 1
    sums = np.zeros((len(requests), len(origin) + 2, len(origin) + 2))
    sums_by_code = np.zeros((len(requests), len(narrow_ids) + 1, table.shape[1]))
    wide_margins = [coefficients[wide_ids] @ table for coefficients, _ in requests]
    for start in range(0, len(block.label), UNBUNDLED_RUN_ROWS):
        chunk = slice(start, start + UNBUNDLED_RUN_ROWS)
        labels = block.label[chunk].astype(float)
        indices = codes[chunk].astype(np.intp)
        columns = np.vstack(
            [
                np.ones(len(labels)),
                *(bundle.table.take(bundle.codes[chunk], axis=1) for bundle in bundles),
            ]
        )
        for matrix, code_sums, wide_margin, (coefficients, excluded_key) in zip(
            sums, sums_by_code, wide_margins, requests
        ):
            terms = _loss_terms(
                target,
                labels,
                coefficients[narrow_ids] @ columns + take_rows(wide_margin, indices),
            )
            losses, errors, hessians = (
                terms
                if excluded_key is None
                else terms * (block.key[chunk] != excluded_key)
            )
            weighted = columns * hessians
            matrix[narrow_ids[:, None], narrow_ids] += weighted @ columns.T
            matrix[-1, narrow_ids] += columns @ errors
            matrix[-1, -1] += losses.sum()
            for accumulator, values in zip(code_sums, [*weighted, errors]):
                np.add.at(accumulator, indices, values)
    for matrix, code_sums in zip(sums, sums_by_code):
        matrix[np.append(narrow_ids, -1)[:, None], wide_ids] = code_sums @ table.T
        matrix[wide_ids[:, None], narrow_ids] = matrix[narrow_ids[:, None], wide_ids].T
        matrix[wide_ids[:, None], wide_ids] = (table * code_sums[0]) @ table.T
    sums[:, :-1, -1] = sums[:, -1, :-1]
    return sums


def _loss_terms(target: Target, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the per-row loss, error and Hessian, stacked along the first axis."""
    if target is Target.OCCUPIED:
        return np.array(
            [(labels - margins) ** 2 / 2, labels - margins, np.ones(len(labels))]
        )
    odds = np.exp(-np.abs(margins))
    max_prob = 1 / (1 + odds)
    losses = np.maximum(margins, 0) - labels * margins - np.log(max_prob)
    return np.array(
        [
            losses,
            labels - 0.5 - np.copysign(max_prob - 0.5, margins),
            odds * max_prob**2,
        ]
    )


def _predict_block(tree: Tree, widths: Sequence[int], block: Block) -> np.ndarray:
    leaves = np.flatnonzero(tree.left == np.arange(len(tree.left)))
    predictions = np.full(len(block.label), tree.value[0])
    leaf_groups = [
        (tree.value[leaves[positions]], node_filter.for_bundles(block.bundles))
        for positions, node_filter in iter_node_filters(tree, leaves, widths)
    ]
    for chunk_index, (_, indices) in enumerate(block.runs()):
        for leaf_values, node_filter in leaf_groups:
            if (node_masks := node_filter.sift(indices)) is not None:
                (rows,) = (node_masks != 0).nonzero()
                predictions[chunk_index * RUN_ROWS :][rows] = take_rows(
                    leaf_values, get_node_indices(node_masks, rows)
                )
    return predictions
