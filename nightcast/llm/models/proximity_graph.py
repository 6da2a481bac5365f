"""A Vamana (DiskANN) proximity graph over the vectors of one shard (Subramanya et al., NeurIPS 2019).

Similarity is the inner product. Searches are batched so that NumPy can vectorize them. Directed edges are stored as
one row of neighbour indices per node, padded with ``NO_NODE``.
"""

from typing import NamedTuple

import numpy as np

NO_NODE = -1

_NUM_ENTRY_POINTS = 128
_INSERT_BATCH_SIZE = 256
_NODE_BATCH_SIZE = 64
_EXPANSIONS_PER_STEP = 4


class GraphSettings(NamedTuple):
    """Build parameters: out-degree (``degree``), search beam width (``build_width``) and pruning factor (``alpha``)."""

    degree: int = 40
    build_width: int = 80
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Return the adjacency list of each vector. Vectors are inserted in input order, so shuffle them first.

    For each new node, a greedy search of the current graph finds candidate neighbours, pruning selects a diverse
    subset, and reverse edges are added. A node can accumulate up to twice the degree before it is pruned again.
    """
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    edges = np.full((len(points), 2 * settings.degree), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(
                num_inserted + min(num_inserted // 2 + 1, _INSERT_BATCH_SIZE),
                len(points),
            ),
        )
        candidate_batches = [
            np.hstack(
                _search_graph(
                    points[:num_inserted], edges, points[batch], settings.build_width
                )
            )
            for batch in _split_into_batches(new_nodes)
        ]
        for batch, candidates in zip(_split_into_batches(new_nodes), candidate_batches):
            edges[batch, : settings.degree] = robust_prune(
                points, batch, candidates, settings
            )
        _add_reverse_edges(points, edges, new_nodes, settings)
        num_inserted += len(new_nodes)
    _reprune_nodes(
        points, edges, np.flatnonzero(edges[:, settings.degree] != NO_NODE), settings
    )
    return _ensure_reachability(edges[:, : settings.degree])


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest visited nodes for each query, nearest first."""
    return np.vstack(
        [
            _search_graph(vectors, edges, batch, beam_width)[0]
            for batch in _split_into_batches(queries)
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is pruned if an already selected neighbour is ``alpha`` times closer to it than the node is. Candidates
    that are closer to the node than to any selected neighbour take priority, so a dense cluster cannot displace the
    long-range edges.
    """
    candidates = np.sort(candidates, axis=1)
    invalid = (candidates == NO_NODE) | (candidates == nodes[:, None])
    invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    centers = points[nodes][:, None, :]
    offsets = points[candidates] - centers
    gram = offsets @ offsets.transpose(0, 2, 1)
    distances = np.einsum("ncc->nc", gram)  # all distances here are squared
    ranks = np.argsort(
        np.argsort(-(offsets @ centers.transpose(0, 2, 1))[:, :, 0], axis=1), axis=1
    )

    rows = np.arange(len(nodes))
    num_candidates = candidates.shape[1]
    dist_to_selected = np.where(invalid, 0, np.inf).astype(points.dtype)
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for slot in range(settings.degree):
        priority = (
            ranks
            + num_candidates * (dist_to_selected <= distances)
            + 2 * num_candidates * (settings.alpha**2 * dist_to_selected <= distances)
        )
        best = priority.argmin(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best] < 2 * num_candidates, candidates[rows, best], NO_NODE
        )
        np.minimum(
            dist_to_selected,
            distances + distances[rows, best, None] - 2 * gram[rows, best],
            out=dist_to_selected,
        )
    return selected


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _NODE_BATCH_SIZE]
        for start in range(0, len(rows), _NODE_BATCH_SIZE)
    ]


def _search_graph(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and the more distant nodes expanded in the first search steps."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, :_NUM_ENTRY_POINTS] = visited[:, NO_NODE] = True
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points)), dtype=np.int32),
        (len(queries), 1),
    )
    beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
    costs = np.full(beam.shape, np.inf, points.dtype)
    pending = np.zeros(beam.shape, bool)
    expanded = []
    while True:
        candidate_costs = np.where(
            candidates == NO_NODE,
            np.inf,
            -(points.take(candidates, axis=0) @ queries[:, :, None])[:, :, 0],
        )
        costs = np.hstack([costs, candidate_costs])
        best = np.argsort(costs, axis=1)[:, :beam_width] + rows * costs.shape[1]
        beam = np.hstack([beam, candidates]).take(best)
        pending = np.hstack([pending, candidates != NO_NODE]).take(best)
        costs = costs.take(best)
        if not pending.any():
            return beam, np.hstack(expanded[: 4 * _EXPANSIONS_PER_STEP])
        new_candidates = []
        for _ in range(_EXPANSIONS_PER_STEP):
            beam_index = pending.argmax(axis=1, keepdims=True)
            expanded.append(beam[rows, beam_index])
            pending[rows, beam_index] = False
            neighbours = edges[expanded[-1][:, 0]]
            new_candidates.append(
                np.where(visited[rows, neighbours], NO_NODE, neighbours)
            )
            visited[rows, neighbours] = True
        candidates = np.sort(np.hstack(new_candidates), axis=1)
        candidates = candidates[:, (candidates != NO_NODE).any(axis=0)]


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    row, slot = np.nonzero(edges[new_nodes] != NO_NODE)
    order = np.argsort(edges[new_nodes[row], slot], kind="stable")
    sources = edges[new_nodes[row], slot][order]
    targets = new_nodes[row][order]
    while len(sources):
        slots = (
            (edges[sources] != NO_NODE).sum(axis=1)
            + np.arange(len(sources))
            - np.searchsorted(sources, sources)
        )
        fits = slots < edges.shape[1]
        edges[sources[fits], slots[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        _reprune_nodes(points, edges, np.unique(sources), settings)


def _reprune_nodes(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    for batch in _split_into_batches(nodes):
        edges[batch, : settings.degree] = robust_prune(
            points, batch, edges[batch], settings
        )
        edges[batch, settings.degree :] = NO_NODE


def _ensure_reachability(edges: np.ndarray) -> np.ndarray:
    """Add one edge slot per node and use it to attach each unreachable node to a reachable one, preferably nearby."""
    edges = np.hstack([edges, np.full((len(edges), 1), NO_NODE, np.int32)])
    reachable = np.zeros(len(edges) + 1, bool)
    frontier = np.arange(min(_NUM_ENTRY_POINTS, len(edges)))
    while True:
        while len(frontier):
            reachable[frontier] = True
            neighbours = edges[frontier]
            frontier = np.unique(
                neighbours[(neighbours != NO_NODE) & ~reachable[neighbours]]
            )
        orphan = reachable.argmin()
        if orphan == len(edges):
            return edges
        candidate_parents = edges[orphan][
            reachable[edges[orphan]] & (edges[edges[orphan], -1] == NO_NODE)
        ]
        parent = (
            candidate_parents[0]
            if len(candidate_parents)
            else (reachable[:-1] & (edges[:, -1] == NO_NODE)).argmax()
        )
        edges[parent, -1] = orphan
        frontier = np.array([orphan])
