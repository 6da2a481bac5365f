"""A tree-structured conditional random field (CRF) with exact marginals from sum-product message passing.

Node log-potentials are linear in the node features. Edge potentials are tables indexed by parent and child state,
with one table per kind of child. Trees are batched and processed level by level.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nightcast.llm.models.learning import Weights, minimize, softmax


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as arrays with one entry per node. Roots have depth 0 and their parent is ignored."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]


def compute_marginals(
    weights: Weights, forest: Forest
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals P(state) and the edge marginals P(parent state, state), which are 0 for roots."""
    edge_potentials = np.exp(weights["edge"])
    log_beliefs = (forest.features @ weights["node"]).astype(
        np.float64
    )  # accumulates child messages in the upward pass
    edge_marginals = np.zeros((len(log_beliefs), *edge_potentials.shape[1:]))
    for level in reversed(forest.levels):
        weighted_potentials = (
            edge_potentials[forest.kinds[level]]
            * softmax(log_beliefs[level])[:, None, :]
        )
        message = weighted_potentials.sum(axis=2)
        np.add.at(log_beliefs, forest.parents[level], np.log(message))
        edge_marginals[level] = (
            weighted_potentials / message[:, :, None]
        )  # P(state | parent state) until the downward pass

    node_marginals = softmax(log_beliefs)
    for level in forest.levels:
        edge_marginals[level] *= node_marginals[forest.parents[level]][:, :, None]
        node_marginals[level] = edge_marginals[level].sum(axis=1)
    return node_marginals, edge_marginals


def gradient(weights: Weights, forest: Forest, labels: np.ndarray) -> Weights:
    """Compute the gradient of the per-node negative log-likelihood of ``labels``: expected minus observed counts."""
    node_residuals, edge_residuals = compute_marginals(weights, forest)
    children = np.flatnonzero(forest.depths)
    node_residuals[np.arange(len(labels)), labels] -= 1
    edge_residuals[children, labels[forest.parents[children]], labels[children]] -= 1
    edge_grad = np.stack(
        [
            edge_residuals[forest.kinds == kind].sum(axis=0)
            for kind in range(len(weights["edge"]))
        ]
    )
    node_grad = forest.features.T @ node_residuals.astype(forest.features.dtype)
    return {"node": node_grad / len(labels), "edge": edge_grad / len(labels)}


def train(
    forests: list[tuple[Forest, np.ndarray]],
    num_features: int,
    num_kinds: int,
    num_states: int,
    steps: int,
) -> Weights:
    """Fit weights by maximum likelihood, cycling through the ``(forest, labels)`` pairs as mini-batches."""
    weights = {
        "node": np.zeros((num_features, num_states), np.float32),
        "edge": np.zeros((num_kinds, num_states, num_states)),
    }
    batches = (forests[step % len(forests)] for step in range(steps))
    return minimize(
        weights,
        lambda w: gradient(w, *next(batches)),
        steps if forests else 0,
        rate=0.15,
        decay=2e-5,
    )
