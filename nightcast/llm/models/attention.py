"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Labels apply to bags, not to individual instances. Bags are passed as a single instance matrix plus each bag's offset
into it, and must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from nightcast.llm.models.learning import Weights, minimize, init_weight_matrix, sigmoid
from nightcast.llm.text.words import sizes_to_offsets, owners

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_SIZE = 64


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Return initial weights, which predict a probability of 0.5 for every bag."""
    return {
        "encoder": init_weight_matrix(rng, num_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "signal": init_weight_matrix(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_weight_matrix(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": np.zeros(_ATTENTION_SIZE, np.float32),
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Encode the instances, apply attention pooling within each bag, and classify the pooled vectors."""
    bag_indices = owners(offsets)
    bag_starts = offsets[:-1]
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    scores = (signal * gate) @ weights["attention"]
    exp_scores = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_indices])
    attention = exp_scores / np.add.reduceat(exp_scores, bag_starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    probability = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, signal, gate, attention, pooled, probability)


def compute_gradient(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, signal, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    bag_indices = owners(offsets)
    d_logit = (probability - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[bag_indices]
    d_scores = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_scores, weights["attention"])
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_signal @ weights["signal"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "attention": (signal * gate).T @ d_scores,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def train(
    bags: list[np.ndarray], labels: np.ndarray, num_features: int, steps: int, seed: int
) -> Weights:
    """Fit weights to the binary ``labels`` of ``bags``. Return the initial weights if there are no bags."""
    rng = np.random.default_rng(seed)

    def compute_batch_gradient(weights: Weights) -> Weights:
        indices = rng.integers(len(bags), size=_BATCH_SIZE)
        instances = np.concatenate([bags[i] for i in indices], dtype=np.float32)
        return compute_gradient(
            weights,
            instances,
            sizes_to_offsets([len(bags[i]) for i in indices]),
            labels[indices],
        )

    return minimize(
        init_weights(num_features, rng),
        compute_batch_gradient,
        steps if bags else 0,
        rate=0.01,
        decay=1e-4,
    )
