"""A bidirectional gated recurrent unit (GRU) that classifies every position of a byte sequence (Cho et al., 2014).

Sequences are the columns of a token matrix, padded with ``PAD_ID``. Both directions are computed in the same loop.
Weights have axes (gate, direction, ...), with the gates ordered update, reset, candidate.
"""

from collections.abc import Iterator

import numpy as np

from nightcast.llm.models.learning import Weights, minimize, init_weight_matrix, softmax

PAD_ID = 256
HIDDEN_SIZE = 16

_VOCAB_SIZE = PAD_ID + 1
_BATCH_SIZE = 48
_MAX_GRADIENT_NORM = 1.0


def initial_weights(num_classes: int, rng: np.random.Generator) -> Weights:
    """Return initial weights. Update gates cover a range of timescales and leave the state unchanged on padding."""
    input_weights = 0.3 * rng.standard_normal(
        (3, 2, _VOCAB_SIZE, HIDDEN_SIZE), np.float32
    )
    input_weights[0] += np.linspace(-1, 4, HIDDEN_SIZE, dtype=np.float32)
    input_weights[0, :, PAD_ID] = 100
    return {
        "input": input_weights,
        "recurrent": 0.5 * init_weight_matrix(rng, 3, 2, HIDDEN_SIZE, HIDDEN_SIZE),
        "output": init_weight_matrix(rng, 2, HIDDEN_SIZE, num_classes),
        "bias": np.zeros(num_classes, np.float32),
    }


def predict_position_probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return the class probabilities at each position, with axes (position, class, sequence)."""
    return _classify(
        weights, (state for *_, state in _steps(weights, _get_input_indices(tokens)))
    )


def gradient(weights: Weights, tokens: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy over non-padding positions, by backpropagation through time."""
    input_indices = _get_input_indices(tokens)
    valid_mask = tokens != PAD_ID
    gates, hidden_proj, candidates, states = map(
        np.stack, zip(*_steps(weights, input_indices))
    )
    update, reset = gates[:, 0], gates[:, 1]
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    d_logits = _classify(weights, states).swapaxes(1, 2)
    d_logits[:, np.arange(len(labels)), labels] -= 1
    d_logits *= valid_mask[:, :, None] / valid_mask.sum()
    d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_logits @ weights["output"].mT

    # Local derivatives of each step's new state with respect to its gate pre-activations.
    d_candidate = (1 - update) * (1 - candidates**2)
    d_update = (prev_states - candidates) * update * (1 - update)
    d_reset = d_candidate * hidden_proj * reset * (1 - reset)
    d_preactivations = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
    recurrent_transposed = np.ascontiguousarray(weights["recurrent"].mT)
    for step in reversed(range(len(states))):
        d_preactivations[step] *= d_states[step]
        if step:
            d_states[step - 1] += d_states[step] * update[step] + (
                d_preactivations[step] @ recurrent_transposed
            ).sum(axis=0)

    flat_indices = (
        input_indices[..., None] * HIDDEN_SIZE + np.arange(HIDDEN_SIZE)
    ).ravel()
    d_inputs = [
        np.bincount(flat_indices, grad.ravel(), 2 * _VOCAB_SIZE * HIDDEN_SIZE)
        for grad in (
            d_preactivations[:, 0],
            d_preactivations[:, 1],
            d_candidate * d_states,
        )
    ]
    return {
        "input": np.reshape(d_inputs, weights["input"].shape),
        "recurrent": (prev_states.mT[:, None] @ d_preactivations).sum(axis=0),
        "output": (states.mT @ d_logits).sum(axis=0),
        "bias": d_logits[:, 0].sum(axis=(0, 1)),
    }


def train(
    tokens: np.ndarray, labels: np.ndarray, num_classes: int, steps: int, seed: int
) -> Weights:
    """Fit weights to predict class ``labels[i]`` at every position in column ``i`` of ``tokens``."""
    rng = np.random.default_rng(seed)

    def compute_clipped_gradient(weights: Weights) -> Weights:
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        grads = gradient(weights, tokens[:, indices], labels[indices])
        norm = np.sqrt(sum((grad**2).sum() for grad in grads.values()))
        return {
            name: grad / max(1.0, norm / _MAX_GRADIENT_NORM)
            for name, grad in grads.items()
        }

    return minimize(
        initial_weights(num_classes, rng),
        compute_clipped_gradient,
        steps,
        rate=0.04,
        decay=0.0,
    )


def _get_input_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each (step, direction, sequence)."""
    return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _steps(
    weights: Weights, input_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's update and reset gates, the candidate's recurrent term, the candidate and the new state."""
    input_weights = weights["input"].reshape(3, -1, HIDDEN_SIZE)
    state = np.zeros((*input_indices.shape[1:], HIDDEN_SIZE), input_weights.dtype)
    for step_indices in input_indices:
        input_proj = input_weights.take(step_indices, axis=1)
        hidden_proj = state @ weights["recurrent"]
        gates, candidate = input_proj[:2], input_proj[2]
        # Compute the sigmoid in place via tanh, since this loop runs for every byte of the corpus.
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[0]
        state += candidate
        yield gates, hidden_proj[2], candidate, state


def _classify(
    weights: Weights, states: Iterator[np.ndarray] | np.ndarray
) -> np.ndarray:
    logits = np.stack([weights["output"].mT @ state.mT for state in states])
    return softmax(logits[:, 0] + logits[::-1, 1] + weights["bias"][:, None], axis=1)
