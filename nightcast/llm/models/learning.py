"""Activation functions, weight initialization and the optimizer shared by the gradient-trained models."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
GradientFn = Callable[[Weights], Weights]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax of ``logits`` along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random weights scaled by fan-in to preserve the input variance (LeCun normal initialization)."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


def minimize(
    weights: Weights, gradient_fn: GradientFn, steps: int, rate: float, decay: float
) -> Weights:
    """Optimize ``weights`` in place using Adam with an L2 penalty of ``decay``.

    The learning rate decreases linearly over the second half of training.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            grad = grad + decay * weights[name]
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
