"""Check analytic gradients against finite differences, and message passing against brute-force enumeration."""

from itertools import product

import numpy as np
import pytest

from nightcast.llm.models import attention, gru, tree_field


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(0)


def assert_gradients_match(
    loss_fn, weights: dict, gradients: dict, rng: np.random.Generator
) -> None:
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        perturbation = 1e-6 * rng.standard_normal(values.shape)
        loss_delta = loss_fn(weights | {name: values + perturbation}) - loss_fn(
            weights | {name: values - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4, abs=1e-14
        ), name


def perturb_weights(weights: dict, rng: np.random.Generator) -> dict:
    return {
        name: values + 0.3 * rng.standard_normal(values.shape)
        for name, values in weights.items()
    }


def test_gated_attention_gradient(random):
    weights = perturb_weights(attention.init_weights(5, random), random)
    instances = random.standard_normal((9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(params: dict) -> float:
        probability = attention.forward(params, instances, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert_gradients_match(
        compute_loss,
        weights,
        attention.compute_gradient(weights, instances, offsets, labels),
        random,
    )


def test_backpropagation_through_time(random):
    weights = perturb_weights(gru.initial_weights(3, random), random)
    labels = np.array([0, 2, 1, 2])
    symbols = random.integers(5, size=(7, 4))
    symbols[3:, 1] = gru.PAD_ID

    def compute_loss(params: dict) -> float:
        label_probabilities = gru.predict_position_probabilities(params, symbols)[
            :, labels, np.arange(4)
        ]
        return -np.log(label_probabilities[symbols != gru.PAD_ID]).mean()

    assert_gradients_match(
        compute_loss, weights, gru.gradient(weights, symbols, labels), random
    )


def test_gru_is_bidirectional_and_ignores_padding(random):
    weights = gru.initial_weights(2, random)

    def predict_middle(*symbols: int) -> np.ndarray:
        return gru.predict_position_probabilities(weights, np.array(symbols)[:, None])[
            1
        ]

    assert not np.allclose(
        predict_middle(1, 2, 3), predict_middle(9, 2, 3)
    ) and not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))
    assert np.allclose(
        predict_middle(1, 2, 3),
        predict_middle(1, 2, 3, gru.PAD_ID, gru.PAD_ID),
        atol=1e-6,
    )


def test_tree_marginals_and_gradient(random):
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = tree_field.Forest(
        parents, depths, random.integers(2, size=7), random.standard_normal((7, 4))
    )
    weights = {
        "node": random.standard_normal((4, 3)),
        "edge": random.standard_normal((2, 3, 3)),
    }
    labelings = np.array(list(product(range(3), repeat=7)))
    children = np.flatnonzero(depths)

    def compute_probabilities(params: dict) -> np.ndarray:
        node_scores = (forest.features @ params["node"])[np.arange(7), labelings].sum(
            axis=1
        )
        edge_scores = params["edge"][
            forest.kinds[children],
            labelings[:, parents[children]],
            labelings[:, children],
        ].sum(axis=1)
        return (
            np.exp(node_scores + edge_scores) / np.exp(node_scores + edge_scores).sum()
        )

    expected_marginals = np.column_stack(
        [compute_probabilities(weights) @ (labelings == state) for state in range(3)]
    )
    assert np.allclose(
        tree_field.compute_marginals(weights, forest)[0], expected_marginals
    )
    gradients = tree_field.gradient(weights, forest, labelings[1000])
    assert_gradients_match(
        lambda params: -np.log(compute_probabilities(params)[1000]) / 7,
        weights,
        gradients,
        random,
    )
