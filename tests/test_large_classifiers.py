"""Tests for fitting and evaluating classifiers on large datasets, using synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightcast.ml import blocks, metrics, search
from nightcast.ml.bundles import bundled
from nightcast.ml.targets import Target
from tests.comparing import collect_sorted


def test_large_dataset_auc_is_exact_without_exploding_rows_per_model(spark, capsys):
    df = spark.range(3000, numPartitions=3).selectExpr(
        "int(id % 3) AS fold",
        "id % 101 / 100 AS p",
        "double(fold > 0 AND pmod(hash(id), 100) < 100 * p) AS label",
    )
    scores = {"tied": F.col("p"), "reversed": 1 - F.sqrt("p"), "constant": F.lit(1.0)}
    auc_df = search.evaluate_models(df, scores, Target.FULL, 10**6, F.col("fold"))
    assert collect_sorted(auc_df) == collect_sorted(
        metrics.auc(search.unpivot_scores(df, scores, "fold"), ["model", "fold"])
    )
    auc_df.explain()
    assert "Generate" not in capsys.readouterr().out


@pytest.mark.parametrize("bounds", [[], [1, 5], [4]])
def test_newton_sums_are_exact_without_unbundling_features(monkeypatch, bounds):
    monkeypatch.delattr(blocks, "unbundled")
    rng = np.random.default_rng(4)
    features = rng.integers(4, size=(6, 7000)) / 2
    label = rng.integers(2, size=7000)
    fold = np.arange(7000) % 3
    block = blocks.Block(
        list(map(bundled, np.split(features, bounds))), label, fold == 0, fold, {}
    )
    origin = rng.random(6)
    coefficients = rng.normal(size=7)
    (actual,) = blocks.newton_sums(Target.FULL, origin, [(coefficients, 2)], block)

    design_matrix = np.vstack([np.ones(7000), features - origin[:, None]])[:, fold != 2]
    label = label[fold != 2]
    prob = 1 / (1 + np.exp(-coefficients @ design_matrix))
    neg_gradient = design_matrix @ (label - prob)
    loss = -np.log(np.where(label, prob, 1 - prob)).sum()
    expected = np.block(
        [
            [
                design_matrix * prob * (1 - prob) @ design_matrix.T,
                neg_gradient[:, None],
            ],
            [neg_gradient, loss],
        ]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
