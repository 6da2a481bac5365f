"""Test the histogram aggregation used for tree training, using synthetic rows."""

from functools import partial

import numpy as np
import pytest

from nightcast.ml import blocks
from nightcast.ml.bundles import bundled
from nightcast.ml.targets import Target
from nightcast.ml.trees import (
    SplitCandidates,
    TreeBuilder,
    NodeHistogram,
    bootstrap_weights,
)

ROW_KEYS = np.arange(1000, dtype=np.uint32)
BLOCK = blocks.Block(
    [bundled((ROW_KEYS % 4).astype(np.uint8)[None])],
    ROW_KEYS % 7 / 2,
    ROW_KEYS % 10 == 0,
    ROW_KEYS,
    {},
)
CUTS = SplitCandidates(np.zeros(3, int), np.arange(3))


@pytest.fixture
def root() -> TreeBuilder:
    return TreeBuilder(CUTS, 3, 1, 1, 1, np.random.default_rng(1))


@pytest.mark.parametrize(
    ("lesson", "weights"),
    [
        (partial(blocks.drawn_labels, 5), bootstrap_weights(ROW_KEYS, 5)),
        (partial(blocks.drawn_labels, None), 1),
        (partial(blocks.residuals, "boosted", Target.OCCUPIED, True), ~BLOCK.aside),
    ],
)
def test_root_histogram_is_computed_without_row_selection(
    monkeypatch, root, lesson, weights
):
    monkeypatch.delattr(NodeHistogram, "add")
    ((sums,),) = blocks.level_sums(
        [(root.tree, root.wanted, CUTS, lesson)], [4], [BLOCK]
    )
    np.testing.assert_array_equal(
        sums[0],
        (ROW_KEYS % 4 <= np.arange(4)[:, None]) @ (weights * (1 + 1j * BLOCK.label)),
    )


def test_single_leaf_tree_updates_all_margins(root):
    margins = blocks.advanced(
        {"boosted": root.tree._replace(value=np.array([2.5]))}, [4], BLOCK
    ).margins
    assert margins["boosted"].tolist() == [2.5] * 1000
