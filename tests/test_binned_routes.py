"""Tests for vectorized routing of binned feature columns through a tree."""

import numpy as np
import pytest

from wayrank.models.trees import Tree


@pytest.mark.parametrize("depth", [0, 1, 2, 6, 8, 9])
def test_route_bins_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = Tree.seedling()
    x = rng.integers(0, 256, (3_000, 9)).astype(np.uint8)
    for _ in range(depth):
        thresholds = rng.choice([0, 60, 127, 200, 254, 255, np.inf], tree.width)
        tree.add_level(rng.integers(0, 9, tree.width), thresholds, np.ones(tree.width))
    np.testing.assert_array_equal(tree.route_bins(x.T.copy()), tree.route(x))
