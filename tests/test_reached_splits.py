"""Test that routing binned rows through a tree skips duplicate and unreached splits."""

import numpy as np

from wayrank.models.trees import Tree


def test_split_is_evaluated_once_and_only_if_reached(monkeypatch):
    x = np.random.default_rng(0).integers(0, 9, (1_000, 3)).astype(np.uint8)
    tree = Tree.seedling()
    tree.add_level([0], [20], [1])
    tree.add_level([1, 1], [4, 5], [1, 1])
    tree.add_level([2] * 4, [3, 3, 6, 7], [1] * 4)
    mask_sizes, original_packbits = [], np.packbits
    monkeypatch.setattr(
        np,
        "packbits",
        lambda mask: mask_sizes.append(len(mask)) or original_packbits(mask),
    )
    np.testing.assert_array_equal(tree.route_bins(x.T.copy()), tree.route(x))
    assert mask_sizes == [1_000] * 3
