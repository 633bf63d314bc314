"""Tests for updating stored scores with newly completed trees."""

import numpy as np
import pyarrow as pa

from wayrank.models.histograms import TrainingPass, TreeSettings, build_row_dtype
from wayrank.models.trees import Tree


def test_update_scores_routes_whole_batch_once_per_tree(monkeypatch):
    rng = np.random.default_rng(0)
    rows = np.zeros(7_001, build_row_dtype(4, 3))
    rows["bins"], rows["scores"] = rng.integers(0, 9, (len(rows), 4)), rng.normal(
        size=(len(rows), 3)
    )
    tree = Tree(
        np.arange(4),
        np.array([np.inf, 4, np.inf, 2]),
        np.ones(4),
        rng.normal(size=(4, 3)),
    )
    scan = TrainingPass(TreeSettings(), np.full(4, 9), np.ones(3), [tree, tree], {})
    shapes, route_bins = [], Tree.route_bins
    monkeypatch.setattr(
        Tree,
        "route_bins",
        lambda tree, bins: shapes.append(bins.shape) or route_bins(tree, bins),
    )

    updated = scan.update_scores(
        pa.record_batch(
            {"rows": [chunk.tobytes() for chunk in np.split(rows, [1, 5_000])]}
        )
    )
    rows["scores"] = (
        rows["scores"] + tree.scores(rows["bins"]) + tree.scores(rows["bins"])
    )
    assert b"".join(updated["rows"].to_pylist()) == rows.tobytes()
    assert shapes == [(4, len(rows))] * 2
