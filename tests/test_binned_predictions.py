"""Tests for prediction on features binned by the model's split thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from wayrank.models import trees
from wayrank.models.trees import BoostedModel, Tree


@pytest.mark.parametrize("values", [5, 2_000])
def test_binned_scores_match_tree_traversal_without_calling_route(monkeypatch, values):
    rng, ensemble = np.random.default_rng(values), []
    split_values = np.r_[rng.normal(size=values), np.inf]
    for _ in range(40):
        thresholds = np.r_[np.inf, rng.choice(split_values, 63)]
        ensemble.append(
            Tree(
                rng.choice([1, 3], 64),
                thresholds,
                np.ones(64),
                rng.normal(size=(64, 2)),
            )
        )
    x = rng.choice(
        np.r_[split_values, np.nextafter(split_values, np.inf), -np.inf, np.nan],
        (3_001, 5),
    )
    expected = sum(
        (tree.scores(np.nan_to_num(x)) for tree in ensemble), np.array([0.5, -1])
    )

    monkeypatch.setattr(
        trees, "add_probabilities", lambda features, score_fn: score_fn(features)
    )
    monkeypatch.delattr(Tree, "route")
    scores = BoostedModel(["FR", "US"], np.array([0.5, -1]), ensemble).predict(
        pa.array(x.tolist())
    )
    np.testing.assert_array_equal(scores, expected)
