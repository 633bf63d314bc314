"""Shared histogram sums reduce computation and data transfer while giving the same splits as per-node sums."""

import numpy as np
import pyarrow as pa
import pytest

from wayrank.models import shared_sums
from wayrank.models.binning import histogram
from wayrank.models.histograms import TrainingPass, TreeSettings, build_row_dtype
from wayrank.models.trees import Tree

BIN_COUNTS = np.array([2, 2, 2, 2, 200, 40])


def make_synthetic_rows(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    rows = np.zeros(count, build_row_dtype(len(BIN_COUNTS), 3))
    rows["bins"], rows["code"] = rng.integers(
        0, BIN_COUNTS, (count, len(BIN_COUNTS))
    ), rng.integers(0, 3, count)
    rows["scores"], rows["lot"] = rng.normal(
        size=(count, 3)
    ), rng.bit_generator.random_raw(count)
    return rows


def make_five_tree_pass(**settings) -> TrainingPass:
    active_trees = {4 - depth: Tree.seedling() for depth in reversed(range(5))}
    for tree_id, tree in active_trees.items():
        for feature, threshold in [(tree_id % 4, 0), (5, 36), (0, 0), (1, 0)][
            : 4 - tree_id
        ]:
            tree.add_level(
                [feature] * tree.width, [threshold] * tree.width, [1] * tree.width
            )
    return TrainingPass(
        TreeSettings(**settings), BIN_COUNTS, np.ones(3), [], active_trees
    )


def compute_sums(scan: TrainingPass, rows: np.ndarray) -> dict[int, np.ndarray]:
    return dict(scan.sums(pa.record_batch({"rows": [rows.tobytes()]})))


def test_five_trees_aggregate_each_row_about_once(monkeypatch):
    counts = []
    monkeypatch.setattr(
        shared_sums,
        "histogram",
        lambda *args: counts.append(len(args[-1])) or histogram(*args),
    )
    compute_sums(make_five_tree_pass(), make_synthetic_rows(60_000))
    assert 60_000 <= sum(counts) < 66_000


def test_small_node_payloads_do_not_exceed_raw_row_size():
    payloads = compute_sums(make_five_tree_pass(), make_synthetic_rows(90))
    assert sum(payload.nbytes for payload in payloads.values()) <= 5 * 90 * (
        6 * 8 + len(BIN_COUNTS)
    )


@pytest.mark.parametrize("sample", [1.0, 0.8, 0.2])
def test_sums_and_splits_are_independent_of_partitioning(sample):
    scan = make_five_tree_pass(row_sample=sample, column_sample=max(sample, 0.8))
    rows = make_synthetic_rows(9_000)
    expected = compute_sums(scan, rows)
    partials = [
        compute_sums(scan, partition)
        for partition in np.split(rows, [3, 60, *range(200, 9_000, 200)])
    ]
    assert set(expected) == set().union(*partials)
    for key, sums in expected.items():
        merged = scan.merge(
            key, [partial[key] for partial in partials if key in partial]
        )
        np.testing.assert_allclose(merged, scan.merge(key, [sums]), atol=1e-9)
        np.testing.assert_allclose(scan.decide(key, merged), scan.decide(key, sums))
