"""Tests that boosting passes partition their work without changing the histogram sums."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_points_df
from wayrank.models.binning import histogram
from wayrank.models.boosting import BoostedTrees
from wayrank.models.histograms import TrainingPass, TreeSettings, build_row_dtype
from wayrank.models.scans import TrainingRows
from wayrank.models.trees import Tree
from wayrank.session import run_concurrently

BIN_COUNTS = np.array([2, 256, 1, 40])


@pytest.fixture(scope="module")
def x() -> np.ndarray:
    """Return four binned features: dense bins, sparse bins, a constant, and a mix of dense and sparse bins."""
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BIN_COUNTS, (5_000, 4)).astype(np.uint8)
    bins[rng.random(len(bins)) < 0.7, 3] = 0
    return bins


def test_histogram_matches_row_by_row_accumulation(x):
    values = np.random.default_rng(1).normal(size=(len(x), 6))
    row_indices = np.arange(0, len(x), 2)
    expected = np.zeros((BIN_COUNTS.sum(), 7))
    for i in row_indices:
        expected[BIN_COUNTS.cumsum() - BIN_COUNTS + x[i]] += [*values[i], 1]
    np.testing.assert_allclose(
        histogram(x, BIN_COUNTS, values, row_indices), expected.T, atol=1e-10
    )


def test_each_non_empty_node_is_aggregated_under_its_own_key(x):
    rows = np.zeros(len(x), build_row_dtype(len(BIN_COUNTS), 2))
    rows["bins"], tree = x, Tree.seedling()
    tree.add_level([3], [0], [1])
    tree.add_level([0, 0], [0, np.inf], [1, 0])
    training_pass = TrainingPass(
        TreeSettings(max_depth=3), BIN_COUNTS, np.ones(2), [], {7: tree}
    )
    sums = dict(
        training_pass.sums(
            pa.record_batch({"rows": [rows[:900].tobytes(), rows[900:].tobytes()]})
        )
    )
    assert sorted(sums) == [training_pass.key(7, node) for node in range(3)]
    for node in range(3):
        bin_ids, counts = np.unique(
            x[tree.route(x) == node] + BIN_COUNTS.cumsum() - BIN_COUNTS,
            return_counts=True,
        )
        np.testing.assert_allclose(
            sums[training_pass.key(7, node)],
            [bin_ids, *np.outer([-0.5, 0.5, 0.5, 0.5, 1], counts)],
        )


@pytest.mark.parametrize("other_steps", [0, 3])
def test_80k_rows_are_partitioned_across_cores(spark, monkeypatch, other_steps):
    task_counts = set()
    original_scan = TrainingRows.scan
    monkeypatch.setattr(
        TrainingRows,
        "scan",
        lambda rows, *args: task_counts.add(rows.tasks) or original_scan(rows, *args),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    points_df = spark.range(80_000).selectExpr(
        "id", "string(id % 2) AS label", "array(double(id % 4)) AS features"
    )
    estimator = BoostedTrees(rounds=1, tree=TreeSettings(max_depth=1))
    run_concurrently(
        spark, [lambda: estimator.fit(points_df), *[points_df.count] * other_steps]
    )
    assert task_counts == {4}


def test_empty_row_sample_produces_no_op_tree(spark):
    points_df = create_points_df(
        spark, np.arange(4.0)[:, None], ["US", "US", "FR", "FR"]
    )
    (tree,) = (
        BoostedTrees(rounds=1, tree=TreeSettings(max_depth=1, row_sample=1e-9))
        .fit(points_df)
        .trees
    )
    assert np.isinf(tree.threshold).all() and not tree.leaves.any()
