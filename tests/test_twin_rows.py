"""Rows that are identical after binning are deduplicated and weighted by their count."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_points_df
from wayrank.models.binning import histogram
from wayrank.models.boosting import BoostedTrees
from wayrank.models.histograms import TreeSettings, build_row_dtype
from wayrank.models.scans import TrainingRows


def test_count_weighted_histogram_matches_repeated_rows():
    rng = np.random.default_rng(0)
    bin_counts = np.array([3, 200])
    x = rng.integers(0, bin_counts, (3_000, 2)).astype(np.uint8)
    values = rng.normal(size=(3_000, 4))
    indices = np.arange(3_000)
    counts = rng.integers(1, 5, (3_000, 1))
    weighted = histogram(x, bin_counts, np.hstack([values * counts, counts]), indices)
    np.testing.assert_allclose(
        weighted,
        histogram(x, bin_counts, values, indices.repeat(counts.ravel())),
        atol=1e-9,
    )


@pytest.mark.parametrize("min_leaf_rows", [1, 500])
def test_deduplicates_rows_without_changing_trees(spark, monkeypatch, min_leaf_rows):
    row_counts, original_scan = [], TrainingRows.scan

    def spy_scan(rows: TrainingRows, *args):
        row_counts.append(
            rows.frame.select(F.sum(F.length("rows"))).first()[0]
            / build_row_dtype(2, 2).itemsize
        )
        return original_scan(rows, *args)

    monkeypatch.setattr(TrainingRows, "scan", spy_scan)
    rng = np.random.default_rng(0)
    x = rng.integers(0, [3, 4], (3_000, 2)).astype(float)
    df = create_points_df(
        spark,
        x,
        np.where(rng.random(3_000) < (1 + x @ [1, 1.5]) / 9, "US", "FR").tolist(),
    )
    settings = TreeSettings(max_depth=2, min_leaf_rows=min_leaf_rows)
    # A sampling rate this close to 1 selects every row but disables deduplication.
    deduped, baseline = (
        BoostedTrees(2, 0.5, replace(settings, row_sample=rate)).fit(df)
        for rate in (1, 1 - 1e-12)
    )
    assert (row_counts[0], row_counts[-1]) == (24, 3_000)
    for tree, expected in zip(deduped.trees, baseline.trees, strict=True):
        np.testing.assert_array_equal(
            [tree.feature, tree.threshold], [expected.feature, expected.threshold]
        )
        np.testing.assert_allclose(tree.leaves, expected.leaves, atol=1e-9)
