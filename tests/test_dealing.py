"""Tests that similar rows are partitioned together, so each task aggregates and emits only its occupied bins."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import create_points_df
from wayrank.models import shared_sums
from wayrank.models.binning import histogram, to_sparse_histogram
from wayrank.models.boosting import BoostedTrees
from wayrank.models.histograms import TrainingPass, TreeSettings, build_row_dtype
from wayrank.models.scans import TrainingRows
from wayrank.models.trees import Tree


@pytest.mark.parametrize("tasks", [4, 20])
def test_partitions_are_balanced_with_little_bin_overlap(spark, monkeypatch, tasks):
    bins_by_partition = {}
    original_scan = TrainingRows.scan

    def scan_spy(rows: TrainingRows, *args):
        for partition_id, packed_rows in rows.frame.select(
            F.spark_partition_id(), "rows"
        ).collect():
            bins_by_partition[partition_id] = np.frombuffer(
                packed_rows, build_row_dtype(2, 2)
            )["bins"]
        return original_scan(rows, *args)

    monkeypatch.setattr(TrainingRows, "scan", scan_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", tasks)
    x = np.random.default_rng(0).integers(0, [2, 200], (10_000, 2)).astype(float)
    estimator = BoostedTrees(
        1, 0.1, TreeSettings(max_depth=1, row_sample=0.8), rows_per_share=500
    )
    estimator.fit(create_points_df(spark, x, ["US", "FR"] * 5_000))
    assert sum(map(len, bins_by_partition.values())) == 10_000
    assert list(map(len, bins_by_partition.values())) == pytest.approx(
        [10_000 / tasks] * tasks, rel=0.2
    )
    assert (
        sum(len(np.unique(bins[:, 1])) for bins in bins_by_partition.values()) < 2 * 200
    )


def test_only_occupied_bin_range_is_aggregated(monkeypatch):
    bin_counts = np.array([90, 256, 7, 256])
    rows = np.zeros(500, build_row_dtype(4, 2))
    histogram_widths = []
    rows["bins"] = np.random.default_rng(0).integers(
        [40, 250, 0, 255], [41, 256, 3, 256], (500, 4)
    )
    monkeypatch.setattr(
        shared_sums,
        "histogram",
        lambda *args: histogram_widths.append(args[1].sum()) or histogram(*args),
    )
    training_pass = TrainingPass(
        TreeSettings(), bin_counts, np.ones(2), [], {0: Tree.seedling()}
    )
    ((_, sums),) = training_pass.sums(pa.record_batch({"rows": [rows.tobytes()]}))
    values = np.tile([-0.5, 0.5, 0.5, 0.5], (500, 1))
    np.testing.assert_allclose(
        sums,
        to_sparse_histogram(
            histogram(rows["bins"].copy(), bin_counts, values, np.arange(500))
        ),
    )
    assert set(histogram_widths) == {1 + 6 + 3}
