"""Tests for Python worker overhead during scans."""

import gc

import numpy as np

from wayrank.models.scans import TrainingRows


def test_workers_exclude_modules_from_garbage_collection(spark):
    rows = TrainingRows(spark.range(0, 2, 1, 2), tasks=2)
    gc_counts = rows.scan(
        lambda batch: [(batch["id"][0].as_py(), np.array([len(gc.get_objects())]))], 2
    )
    assert len(gc_counts) == 2 and max(gc_counts.values()) < 25_000
