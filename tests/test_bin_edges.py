"""Tests for computing bin edges without shuffling every distinct value."""

import numpy as np

from wayrank.models import binning


def test_only_high_cardinality_features_use_quantile_sketches(spark, monkeypatch):
    sketched_features = []
    original_quantiles = binning._quantiles
    monkeypatch.setattr(
        binning,
        "_quantiles",
        lambda *args: sketched_features.append(args[1]) or original_quantiles(*args),
    )
    feature_exprs = (
        "id div 25",
        "id div 20",
        "if(id < 50, -0.0D, double('nan'))",
        "if(id < 50, NULL, 1 + id % 4)",
        "NULL",
    )
    points_df = spark.range(0, 100, 1, 4).selectExpr(
        f"array({', '.join(feature_exprs)}) AS features"
    )
    edges = [
        feature_edges.tolist() for feature_edges in binning.fit_bins(points_df, 4).edges
    ]
    assert edges == [[0, 1, 2], [1, 2, 3], [], [1, 2, 3], []]
    assert sketched_features == [[1]]
