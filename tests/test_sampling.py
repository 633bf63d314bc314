"""Test splits, folds, nearest neighbours and oversampling against their definitions and brute-force references."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, collect_rows
from wayrank import settings
from wayrank.operators.sampling import add_folds, mark_holdouts

CLASS_SIZES = {"NDF": 1203, "US": 457, "us": 13, "": 4, "FR": 2, "PT": 1}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = list(Counter(CLASS_SIZES).elements())
    return spark.createDataFrame(
        [(f"{n:05d}", label) for n, label in enumerate(labels)],
        "id string, label string",
    )


@pytest.fixture(scope="module")
def cloud() -> tuple[np.ndarray, list[str]]:
    """Generate vectors of small category codes and large, sparse values. A third of class US shares one vector."""
    rng = np.random.default_rng(2)
    labels = list(Counter(CLASS_SIZES).elements())
    sparse_features = rng.lognormal(12, 2, (len(labels), 2)) * (
        rng.random((len(labels), 1)) < 0.35
    )
    x = np.column_stack(
        [
            rng.integers(0, 6, (len(labels), 5)),
            sparse_features,
            np.full(len(labels), 2e7),
        ]
    )
    x[1203:1353] = x[1400]
    return x.astype(np.float32), labels


def repartition_and_reorder(df):
    return df.repartition(5).sortWithinPartitions(F.desc("id"))


def brute_force_distances(x: np.ndarray, labels: list[str], row: int) -> list[float]:
    candidate_indices = [
        i for i, label in enumerate(labels) if label == labels[row] and i != row
    ]
    return sorted(np.linalg.norm(x[candidate_indices].astype(float) - x[row], axis=1))[
        :5
    ]


def validate_neighbours(
    neighbours_df, x: np.ndarray, labels: list[str]
) -> dict[int, list[float]]:
    """Assert that each point's neighbours are distinct other points of its class, and return distances by rank."""
    neighbours = defaultdict(list)
    for pair in sorted(collect_rows(neighbours_df), key=lambda pair: pair["rank"]):
        row, neighbour = int(pair["id"]), int(pair["neighbour_id"])
        assert labels[row] == labels[neighbour] == pair["label"]
        assert pair["distance"] == pytest.approx(
            np.linalg.norm(x[row].astype(float) - x[neighbour]), rel=1e-12
        )
        assert pair["rank"] == len(neighbours[row]) + 1 and neighbour not in (
            row,
            *(seen for seen, _ in neighbours[row]),
        )
        neighbours[row].append((neighbour, pair["distance"]))
    return {row: [distance for _, distance in neighbours[row]] for row in range(len(x))}


def test_split_is_stratified_and_independent_of_partitioning(labelled):
    fractions = {"fifth": 0.2, "most": 0.9}
    assignments = collect_by_key(mark_holdouts(labelled, fractions), "id")
    assert assignments == collect_by_key(
        mark_holdouts(repartition_and_reorder(labelled), fractions), "id"
    )
    assert assignments != collect_by_key(
        mark_holdouts(labelled, fractions, seed=1), "id"
    )
    for name, fraction in fractions.items():
        holdout_counts = Counter(
            row["label"] for row in assignments.values() if row[name] == "holdout"
        )
        assert all(
            abs(holdout_counts[label] - fraction * size) < 1
            for label, size in CLASS_SIZES.items()
        )
        assert all(holdout_counts[label] < size for label, size in CLASS_SIZES.items())
    low_id_holdouts = sum(
        row["fifth"] == "holdout"
        for row_id, row in assignments.items()
        if int(row_id) < 600
    )
    assert 90 < low_id_holdouts < 150


def test_folds_are_balanced_within_classes_and_overall(labelled):
    assignments = collect_by_key(add_folds(labelled), "id")
    assert assignments == collect_by_key(
        add_folds(repartition_and_reorder(labelled)), "id"
    )
    for labels in (CLASS_SIZES, *([label] for label in CLASS_SIZES)):
        fold_counts = Counter(
            row["fold"] for row in assignments.values() if row["label"] in labels
        )
        sizes = [fold_counts[fold] for fold in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == sum(
            CLASS_SIZES[label] for label in labels
        )
