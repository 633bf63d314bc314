"""Test learners against brute force, their objective functions and synthetic holdout data with a known signal."""

import operator
import random
import shutil
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_by_key,
    create_table_df,
    create_points_df,
    collect_rows,
)
from wayrank.errors import MissingInputError
from wayrank.models import presets
from wayrank.models.action_terms import ActionInputs, ActionTermLearner
from wayrank.models.base import softmax
from wayrank.models.boosting import BoostedTrees
from wayrank.models.histograms import TreeSettings, build_row_dtype
from wayrank.models.scans import TrainingRows
from wayrank.models.trees import BoostedModel
from wayrank.schemas import SERVING_MODEL, SESSION_EVENTS

CLASSES = ["FR", "US", "other"]
FEATURE_NAMES = ["first", "second", "third", "noise", "constant"]


@pytest.fixture(scope="module")
def planted() -> tuple[np.ndarray, np.ndarray]:
    """Generate data labelled by an interaction of two features and a threshold on a third, with 5% label noise."""
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=(3_000, 4)), np.ones(3_000)])
    y = np.where(x[:, 2] > 1.15, 2, (x[:, 0] > 0) ^ (x[:, 1] > 0.5))
    return x, np.where(rng.random(len(x)) < 0.05, rng.integers(0, 3, len(x)), y)


@pytest.fixture(scope="module")
def points(spark, planted):
    x, y = planted
    return create_points_df(spark, x, [CLASSES[class_index] for class_index in y])


@pytest.fixture(scope="module")
def booster(points) -> BoostedModel:
    return replace(presets.BOOSTED, rounds=50).fit(points.filter("int(id) < 2400"))


def predict_probabilities(model, points) -> np.ndarray:
    return np.array(
        [
            row["probabilities"]
            for row in collect_rows(model.predict(points).orderBy(F.expr("int(id)")))
        ]
    )


def test_loss_curve_matches_models_fitted_with_fewer_rounds(booster, points, planted):
    curve = collect_by_key(booster.loss_curve(points), "round_no")
    assert (
        sorted(curve) == list(range(1, 51)) and curve[50]["loss"] < curve[1]["loss"] / 2
    )
    for rounds, rows_per_share in ((1, 800), (9, 2_400)):
        learner = replace(
            presets.BOOSTED,
            rounds=rounds,
            rows_per_share=rows_per_share,
            checkpoint_rounds=3,
        )
        probs = predict_probabilities(
            learner.fit(points.filter("int(id) < 2400")), points
        )
        assert curve[rounds]["loss"] == pytest.approx(
            -np.log(probs[np.arange(3_000), planted[1]]).mean()
        )


def test_saved_booster_scores_identically_and_requires_all_files(
    spark, booster, points, tmp_path
):
    booster.save(spark, str(tmp_path / "whole"))
    loaded_model = BoostedModel.load(spark, str(tmp_path / "whole"))
    assert loaded_model.classes == CLASSES
    np.testing.assert_array_equal(
        predict_probabilities(loaded_model, points),
        predict_probabilities(booster, points),
    )
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("*.parquet"),
    )
    with pytest.raises(MissingInputError):
        BoostedModel.load(spark, str(tmp_path / "partial"))


@pytest.mark.parametrize("min_leaf_rows", [1, 120])
def test_multiclass_stump_matches_brute_force(spark, min_leaf_rows):
    rng = np.random.default_rng(1)
    x = rng.integers(0, [6, 6, 200], (400, 3)).astype(float)
    y = np.where(
        rng.random(400) < 0.6 * (x[:, 1] == 5), 3, rng.integers(0, 3 + (x[:, 2] > 90))
    )
    priors = np.bincount(y) / 400
    gradients = priors - np.eye(4)[y]
    hessian = 2 * priors * (1 - priors)

    def compute_step(mask: np.ndarray) -> np.ndarray:
        gradient = gradients[mask].sum(axis=0)
        return (
            -np.sign(gradient)
            * np.maximum(np.abs(gradient) - 0.5, 0)
            / (hessian * mask.sum() + 1)
        )

    def compute_gain(mask: np.ndarray) -> float:
        return (
            compute_step(mask) ** 2 @ (hessian * mask.sum() + 1)
            if mask.sum() >= min_leaf_rows
            else -np.inf
        )

    masks = {
        (feature, threshold): x[:, feature] <= threshold
        for feature in range(3)
        for threshold in np.unique(x[:, feature])
    }
    best = max(
        masks,
        key=lambda split: compute_gain(masks[split]) + compute_gain(~masks[split]),
    )
    learner = BoostedTrees(
        1, 0.3, TreeSettings(max_depth=1, min_leaf_rows=min_leaf_rows, l1=0.5)
    )
    (tree,) = learner.fit(create_points_df(spark, x, list(map(str, y)))).trees
    assert (tree.feature[1], tree.threshold[1]) == best
    assert tree.gain[1] == pytest.approx(
        compute_gain(masks[best]) + compute_gain(~masks[best])
    )
    np.testing.assert_allclose(
        tree.leaves,
        [0.3 * compute_step(masks[best]), 0.3 * compute_step(~masks[best])],
        atol=1e-9,
    )


def test_each_round_takes_newton_step_from_previous_scores(points, planted):
    x, y = planted
    model = BoostedTrees(
        rounds=5, learning_rate=0.1, tree=TreeSettings(max_depth=2)
    ).fit(points)
    scores = np.tile(model.base, (len(x), 1))
    for tree in model.trees:
        probs = softmax(scores)
        leaf_masks = tree.route(x) == np.arange(4)[:, None]
        newton_steps = (
            leaf_masks
            @ (np.eye(3)[y] - probs)
            / (leaf_masks @ (2 * probs * (1 - probs)) + 1)
        )
        np.testing.assert_allclose(
            tree.leaves, 0.1 * newton_steps.clip(-3, 3), atol=1e-9
        )
        scores += tree.scores(x)


@pytest.mark.parametrize(
    "rare",
    [[0.0] * 400, [2.0] * 400, np.linspace(0, 0.9, 400), np.linspace(1.1, 2, 400)],
)
def test_learns_split_for_two_percent_minority_class(spark, rare):
    points = create_points_df(
        spark,
        np.r_[rare, np.ones(19_600)][:, None],
        ["rare"] * 400 + ["usual"] * 19_600,
    )
    probs = predict_probabilities(
        BoostedTrees(3, 1.0, TreeSettings(max_depth=1)).fit(points), points
    )
    assert probs[:400, 0].min() > 0.9 and probs[400:, 0].max() < 0.01


def test_small_training_set_is_partitioned_without_replication(points, monkeypatch):
    partition_layouts = []
    original_scan = TrainingRows.scan

    def record_scan(rows: TrainingRows, *args):
        sizes_df = rows.frame.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("rows"))
        )
        partition_layouts.append((rows.tasks, [size for _, size in sizes_df.collect()]))
        return original_scan(rows, *args)

    monkeypatch.setattr(TrainingRows, "scan", record_scan)
    BoostedTrees(rounds=2, tree=TreeSettings(max_depth=2), checkpoint_rounds=1).fit(
        points
    )
    assert len(partition_layouts) == 4
    for num_tasks, partition_sizes in partition_layouts:
        assert num_tasks == len(partition_sizes) >= 2
        assert (
            sum(partition_sizes)
            == 3_000 * build_row_dtype(len(FEATURE_NAMES), len(CLASSES)).itemsize
        )


def test_two_stage_aggregation_preserves_sums(spark):
    rows = TrainingRows(spark.range(0, 1_000, 1, 7), tasks=7, fan_in=2)
    totals = rows.scan(
        lambda batch: [
            (0, np.array([len(batch)])),
            (5, batch["id"].to_numpy().sum(keepdims=True)),
        ],
        2,
    )
    assert totals == {0: [1_000], 5: [499_500]}


def test_action_terms_are_predictive_and_fitted_on_training_users_only(spark):
    labels = ["US", "FR"] * 100
    points = create_points_df(spark, np.zeros((200, 1)), labels)
    clicks = [
        {"user_id": str(n), "action": f"look at {label}"}
        for n, label in enumerate(labels[:-1])
    ]
    events_df = create_table_df(
        spark,
        SESSION_EVENTS,
        [*clicks, {"user_id": "198", "action": "unseen"}, {"user_id": "0"}],
    )
    train_df = points.filter("int(id) < 150")
    holdout_df = points.filter("int(id) >= 150")

    vectors = dict(
        ActionInputs.fit(events_df, train_df)
        .add_vector(holdout_df)
        .select("id", "vector")
        .collect()
    )
    assert vectors["198"].toArray().tolist() == pytest.approx(
        [0, 0, np.arcsinh(np.log(151 / 76))]
    )
    assert vectors["199"].toArray().tolist() == [0, 0, 0]
    probs = predict_probabilities(
        ActionTermLearner(events_df).fit(train_df), holdout_df
    )
    assert probs.argmax(axis=1)[:-1].tolist() == [
        int(label == "US") for label in labels[150:-1]
    ]


@dataclass(frozen=True)
class LeakageDetector:
    """Stub model that exposes leakage by predicting unseen rows correctly and training rows incorrectly."""

    seen: tuple[str, ...] = ()
    classes = CLASSES

    def fit(self, points):
        return LeakageDetector(tuple(row.id for row in points.collect()))

    def predict(self, points):
        class_indicators = [
            (F.col("label") == label) != F.col("id").isin(*self.seen)
            for label in CLASSES
        ]
        return points.withColumn(
            "probabilities", F.array(*class_indicators).cast("array<double>")
        )
