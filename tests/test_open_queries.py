"""Test the invariants and error bounds of randomized and approximate queries on full tables."""

import os
from collections import Counter

import numpy as np
import pytest

from tests.support import collect_by_key, collect_rows, run_sql
from wayrank import settings
from wayrank.models.base import softmax
from wayrank.plans.matrices import RICH
from wayrank.queries import (
    clickstream,
    clickstream_sql,
    features_sql,
    profiles,
    resampling,
    training,
)

LABELLED_USERS_SQL = (
    "SELECT id, country_destination AS label FROM train_users WHERE label IS NOT NULL"
)


class NeighbourReference:
    """The training matrix and each minority-class user's exact distances to the five nearest same-class neighbours."""

    def __init__(self, data_dir: str):
        rows = run_sql(features_sql.TRAINING_MATRIX, data_dir).to_pylist()
        self.vector = {row["id"]: np.array(row["features"]) for row in rows}
        self.label = {row["id"]: row["label"] for row in rows}
        self.sizes = Counter(self.label.values())
        self.nearest = {}
        for label, _ in self.sizes.most_common()[1:]:
            users = [user for user in self.label if self.label[user] == label]
            x = np.stack([self.vector[user] for user in users])
            for user in users:
                deltas = x - self.vector[user]
                self.nearest[user] = np.sqrt(
                    np.sort(np.einsum("ij,ij->i", deltas, deltas))[1:6]
                )

    def share_too_far(self, pairs: list[tuple[str, str]]) -> float:
        assert all(
            self.label[user] == self.label[neighbour] for user, neighbour in pairs
        )
        radii = np.array([self.nearest[user].max(initial=0) for user, _ in pairs]) * (
            1 + 1e-12
        )
        return np.mean(
            [
                np.linalg.norm(self.vector[user] - self.vector[neighbour])
                for user, neighbour in pairs
            ]
            > radii
        )


def test_stratified_split_and_folds(spark, data_dir):
    labels = {
        row["id"]: row["label"]
        for row in run_sql(LABELLED_USERS_SQL, data_dir).to_pylist()
    }
    split = collect_by_key(resampling.stratified_split(spark, data_dir), "id")
    folds = collect_by_key(resampling.stratified_folds(spark, data_dir), "id")
    assert set(split) == set(folds) == set(labels)
    for label, size in Counter(labels.values()).items():
        users = [user for user in labels if labels[user] == label]
        for name, fraction in (("split20", 0.2), ("split15", 0.15)):
            assert (
                abs(
                    sum(split[user][name] == "holdout" for user in users)
                    - fraction * size
                )
                < 1
            )
        assert all(
            abs(sum(folds[user]["fold"] == fold for user in users) - size / 5) < 1
            for fold in range(1, 6)
        )


def test_class_neighbours_match_brute_force(spark, data_dir, configure):
    configure({settings.MAX_CELL_POINTS.key: 100})
    reference = NeighbourReference(data_dir)
    rows = collect_rows(resampling.class_neighbours(spark, data_dir))
    expected = {
        (user, rank): dist
        for user, dists in reference.nearest.items()
        for rank, dist in enumerate(dists, 1)
    }
    assert len(rows) == len(expected)
    assert {(row["id"], row["rank"]): row["distance"] for row in rows} == pytest.approx(
        expected
    )


def test_approximate_neighbours_meet_error_bound_with_small_cells(spark, configure):
    configure({settings.MAX_CELL_POINTS.key: 128})
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    reference = NeighbourReference(large_dir)
    rows = collect_rows(resampling.approx_class_neighbours(spark, large_dir))
    pairs = list(
        {
            (row["id"], row["neighbour_id"])
            for row in rows
            if row["id"] != row["neighbour_id"]
        }
    )
    assert Counter(user for user, _ in pairs) == Counter(
        {user: len(dists) for user, dists in reference.nearest.items()}
    )
    assert reference.share_too_far(pairs) <= 0.1


def test_smote_balances_classes_using_nearest_neighbours(spark, data_dir):
    reference = NeighbourReference(data_dir)
    rows = collect_rows(resampling.smote_oversample(spark, data_dir))
    assert Counter(row["label"] for row in rows) == dict.fromkeys(
        reference.sizes, max(reference.sizes.values())
    )
    assert sorted(row["base_id"] for row in rows if not row["synthetic"]) == sorted(
        reference.label
    )
    assert (
        reference.share_too_far(
            [(row["base_id"], row["neighbour_id"]) for row in rows if row["synthetic"]]
        )
        <= 0.1
    )


def test_clickstream_sketches_meet_error_bounds(spark, data_dir):
    estimates = collect_by_key(
        clickstream.approx_session_stats(spark, data_dir), "user_id"
    )
    for exact in run_sql(clickstream_sql.SESSION_STATS, data_dir).to_pylist():
        estimate = estimates.pop(exact["user_id"])
        assert estimate["session_count"] == exact["session_count"]
        for name in ("unique_actions", "unique_details"):
            assert estimate[name] == pytest.approx(exact[name], 0.1, 2)
    reach = collect_by_key(clickstream.approx_action_reach(spark, data_dir), "action")
    sql = """SELECT action, count(*), count(DISTINCT user_id) FROM session_events
        WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY action"""
    for action, num_events, num_users in (
        row.values() for row in run_sql(sql, data_dir).to_pylist()
    ):
        assert (reach[action]["events"], reach.pop(action)["users"]) == (
            num_events,
            pytest.approx(num_users, 0.05, 2),
        )
    assert not estimates and not reach


def test_feature_table_summary_statistics(spark, data_dir):
    table = run_sql(features_sql.FEATURE_TABLE, data_dir)
    approx_stats = collect_by_key(
        profiles.approx_numeric_describe(spark, data_dir), "feature"
    )
    summary = collect_by_key(
        profiles.feature_table_summary(spark, data_dir), "column_name"
    )
    assert (
        list(summary) == table.column_names
        and sorted(approx_stats) == features_sql.NUMERIC_FEATURES
    )
    for name, row in approx_stats.items():
        values = np.sort(table[name].to_numpy())
        n = len(table)
        for stats in (row, summary[name]):
            assert (stats["row_count"], stats["min"], stats["max"]) == pytest.approx(
                (n, values[0], values[-1])
            )
        for quartile, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert (
                values[int((q - 0.001) * n) - 1] - 1e-6
                <= row[quartile]
                <= values[int((q + 0.001) * n) + 1] + 1e-6
            )


def test_logistic_coefficients_minimize_loss_within_tolerance(spark, data_dir):
    users = run_sql(
        f"FROM ({features_sql.RICH_MATRIX}) JOIN ({LABELLED_USERS_SQL}) AS known(id, truth) USING (id)",
        data_dir,
    )
    x = np.column_stack([users[name].to_numpy() for name in RICH.inputs]).astype(float)
    x = np.column_stack(
        [
            (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0), x.std(axis=0), 1),
            np.ones(len(x)),
        ]
    )
    classes, y, class_sizes = np.unique(
        users["truth"].to_pylist(), return_inverse=True, return_counts=True
    )
    rows = training.logistic_coefficients(spark, data_dir).collect()
    coef_lookup = {(row.country, row.feature): row.coefficient for row in rows}
    fitted_coefs = np.array(
        [
            [coef_lookup[label, name] for name in (*RICH.inputs, "intercept")]
            for label in classes
        ]
    )
    weights = (class_sizes.mean() / class_sizes)[y]
    l2_mask = np.arange(x.shape[1]) < len(RICH.inputs)

    def objective(w: np.ndarray) -> float:
        return (
            -weights @ np.log(softmax(x @ w.T)[np.arange(len(x)), y] + 1e-300)
            + (w**2 * l2_mask).sum() / 2
        )

    best_coefs = fitted_coefs
    for _ in range(5):
        probs = softmax(x @ best_coefs.T)
        gradient = (
            weights[:, None] * (probs - np.eye(len(classes))[y])
        ).T @ x + best_coefs * l2_mask
        logit_hessians = (
            weights[:, None, None]
            * probs[:, :, None]
            * (np.eye(len(classes)) - probs[:, None, :])
        )
        hessian = np.block(
            [
                [(x.T * pair_weights) @ x for pair_weights in row]
                for row in logit_hessians.transpose(1, 2, 0)
            ]
        )
        step = np.linalg.solve(
            hessian + np.diag(np.tile(l2_mask, len(classes)) + 1e-8), gradient.ravel()
        )
        best_coefs = min(
            (
                best_coefs - step_size * step.reshape(best_coefs.shape)
                for step_size in (1, 0.3, 0.1, 0)
            ),
            key=objective,
        )
    assert np.abs(gradient).max() < 1e-3 and objective(
        fitted_coefs
    ) <= 1.001 * objective(best_coefs)
