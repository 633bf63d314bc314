"""A fitted ensemble of boosted trees whose leaves hold one score per class."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wayrank.errors import MissingInputError
from wayrank.functions.arrow import to_matrix
from wayrank.functions.probabilities import MIN_PROBABILITY, class_code
from wayrank.models.base import add_probabilities, softmax
from wayrank.schemas import DOUBLE, INT, struct
from wayrank.sources import storage
from wayrank.sources.tables import create_literal_df

# Small enough for a batch's scores to stay in the CPU cache from one tree to the next.
_SCORE_BATCH_SIZE = 2_048

_TREE_SCHEMA = struct(
    round_no=INT,
    feature=ArrayType(INT),
    threshold=ArrayType(DOUBLE),
    gain=ArrayType(DOUBLE),
    leaves=ArrayType(DOUBLE),
)


@dataclass
class Tree:
    """An array-backed complete binary tree: the root is node 1, and node n has children 2n and 2n + 1.

    A row goes right if its ``feature`` value exceeds the ``threshold``, which is infinite for unsplit
    nodes. ``leaves`` has one row of class scores per node in the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaves: np.ndarray | None = None

    @classmethod
    def seedling(cls) -> "Tree":
        return cls(np.zeros(1, np.int32), np.full(1, np.inf), np.zeros(1))

    @property
    def width(self) -> int:
        """The number of nodes in the last level."""
        return len(self.feature)

    @property
    def depth(self) -> int:
        return self.width.bit_length() - 1

    def add_level(
        self, feature: Sequence[int], threshold: Sequence[float], gain: Sequence[float]
    ) -> None:
        self.feature = np.append(self.feature, feature).astype(np.int32)
        self.threshold = np.append(self.threshold, threshold)
        self.gain = np.append(self.gain, gain)

    def route(self, x: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index for each row of ``x``."""
        values = x.ravel()
        row_starts = np.arange(len(x)) * x.shape[1]
        node = np.ones(len(x), np.intp)
        for _ in range(self.depth):
            node = 2 * node + (
                values.take(row_starts + self.feature.take(node))
                > self.threshold.take(node)
            )
        return node - self.width

    def route_bins(self, feature_bins: np.ndarray) -> np.ndarray:
        """Return leaf indices like ``route``, for binned rows given as one unsigned integer array per feature.

        Evaluating each split on a whole array is faster than row-wise traversal as long as leaf indices fit in a byte.
        Node membership is stored as bitmaps. Each distinct split is evaluated once, and only if a row reaches it.
        """
        if self.width > 256:
            return self.route(feature_bins.T)
        nodes = np.zeros(feature_bins.shape[1], np.uint8)
        bitmaps = np.zeros((2 * self.width, (len(nodes) + 7) // 8), np.uint8)
        bitmaps[1] = 255
        splits = list(zip(self.feature.tolist(), self.threshold.tolist()))
        right_masks = {}
        for level_start in (1 << depth for depth in range(self.depth)):
            level = slice(level_start, 2 * level_start)
            children = bitmaps[2 * level_start : 4 * level_start]
            right = children[1::2]
            for node in np.flatnonzero(
                (self.threshold[level] < np.inf)
                & (bitmaps[level].max(1, initial=0) > 0)
            ):
                feature, threshold_bin = split = splits[level_start + node]
                if split not in right_masks:
                    right_masks[split] = np.packbits(
                        feature_bins[feature] > int(threshold_bin)
                    )
                right[node] = right_masks[split]
            right &= bitmaps[level]
            np.bitwise_xor(bitmaps[level], right, out=children[::2])
            nodes += nodes + np.unpackbits(
                np.bitwise_or.reduce(right), count=len(nodes)
            )
        return nodes

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.leaves.take(self.route(x), axis=0)


def add_leaf_values(
    scores: np.ndarray, trees: Sequence[Tree], routes: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a copy of ``scores`` with each row's leaf values from every tree added."""
    scores = scores.copy()
    for start in range(0, len(scores), _SCORE_BATCH_SIZE):
        row_slice = slice(start, start + _SCORE_BATCH_SIZE)
        batch_scores = scores[row_slice]
        for tree, nodes in zip(trees, routes):
            batch_scores += tree.leaves.take(nodes[row_slice], axis=0)
    return scores


@dataclass(frozen=True)
class BoostedModel:
    """A boosted tree classifier. Probabilities are the softmax of ``base`` plus one leaf from each tree.

    Model size depends on the rounds, depth and classes, not on the amount of data.
    """

    classes: Sequence[str]
    base: np.ndarray
    trees: Sequence[Tree]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column, in the order of ``classes``."""
        base, (bin_edges, trees) = self.base, self._in_bins()

        def compute_scores(features: pa.Array) -> np.ndarray:
            x = np.nan_to_num(to_matrix(features).astype(np.float64))
            bins = [np.searchsorted(*pair) for pair in zip(bin_edges, x.T)]
            feature_bins = np.array(bins, np.min_scalar_type(max(map(len, bin_edges))))
            return add_leaf_values(
                np.tile(base, (len(x), 1)),
                trees,
                [tree.route_bins(feature_bins) for tree in trees],
            )

        return add_probabilities(df, compute_scores)

    def loss_curve(self, df: DataFrame) -> DataFrame:
        """Compute the mean log ``loss`` on labelled rows after each ``round_no``, in a single scan."""

        def compute_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                one_hot = batch["code"].to_numpy()[:, None] == np.arange(
                    len(self.classes)
                )
                label_probs = (
                    (softmax(s) * one_hot).sum(axis=1)
                    for s in self._scores_by_round(batch["features"])
                )
                totals = [
                    -np.log(np.maximum(probs, MIN_PROBABILITY)).sum()
                    for probs in label_probs
                ]
                yield pa.record_batch({"rows": [len(batch)], "totals": [totals]})

        return (
            df.select("features", class_code("label", self.classes).alias("code"))
            .mapInArrow(compute_losses, "rows bigint, totals array<double>")
            .selectExpr("rows", "posexplode(totals) AS (earlier, total)")
            .groupBy(F.expr("earlier + 1 AS round_no"))
            .agg(F.expr("sum(total) / sum(rows) AS loss"))
        )

    def importance(self, spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
        """Return each input feature's number of ``splits`` and mean split ``gain``, with gains normalised to sum to 1."""
        feature = np.concatenate([tree.feature for tree in self.trees])
        gain = np.concatenate([tree.gain for tree in self.trees])
        split_counts = np.bincount(feature[gain > 0], minlength=len(inputs))
        mean_gain = np.bincount(feature, gain, len(inputs)) / np.maximum(
            split_counts, 1
        )
        importances = mean_gain / (mean_gain.sum() or 1)
        rows = zip(inputs, split_counts.tolist(), importances.tolist(), strict=True)
        return create_literal_df(
            spark, rows, "feature string, splits bigint, gain double"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = (
            (round_no, tree.feature, tree.threshold, tree.gain, tree.leaves.ravel())
            for round_no, tree in enumerate(self.trees, 1)
        )
        create_literal_df(spark, rows, _TREE_SCHEMA).write.parquet(f"{folder}/trees")
        metadata = {
            "classes": self.classes,
            "base": self.base.tolist(),
            "rounds": len(self.trees),
        }
        storage.write_json(spark, f"{folder}/classes.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        """Load a saved model, raising an error if any part of it is missing."""
        metadata = storage.read_json(spark, f"{folder}/classes.json")
        path = storage.require_path(spark, f"{folder}/trees", "saved trees")
        rows = sorted(spark.read.schema(_TREE_SCHEMA).parquet(path).collect())
        if len(rows) != metadata["rounds"]:
            raise MissingInputError(
                f"{path} holds {len(rows)} of {metadata['rounds']} trees"
            )
        trees = [
            Tree(
                np.int32(feature),
                np.array(threshold),
                np.array(gain),
                np.reshape(leaves, (len(feature), -1)),
            )
            for _, feature, threshold, gain, leaves in rows
        ]
        return cls(metadata["classes"], np.array(metadata["base"]), trees)

    def _in_bins(self) -> tuple[list[np.ndarray], list[Tree]]:
        """Return each feature's distinct thresholds as bin edges, and the trees with thresholds as bin indices."""
        trees = [Tree.seedling(), *self.trees]
        features, thresholds = (
            np.hstack([getattr(tree, name) for tree in trees])
            for name in ("feature", "threshold")
        )
        bin_edges = []
        threshold_bins = thresholds.astype(np.float64)
        for feature in range(features.max() + 1):
            split_mask = (features == feature) & (thresholds < np.inf)
            edges, threshold_bins[split_mask] = np.unique(
                thresholds[split_mask], return_inverse=True
            )
            bin_edges.append(edges)
        bins_by_tree = np.split(
            threshold_bins, np.cumsum([tree.width for tree in trees])
        )[1:]
        return bin_edges, [
            replace(tree, threshold=bins)
            for tree, bins in zip(self.trees, bins_by_tree)
        ]

    def _scores_by_round(self, features: pa.Array) -> Iterator[np.ndarray]:
        """Yield the cumulative scores after each round. The same array is updated in place and yielded each time."""
        x = np.nan_to_num(to_matrix(features).astype(np.float64))
        scores = np.tile(self.base, (len(x), 1))
        for tree in self.trees:
            scores += tree.scores(x)
            yield scores
