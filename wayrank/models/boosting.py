"""Data-parallel multiclass gradient boosting on the softmax loss.

MLlib only supports binary boosting; one model per class would scan the data 21,600 times for 12 classes,
300 rounds and depth 6. Here tasks sum gradient histograms over their rows, and reducers merge them and choose
splits. Two optimizations reduce the number of scans:

* Each round grows a single multi-output tree, whose leaves hold a score for every class.
* Successive trees are pipelined. Each scan starts one tree, adds a level to those in progress, and computes
  leaf values for the oldest. Leaves are thus fitted to the residual loss after all earlier rounds, at the full
  learning rate, while a split uses gradients that are one round stale for each level it lies above the leaves.

The same model then takes 306 full scans of the training rows. No tree can separate rows with identical bins, so
unless row subsampling is enabled, such rows are deduplicated within each class and stored with a count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.functions.probabilities import class_code
from wayrank.models.base import class_weights, count_classes
from wayrank.models.binning import Bins, bin_matrix, fit_bins
from wayrank.models.dealing import partition_by_similarity
from wayrank.models.histograms import (
    NO_SPLIT,
    TrainingPass,
    TreeSettings,
    build_row_dtype,
)
from wayrank.models.scans import TrainingRows, choose_partition_count
from wayrank.models.trees import BoostedModel, Tree
from wayrank.sources.workspace import Checkpoint

# Sending a task's histograms costs about as much as summing this many rows, so smaller partitions gain nothing.
ROWS_PER_PARTITION = 20_000


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted tree learner.

    Rows are checkpointed with updated scores every ``checkpoint_rounds``, and are split into at least two partitions
    with a target size of ``rows_per_share``. Neither setting affects the model.
    """

    rounds: int = 300
    learning_rate: float = 0.1
    tree: TreeSettings = TreeSettings()
    balanced: bool = False
    max_bins: int = 255
    checkpoint_rounds: int = 20
    rows_per_share: int = ROWS_PER_PARTITION

    def __post_init__(self) -> None:
        if self.rounds < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(
                "boosting needs at least one round, and a learning rate above 0 and up to 1"
            )

    def fit(self, points: DataFrame) -> BoostedModel:
        class_counts = count_classes(points)
        classes = list(class_counts)
        weights = np.array(class_weights(class_counts, self.balanced))
        base_scores = np.log(
            weights * list(class_counts.values()) / sum(class_counts.values())
        )
        bins = fit_bins(points, self.max_bins)
        num_partitions = choose_partition_count(
            points, sum(class_counts.values()), self.rows_per_share, overbooking=2
        )
        deduplicate = self.tree.row_sample >= 1
        rows = _stored(
            _bin_points(points, classes, bins, deduplicate),
            bins.sizes,
            base_scores,
            num_partitions,
        )

        finished_trees = []
        active_trees = {}
        num_checkpointed = 0
        for iteration in range(self.rounds + self.tree.max_depth):
            if iteration < self.rounds:
                active_trees[iteration] = Tree.seedling()
            scan = TrainingPass(
                self.tree,
                bins.sizes,
                weights,
                finished_trees[num_checkpointed:],
                active_trees,
                deduplicate,
            )
            if len(scan.finished) >= self.checkpoint_rounds:
                rows = rows.updated(scan.update_scores)
                num_checkpointed = len(finished_trees)
                scan = replace(scan, finished=[])
            num_nodes = sum(tree.width for tree in active_trees.values())
            reducer = replace(scan, finished=[])
            results = rows.scan(scan.sums, num_nodes, reducer.decide, reducer.merge)
            for tree_id, tree in list(active_trees.items()):
                if scan.is_grown(tree):
                    leaf_values = self.learning_rate * results[scan.key(tree_id)]
                    finished_trees.append(
                        replace(active_trees.pop(tree_id), leaves=leaf_values)
                    )
                else:
                    splits = [
                        results.get(scan.key(tree_id, node), NO_SPLIT)
                        for node in range(tree.width)
                    ]
                    tree.add_level(*np.transpose(splits))
        return BoostedModel(
            classes,
            base_scores,
            [_unbin_thresholds(tree, bins.edges) for tree in finished_trees],
        )


def _bin_points(
    points: DataFrame, classes: list[str], bins: Bins, deduplicate: bool
) -> DataFrame:
    """Return ``bins``, ``code``, ``count`` and the hash ``lot`` per point or, if ``deduplicate``, per (bins, code) pair."""
    columns = bins.encoded("features").alias("bins"), class_code(
        "label", classes
    ).alias("code")
    if deduplicate:
        return (
            points.select(*columns)
            .groupBy("bins", "code")
            .count()
            .withColumn("lot", F.xxhash64("bins", "code"))
        )
    return points.select(
        *columns, F.lit(1).alias("count"), F.xxhash64("id").alias("lot")
    )


def _stored(
    binned_df: DataFrame,
    bins_per_feature: np.ndarray,
    base_scores: np.ndarray,
    num_partitions: int,
) -> TrainingRows:
    """Partition and store the training rows with their base scores, packing each batch into one binary value."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros(
                len(batch), build_row_dtype(len(bins_per_feature), len(base_scores))
            )
            rows["bins"], rows["code"], rows["scores"] = (
                bin_matrix(batch["bins"]),
                batch["code"].to_numpy(),
                base_scores,
            )
            rows["lot"], rows["twins"] = (
                batch["lot"].to_numpy().view(np.uint64),
                batch["count"].to_numpy() - 1,
            )
            yield pa.record_batch({"rows": [rows.tobytes()]})

    checkpoint = Checkpoint(binned_df)
    partitioned_df = partition_by_similarity(
        checkpoint.frame, bins_per_feature, num_partitions
    ).sortWithinPartitions("bins", "code", "lot")
    training_rows = TrainingRows(
        partitioned_df.mapInArrow(pack_batches, "rows binary"), num_partitions
    )
    checkpoint.release()
    return training_rows


def _unbin_thresholds(tree: Tree, edges: list[np.ndarray]) -> Tree:
    """Return a copy of the tree with thresholds converted from bin indices to raw feature values."""
    thresholds = [
        edges[f][int(t)] if t < len(edges[f]) else np.inf
        for f, t in zip(tree.feature, tree.threshold)
    ]
    return replace(tree, threshold=np.array(thresholds))
