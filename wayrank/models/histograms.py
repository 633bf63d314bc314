"""One boosting pass: aggregate gradient histograms per task, then compute splits and leaf values from the totals."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from wayrank.domain import SEED
from wayrank.models.base import softmax
from wayrank.models.binning import histogram, merge_histograms, to_sparse_histogram
from wayrank.models.scans import KeyedArrays
from wayrank.models.shared_sums import SharedSums, group_rows_by_node
from wayrank.models.trees import Tree, add_leaf_values

# A rare class has a near-zero Hessian, so its Newton step must be clipped.
_MAX_DELTA_STEP = 3.0

# Sums below this are treated as floating-point error.
_EPSILON = 1e-6

# Routing is fastest on long arrays, but derivatives are fastest on batches that fit in the CPU cache.
# Avoid powers of two, which would map all values of a row to the same cache set.
_DERIVATION_BATCH_SIZE = 2_000

_FOR_ROWS, _FOR_COLUMNS = range(2)

# Sentinel (feature, threshold bin, gain) for a node that is not split.
NO_SPLIT = np.array([0, np.inf, 0])


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``min_child_weight`` is the minimum Hessian of a child, summed over all classes."""

    max_depth: int = 6
    row_sample: float = 1.0
    column_sample: float = 1.0
    min_child_weight: float = 1.0
    min_leaf_rows: int = 1
    min_split_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    seed: int = SEED


def build_row_dtype(num_features: int, num_classes: int) -> np.dtype:
    """Build the training row dtype: class ``scores``, sampling key (``lot``), label ``code`` and feature ``bins``.

    ``twins`` counts the additional duplicate rows with the same label code and bins.
    """
    row_fields = [
        ("lot", "u8"),
        ("twins", "i8"),
        ("code", "u2"),
        ("bins", "u1", (num_features,)),
    ]
    return np.dtype([("scores", "f8", (num_classes,)), *row_fields])


@dataclass
class TrainingPass:
    """One scan over the training data. Each value in the binary ``rows`` column holds a packed batch of rows.

    Each ``growing`` tree gains one level or, at maximum depth, its leaf values. ``finished`` holds the
    trees not yet included in the stored scores. Rows carry duplicate counts only if ``counted`` is set.
    """

    settings: TreeSettings
    bin_counts: np.ndarray
    class_weights: np.ndarray
    finished: list[Tree]
    growing: dict[int, Tree]
    counted: bool = False
    _columns: dict[int, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self._columns = self._draw_columns()

    def is_grown(self, tree: Tree) -> bool:
        return tree.depth == self.settings.max_depth

    def key(self, tree_id: int, node: int = 0) -> int:
        """Return the aggregation key for a tree node. All leaves of a fully grown tree use the key of node 0."""
        return tree_id << self.settings.max_depth | node

    def update_scores(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch with the finished trees' leaf values added to its scores."""
        blobs = []
        chunks = [self._rows(blob) for blob in batch["rows"]]
        for rows, scores in zip(chunks, self._scores(chunks, _by_feature(chunks))):
            updated = rows.view(np.uint8).copy()
            updated.view(rows.dtype)["scores"] = scores
            blobs.append(updated.tobytes())
        return pa.record_batch({"rows": blobs})

    def sums(self, batch: pa.RecordBatch) -> KeyedArrays:
        """Yield a histogram of per-class gradients, per-class Hessians and row counts for each node to split.

        A fully grown tree yields a single histogram with one bin per leaf. If a node's raw rows are smaller than
        its histogram, they are yielded instead, as a 1-D structured array of ``amounts`` and ``bins``.
        """
        chunks = [self._rows(blob) for blob in batch["rows"]]
        feature_bins = _by_feature(chunks)
        sampling_keys = np.concatenate([rows["lot"] for rows in chunks])
        stats = self._amounts(chunks, feature_bins)

        routes = {
            tree_id: self._route(tree_id, feature_bins, sampling_keys)
            for tree_id in self.growing
        }
        ids_to_split = [
            tree_id
            for tree_id, tree in reversed(self.growing.items())
            if not self.is_grown(tree)
        ]
        shared_sums = SharedSums(
            feature_bins,
            self.bin_counts,
            stats,
            [routes[tree_id] for tree_id in ids_to_split],
        )
        for tree_id, tree in self.growing.items():
            node_rows = group_rows_by_node(routes[tree_id], tree.width + 1)
            if self.is_grown(tree):
                totals = [_sum_selected_rows(stats, rows) for rows in node_rows[:-1]]
                counts = [] if self.counted else [list(map(len, node_rows[:-1]))]
                yield self.key(tree_id), np.column_stack(
                    [range(tree.width), totals, *counts]
                ).T
            else:
                for node, sums in shared_sums.by_node(
                    ids_to_split.index(tree_id), node_rows, self._columns[tree_id]
                ):
                    yield self.key(tree_id, node), sums

    def merge(self, key: int, partials: list[np.ndarray]) -> np.ndarray:
        """Merge one node's partial ``sums`` from several batches."""
        tree_id = key >> self.settings.max_depth
        if self.is_grown(self.growing[tree_id]):
            return np.vstack([partials[0][0], sum(partial[1:] for partial in partials)])
        histograms, raw_rows = (
            [partial for partial in partials if partial.ndim == ndim] for ndim in (2, 1)
        )
        if raw_rows:
            histograms.append(self._summed(tree_id, np.concatenate(raw_rows)))
        return merge_histograms(
            histograms, self.bin_counts[self._columns[tree_id]].sum()
        )

    def decide(self, key: int, sums: np.ndarray) -> np.ndarray:
        """Compute a node's best split from the merged sums, or the leaf values if its tree is fully grown."""
        tree_id = key >> self.settings.max_depth
        if self.is_grown(self.growing[tree_id]):
            return self._leaf_steps(sums[1:])
        return self._best_split(
            tree_id, sums if sums.ndim == 2 else self._summed(tree_id, sums)
        )

    def _route(
        self, tree_id: int, feature_bins: np.ndarray, sampling_keys: np.ndarray
    ) -> np.ndarray:
        """Return each row's node in a growing tree. Unsampled rows go to a sentinel node after the last one."""
        tree = self.growing[tree_id]
        nodes = tree.route_bins(feature_bins).astype(np.min_scalar_type(tree.width))
        if self.settings.row_sample < 1:
            hashes = sampling_keys * np.uint64(
                self._chance(tree_id, _FOR_ROWS).bit_generator.random_raw() | 1
            )
            nodes = np.maximum(
                nodes,
                (hashes > self.settings.row_sample * 2.0**64)
                * nodes.dtype.type(tree.width),
            )
        return nodes

    def _summed(self, tree_id: int, rows: np.ndarray) -> np.ndarray:
        """Aggregate raw rows into a sparse histogram."""
        sizes = self.bin_counts[self._columns[tree_id]]
        return to_sparse_histogram(
            histogram(
                rows["bins"].copy(), sizes, rows["amounts"].copy(), np.arange(len(rows))
            )
        )

    def _amounts(
        self, chunks: list[np.ndarray], feature_bins: np.ndarray
    ) -> np.ndarray:
        """Compute ``_derivatives`` block by block and return a matrix with one row per training row."""
        blocks = [
            rows[i : i + _DERIVATION_BATCH_SIZE]
            for rows in chunks
            for i in range(0, len(rows), _DERIVATION_BATCH_SIZE)
        ]
        stats = np.empty(
            (feature_bins.shape[1], 2 * len(self.class_weights) + self.counted)
        )
        for rows, scores, row_slice in zip(
            blocks, self._scores(blocks, feature_bins), _get_row_slices(blocks)
        ):
            stats[row_slice] = self._derivatives(rows, scores)[: stats.shape[1]].T
        return stats

    def _derivatives(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return one column per row: per-class gradients and Hessians, and the row count, all including duplicates.

        The diagonal Hessian is doubled to give an upper bound on the true Hessian.
        """
        probabilities = softmax(np.asfortranarray(scores)).T
        labels = rows["code"].astype(np.intp)
        stats = np.empty((2 * len(probabilities) + 1, len(rows)))
        gradient = stats[: len(probabilities)]
        hessian = stats[len(probabilities) : -1]
        weights = self.class_weights[labels] * np.add(rows["twins"], 1.0, out=stats[-1])
        np.multiply(probabilities, 2 * weights, out=hessian)
        hessian *= np.subtract(1, probabilities, out=gradient)
        probabilities[labels, np.arange(len(rows))] -= 1
        np.multiply(probabilities, weights, out=gradient)
        return stats

    def _rows(self, blob: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(
            blob.as_buffer(),
            build_row_dtype(len(self.bin_counts), len(self.class_weights)),
        )

    def _scores(
        self, chunks: list[np.ndarray], feature_bins: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each chunk's scores with the finished trees' leaf values added."""
        routes = [tree.route_bins(feature_bins) for tree in self.finished]
        for rows, row_slice in zip(chunks, _get_row_slices(chunks)):
            yield add_leaf_values(
                rows["scores"], self.finished, [nodes[row_slice] for nodes in routes]
            )

    def _chance(self, tree_id: int, stream_id: int) -> np.random.Generator:
        """Return an RNG seeded identically in every task and pass, so random state never has to be broadcast."""
        return np.random.default_rng([self.settings.seed, tree_id, stream_id])

    def _draw_columns(self) -> dict[int, np.ndarray]:
        """Sample the features that each growing tree may split on."""
        sample_size = max(1, round(self.settings.column_sample * len(self.bin_counts)))
        orders = (
            self._chance(tree_id, _FOR_COLUMNS).permutation(len(self.bin_counts))
            for tree_id in self.growing
        )
        return {
            tree_id: np.sort(order[:sample_size])
            for tree_id, order in zip(self.growing, orders)
        }

    def _best_split(self, tree_id: int, hist: np.ndarray) -> np.ndarray:
        """Return the feature, last left bin and gain of a node's best split. Ties go to the first candidate."""
        columns = self._columns[tree_id]
        bin_offsets = np.r_[0, self.bin_counts[columns].cumsum()]
        bounds = np.searchsorted(hist[0], bin_offsets)
        left = hist[1:].copy()
        parent = left[:, : bounds[1]].sum(axis=1, keepdims=True)
        if not self._is_large_enough(parent / 2):
            return NO_SPLIT
        # Each feature's bins sum to the parent total, so subtracting it resets the cumulative sum between features.
        left[:, bounds[1:-1]] -= parent
        np.cumsum(left, axis=1, out=left)
        gains = np.fmax(
            self._merit(left) + self._merit(parent - left) - self._merit(parent), 0
        )
        best = np.argmax(gains >= gains.max() * (1 - _EPSILON))
        if gains[best] <= max(self.settings.min_split_gain, _EPSILON):
            return NO_SPLIT
        column_index = np.searchsorted(bounds, best, side="right") - 1
        return np.array(
            [
                columns[column_index],
                hist[0, best] - bin_offsets[column_index],
                gains[best],
            ]
        )

    def _is_large_enough(self, sums: np.ndarray) -> np.ndarray:
        settings = self.settings
        hessian = sums[len(self.class_weights) : -1].sum(axis=0)
        return (hessian >= max(settings.min_child_weight, _EPSILON)) & (
            sums[-1] >= max(settings.min_leaf_rows, 1)
        )

    def _penalised(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-class gradient and Hessian after L1 and L2 regularisation."""
        settings = self.settings
        gradient = sums[: len(self.class_weights)]
        hessian = sums[len(self.class_weights) : -1]
        return gradient - gradient.clip(-settings.l1, settings.l1), hessian + max(
            settings.l2, _EPSILON
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return a candidate leaf's loss reduction summed over all classes, or NaN if the leaf is too small."""
        gradient, hessian = self._penalised(sums)
        return np.where(
            self._is_large_enough(sums),
            (gradient * gradient / hessian).sum(axis=0),
            np.nan,
        )

    def _leaf_steps(self, sums: np.ndarray) -> np.ndarray:
        """Return the clipped Newton step for each leaf and class."""
        gradient, hessian = self._penalised(sums)
        return np.ascontiguousarray(
            np.clip(-gradient / hessian, -_MAX_DELTA_STEP, _MAX_DELTA_STEP).T
        )


def _by_feature(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the bins of all chunks into a (features, rows) matrix."""
    feature_bins = np.empty(
        (chunks[0]["bins"].shape[1], sum(map(len, chunks))), np.uint8
    )
    for rows, row_slice in zip(chunks, _get_row_slices(chunks)):
        feature_bins[:, row_slice] = rows["bins"].copy().T
    return feature_bins


def _sum_selected_rows(stats: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum each column over the selected rows, in blocks to avoid copying them all at once."""
    blocks = (
        rows[i : i + _DERIVATION_BATCH_SIZE]
        for i in range(0, len(rows), _DERIVATION_BATCH_SIZE)
    )
    return sum(
        (np.ones(len(block)) @ stats.take(block, axis=0) for block in blocks),
        np.zeros(stats.shape[1]),
    )


def _get_row_slices(chunks: list[np.ndarray]) -> list[slice]:
    """Return each chunk's slice of the concatenated rows."""
    return [
        slice(*bounds) for bounds in pairwise(accumulate(map(len, chunks), initial=0))
    ]
