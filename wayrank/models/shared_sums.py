"""Build node histograms for several trees over the same rows, sharing partial sums to minimise repeated work."""

from itertools import pairwise

import numpy as np

from wayrank.models.binning import histogram, to_sparse_histogram
from wayrank.models.scans import KeyedArrays

# Below this many rows per bin, adding a group's histogram to several nodes costs more than it saves.
_SHARING_THRESHOLD = 1.0

# A row is about the size of one bin's sums. Below this many rows per bin, shuffling the raw rows is cheaper.
# Must stay below _SHARING_THRESHOLD so that a node emitted as raw rows has no shared sums.
_SUMMING_THRESHOLD = 0.4


def group_rows_by_node(nodes: np.ndarray, width: int = 0) -> list[np.ndarray]:
    """Return the row indices assigned to each node, for at least ``width`` nodes."""
    order = nodes.argsort(kind="stable")
    node_ids = np.arange(max(width, int(nodes.max(initial=0)) + 1))
    starts = nodes.searchsorted(node_ids.astype(nodes.dtype), sorter=order)
    return [order[start:end] for start, end in pairwise([*starts.tolist(), len(nodes)])]


class SharedSums:
    """Histograms of ``stats`` over ``feature_bins``. ``routes`` holds each row's node per tree, shallowest tree first.

    A large group of rows that shares a node in each of the first trees is aggregated once for all of them. Histograms
    cover only each feature's observed bin range, and all constant features are represented by a single one.
    """

    def __init__(
        self,
        feature_bins: np.ndarray,
        bin_counts: np.ndarray,
        stats: np.ndarray,
        routes: list[np.ndarray],
    ):
        self._by_feature = feature_bins
        self._all_sizes = bin_counts
        self._amounts = stats
        self._routes = routes
        self._lowest = feature_bins.min(axis=1)
        spans = feature_bins.max(axis=1).astype(np.intp) - self._lowest + 1
        representatives = np.where(spans > 1, np.arange(len(spans)), spans.argmin())
        features, self._slots = np.unique(representatives, return_inverse=True)
        self._x = (feature_bins[features] - self._lowest[features, None]).T.copy()
        self._sizes = spans[features]
        self._shared: dict[tuple[int, int], np.ndarray] = {}
        self._trees_served = np.zeros(len(stats), np.uint8)
        self._everything = self._share(np.arange(len(stats)), 0)

    def by_node(
        self, tree: int, node_rows: list[np.ndarray], columns: np.ndarray
    ) -> KeyedArrays:
        """Yield each non-empty node's sparse histogram over ``columns``, or its raw rows if those are smaller.

        The last entry of ``node_rows`` holds the unassigned rows. The node with the most rows left to aggregate
        uses histogram subtraction: its histogram is the total minus all the others.
        """
        slots = np.unique(self._slots[columns])
        sizes = self._sizes[slots]
        large = {
            node: rows
            for node, rows in enumerate(node_rows[:-1])
            if len(rows) > _SUMMING_THRESHOLD * sizes.sum()
        }
        small = {
            node: rows
            for node, rows in enumerate(node_rows[:-1])
            if len(rows) and node not in large
        }
        yield from self._as_rows(small, columns)
        if not large:
            return

        groups = {
            **large,
            len(node_rows) - 1: np.concatenate([node_rows[-1], *small.values()]),
        }
        pending_rows = {
            node: rows[self._trees_served[rows] <= tree]
            for node, rows in groups.items()
        }
        *other_nodes, largest_node = sorted(
            pending_rows, key=lambda node: len(pending_rows[node])
        )
        bin_mask = np.isin(range(len(self._sizes)), slots).repeat(self._sizes)
        remainder = self._everything.compress(bin_mask, axis=1)
        bin_mapping = self._listing(columns, slots)
        selected_bins = (
            self._x if len(slots) == len(self._sizes) else self._x.take(slots, axis=1)
        )
        for node in other_nodes:
            hist = histogram(selected_bins, sizes, self._amounts, pending_rows[node])
            if (tree, node) in self._shared:
                hist += self._shared[tree, node].compress(bin_mask, axis=1)
            remainder -= hist
            if node in large:
                yield node, to_sparse_histogram(hist, *bin_mapping)
        if largest_node in large:
            yield largest_node, to_sparse_histogram(remainder, *bin_mapping)

    def _as_rows(
        self, node_rows: dict[int, np.ndarray], columns: np.ndarray
    ) -> KeyedArrays:
        """Return each node's raw rows: their ``amounts`` and their ``bins`` for the features in ``columns``."""
        if not node_rows:
            return []
        rows = np.concatenate(list(node_rows.values()))
        raw = np.empty(
            len(rows),
            [("amounts", "f8", self._amounts.shape[1:]), ("bins", "u1", columns.shape)],
        )
        raw["amounts"], raw["bins"] = (
            self._amounts.take(rows, axis=0),
            self._by_feature.take(rows, axis=1)[columns].T,
        )
        return zip(
            node_rows, np.split(raw, np.cumsum(list(map(len, node_rows.values()))))
        )

    def _listing(
        self, columns: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the in-range bins of ``columns``, in a histogram over ``slots`` and among all bins."""
        slot_indices = np.searchsorted(slots, self._slots[columns])
        sizes = self._sizes[slots]
        spans = sizes[slot_indices]
        offsets = np.arange(spans.sum()) - _get_start_offsets(spans).repeat(spans)
        first_bins = (
            _get_start_offsets(self._all_sizes[columns]) + self._lowest[columns]
        )
        return (
            _get_start_offsets(sizes)[slot_indices].repeat(spans) + offsets,
            first_bins.repeat(spans) + offsets,
        )

    def _share(self, rows: np.ndarray, tree: int) -> np.ndarray:
        """Build the histogram of rows that share a node in every earlier tree, caching large subgroups for ``tree``."""
        self._trees_served[rows] = tree
        groups = (
            group_rows_by_node(self._routes[tree][rows])
            if tree < len(self._routes)
            else []
        )
        large = {
            node: rows[group]
            for node, group in enumerate(groups)
            if len(group) >= _SHARING_THRESHOLD * self._sizes.sum()
        }
        partials = {
            node: self._share(group_rows, tree + 1)
            for node, group_rows in large.items()
        }
        hist = histogram(
            self._x, self._sizes, self._amounts, rows[self._trees_served[rows] == tree]
        )
        for node, partial in partials.items():
            hist += partial
            if (tree, node) in self._shared:
                partial += self._shared[tree, node]
            self._shared[tree, node] = partial
        return hist


def _get_start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes
