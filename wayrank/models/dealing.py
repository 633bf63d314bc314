"""Partitioning of binned rows so that similar rows are co-located.

A task sends sums for each of its non-empty bins. With random partitioning, nearly all bins are non-empty in every
task, while similar rows occupy few bins and are constant in some features. The splits are learned from a
fixed-size sample. They only determine which task sums a row, and never affect the global sums.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.models.binning import DENSITY_THRESHOLD, bin_matrix

_SPLIT_SAMPLE_ROWS = 8_192

# The sample is too small to split evenly into more groups. Beyond this, rows are hash-partitioned within a group.
_MAX_PARTS = 16
_NUM_CANDIDATE_FEATURES = 24

# The fixed cost of a row, excluding its sparse bins, relative to the cost of one sparse bin.
_WORK_PER_ROW = 5

# A split may fall inside a bin, so each bin's rows are salted into this many positions by their ``lot`` hash.
_NUM_POSITIONS = 1 << 20


def partition_by_similarity(
    rows: DataFrame, bins_per_feature: np.ndarray, num_partitions: int
) -> DataFrame:
    """Repartition rows with ``bins`` and a random ``lot`` into ``num_partitions`` partitions of roughly equal cost."""
    sample = (
        rows.select("bins", "lot")
        .orderBy("lot", "bins")
        .limit(_SPLIT_SAMPLE_ROWS)
        .toArrow()
    )
    x = bin_matrix(sample["bins"].combine_chunks()).astype(np.intp)
    global_bins = x + bins_per_feature.cumsum() - bins_per_feature
    sort_keys = x * _NUM_POSITIONS + sample["lot"].to_numpy()[:, None] % _NUM_POSITIONS
    costs = _WORK_PER_ROW + (
        np.bincount(global_bins.ravel())[global_bins] <= DENSITY_THRESHOLD * len(x)
    ).sum(axis=1)
    candidate_features = np.argsort(-bins_per_feature, kind="stable")[
        :_NUM_CANDIDATE_FEATURES
    ]

    def build_partition_expr(row_idx: np.ndarray, bounds: np.ndarray) -> str:
        """Build a SQL expression that maps rows like these samples to partition ids in ``[bounds[0], bounds[-1])``."""
        if len(bounds) == 2 or len(row_idx) < len(bounds):
            return f"{bounds[0]} + pmod(xxhash64(lot), {bounds[-1] - bounds[0]})"
        node_bins = global_bins[row_idx]
        node_costs = costs[row_idx]
        splits = (
            (
                *_find_best_split(
                    node_bins, sort_keys[row_idx, feature], node_costs, bounds
                ),
                feature,
            )
            for feature in candidate_features
        )
        _, bound_idx, threshold, feature = min(splits)
        is_left = sort_keys[row_idx, feature] <= threshold
        left_expr = build_partition_expr(row_idx[is_left], bounds[: bound_idx + 1])
        right_expr = build_partition_expr(row_idx[~is_left], bounds[bound_idx:])
        key_expr = f"int(conv(hex(substring(bins, {feature + 1}, 1)), 16, 10)) * {_NUM_POSITIONS} + pmod(lot, {_NUM_POSITIONS})"
        return f"if({key_expr} <= {threshold}, {left_expr}, {right_expr})"

    num_groups = min(num_partitions, _MAX_PARTS)
    partition_id = F.expr(
        build_partition_expr(
            np.arange(len(x)), np.arange(num_groups + 1) * num_partitions // num_groups
        )
    )
    return (
        rows.withColumn("share", partition_id.cast("int"))
        .repartitionById(num_partitions, "share")
        .drop("share")
    )


def _find_best_split(
    global_bins: np.ndarray,
    sort_keys: np.ndarray,
    costs: np.ndarray,
    bounds: np.ndarray,
) -> tuple[int, int, int]:
    """Find the split on ``sort_keys``, at an interior bound, that minimizes non-empty bins across all partitions.

    Returns that bin count, the index of the bound and the inclusive threshold for the left side.
    """
    order = sort_keys.argsort(kind="stable")
    num_partitions = bounds[-1] - bounds[0]
    cumulative_cost = costs[order].cumsum()
    left_partitions = bounds[1:-1] - bounds[0]
    thresholds = sort_keys[
        order[
            np.searchsorted(
                cumulative_cost, cumulative_cost[-1] * left_partitions / num_partitions
            )
        ]
    ]
    is_occupied = np.zeros((len(bounds) - 1, global_bins.max() + 1), bool)
    is_occupied[np.searchsorted(thresholds, sort_keys)[:, None], global_bins] = True
    left_bins, right_bins = (
        np.logical_or.accumulate(mask).sum(axis=1)[:-1]
        for mask in (is_occupied, is_occupied[::-1])
    )
    total_bins = (
        left_partitions * left_bins
        + (num_partitions - left_partitions) * right_bins[::-1]
    )
    return total_bins.min(), total_bins.argmin() + 1, thresholds[total_bins.argmin()]
