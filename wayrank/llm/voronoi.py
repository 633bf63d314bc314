"""Voronoi partitioning under the Jaccard distance, used inside tasks by the similarity join.

Each set is a *query* in exactly one region, that of its nearest pivot. It is replicated as a *candidate* to every
region where the triangle inequality can't rule out a query within the join radius. Every matching pair is
therefore compared once in each direction, however deeply regions are split.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

NUM_PIVOTS = 8

# Splitting a region is worthwhile only if its subregions compare at most this fraction of its pairs.
MAX_SPLIT_COST_RATIO = 0.7

_LEAF_PAIRS = 256
_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the size of the intersection of each left set with each right set."""
    sets = [*left, *right]
    set_idx = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(members) for members in sets]
    )
    codes, uniques = pd.factorize(np.concatenate(sets))
    on_side = np.zeros((2, len(uniques)), bool)
    right_start = np.searchsorted(set_idx, len(left))
    on_side[0, codes[:right_start]] = on_side[1, codes[right_start:]] = True
    is_shared = on_side.all(axis=0)
    shared_idx = np.flatnonzero(is_shared[codes])
    set_idx = set_idx[shared_idx]
    col_idx = (np.cumsum(is_shared) - 1)[codes[shared_idx]]
    num_cols = int(is_shared.sum())

    counts = np.zeros((len(left), len(right)), np.int64)
    block_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, num_cols, block_size):
        in_block = np.flatnonzero((col_idx >= start) & (col_idx < start + block_size))
        incidence = np.zeros((len(sets), min(block_size, num_cols - start)), np.float32)
        incidence[set_idx[in_block], col_idx[in_block] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def jaccard_distances(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the Jaccard distance from each set to each pivot."""
    intersections = intersection_sizes(sets, pivots)
    return 1 - intersections / (
        np.add.outer([*map(len, sets)], [*map(len, pivots)]) - intersections
    )


def in_core(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], radius: float
) -> np.ndarray:
    """Return a mask of the sets within half the radius of the centre, and thus within the radius of each other.

    The centre consists of the shingles in a majority of pivots. For near-duplicates, that is the unedited text.
    """
    shingles, counts = np.unique(np.concatenate(list(pivots)), return_counts=True)
    return (
        jaccard_distances(sets, [shingles[2 * counts > len(pivots)]])[:, 0]
        <= radius / 2 - _ROUNDING_TOLERANCE
    )


def assign_regions(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's query region, and a boolean matrix of the regions in which it is a candidate.

    Unrelated sets are at distance 1 from every pivot, so they would lie on every boundary. Pivots therefore have
    a distance cutoff, and a final overflow region takes the sets that are beyond it for all pivots.
    """
    distances = jaccard_distances(sets, pivots)
    min_distance = distances.min(axis=1)
    cutoff = (1 - radius) * 2 / 3
    query_regions = np.where(
        min_distance <= cutoff, distances.argmin(axis=1), len(pivots)
    )
    max_distance = (
        np.minimum(min_distance + 2 * radius, cutoff + radius) + _ROUNDING_TOLERANCE
    )
    return query_regions, np.column_stack(
        [
            distances <= max_distance[:, None],
            min_distance >= cutoff - radius - _ROUNDING_TOLERANCE,
        ]
    )


def leaves(
    sets: np.ndarray, queries: np.ndarray, candidates: np.ndarray, radius: float
) -> Iterator[tuple]:
    """Recursively split a region while worthwhile. Yield each leaf's queries and candidates as indices into ``sets``."""
    num_pairs = len(queries) * len(candidates)
    if num_pairs > _LEAF_PAIRS:
        members = np.union1d(queries, candidates)
        pivots = queries[:: -(-len(queries) // NUM_PIVOTS)]
        query_regions, is_candidate = assign_regions(
            sets[members], sets[pivots], radius
        )
        query_regions, is_candidate = (
            query_regions[members.searchsorted(queries)],
            is_candidate[members.searchsorted(candidates)],
        )
        subregions = [
            (queries[query_regions == region], candidates[is_candidate[:, region]])
            for region in np.unique(query_regions)
        ]
        if (
            sum(
                len(sub_queries) * len(sub_candidates)
                for sub_queries, sub_candidates in subregions
            )
            <= MAX_SPLIT_COST_RATIO * num_pairs
        ):
            for subregion in subregions:
                yield from leaves(sets, *subregion, radius)
            return
    if num_pairs:
        yield queries, candidates
