"""Feature binning, which quantizes each feature to one byte for histogram-based split finding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayrank.functions.arrow import to_lists, to_matrix

MAX_BINS = 256

_SKETCH_ACCURACY = 10_000
_LOWEST_VALUES_SCHEMA = "feature bigint, lowest array<double>"

# Small enough for the rows' statistics to stay in the CPU cache while they are summed.
_ROWS_PER_CHUNK = 2_040
_ROWS_PER_PRODUCT = 136

# Above this fraction of the rows, a bin is summed faster by a matrix product than by scatter-add.
DENSITY_THRESHOLD = 1 / 40

# Sample size for estimating which bins are dense. A poor estimate affects speed, not the result.
_ESTIMATE_SAMPLE_ROWS = 256


@dataclass(frozen=True)
class Bins:
    """``edges[f]`` holds the inclusive upper edges of feature f's bins, excluding the last bin."""

    edges: list[np.ndarray]

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def encode(self, features: pa.Array) -> np.ndarray:
        """Return the bin index of each value."""
        columns = np.nan_to_num(to_matrix(features).astype(np.float64)).T
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, columns)], axis=1
        ).astype(np.uint8)

    def encoded(self, features: str) -> Column:
        """Encode a column of vectors as bin indices, one byte per feature."""

        @F.arrow_udf("binary")
        def encode(vectors: pa.Array) -> pa.Array:
            buffers = [None, pa.py_buffer(self.encode(vectors).tobytes())]
            return pa.Array.from_buffers(
                pa.binary(len(self.edges)), len(vectors), buffers
            ).cast(pa.binary())

        return encode(features)


def bin_matrix(encoded: pa.Array) -> np.ndarray:
    """Decode a non-empty column of encoded bins into a matrix with one row per element."""
    return np.frombuffer(b"".join(encoded.to_numpy(False)), np.uint8).reshape(
        len(encoded), -1
    )


def fit_bins(points: DataFrame, most: int) -> Bins:
    """Fit up to ``most`` bins per feature: one per distinct value if possible, otherwise by quantiles of all rows.

    A value that spans several quantiles also gets an edge just below it, so rare values never share its bin.
    """
    if not 2 <= most <= MAX_BINS:
        raise ValueError(f"a feature can have from 2 to {MAX_BINS} bins, not {most}")
    partials_df = points.select("features").mapInArrow(
        lambda batches: _lowest_values(batches, most + 1), _LOWEST_VALUES_SCHEMA
    )
    rank = F.expr("dense_rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST)")
    exploded_df = partials_df.selectExpr("feature", "explode_outer(lowest) AS x")
    lowest_df = exploded_df.withColumn("place", rank).filter(f"place <= {most + 1}")
    values_by_feature = dict(
        lowest_df.groupBy("feature").agg(F.collect_set("x")).collect()
    )
    edges = {
        feature: np.unique(values)[:-1]
        for feature, values in values_by_feature.items()
        if len(values) <= most
    }
    for feature, quantiles in _quantiles(
        points, sorted(values_by_feature.keys() - edges.keys()), most
    ):
        cut_points, counts = np.unique(np.nan_to_num(quantiles), return_counts=True)
        edges[feature] = np.union1d(
            cut_points, np.nextafter(cut_points[counts > 1], -np.inf)
        )
    return Bins([edges[feature] for feature in sorted(edges)])


def _lowest_values(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's ``most`` lowest distinct values in a partition, to detect low-cardinality features."""
    lowest = {}
    for batch in filter(len, batches):
        x = np.nan_to_num(to_matrix(batch["features"]).astype(np.float64))
        valid_mask = (
            batch["features"].flatten().is_valid().to_numpy(False).reshape(x.shape)
        )
        for feature, (column, is_valid) in enumerate(zip(x.T, valid_mask.T)):
            lowest[feature] = np.union1d(lowest.get(feature, []), column[is_valid])[
                :most
            ]
    for feature, values in lowest.items():
        # Adding zero normalizes -0.0 to 0.0.
        yield pa.record_batch(
            {"feature": [feature], "lowest": to_lists(values[None] + 0.0)}
        )


def _quantiles(
    points: DataFrame, features: list[int], parts: int
) -> list[tuple[int, list[float]]]:
    """For each given feature, compute the approximate quantiles that split all rows into ``parts`` equal buckets."""
    if not features:
        return []
    feature_exprs = ", ".join(
        f"nanvl(double(features[{feature}]), 0)" for feature in features
    )
    exploded_df = points.selectExpr(
        f"posexplode(array({feature_exprs})) AS (position, x)"
    )
    percentiles = ", ".join(f"{step / parts}D" for step in range(1, parts))
    quantiles_df = exploded_df.groupBy("position").agg(
        F.expr(f"percentile_approx(x, array({percentiles}), {_SKETCH_ACCURACY})")
    )
    return [
        (features[position], quantiles)
        for position, quantiles in quantiles_df.collect()
    ]


def histogram(
    x: np.ndarray, bins_per_feature: np.ndarray, stats: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum each column of ``stats`` over the selected ``rows``, per feature and bin of the binned matrix ``x``.

    The result has one column per bin, ordered by feature according to ``bins_per_feature``. Its last row holds counts.
    Statistics come in pairs, which are added in one step as complex numbers. An unpaired last column gives each
    row's multiplicity. A feature's most frequent bin is derived by subtracting its other bins from the total.
    """
    has_counts = stats.shape[1] % 2
    num_paired = stats.shape[1] - has_counts
    hist = np.zeros((num_paired + 1, bins_per_feature.sum()))
    if not len(rows):
        return hist
    offsets = np.cumsum(bins_per_feature) - bins_per_feature
    bin_to_feature = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
    sample = x.take(rows[:: len(rows) // _ESTIMATE_SAMPLE_ROWS + 1], axis=0)
    bin_freqs = np.bincount((sample + offsets).ravel(), minlength=len(bin_to_feature))
    mode_bins = np.maximum.reduceat(
        bin_freqs * len(bin_freqs) + np.arange(len(bin_freqs)), offsets
    ) % len(bin_freqs)
    is_sparse = bin_freqs <= DENSITY_THRESHOLD * len(sample)
    is_dense = ~is_sparse
    is_sparse[mode_bins] = is_dense[mode_bins] = False
    dense_bins = np.flatnonzero(is_dense)
    dense_features = bin_to_feature[is_dense]
    dense_local_bins = (dense_bins - offsets[dense_features]).astype(np.uint8)[:, None]
    sparse_features = np.flatnonzero(np.logical_or.reduceat(is_sparse, offsets))

    sparse_sums = np.zeros((num_paired // 2, len(bin_freqs)), complex)
    dense_sums = np.zeros((len(dense_bins), stats.shape[1]))
    totals = np.zeros(stats.shape[1])
    ones = np.ones(_ROWS_PER_CHUNK)
    for chunk_start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = rows[chunk_start : chunk_start + _ROWS_PER_CHUNK]
        bins = x.take(chunk, axis=0).T.copy()
        chunk_stats = stats.take(chunk, axis=0)
        in_bin = bins.take(dense_features, axis=0) == dense_local_bins
        if not has_counts:
            hist[-1, dense_bins] += np.bitwise_count(np.packbits(in_bin, axis=1)).sum(
                axis=1
            )
        for block_start in range(0, len(chunk), _ROWS_PER_PRODUCT):
            block = slice(block_start, block_start + _ROWS_PER_PRODUCT)
            dense_sums += (
                in_bin[:, block].view(np.uint8).astype(np.float64) @ chunk_stats[block]
            )

        global_bins = bins[sparse_features].astype(np.intp)
        pairs = chunk_stats[:, :num_paired].view(complex).T.copy()
        global_bins += offsets[sparse_features, None]
        sparse_idx = np.flatnonzero(is_sparse.take(global_bins, mode="wrap"))
        sparse_bins = global_bins.take(sparse_idx)
        sparse_rows = sparse_idx - sparse_idx // len(chunk) * len(chunk)
        hist[-1] += np.bincount(
            sparse_bins,
            chunk_stats[:, -1].take(sparse_rows) if has_counts else None,
            len(bin_freqs),
        )
        for sums, pair in zip(sparse_sums, pairs):
            np.add.at(sums, sparse_bins, pair.take(sparse_rows, mode="wrap"))
        totals += ones[: len(chunk_stats)] @ chunk_stats
    hist[:-1:2], hist[1::2] = sparse_sums.real, sparse_sums.imag
    hist[: stats.shape[1], dense_bins] = dense_sums.T
    totals_with_count = totals if has_counts else np.append(totals, len(rows))
    hist[:, mode_bins] = totals_with_count[:, None] - np.add.reduceat(
        hist, offsets, axis=1
    )
    return hist


def to_sparse_histogram(
    hist: np.ndarray,
    col_idx: np.ndarray | None = None,
    bin_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return a histogram's non-empty bins, with their ids as the first row. Each bin's sums are contiguous in memory.

    If ``hist`` doesn't have a column for every bin, ``col_idx`` gives the column for each of ``bin_ids``.
    """
    if col_idx is None:
        col_idx = bin_ids = np.arange(hist.shape[1])
    non_empty = np.flatnonzero(hist[-1].take(col_idx))
    sparse_hist = np.empty((len(hist) + 1, len(non_empty)), order="F")
    sparse_hist[0], sparse_hist[1:] = bin_ids[non_empty], hist[:, col_idx[non_empty]]
    return sparse_hist


def merge_histograms(parts: list[np.ndarray], bins: int) -> np.ndarray:
    """Sum partial histograms over ``bins`` bins. Inputs and result use the ``to_sparse_histogram`` format."""
    if len(parts) == 1:
        return parts[0]
    merged = np.zeros((bins, len(parts[0])))
    for part in parts:
        merged[part[0].astype(np.intp)] += part.T
    merged[:, 0] = np.arange(bins)
    return merged.compress(merged[:, -1] > 0, axis=0).T
