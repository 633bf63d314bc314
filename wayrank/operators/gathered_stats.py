"""Single-pass session statistics over value counts partitioned by user."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wayrank.operators.session_stats import (
    DISTINCT_COUNTS,
    INTENT_FILTERS,
    MISSING,
    MODE_COLUMNS,
    SESSION_STATS,
)
from wayrank.schemas import DOUBLE, LONG, TEXT, struct

STAT_TYPES = {
    **dict.fromkeys(SESSION_STATS, DOUBLE),
    **dict.fromkeys(("session_count", *DISTINCT_COUNTS, *INTENT_FILTERS), LONG),
    **dict.fromkeys(MODE_COLUMNS, TEXT),
}


def compute_partition_stats(counts: DataFrame, least: str) -> DataFrame:
    """Compute the same statistics as ``compute_stats_from_counts``, plus the per-user minimum of column ``least``.

    All of a user's counts must be in the same partition, and each partition must fit in memory.
    """
    schema = struct(
        user_id=TEXT, **STAT_TYPES, **{least: counts.schema[least].dataType}
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return
        rows = pa.Table.from_batches(non_empty_batches)
        users = rows.group_by("user_id", use_threads=False).aggregate([(least, "min")])
        rows = rows.append_column(
            "user", pc.index_in(rows["user_id"], users["user_id"])
        )
        stats = {"user_id": users["user_id"], least: users[f"{least}_min"]}
        stats |= _compute_time_stats(rows) | _compute_text_stats(rows, len(users))
        yield from pa.table({name: stats[name] for name in schema.names}).to_batches()

    return counts.mapInArrow(aggregate_partition, schema)


def _filter_facet(rows: pa.Table, facet: str, column: str) -> pa.Table:
    return rows.select(["user", column, "count"]).filter(pc.equal(rows["facet"], facet))


def _compute_time_stats(rows: pa.Table) -> dict[str, np.ndarray]:
    """Compute elapsed-time statistics per user. Every event has a seconds value, so no user's group is empty."""
    seconds = _filter_facet(rows, "seconds", "value").sort_by(
        [("user", "ascending"), ("value", "ascending")]
    )
    user_indices, values, counts = (column.to_numpy() for column in seconds.columns)
    group_starts = np.flatnonzero(np.diff(user_indices, prepend=-1))
    event_counts = np.add.reduceat(counts, group_starts)
    total_secs = np.add.reduceat(values * counts, group_starts)
    mean_secs = total_secs / event_counts
    offsets = event_counts.cumsum() - event_counts
    median_low, median_high = (
        values[np.searchsorted(counts.cumsum(), offsets + n // 2, "right")]
        for n in (event_counts - 1, event_counts)
    )
    sum_squared_deviations = np.add.reduceat(
        counts * (values - mean_secs[user_indices]) ** 2, group_starts
    )
    return {
        "session_count": event_counts,
        "total_secs": total_secs,
        "mean_secs": mean_secs,
        "median_secs": np.where(
            median_low == median_high, median_low, median_low / 2 + median_high / 2
        ),
        "max_secs": np.maximum.reduceat(values, group_starts),
        "std_secs": np.sqrt(sum_squared_deviations / np.maximum(event_counts - 1, 1)),
    }


def _compute_text_stats(
    rows: pa.Table, num_users: int
) -> dict[str, np.ndarray | pa.Array]:
    facets = {
        column: _filter_facet(rows, column, "text")
        for column in DISTINCT_COUNTS.values()
    }
    stats = {}
    for name, column in DISTINCT_COUNTS.items():
        stats[name] = np.bincount(
            facets[column]["user"].to_numpy(), minlength=num_users
        )
    for name, (column, values) in INTENT_FILTERS.items():
        matches = facets[column].filter(
            pc.is_in(facets[column]["text"], pa.array(values))
        )
        stats[name] = np.bincount(
            matches["user"].to_numpy(), matches["count"].to_numpy(), num_users
        ).astype(np.int64)
    for name, column in MODE_COLUMNS.items():
        ranked = facets[column].sort_by(
            [("user", "ascending"), ("count", "descending"), ("text", "ascending")]
        )
        mode_indices = pc.index_in(
            np.arange(num_users, dtype=np.int32), ranked["user"].combine_chunks()
        )
        stats[name] = (
            ranked["text"].combine_chunks().take(mode_indices).fill_null(MISSING)
        )
    return stats
