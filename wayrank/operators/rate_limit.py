"""Replay the service's rate limit over the request history."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayrank.functions.sql import exprs
from wayrank.operators.ordering import add_range_partitioned_total
from wayrank.operators.skew import broadcast_if_small, apply_by_group_size
from wayrank.schemas import LONG, TIME, struct
from wayrank.sources.workspace import materialize

_POSITION_KEY = ["ip_address", "position"]
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@dataclass(frozen=True)
class Quota:
    """The maximum number of requests per IP address within a window."""

    requests: int = 100
    minutes: int = 15

    @property
    def window(self) -> str:
        """The window's length as a SQL interval."""
        return f"INTERVAL '{self.minutes}' MINUTE"

    def clock_window(self, time_column: str) -> Column:
        """Return the start of the epoch-aligned tumbling window that contains ``time_column``."""
        epoch_seconds = (
            f"CAST(CAST({time_column} - {_EPOCH} AS INTERVAL SECOND) AS decimal(24, 6))"
        )
        return F.expr(
            f"{time_column} - make_dt_interval(0, 0, 0, pmod({epoch_seconds}, {60 * self.minutes}))"
        )


SERVICE_QUOTA = Quota()


def filter_requests_with_ip(requests_df: DataFrame) -> DataFrame:
    """Select the id, IP address and timestamp of requests with a non-null IP address. Duplicates are kept."""
    return requests_df.filter("ip_address IS NOT NULL").select(
        "request_id", "ip_address", "received_at"
    )


def count_requests_per_window(
    requests_df: DataFrame, quota: Quota = SERVICE_QUOTA
) -> DataFrame:
    """Count already deduplicated requests per IP address and tumbling window, with the excess over the quota."""
    return (
        requests_df.groupBy(
            "ip_address", quota.clock_window("received_at").alias("window_start")
        )
        .count()
        .selectExpr(
            "ip_address",
            "window_start",
            f"window_start + {quota.window} AS window_end",
            "`count` AS requests",
            f"greatest(`count` - {quota.requests}, 0) AS excess",
        )
    )


def apply_rate_limit(requests_df: DataFrame, quota: Quota = SERVICE_QUOTA) -> DataFrame:
    """Return each request's window start, its sequence number in that window, and whether it was allowed.

    A window starts at an IP address's first request, and again at its first request after a window expires.
    Each window therefore depends on all earlier ones, which no window function can express.
    """
    numbered_df = apply_by_group_size(
        filter_requests_with_ip(requests_df),
        "ip_address",
        lambda df: _assign_windows_sequentially(df, quota),
        lambda df: _assign_windows_distributed(df, quota),
    )
    return numbered_df.withColumn("allowed", F.col("hit_no") <= quota.requests)


def _assign_windows_sequentially(requests_df: DataFrame, quota: Quota) -> DataFrame:
    """Assign windows for regular IP addresses with one shuffle, a sort and a scan tracking only the current window."""
    window_micros = quota.minutes * 60_000_000

    def assign_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_ip, window_start, hit_no = None, 0, 0
        for batch in batches:
            window_starts, hit_numbers = [], []
            timestamps = batch["received_at"].cast(pa.int64()).to_numpy().tolist()
            for ip_address, timestamp in zip(
                batch["ip_address"].to_numpy(zero_copy_only=False), timestamps
            ):
                if (
                    ip_address != current_ip
                    or timestamp >= window_start + window_micros
                ):
                    current_ip = ip_address
                    window_start = timestamp
                    hit_no = 0
                hit_no += 1
                window_starts.append(window_start)
                hit_numbers.append(hit_no)
            windowed_batch = batch.append_column(
                "window_start", pa.array(window_starts, batch["received_at"].type)
            )
            yield windowed_batch.append_column(
                "hit_no", pa.array(hit_numbers, pa.int64())
            )

    sorted_df = (
        requests_df.repartition("ip_address")
        .distinct()
        .sortWithinPartitions("ip_address", "received_at", "request_id")
    )
    return sorted_df.mapInArrow(
        assign_windows,
        StructType([*requests_df.schema, *struct(window_start=TIME, hit_no=LONG)]),
    )


def _assign_windows_distributed(requests_df: DataFrame, quota: Quota) -> DataFrame:
    """Assign windows for IP addresses with any number of requests.

    Each rate limit window overlaps up to two tumbling windows, which serve as join keys to its requests.
    """
    links_df = materialize(_build_successor_links(requests_df.distinct(), quota))
    windows_df = (
        links_df.join(_find_window_starts(links_df), _POSITION_KEY, "left_semi")
        .withColumn("slot", quota.clock_window("received_at"))
        .selectExpr(
            "ip_address",
            f"explode(array(slot, slot + {quota.window})) AS slot",
            "received_at AS window_start",
            "position AS opens",
            "successor AS closes",
        )
    )
    return (
        links_df.withColumn("slot", quota.clock_window("received_at"))
        .join(broadcast_if_small(windows_df), ["ip_address", "slot"])
        .filter("position >= opens AND position < closes")
        .selectExpr(
            "request_id",
            "ip_address",
            "received_at",
            "window_start",
            "position - opens + 1 AS hit_no",
        )
    )


def _build_successor_links(requests_df: DataFrame, quota: Quota) -> DataFrame:
    """Add each request's ``position`` and ``successor``, where the next window would start if it started one.

    A zero-weight marker row is added at the end of each candidate window. The running total at that marker
    counts the preceding requests, which gives the successor's position.
    """
    boundaries_df = requests_df.selectExpr(
        "*",
        f"stack(2, received_at, 1, received_at + {quota.window}, 0) AS (moment, weight)",
    )
    return (
        add_range_partitioned_total(
            boundaries_df,
            "so_far",
            ["moment", "weight", "request_id"],
            ["ip_address"],
            "weight",
        )
        .groupBy(*requests_df.columns)
        .agg(*exprs("min(so_far) AS position", "max(so_far) + 1 AS successor"))
    )


def _find_window_starts(links_df: DataFrame) -> DataFrame:
    """Find the positions reachable from each IP address's first request, using pointer doubling.

    Each iteration doubles both the number of known window starts and the number of windows a link spans, so
    a year of consecutive windows takes 16 iterations. Unreachable links are pruned along the way.
    """
    starts_df = links_df.filter("position = 1").select(*_POSITION_KEY)
    pointers_df = links_df.select(*_POSITION_KEY, "successor")
    while not pointers_df.isEmpty():
        reached_df = pointers_df.join(starts_df, _POSITION_KEY, "left_semi").selectExpr(
            "ip_address", "successor AS position"
        )
        starts_df = materialize(starts_df.union(reached_df).distinct())
        pruned_df = pointers_df.join(
            starts_df.union(pointers_df.select("ip_address", "successor")).distinct(),
            _POSITION_KEY,
            "left_semi",
        )
        next_hop_df = pointers_df.selectExpr(
            "ip_address", "position AS successor", "successor AS beyond"
        )
        pointers_df = materialize(
            pruned_df.join(next_hop_df, ["ip_address", "successor"]).selectExpr(
                *_POSITION_KEY, "beyond AS successor"
            )
        )
    return starts_df
