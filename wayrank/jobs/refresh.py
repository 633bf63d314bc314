"""Incrementally update per-user session statistics as event batches (deliveries) arrive.

Exact medians, modes and distinct counts cannot be updated from their previous values, so the store keeps
per-user value counts for each delivery, sorted by user. A new delivery re-aggregates the counts of the affected
users. If there are few, the filter is pushed down to the files; otherwise the stored counts are fully scanned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayrank.operators.gathered_stats import STAT_TYPES, compute_partition_stats
from wayrank.operators.session_stats import (
    VALUE_COUNT_KEYS,
    count_values,
    compute_stats_from_counts,
)
from wayrank.operators.skew import (
    aggregate_per_key,
    broadcast_if_small,
    collect_if_small,
)
from wayrank.schemas import DOUBLE, LONG, TEXT, struct
from wayrank.sources import editions
from wayrank.sources.inputs import read_events
from wayrank.sources.keyed_table import KeyedTable
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize, releasing_checkpoints

_STORED_COUNTS_SCHEMA = struct(
    user_id=TEXT,
    facet=TEXT,
    text=TEXT,
    value=DOUBLE,
    count=LONG,
    delivery=TEXT,
    turn=LONG,
)
_STORED_STATS_SCHEMA = struct(
    user_id=TEXT, **STAT_TYPES, first_delivery=TEXT, last_delivery=TEXT
)


class SessionStatsStore:
    """Statistics over all merged deliveries, with each user's ``first_delivery`` and ``last_delivery``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._counts = f"{location}/counts"
        self._stats = KeyedTable(
            spark, f"{location}/stats", _STORED_STATS_SCHEMA, ("user_id",)
        )

    def read(self) -> DataFrame:
        return self._stats.read()

    def merge(self, events: DataFrame, delivery: str) -> None:
        """Merge the named delivery into the store. Idempotent, and safe to retry after a failure."""
        if self._stats.has(delivery):
            return
        if not any(
            editions.iter_published_versions(self._spark, self._counts, delivery)
        ):
            with editions.publishing(self._spark, self._counts, delivery) as version:
                lineage_cols = {
                    "delivery": F.lit(delivery),
                    "turn": F.lit(version.number).cast("long"),
                }
                count_values(events).orderBy(*VALUE_COUNT_KEYS).withColumns(
                    lineage_cols
                ).write.parquet(version.part("rows"))

        with releasing_checkpoints():
            stats = aggregate_per_key(
                self._counts_of_users_in(delivery),
                "user_id",
                _compute_regular_user_stats,
                _compute_hot_user_stats,
            )
            version_tags = [
                (version.number, version.tag)
                for version in editions.iter_published_versions(
                    self._spark, self._counts
                )
            ]
            stats = stats.join(
                F.broadcast(
                    create_literal_df(
                        self._spark, version_tags, "turn long, first_delivery string"
                    )
                ),
                "turn",
            )
            self._stats.upsert(
                stats.withColumn("last_delivery", F.lit(delivery)), delivery
            )

    def outcomes(self, delivery: str) -> DataFrame:
        """Return the statistics with each user's outcome in the latest ``delivery``: inserted, updated or kept."""
        outcome = (
            F.when(F.col("first_delivery") == delivery, "inserted")
            .when(F.col("last_delivery") == delivery, "updated")
            .otherwise("kept")
        )
        return (
            self.read()
            .withColumn("outcome", outcome)
            .drop("first_delivery", "last_delivery")
        )

    def _counts_of_users_in(self, delivery: str) -> DataFrame:
        """Return the counts from all stored deliveries for the users in ``delivery``."""
        paths = {
            version.tag: version.part("rows")
            for version in editions.iter_published_versions(self._spark, self._counts)
        }
        delivery_counts = self._spark.read.schema(_STORED_COUNTS_SCHEMA).parquet(
            paths.pop(delivery)
        )
        if not paths:
            return delivery_counts
        other_counts = self._spark.read.schema(_STORED_COUNTS_SCHEMA).parquet(
            *paths.values()
        )
        affected_users = delivery_counts.select("user_id").distinct()
        if (user_rows := collect_if_small(affected_users)) is not None:
            return delivery_counts.union(
                other_counts.filter(
                    F.col("user_id").isin([row.user_id for row in user_rows])
                )
            )
        return delivery_counts.union(
            other_counts.join(
                broadcast_if_small(affected_users), "user_id", "left_semi"
            )
        )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*VALUE_COUNT_KEYS).agg(
        F.sum("count").alias("count"), F.min("turn").alias("turn")
    )


def _compute_regular_user_stats(counts: DataFrame) -> DataFrame:
    """Compute each user's statistics and earliest version (``turn``) from counts partitioned by user."""
    return compute_partition_stats(_merge_counts(counts), least="turn")


def _compute_hot_user_stats(counts: DataFrame) -> DataFrame:
    """Compute the statistics and earliest version (``turn``) of hot users, whose counts don't fit in one task."""
    merged = materialize(_merge_counts(counts))
    return compute_stats_from_counts(merged).join(
        merged.groupBy("user_id").agg(F.min("turn").alias("turn")), "user_id"
    )


def refresh_session_stats(
    spark: SparkSession, sessions: str, delivery: str, store: str
) -> None:
    """Merge a named delivery of events into the stored per-user statistics."""
    SessionStatsStore(spark, store).merge(read_events(spark, sessions), delivery)
