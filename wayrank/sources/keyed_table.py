"""A Parquet table that supports atomic, idempotent upserts by key."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayrank.sources import editions
from wayrank.sources.tables import create_literal_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each upsert publishes a delta of the changed keys, so its cost scales with its size.

    Versions are compacted in tiers: with a fan-out (``fan``) of 8, every 8th version also merges the previous
    7 changes, every 64th the previous 63, and so on. Write and read amplification are therefore logarithmic
    in the number of changes. All rows for a key are replaced together.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: tuple[str, ...]
    fan: int = 8

    def read(self) -> DataFrame:
        return self._merged([], since=0)

    def has(self, change_id: str) -> bool:
        """Return whether ``change_id`` has already been committed."""
        return any(
            editions.iter_published_versions(self.spark, self.location, change_id)
        )

    def upsert(self, rows: DataFrame, change_id: str) -> None:
        """Atomically upsert ``rows`` by key. This is a no-op if ``change_id`` has already been committed."""
        if self.has(change_id):
            return
        with editions.publishing(self.spark, self.location, change_id) as version:
            compaction_span = 1
            while version.number % (compaction_span * self.fan) == 0:
                compaction_span *= self.fan
            version.manifest["since"] = since = version.number - compaction_span
            self._merged([rows.select(*self.schema.names)], since).write.parquet(
                version.part("rows")
            )

    def _merged(self, pending_dfs: list[DataFrame], since: int) -> DataFrame:
        """Return the latest rows for each key across ``pending_dfs`` and the versions after ``since``."""
        layers, up_to = list(pending_dfs), None
        while (
            version := next(
                editions.iter_published_versions(
                    self.spark, self.location, up_to=up_to
                ),
                None,
            )
        ) is not None:
            if version.number <= since:
                break
            layers.append(
                self.spark.read.schema(self.schema).parquet(version.part("rows"))
            )
            up_to = version.manifest["since"]
        *delta_dfs, base_df = layers or [create_literal_df(self.spark, [], self.schema)]
        if not delta_dfs:
            return base_df

        updates_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(age)) for age, df in enumerate(delta_dfs)),
        )
        recency_rank = F.rank().over(Window.partitionBy(*self.key).orderBy("_age"))
        latest_df = (
            updates_df.withColumn("_recency", recency_rank)
            .filter("_recency = 1")
            .drop("_age", "_recency")
        )
        return latest_df.unionByName(
            base_df.join(updates_df.select(*self.key), list(self.key), "left_anti")
        )
