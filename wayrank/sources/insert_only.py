"""Insert-only partitioned Parquet tables. Existing keys are skipped, so writes are idempotent."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayrank.operators.skew import broadcast_if_small
from wayrank.sources import storage
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize


@dataclass(frozen=True)
class InsertOnlyTable:
    """A single-writer, insert-only table. The rows of each write must be unique by ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition: str

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def insert_absent(self, rows: DataFrame, existing_df: DataFrame | None) -> None:
        """Append rows whose key is not in ``existing_df``, the subset of the table that could contain them."""
        new_df = rows.select(*self.schema.names)
        if existing_df is not None:
            new_df = materialize(new_df)
            join_key = F.struct(*self.key)
            incoming_keys_df = broadcast_if_small(new_df.select(join_key.alias("_key")))
            matched_keys_df = existing_df.select(join_key.alias("_key")).join(
                incoming_keys_df, "_key", "left_semi"
            )
            new_df = new_df.join(
                matched_keys_df, join_key == F.col("_key"), "left_anti"
            )
        new_df.hint("rebalance", self.partition).write.mode("append").partitionBy(
            self.partition
        ).parquet(self.path)

    def insert_batch(self, rows: DataFrame, batch_name: str) -> None:
        """Append a micro-batch from an already deduplicated stream. Replaying it completes a partial write.

        Each batch is written to its own directory, so no other batch is read or listed.
        """
        batch_table = replace(self, path=f"{self.path}/batch={batch_name}")
        batch_table.insert_absent(
            rows,
            (
                batch_table.read()
                if storage.exists(self.spark, batch_table.path)
                else None
            ),
        )
