"""Choose join and aggregation strategies from measured sizes to handle hot keys and large lookup tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from wayrank import settings
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

_FIELD_BYTES = 16


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if there are few enough to inline in a query plan; otherwise return None."""
    max_rows = settings.MAX_INLINE_VALUES.get(df.sparkSession)
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, and add a broadcast hint only if its measured size allows.

    Larger lookups use a shuffle join, which lets adaptive query execution (AQE) split the skewed
    partitions of hot keys.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast threshold."""
    size_bytes = (
        df.selectExpr(f"sum({' + '.join(map(_byte_size_sql, df.schema))})").first()[0]
        or 0
    )
    return size_bytes <= settings.MAX_BROADCAST_BYTES.get(df.sparkSession)


def _byte_size_sql(column: StructField) -> str:
    if isinstance(column.dataType, (StringType, BinaryType)):
        value_sql = f"`{column.name}`"
    elif isinstance(column.dataType, AtomicType):
        return f"{_FIELD_BYTES}L"
    else:
        value_sql = f"to_json(`{column.name}`)"
    return f"{_FIELD_BYTES}L + coalesce(octet_length({value_sql}), 0)"


@dataclass(frozen=True)
class SkewStats:
    """A DataFrame's total row count, its hot keys, and the number of rows with those keys."""

    rows: int
    hot_rows: int
    hot_keys: DataFrame


def compute_skew_stats(key_counts_df: DataFrame, key: str) -> SkewStats:
    """Compute skew statistics from the row ``count`` per key.

    Regular keys are collapsed into one group, so a single small result provides all the statistics.
    """
    is_hot = F.col("count") > settings.MAX_GROUP_ROWS.get(key_counts_df.sparkSession)
    row_count = F.sum("count").alias("count")
    summary_df = key_counts_df.groupBy(
        is_hot.alias("_hot"), F.when(is_hot, F.col(key)).alias(key)
    ).agg(row_count)
    totals = collect_if_small(summary_df)
    if totals is None:
        summary_df = materialize(summary_df)
        totals = summary_df.groupBy("_hot").agg(row_count).collect()
    else:
        summary_df = create_literal_df(
            key_counts_df.sparkSession, totals, summary_df.schema
        )
    return SkewStats(
        rows=sum(total["count"] for total in totals),
        hot_rows=sum(total["count"] for total in totals if total["_hot"]),
        hot_keys=summary_df.filter("_hot").select(key),
    )


def apply_by_group_size(
    df: DataFrame,
    key: str,
    regular_fn: Transform,
    hot_fn: Transform,
    weight_sql: str = "1",
    oversized: DataFrame | None = None,
) -> DataFrame:
    """Apply ``regular_fn`` to the groups that fit in one task and ``hot_fn`` to the rest.

    Both transforms must compute the same per-group result; ``hot_fn`` must do so without collecting a group
    in one task. The key must not be null. Finding the hot keys costs one pre-aggregated pass over the key
    column, unless they are passed as ``oversized``. ``weight_sql`` is a SQL expression for each row's
    contribution to its group's size, in rows.
    """
    if oversized is None:
        max_rows = settings.MAX_GROUP_ROWS.get(df.sparkSession)
        oversized = (
            df.groupBy(key)
            .agg(F.expr(f"sum({weight_sql}) AS _rows"))
            .filter(f"_rows > {max_rows}")
            .select(key)
        )
    collected_keys = collect_if_small(oversized)
    if collected_keys is None:
        hot_keys_df = broadcast_if_small(oversized)
        regular_df = df.join(hot_keys_df, key, "left_anti")
        hot_df = df.join(hot_keys_df, key, "left_semi")
    elif collected_keys:
        is_hot = F.col(key).isin([row[key] for row in collected_keys])
        regular_df = df.filter(~is_hot)
        hot_df = df.filter(is_hot)
    else:
        return regular_fn(df)
    return regular_fn(regular_df).unionByName(hot_fn(hot_df))


def choose_task_count(spark: SparkSession, rows: int) -> int:
    """Return 1 if ``rows`` fit in one task, otherwise the required task count rounded up to a multiple of the cores."""
    required_tasks = rows / settings.MAX_TASK_ROWS.get(spark)
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else 1


def aggregate_per_key(
    df: DataFrame,
    key: str,
    aggregate_fn: Transform,
    hot_fn: Transform | None = None,
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Run a chain of aggregations whose grouping columns all include ``key``.

    Regular groups are shuffled once by the key, and the whole chain reuses that partitioning. Hot groups are
    not repartitioned, so every step pre-aggregates them before its shuffle. They use ``hot_fn`` if it is
    given. Pass precomputed ``skew_stats`` to avoid an extra pass over the data.
    """
    skew_stats = skew_stats or compute_skew_stats(df.groupBy(key).count(), key)
    num_partitions = choose_task_count(df.sparkSession, skew_stats.rows)

    def aggregate_regular_groups(rows: DataFrame) -> DataFrame:
        # AQE sizes partitions by compressed bytes and never adds any, so set the partition count explicitly.
        return aggregate_fn(
            rows.repartition(num_partitions, key)
            if num_partitions > 1
            else rows.repartition(key)
        )

    return apply_by_group_size(
        df,
        key,
        aggregate_regular_groups,
        hot_fn or aggregate_fn,
        oversized=skew_stats.hot_keys,
    )
