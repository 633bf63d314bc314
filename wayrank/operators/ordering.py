"""Row numbers and running totals over groups of any size.

A plain window function sorts each group in a single task. Here, large groups are split into ordered slices.
Each slice is numbered independently, then offset by the total of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayrank import settings
from wayrank.operators.skew import broadcast_if_small, apply_by_group_size
from wayrank.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def add_row_number(
    df: DataFrame,
    output_column: str,
    order_by: SortOrder,
    partition_by: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or over the whole DataFrame if ``partition_by`` is None."""
    return add_running_total(df, output_column, order_by, partition_by, weight=None)


def add_running_total(
    df: DataFrame,
    output_column: str,
    order_by: SortOrder,
    partition_by: str | None,
    weight: str | None,
) -> DataFrame:
    """Add the cumulative sum of ``weight``, including the current row. ``order_by`` must not produce ties."""
    group_keys = [partition_by] if partition_by else []

    def sum_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            output_column, _cumulative_sum(group_keys, order_by, weight)
        )

    def sum_with_range_partitions(subset: DataFrame) -> DataFrame:
        return add_range_partitioned_total(
            subset, output_column, order_by, group_keys, weight
        )

    if partition_by:
        return apply_by_group_size(
            df, partition_by, sum_with_window, sum_with_range_partitions
        )
    return (
        sum_with_range_partitions(df)
        if df.count() > settings.MAX_GROUP_ROWS.get(df.sparkSession)
        else sum_with_window(df)
    )


def add_range_partitioned_total(
    df: DataFrame,
    output_column: str,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add a running total using range partitions as slices, which stay balanced even when values are clustered.

    The partitioned data is materialized because range boundaries are sampled and must be the same for both reads.
    """
    partitioned = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    partitioned = partitioned.withColumn("_slice", F.spark_partition_id())
    if weight is None:
        return add_presorted_row_number(
            partitioned, output_column, partition_by, ["_slice"]
        ).drop("_slice")
    return add_sliced_running_total(
        materialize(partitioned),
        output_column,
        order_by,
        partition_by,
        "_slice",
        weight,
    ).drop("_slice")


def add_presorted_row_number(
    df: DataFrame,
    output_column: str,
    partition_by: Sequence[str],
    slice_columns: Sequence[str],
) -> DataFrame:
    """Add row numbers without a shuffle. Each slice's rows must already be contiguous and sorted."""
    with_ids = materialize(
        df.withColumn(output_column, F.monotonically_increasing_id())
    )
    keys = [*partition_by, *slice_columns]
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*partition_by).orderBy(*slice_columns)
    )
    offsets = (
        with_ids.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), F.max(output_column).alias("_last_id"))
        .select(*keys, (cumulative_count - F.col("_last_id")).alias("_shift"))
    )
    numbered = with_ids.join(broadcast_if_small(offsets), keys).withColumn(
        output_column, F.expr(f"{output_column} + _shift")
    )
    return numbered.select(*with_ids.columns)


def add_sliced_running_total(
    df: DataFrame,
    output_column: str,
    order_by: SortOrder,
    partition_by: Sequence[str],
    slice_column: str,
    weight: str | None = None,
    group_total: str | None = None,
) -> DataFrame:
    """Add a running total (row numbers if ``weight`` is None). ``slice_column`` must be non-decreasing in sort order.

    If ``group_total`` is set, also add a column of that name with the total for each row's group.
    """
    keys = [*partition_by, slice_column]
    group_window = Window.partitionBy(*partition_by)
    preceding_slices = group_window.orderBy(slice_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(weight or F.lit(1)).alias("_total"))
        .withColumns(
            {
                "_before": F.sum("_total").over(preceding_slices),
                "_whole": F.sum("_total").over(group_window),
            }
        )
    )
    total_exprs = [
        f"{output_column} + coalesce(_before, 0) AS {output_column}",
        *([f"_whole AS {group_total}"] if group_total else []),
    ]
    with_slice_totals = df.withColumn(
        output_column, _cumulative_sum(keys, order_by, weight)
    )
    return with_slice_totals.join(offsets, keys).selectExpr(
        *(f"`{column}`" for column in df.columns), *total_exprs
    )


def _cumulative_sum(
    partition_by: Sequence[str], order_by: SortOrder, weight: str | None
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    if weight is None:
        return F.row_number().over(window).cast("long")
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
