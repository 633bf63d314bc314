"""Exact, linearly interpolated quantiles over groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayrank.functions.sql import exprs
from wayrank.operators.ordering import add_range_partitioned_total
from wayrank.operators.skew import broadcast_if_small, apply_by_group_size


def exact_quantiles(
    df: DataFrame, key: str, value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key that has a non-null value, with one column per named quantile."""
    counts_df = (
        df.select(key, value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(key, "value")
        .count()
    )
    return quantiles_from_counts(counts_df, key, quantiles)


def quantiles_from_counts(
    counts_df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from the pre-aggregated ``count`` of each distinct ``value`` per key.

    Spark's ``percentile`` holds a group's distinct values in memory, so high-cardinality groups use
    running totals instead.
    """

    def compute_in_memory(df: DataFrame) -> DataFrame:
        percentile_exprs = (
            f"percentile(value, {q}D, `count`) AS {name}"
            for name, q in quantiles.items()
        )
        return df.groupBy(key).agg(*exprs(*percentile_exprs))

    return apply_by_group_size(
        counts_df,
        key,
        compute_in_memory,
        lambda df: _quantiles_from_running_totals(df, key, quantiles),
    )


def exact_median(df: DataFrame, value: Column) -> float | None:
    """Return the median of the non-null values across the DataFrame, or None if there are none."""
    row = exact_quantiles(
        df.withColumn("_all", F.lit(True)), "_all", value, {"median": 0.5}
    ).first()
    return row["median"] if row else None


def _quantiles_from_running_totals(
    counts_df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Map each distinct value to its range of sorted positions, then interpolate at each quantile's position."""
    group_sizes_df = broadcast_if_small(
        counts_df.groupBy(key).agg(F.expr("sum(`count`) - 1 AS last_position"))
    )
    cumulative_df = add_range_partitioned_total(
        counts_df, "upto", ["value"], [key], "count"
    ).join(group_sizes_df, key)

    def value_at_sql(position: str) -> str:
        return (
            f"max(value) FILTER (WHERE {position} BETWEEN upto - `count` AND upto - 1)"
        )

    def quantile_sql(name: str, q: float) -> str:
        lower = value_at_sql(f"floor({q}D * last_position)")
        upper = value_at_sql(f"ceil({q}D * last_position)")
        fraction = f"max({q}D * last_position % 1)"
        return f"double(if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})) AS {name}"

    return cumulative_df.groupBy(key).agg(
        *exprs(*(quantile_sql(name, q) for name, q in quantiles.items()))
    )
