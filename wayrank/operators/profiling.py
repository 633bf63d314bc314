"""Table profiling: missing values, duplicates, distributions and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wayrank import settings
from wayrank.domain import LABEL, LEAKAGE_COLUMNS, TOP_K
from wayrank.functions.sql import exprs
from wayrank.operators.events import flag_active_users
from wayrank.operators.ordering import add_row_number
from wayrank.operators.quality import is_missing
from wayrank.operators.quantiles import exact_quantiles
from wayrank.operators.skew import aggregate_per_key
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SUMMARY_AGGREGATES = (
    "count(x) AS row_count",
    "avg(x) AS mean",
    "stddev_samp(x) AS std",
    "min(x) AS min",
    "max(x) AS max",
)
_DESCRIBE_COLUMNS = ("feature", "row_count", "mean", "std", "min", *QUARTILES, "max")


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    null_counts_sql = ", ".join(
        f"'{field.name}', count_if({is_missing(field)})" for field in df.schema
    )
    return (
        df.selectExpr("count(*) AS all_rows", f"map({null_counts_sql}) AS missing")
        .selectExpr("all_rows", "explode(missing) AS (column_name, null_count)")
        .filter("null_count > 0")
        .selectExpr(
            "column_name", "null_count", "100D * null_count / all_rows AS null_pct"
        )
    )


def count_duplicates(keys_df: DataFrame) -> DataFrame:
    """Return a single-row summary of duplicates in ``keys_df``, comparing all columns."""
    return count_rows_per_key(keys_df).selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_keys",
        "coalesce(sum(_copies - 1), 0) AS excess",
        "count_if(_copies > 1) AS repeated_keys",
    )


def count_rows_per_key(keys_df: DataFrame) -> DataFrame:
    """Return each distinct row of ``keys_df`` with its count in ``_copies``.

    Map-side aggregation would hold a whole input split of mostly distinct rows in memory. Instead, rows are hashed
    into small buckets and shuffled unaggregated; only buckets skewed by duplicates are pre-aggregated.
    """
    num_buckets = 1 + 8 * keys_df.count() // settings.MAX_GROUP_ROWS.get(
        keys_df.sparkSession
    )
    bucketed = keys_df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*keys_df.columns), num_buckets)
    )

    def count_keys(df: DataFrame) -> DataFrame:
        return df.groupBy("_bucket", *keys_df.columns).agg(
            F.expr("count(*) AS _copies")
        )

    return aggregate_per_key(bucketed, "_bucket", count_keys).drop("_bucket")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count users per non-null value of each string column, ranked by descending count and then by value."""
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS users"))
    )
    ranked = add_row_number(
        materialize(counts), "place", [F.desc("users"), "value"], "column_name"
    )
    return ranked.selectExpr("column_name", "value", "users", "int(place) AS place")


def compute_top_label_shares(labelled: DataFrame, n: int = TOP_K) -> DataFrame:
    """Return counts and shares for the ``n`` most common labels, with the rest combined into an ``Others`` row."""
    order_by = [F.desc("users"), "label"]
    top_labels = (
        labelled.groupBy("label")
        .agg(F.expr("count(*) AS users"))
        .orderBy(*order_by)
        .limit(n)
    )
    total_users = labelled.selectExpr("count(*)").scalar()
    others = top_labels.selectExpr("coalesce(sum(users), 0) AS listed").select(
        F.lit("Others").alias("label"),
        (total_users - F.col("listed")).alias("users"),
        F.lit(n + 1).alias("place"),
    )
    ranked = top_labels.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by))
    ).unionByName(others)
    return ranked.select(
        "place", "label", "users", F.try_divide("users", total_users).alias("share")
    )


def compute_clipped_histogram(
    df: DataFrame, column: str, low: float, high: float, bins: int
) -> DataFrame:
    """Clip a column to ``low`` and ``high``, then count its values in equal-width bins over the observed range.

    Bins include their lower edge; the last bin also includes its upper edge. Empty bins are returned too.
    """
    clipped = df.filter(f"NOT {is_missing(df.schema[column])}").selectExpr(
        f"least(greatest(double(`{column}`), {low}D), {high}D) AS x"
    )
    min_value, max_value = clipped.selectExpr("min(x)", "max(x)").first()
    bin_schema = "bin int, lower_edge double, upper_edge double"
    if min_value is None:
        return create_literal_df(df.sparkSession, [], f"{bin_schema}, users bigint")
    if min_value == max_value:
        min_value, max_value = min_value - 0.5, max_value + 0.5
    edges = [min_value + i * ((max_value - min_value) / bins) for i in range(bins)] + [
        max_value
    ]
    bin_sql = " + ".join(f"int(x >= {edge!r}D)" for edge in edges[:-1])
    counts = clipped.groupBy(F.expr(f"{bin_sql} AS bin")).agg(
        F.expr("count(*) AS users")
    )
    all_bins = create_literal_df(
        df.sparkSession, zip(range(1, bins + 1), edges, edges[1:]), bin_schema
    )
    return all_bins.join(counts, "bin", "left").fillna(0, ["users"])


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    unpivoted = _unpivot_numeric_columns(df)
    quartiles = exact_quantiles(unpivoted, "feature", F.col("x"), QUARTILES)
    summary_stats = unpivoted.groupBy("feature").agg(*exprs(*_SUMMARY_AGGREGATES))
    return summary_stats.join(quartiles, "feature", "left").selectExpr(
        *_DESCRIBE_COLUMNS
    )


def approx_describe(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``describe`` in one pass. Quartiles have a relative rank error of at most 1/``accuracy``."""
    percentile_sql = (
        f"percentile_approx(x, array{tuple(QUARTILES.values())}, {accuracy})"
    )
    quartile_exprs = (
        f"{percentile_sql}[{position}] AS {name}"
        for position, name in enumerate(QUARTILES)
    )
    return (
        _unpivot_numeric_columns(df)
        .groupBy("feature")
        .agg(*exprs(*_SUMMARY_AGGREGATES, *quartile_exprs))
        .selectExpr(*_DESCRIBE_COLUMNS)
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row per column of a feature table with its type, role, row count and numeric range."""
    return df.selectExpr(f"{table_summary_sql(df)} AS described").selectExpr(
        "inline(described)"
    )


def table_summary_sql(df: DataFrame) -> str:
    """Build a SQL array of the ``summarize_table`` rows, so they can share a scan with other aggregates."""
    numeric_columns = set(get_numeric_columns(df))
    roles = {"id": "key", LABEL: "label", **dict.fromkeys(LEAKAGE_COLUMNS, "leakage")}

    def column_summary_sql(position: int, name: str, data_type: str) -> str:
        min_sql, max_sql = (
            (
                f"double({agg_name}(`{name}`))"
                if name in numeric_columns
                else "double(NULL)"
            )
            for agg_name in ("min", "max")
        )
        return (
            f"struct({position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,"
            f" '{roles.get(name, 'feature')}' AS role, count(*) AS row_count, {min_sql} AS min, {max_sql} AS max)"
        )

    structs_sql = ", ".join(
        column_summary_sql(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    )
    return f"array({structs_sql})"


def compute_session_coverage(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count users with events and cold-start users per ``cohort``."""
    return (
        flag_active_users(users, events)
        .groupBy("cohort")
        .agg(
            *exprs(
                "count(*) AS users",
                "sum(has_session) AS with_events",
                "count(*) - sum(has_session) AS without_events",
                "100D * sum(has_session) / count(*) AS pct_with_events",
            )
        )
    )


def _unpivot_numeric_columns(df: DataFrame) -> DataFrame:
    columns = get_numeric_columns(df)
    stack_args = ", ".join(
        f"'{name}', nanvl(double(`{name}`), NULL)" for name in columns
    )
    return df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (feature, x)")
