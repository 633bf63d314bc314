"""Per-user statistics over all logged events, including resent duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayrank.domain import BOOKING_DETAILS, REVIEW_ACTIONS, SEARCH_ACTIONS
from wayrank.functions.arrays import median_of_sorted, mode_of_sorted, run_bounds
from wayrank.functions.sql import exprs
from wayrank.operators.quantiles import quantiles_from_counts
from wayrank.operators.skew import broadcast_if_small, apply_by_group_size
from wayrank.sources.workspace import materialize

MISSING = "unknown"

# When estimating a user's group size, this many bytes of text in an event count as one extra row.
_TEXT_BYTES_PER_ROW = 128

# Map each statistic to its source event column.
DISTINCT_COUNTS = {
    "unique_actions": "action",
    "unique_devices": "device_type",
    "unique_types": "action_type",
    "unique_details": "action_detail",
}
MODE_COLUMNS = {
    "most_common_action": "action",
    "most_common_device": "device_type",
    "most_common_type": "action_type",
}
INTENT_FILTERS = {
    "booking_intent_count": ("action_detail", BOOKING_DETAILS),
    "search_count": ("action", SEARCH_ACTIONS),
    "review_count": ("action", REVIEW_ACTIONS),
}
STAT_INPUT_COLUMNS = (*DISTINCT_COUNTS.values(), "secs_elapsed")
VALUE_COUNT_KEYS = ("user_id", "facet", "text", "value")
SESSION_STATS = (
    "session_count",
    "total_secs",
    "mean_secs",
    "median_secs",
    "max_secs",
    "std_secs",
    *DISTINCT_COUNTS,
    *INTENT_FILTERS,
    *MODE_COLUMNS,
)


def session_stats(events: DataFrame) -> DataFrame:
    """Compute elapsed time statistics, distinct counts, intent counts and modes per user.

    Ties for the mode resolve to the smallest value.
    """
    text_bytes_sql = " + ".join(
        f"coalesce(octet_length({column}), 0)" for column in DISTINCT_COUNTS.values()
    )
    weight_sql = f"1 + ({text_bytes_sql}) div {_TEXT_BYTES_PER_ROW}"
    return apply_by_group_size(
        _clean_identified_events(events),
        "user_id",
        _aggregate_regular_users,
        _aggregate_hot_users,
        weight_sql,
    )


def approx_session_stats(
    events: DataFrame, accuracy: int = 1_000, sketch_bits: int = 12
) -> DataFrame:
    """Compute each user's event count, and estimate the median elapsed time and distinct counts from sketches.

    Sketches are small and merge before the shuffle, so hot users don't cause skew. The median's relative rank
    error is at most 1/``accuracy``, and the counts' relative error is about 1.04/sqrt(2**``sketch_bits``).
    """
    return (
        _clean_identified_events(events)
        .groupBy("user_id")
        .agg(
            *exprs(
                "count(*) AS session_count",
                f"percentile_approx(secs_elapsed, 0.5, {accuracy}) AS median_secs",
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(action), {sketch_bits})) AS unique_actions",
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(action_detail), {sketch_bits})) AS unique_details",
            )
        )
    )


def compute_behaviour_ratios(events: DataFrame) -> DataFrame:
    """Compute the proportions of search, booking intent and message events per user."""
    conditions = {
        "search_ratio": F.col("action").isin(*SEARCH_ACTIONS),
        "booking_ratio": F.col("action_detail").isin(*BOOKING_DETAILS),
        "message_ratio": F.col("action").contains("message"),
    }
    ratio_exprs = [
        F.try_divide(F.count_if(condition), F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS total_actions"), *ratio_exprs)
    )


def aggregate_activity(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the non-null action count, total seconds and any ``extra_aggs`` per user. Supports streaming input."""
    base_aggs = exprs(
        "count(action) AS total_actions",
        "coalesce(sum(nanvl(secs_elapsed, NULL)), 0) AS total_time",
    )
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*base_aggs, *extra_aggs)
    )


def _clean_identified_events(events: DataFrame) -> DataFrame:
    fill_values = {
        "action": MISSING,
        "action_type": MISSING,
        "action_detail": MISSING,
        "secs_elapsed": 0.0,
    }
    return events.filter("user_id IS NOT NULL").fillna(fill_values)


def _aggregate_regular_users(events: DataFrame) -> DataFrame:
    """Compute statistics with one shuffle and one aggregation, for users whose events fit in memory."""
    aggregated_df = (
        events.repartition("user_id")
        .groupBy("user_id")
        .agg(
            *exprs(
                "count(*) AS session_count",
                "sum(secs_elapsed) AS total_secs",
                "avg(secs_elapsed) AS mean_secs",
                "max(secs_elapsed) AS max_secs",
                "coalesce(stddev_samp(secs_elapsed), 0) AS std_secs",
                *(
                    f"count_if({column} IN {values}) AS {name}"
                    for name, (column, values) in INTENT_FILTERS.items()
                ),
                *(
                    f"sort_array(collect_list({column})) AS {column}"
                    for column in STAT_INPUT_COLUMNS
                ),
            )
        )
    )
    runs_df = aggregated_df.withColumns(
        {f"{column}_runs": run_bounds(column) for column in DISTINCT_COUNTS.values()}
    )
    stats_df = runs_df.withColumns(
        {
            "median_secs": median_of_sorted("secs_elapsed"),
            **{
                name: F.expr(f"greatest(size({column}_runs) - 1, 0L)")
                for name, column in DISTINCT_COUNTS.items()
            },
            **{
                name: mode_of_sorted(column, f"{column}_runs")
                for name, column in MODE_COLUMNS.items()
            },
        }
    )
    return _finalize_stats(stats_df)


def _aggregate_hot_users(events: DataFrame) -> DataFrame:
    """Compute the same statistics for hot users, from value counts built in a single scan."""
    return compute_stats_from_counts(materialize(count_values(events)))


def _finalize_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.selectExpr("user_id", *SESSION_STATS).fillna(
        MISSING, list(MODE_COLUMNS)
    )


def count_values(events: DataFrame) -> DataFrame:
    """Count each user's values, grouped by ``VALUE_COUNT_KEYS``. Counts are additive across batches."""
    facets_sql = ", ".join(
        f"'{column}', {column}, NULL" for column in DISTINCT_COUNTS.values()
    )
    unpivot_sql = f"stack({len(STAT_INPUT_COLUMNS)}, {facets_sql}, 'seconds', '', secs_elapsed) AS (facet, text, value)"
    return (
        _clean_identified_events(events)
        .selectExpr("user_id", unpivot_sql)
        .filter("text IS NOT NULL")
        .groupBy(*VALUE_COUNT_KEYS)
        .count()
    )


def compute_stats_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute statistics from materialized ``count_values`` output, without collecting a user's events in memory."""
    stats_df = counts_df.groupBy("user_id").agg(
        *exprs(
            "sum(if(facet = 'seconds', `count`, 0)) AS session_count",
            "sum(value * `count`) AS total_secs",
            "max(value) AS max_secs",
            *(
                f"count_if(facet = '{column}') AS {name}"
                for name, column in DISTINCT_COUNTS.items()
            ),
            *(
                f"sum(if(facet = '{column}' AND text IN {values}, `count`, 0)) AS {name}"
                for name, (column, values) in INTENT_FILTERS.items()
            ),
            *(
                f"(min(struct(-`count`, text)) FILTER (WHERE facet = '{column}')).text AS {name}"
                for name, column in MODE_COLUMNS.items()
            ),
        )
    )
    stats_df = broadcast_if_small(
        stats_df.withColumn("mean_secs", F.expr("total_secs / session_count"))
    )
    seconds_df = counts_df.filter("facet = 'seconds'").select(
        "user_id", "value", "count"
    )
    stddev_sql = "sqrt(sum(`count` * pow(value - mean_secs, 2)) / greatest(sum(`count`) - 1, 1)) AS std_secs"
    stddev_df = (
        seconds_df.join(stats_df, "user_id").groupBy("user_id").agg(F.expr(stddev_sql))
    )
    medians_df = quantiles_from_counts(seconds_df, "user_id", {"median_secs": 0.5})
    return _finalize_stats(
        stddev_df.join(medians_df, "user_id").join(stats_df, "user_id")
    )
