"""Per-user behaviour features: action and timing aggregates over deduplicated events."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.functions.sql import exprs
from wayrank.operators.events import (
    UNKNOWN,
    add_event_time,
    drop_resent,
    drop_resent_in_small_tasks,
    fill_missing,
)
from wayrank.operators.quality import require_columns
from wayrank.operators.skew import (
    SkewStats,
    Transform,
    aggregate_per_key,
    is_broadcastable,
    compute_skew_stats,
)
from wayrank.schemas import SESSION_EVENTS
from wayrank.sources.workspace import materialize

HIGH_ACTIVITY_THRESHOLD = 50

# SQL predicate for each time-of-day flag, applied to the hour of a user's first event.
DAY_PARTS = {
    "tod_morning": "BETWEEN 6 AND 11",
    "tod_afternoon": "BETWEEN 12 AND 17",
    "tod_evening": "BETWEEN 18 AND 21",
    "tod_night": "NOT BETWEEN 6 AND 21",
}

VOLUME_FEATURES = (
    "total_actions",
    "unique_actions",
    "unique_action_types",
    "unique_devices",
)
CATEGORICAL_FEATURES = ("top_action", "first_action", "last_action", "most_used_device")
SPAN_FEATURES = ("session_start", "session_end")
_TIMING_FEATURES = (
    "session_duration",
    "avg_time_between_actions",
    "recency_gap",
    "session_count_per_day",
)
_ELAPSED_TIME_FEATURES = ("total_secs_elapsed", "avg_secs_elapsed")
_DIVERSITY_FEATURES = (
    "action_diversity_ratio",
    "device_diversity_ratio",
    "high_activity_flag",
)

ACTION_PROFILE = (
    *VOLUME_FEATURES,
    *CATEGORICAL_FEATURES,
    "action_entropy",
    *_DIVERSITY_FEATURES,
)
TIME_PROFILE = (
    *SPAN_FEATURES,
    *_TIMING_FEATURES,
    "actions_per_second",
    *DAY_PARTS,
    *_ELAPSED_TIME_FEATURES,
)
BEHAVIOUR_FEATURES = (
    *VOLUME_FEATURES,
    *CATEGORICAL_FEATURES,
    *SPAN_FEATURES,
    *_TIMING_FEATURES,
    *DAY_PARTS,
    *_ELAPSED_TIME_FEATURES,
    "action_entropy",
    "actions_per_second",
    *_DIVERSITY_FEATURES,
)

# Maps each optional event column to its default value and the features to omit when it is missing.
_OPTIONAL_COLUMNS = {
    "action_type": (UNKNOWN, ("unique_action_types",)),
    "device_type": (UNKNOWN, ("unique_devices", "device_diversity_ratio")),
    "secs_elapsed": (0.0, _ELAPSED_TIME_FEATURES),
}

_TIME_AGGREGATES = (
    "count(*) AS total_actions",
    "count(event_time) AS timed_actions",
    "min(event_time) AS session_start",
    "max(event_time) AS session_end",
    "sum(secs_elapsed) AS total_secs_elapsed",
)


def action_profile(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Compute each user's action counts, diversity, entropy, top action and device, and first and last action."""
    totals = _aggregate_per_user(events, deduplicate, _compute_all_aggregates)
    return _select_available_features(
        _add_action_ratios(totals), events, ACTION_PROFILE
    )


def build_time_profile(
    events: DataFrame, deduplicate: bool = True, as_of: datetime | None = None
) -> DataFrame:
    """Compute each user's session span, mean event gap, recency, action rates, time of day and elapsed time.

    Recency is relative to ``as_of``, which defaults to the latest event time across all users.
    """
    totals = _aggregate_per_user(
        events,
        deduplicate,
        lambda df: df.groupBy("user_id").agg(*exprs(*_TIME_AGGREGATES)),
    )
    return _select_available_features(
        _add_timing_features(totals, as_of), events, TIME_PROFILE
    )


def build_behaviour_features(
    events: DataFrame,
    deduplicate: bool = True,
    as_of: datetime | None = None,
    census: SkewStats | None = None,
) -> DataFrame:
    """Build one row of action and time features per user in a single pass, with session start and end as strings.

    The output depends on the schema of ``events``. Without timestamps, events are ordered by ``seq``, session start
    and end are ``Unknown`` and timing features are 0. Features that need other missing columns are omitted. Pass
    ``census`` (per-user skew stats of the events after ``fill_missing``) to skip the counting pass.
    """
    has_timestamp = "timestamp" in events.columns
    totals = _aggregate_per_user(events, deduplicate, _compute_all_aggregates, census)
    features = _add_timing_features(_add_action_ratios(totals), as_of)
    missing_time = "NaT" if has_timestamp else UNKNOWN
    features = features.withColumns(
        {
            name: F.expr(f"coalesce(string({name}), '{missing_time}')")
            for name in SPAN_FEATURES
        }
    )
    return _select_available_features(
        features if has_timestamp else features.fillna(0.0, list(_TIMING_FEATURES)),
        events,
        BEHAVIOUR_FEATURES,
    )


def build_behaviour_for_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Build behaviour features for at least the given users, with recency relative to all users' events.

    If the ids can be broadcast, other users' events are filtered out before the shuffle. Otherwise the filter is
    skipped, as the join would itself shuffle every event. One pass computes the latest event time and event counts.
    """
    require_columns(events, SESSION_EVENTS.required, "events")
    user_ids = users.selectExpr("id AS user_id")
    if not is_broadcastable(user_ids):
        return build_behaviour_features(events)

    def filter_to_users(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(user_ids), "user_id", "left_semi")

    filled = fill_missing(events)
    activity = materialize(
        add_event_time(filled)
        .groupBy("user_id")
        .agg(*exprs("count(*) AS count", "max(event_time) AS latest"))
    )
    latest_time = activity.selectExpr("max(latest)").first()[0]
    return build_behaviour_features(
        filter_to_users(filled),
        as_of=latest_time,
        census=compute_skew_stats(filter_to_users(activity), "user_id"),
    )


def _aggregate_per_user(
    events: DataFrame, deduplicate: bool, totals, census: SkewStats | None = None
) -> DataFrame:
    require_columns(events, SESSION_EVENTS.required, "events")
    defaults = {
        name: F.lit(value)
        for name, (value, _) in _OPTIONAL_COLUMNS.items()
        if name not in events.columns
    }

    def make_aggregator(dedup_fn: Transform) -> Transform:
        return lambda df: totals(
            add_event_time(dedup_fn(df) if deduplicate else df).withColumns(defaults)
        )

    filled = fill_missing(events)
    census = census or compute_skew_stats(filled.groupBy("user_id").count(), "user_id")
    aggregate_hot_keys = make_aggregator(
        partial(drop_resent_in_small_tasks, rows=census.hot_rows)
    )
    return aggregate_per_key(
        filled, "user_id", make_aggregator(drop_resent), aggregate_hot_keys, census
    )


def _compute_all_aggregates(events: DataFrame) -> DataFrame:
    """Aggregate events to counts per user and value, then to one row per user, without collecting sets.

    The sort key follows event order, with null event times after any four-digit year. Entropy is computed as
    log2(n) - sum(c * log2(c)) / n, which avoids a second pass to find n.
    """
    sort_key = "struct(coalesce(event_time, TIMESTAMP_NTZ'10000-01-01') AS time, seq)"
    merge_templates = (
        "sum(total_actions) {only} AS total_actions",
        "sum(timed_actions) {only} AS timed_actions",
        "sum(total_secs_elapsed) {only} AS total_secs_elapsed",
        "min(session_start) AS session_start",
        "max(session_end) AS session_end",
    )
    action_filter, type_filter, device_filter = (
        f"FILTER (WHERE facet = {facet})" for facet in range(3)
    )
    mode_sql = "min(struct(-total_actions, first_place, value))"

    per_combination = events.groupBy(
        "user_id", "action", "action_type", "device_type"
    ).agg(
        *exprs(
            *_TIME_AGGREGATES,
            f"min({sort_key}) AS first_place",
            f"max({sort_key}) AS last_place",
        )
    )
    per_value = (
        per_combination.selectExpr(
            "*", "posexplode(array(action, action_type, device_type)) AS (facet, value)"
        )
        .groupBy("user_id", "facet", "value")
        .agg(
            *exprs(*(template.format(only="") for template in merge_templates)),
            *exprs("min(first_place) AS first_place", "max(last_place) AS last_place"),
        )
    )
    return per_value.groupBy("user_id").agg(
        *exprs(
            *(template.format(only=action_filter) for template in merge_templates),
            f"count(*) {action_filter} AS unique_actions",
            f"count(*) {type_filter} AS unique_action_types",
            f"count(*) {device_filter} AS unique_devices",
            f"({mode_sql} {action_filter}).value AS top_action",
            f"({mode_sql} {device_filter}).value AS most_used_device",
            f"min_by(value, first_place) {action_filter} AS first_action",
            f"max_by(value, last_place) {action_filter} AS last_action",
            f"sum(total_actions * log2(total_actions)) {action_filter} AS concentration",
        )
    )


def _add_action_ratios(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*",
        "if(unique_actions = 1, 0, log2(total_actions) - concentration / total_actions) AS action_entropy",
        "unique_actions / (total_actions + 1) AS action_diversity_ratio",
        "unique_devices / total_actions AS device_diversity_ratio",
        f"int(total_actions > {HIGH_ACTIVITY_THRESHOLD}) AS high_activity_flag",
    )


def _add_timing_features(totals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add timing features. Gaps between events sum to the session duration, so their mean needs no window."""
    if as_of is None:
        totals = materialize(totals)
        latest_time = totals.selectExpr("max(session_end)").scalar()
    else:
        latest_time = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    with_durations = totals.withColumn("latest_time", latest_time).selectExpr(
        "*",
        "double(bigint(CAST(session_end - session_start AS INTERVAL SECOND))) AS session_duration",
        "double(bigint(CAST(latest_time - session_end AS INTERVAL SECOND))) AS recency_gap",
    )
    return with_durations.selectExpr(
        "*",
        "try_divide(session_duration, timed_actions - 1) AS avg_time_between_actions",
        "if(timed_actions > 0, total_actions / greatest(session_duration / 86400, 1), NULL)"
        " AS session_count_per_day",
        "total_actions / greatest(session_duration, 1) AS actions_per_second",
        "total_secs_elapsed / total_actions AS avg_secs_elapsed",
        *(
            f"if(hour(session_start) {predicate}, 1, 0) AS {flag}"
            for flag, predicate in DAY_PARTS.items()
        ),
    )


def _select_available_features(
    features: DataFrame, events: DataFrame, feature_names: tuple[str, ...]
) -> DataFrame:
    omitted = {
        name
        for column, (_, names) in _OPTIONAL_COLUMNS.items()
        if column not in events.columns
        for name in names
    }
    return features.selectExpr(
        "user_id", *(name for name in feature_names if name not in omitted)
    )
