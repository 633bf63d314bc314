"""Tests for per-user features against hand-computed values."""

from datetime import datetime

import pytest

from tests.support import collect_by_key, create_table_df, physical_plan
from wayrank.errors import DataQualityError
from wayrank.operators.action_text import action_documents
from wayrank.operators.behaviour import (
    BEHAVIOUR_FEATURES,
    action_profile,
    build_behaviour_features,
    build_time_profile,
)
from wayrank.operators.events import clean_events
from wayrank.operators.session_stats import aggregate_activity, session_stats
from wayrank.schemas import SESSION_EVENTS

EVENTS = [
    (1, "u1", "search", "click", "results", "iPhone", 10.0, "2014-01-01 06:00:00"),
    (2, "u1", "reviews", "view", "listing", "Mac Desktop", None, "2014-01-01 06:01:00"),
    (3, "u1", "reviews", "view", "listing", "Mac Desktop", 0.0, "2014-01-01 06:01:00"),
    (4, "u1", "search", "click", "pending", "iPhone", 30.0, "2014-01-01 06:02:00"),
    (5, "u1", "reviews", "view", "listing", "Mac Desktop", 20.0, "2014-01-03 06:00:00"),
    (6, "u2", None, None, None, None, None, "2014-01-02 22:00:00"),
    (7, None, "search", "click", "results", "iPad", 5.0, "2014-01-04 06:00:00"),
    (9, "u4", "show", "view", "listing", "iPhone", 1.0, "2014-01-02 12:00:00"),
    (8, "u4", "index", "view", "listing", "iPad", 3.0, "bad"),
    (10, "u5", "show", "view", "listing", "iPad", float("nan"), None),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, SESSION_EVENTS.schema)


@pytest.fixture(scope="module")
def features(events):
    return collect_by_key(build_behaviour_features(events), "user_id")


def get_fields(row: dict, *names: str) -> tuple:
    return tuple(row[name] for name in names)


def test_deduplication_treats_null_and_zero_seconds_as_equal(features):
    assert get_fields(
        features["u1"], "total_actions", "unique_actions", "avg_secs_elapsed"
    ) == (4, 2, 15)
    assert get_fields(
        features["u1"],
        "action_entropy",
        "action_diversity_ratio",
        "device_diversity_ratio",
    ) == (1, 0.4, 0.5)


def test_ties_break_by_first_occurrence_and_invalid_timestamps_sort_last(features):
    assert get_fields(features["u1"], "top_action", "most_used_device") == (
        "search",
        "iPhone",
    )
    assert get_fields(features["u4"], "top_action", "first_action", "last_action") == (
        "show",
        "show",
        "index",
    )


def test_time_features(features):
    columns = (
        "session_duration",
        "avg_time_between_actions",
        "recency_gap",
        "session_count_per_day",
    )
    assert get_fields(features["u1"], *columns, "tod_morning") == (
        172_800,
        57_600,
        86_400,
        2,
        1,
    )
    assert get_fields(features["u2"], *columns, "tod_night") == (0, None, 115_200, 1, 1)
    assert get_fields(features["u5"], *columns, "tod_night", "session_start") == (
        None,
        None,
        None,
        None,
        0,
        "NaT",
    )
    assert features["Unknown"]["recency_gap"] == 0


def test_time_profile_supports_as_of_time_and_keeping_duplicates(events):
    profile = collect_by_key(
        build_time_profile(events, deduplicate=False, as_of=datetime(2014, 1, 3, 7)),
        "user_id",
    )
    assert get_fields(profile["u1"], "recency_gap", "avg_secs_elapsed") == (3_600, 12)


def test_features_handle_missing_optional_columns(events):
    actual = collect_by_key(
        build_behaviour_features(events.select("seq", "user_id", "action")), "user_id"
    )
    assert set(BEHAVIOUR_FEATURES) - set(actual["u4"]) == {
        "unique_action_types",
        "unique_devices",
        "device_diversity_ratio",
        "total_secs_elapsed",
        "avg_secs_elapsed",
    }
    assert get_fields(
        actual["u4"], "most_used_device", "session_end", "first_action"
    ) == ("Unknown", "Unknown", "index")
    assert get_fields(
        actual["u1"], "total_actions", "actions_per_second", "recency_gap"
    ) == (2, 2, 0)


def test_empty_input_returns_empty_df_with_all_columns(spark):
    features_df = build_behaviour_features(create_table_df(spark, SESSION_EVENTS, []))
    assert features_df.columns == ["user_id", *BEHAVIOUR_FEATURES]
    assert features_df.isEmpty()


def test_missing_action_column_raises(events):
    with pytest.raises(DataQualityError, match="action"):
        build_behaviour_features(events.drop("action"))


def test_session_stats_include_duplicates_and_break_ties_by_value(events):
    stats = collect_by_key(session_stats(events), "user_id")
    assert get_fields(stats["u1"], "session_count", "mean_secs", "median_secs") == (
        5,
        12,
        10,
    )
    assert stats["u1"]["std_secs"] == pytest.approx(13.038405)
    assert get_fields(
        stats["u1"], "booking_intent_count", "search_count", "review_count"
    ) == (1, 2, 3)
    assert get_fields(
        stats["u4"], "most_common_action", "most_common_device", "median_secs"
    ) == ("index", "iPad", 2)
    assert get_fields(
        stats["u2"], "unique_devices", "most_common_device", "std_secs"
    ) == (0, "unknown", 0)


def test_activity_totals_ignore_missing_values(events):
    totals = collect_by_key(aggregate_activity(events), "user_id")
    assert {
        user_id: get_fields(row, "total_actions", "total_time")
        for user_id, row in totals.items()
    } == {
        "u1": (5, 60),
        "u2": (0, 0),
        "u4": (2, 4),
        "u5": (1, 0),
    }


def test_document_chunking_preserves_all_actions(events):
    chunks = collect_by_key(
        action_documents(events, piece_actions=2).filter("user_id = 'u1'"), "piece"
    )
    assert [chunks[i]["document"] for i in (1, 2, 3)] == [
        "search reviews",
        "reviews search",
        "reviews",
    ]


@pytest.mark.parametrize(
    "operator", [clean_events, action_profile, session_stats, action_documents]
)
def test_unskewed_input_uses_one_shuffle_and_no_python_udfs(events, operator):
    plan = physical_plan(operator(events))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
