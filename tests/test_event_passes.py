"""Tests that a single clickstream scan computes all statistics the behaviour features need up front."""

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_table_df,
    collect_rows,
)
from wayrank import settings
from wayrank.operators.behaviour import (
    build_behaviour_features,
    build_behaviour_for_users,
)
from wayrank.operators.skew import compute_skew_stats
from wayrank.schemas import SESSION_EVENTS
from wayrank.sources.tables import create_literal_df

# Synthetic data: a high-volume user, a duplicate click, anonymous clicks and unparseable timestamps.
CLICKS = [
    *(("busy", "search", f"2014-01-01 00:00:{second:02}") for second in range(30)),
    ("calm", "show", "2014-01-01 23:00:00"),
    ("calm", "show", "2014-01-01 23:00:00"),
    (None, None, None),
    ("nan", "show", "2014-01-01 12:00:00"),
    ("other", "show", "2014-01-02 00:00:00"),
    ("other", "show", "2014-02-30 00:00:00"),
]


def clicks(spark) -> DataFrame:
    rows = [
        dict(zip(("user_id", "action", "timestamp"), click), seq=seq)
        for seq, click in enumerate(CLICKS)
    ]
    return create_table_df(spark, SESSION_EVENTS, rows)


def create_users_df(spark, *ids: str | None) -> DataFrame:
    return create_literal_df(spark, zip(ids), "id string")


@pytest.mark.parametrize(("group_rows", "passes"), [(100, 2), (10, 3)])
@pytest.mark.parametrize("chosen", [False, True])
def test_events_are_scanned_once_for_stats_and_once_per_execution_path(
    spark, configure, chosen, group_rows, passes
):
    configure({settings.MAX_GROUP_ROWS.key: group_rows})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = clicks(spark).mapInArrow(count_rows, SESSION_EVENTS.schema)
    features_df = (
        build_behaviour_for_users(create_users_df(spark, "busy", "calm"), events_df)
        if chosen
        else build_behaviour_features(events_df)
    )
    assert collect_by_key(features_df, "user_id")["busy"]["total_actions"] == 30
    assert rows_read.value == passes * len(CLICKS)


def test_user_subset_with_null_and_duplicate_ids_matches_full_result(spark):
    subset_df = build_behaviour_for_users(
        create_users_df(spark, "calm", "calm", None, "Unknown", "absent"), clicks(spark)
    )
    rows_by_user = collect_by_key(subset_df, "user_id")
    assert {
        user_id: (row["total_actions"], row["recency_gap"])
        for user_id, row in rows_by_user.items()
    } == {
        "calm": (1, 3_600),
        "Unknown": (2, 43_200),
    }
    all_rows = collect_rows(build_behaviour_features(clicks(spark)))
    assert_same_rows(
        list(rows_by_user.values()),
        [row for row in all_rows if row["user_id"] in rows_by_user],
    )


def test_empty_users_or_events_return_no_rows(spark):
    assert (
        build_behaviour_for_users(create_users_df(spark), clicks(spark)).collect() == []
    )
    assert (
        build_behaviour_for_users(
            create_users_df(spark, "calm"), create_table_df(spark, SESSION_EVENTS, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("inline_values", [1, 100])
def test_skew_stats_include_all_hot_keys_regardless_of_inline_limit(
    spark, configure, inline_values
):
    configure(
        {settings.MAX_GROUP_ROWS.key: 10, settings.MAX_INLINE_VALUES.key: inline_values}
    )
    key_counts_df = create_literal_df(
        spark,
        [("a", 11), ("b", 20), ("c", 30), ("d", 10), (None, 1)],
        "key string, count bigint",
    )
    skew_stats = compute_skew_stats(key_counts_df, "key")
    assert (skew_stats.rows, skew_stats.hot_rows) == (72, 61)
    assert sorted(row.key for row in skew_stats.hot_keys.collect()) == ["a", "b", "c"]
