"""Test that cleaning a hot user's events scales by adding tasks while keeping partition sizes bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank import settings
from wayrank.operators import behaviour
from wayrank.operators.events import add_event_time
from wayrank.sources.workspace import materialize


def create_duplicated_clicks(spark, num_events: int) -> DataFrame:
    """Create synthetic duplicate clicks for one user, materialized to prevent constant folding of user_id."""
    event_exprs = (
        f"string(id % {num_events} % 7) AS action",
        f"double(id % {num_events}) AS secs_elapsed",
    )
    return materialize(
        spark.range(2 * num_events).selectExpr(
            "id AS seq", "'crawler' AS user_id", *event_exprs
        )
    )


@pytest.fixture
def cleaned(configure, monkeypatch) -> list[DataFrame]:
    """Capture the deduplicated event DataFrames before aggregation. The last one holds the hot users."""
    configure({settings.MAX_TASK_ROWS.key: 500, settings.MAX_GROUP_ROWS.key: 100})
    captured_dfs = []
    monkeypatch.setattr(
        behaviour,
        "add_event_time",
        lambda rows: captured_dfs.append(rows) or add_event_time(rows),
    )
    return captured_dfs


def max_partition_size(rows: DataFrame) -> int:
    return max(
        size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("events", [2_000, 8_000])
def test_partition_size_is_bounded_as_hot_user_events_grow(spark, cleaned, events):
    (row,) = behaviour.build_behaviour_features(
        create_duplicated_clicks(spark, events)
    ).collect()
    assert (row.total_actions, row.first_action, row.last_action) == (
        events,
        "0",
        str((events - 1) % 7),
    )
    assert max_partition_size(cleaned[-1]) < 500


def test_partition_size_is_bounded_when_selected_user_is_hot(spark, cleaned):
    users_df = spark.range(1).selectExpr("'crawler' AS id")
    (row,) = behaviour.build_behaviour_for_users(
        users_df, create_duplicated_clicks(spark, 8_000)
    ).collect()
    assert row.total_actions == 8_000 and max_partition_size(cleaned[-1]) < 500
