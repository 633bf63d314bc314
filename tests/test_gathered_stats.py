"""Test that statistics computed from pre-aggregated counts match those computed from raw events."""

import random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_table_df, physical_plan, collect_rows
from wayrank.operators.gathered_stats import compute_partition_stats
from wayrank.operators.session_stats import count_values, session_stats
from wayrank.schemas import SESSION_EVENTS


def test_partition_stats_match_session_stats_without_joins(spark):
    rng = random.Random(0)
    string_values = [None, "", "search", "reviews", "pending", "Zoom", "écran"]
    rows = [
        {
            "user_id": rng.choice([None, *map(str, range(80))]),
            "secs_elapsed": rng.choice(
                [None, float("nan"), -0.0, -3.0, 1.5, 1e9, 1e9 + 1]
            ),
            **{
                name: rng.choice(string_values)
                for name in ("action", "action_type", "action_detail", "device_type")
            },
        }
        for _ in range(400)
    ]
    events_df = create_table_df(spark, SESSION_EVENTS, [*rows, {"user_id": "blank"}])
    counts_df = count_values(events_df).withColumn(
        "turn", F.expr("if(facet = 'action', 1L, 2L)")
    )
    stats_df = compute_partition_stats(
        counts_df.repartition(3, "user_id"), least="turn"
    )
    assert "Join" not in physical_plan(stats_df)
    assert_same_rows(
        collect_rows(stats_df),
        [{**row, "turn": 1} for row in collect_rows(session_stats(events_df))],
    )
