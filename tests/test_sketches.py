"""Approximate operators stay within their documented error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import collect_by_key, create_table_df
from wayrank.operators.action_text import approx_action_reach
from wayrank.operators.profiling import QUARTILES, approx_describe
from wayrank.operators.session_stats import approx_session_stats
from wayrank.schemas import SESSION_EVENTS


@pytest.fixture(scope="module")
def events() -> list[dict]:
    rng = random.Random(4)
    rows = [
        {
            "user_id": rng.choice(["bot", None, f"u{rng.randrange(6_000)}"]),
            "action": rng.choice([None, "", f"a{int(rng.paretovariate(0.7))}"]),
            "action_detail": f"d{rng.randrange(9_000)}",
            "secs_elapsed": rng.choice(
                [None, math.nan, *(rng.expovariate(0.01) for _ in range(5))]
            ),
        }
        for _ in range(60_000)
    ]
    return [*rows, {"user_id": "blank", "action": "", "action_detail": ""}]


def test_session_sketches(spark, events):
    events_by_user = defaultdict(list)
    for event in events:
        events_by_user[event["user_id"]].append(event)
    estimates = collect_by_key(
        approx_session_stats(create_table_df(spark, SESSION_EVENTS, events)), "user_id"
    )
    assert set(estimates) == set(events_by_user) - {None}
    for user_id, estimate in estimates.items():
        user_events, n = events_by_user[user_id], len(events_by_user[user_id])
        seconds = sorted(
            np.nan_to_num([event.get("secs_elapsed") or 0 for event in user_events])
        )
        assert estimate["session_count"] == n
        assert (
            seconds[max(int(0.49 * n) - 1, 0)]
            <= estimate["median_secs"]
            <= seconds[min(int(0.51 * n), n - 1)]
        )
        for metric, column in (
            ("unique_actions", "action"),
            ("unique_details", "action_detail"),
        ):
            assert estimate[metric] == pytest.approx(
                len({event[column] for event in user_events}), rel=0.06
            )


def test_action_reach(spark, events):
    users_by_action = defaultdict(list)
    for event in events:
        if event["user_id"] is not None and event["action"] is not None:
            users_by_action[event["action"]].append(event["user_id"])
    num_users = len(
        {user_id for user_ids in users_by_action.values() for user_id in user_ids}
    )
    estimates = collect_by_key(
        approx_action_reach(create_table_df(spark, SESSION_EVENTS, events)), "action"
    )
    assert set(estimates) == set(users_by_action)
    for action, row in estimates.items():
        assert row["events"] == len(users_by_action[action])
        assert (row["users"], row["all_users"]) == pytest.approx(
            (len(set(users_by_action[action])), num_users), rel=0.03
        )
        assert row["idf"] == pytest.approx(
            max(math.log((row["all_users"] + 1) / (row["users"] + 1)), 0)
        )


def test_approximate_quartiles(spark):
    n = 200_000
    df = spark.range(n).selectExpr(
        f"id * 7919 % {n} AS position", "1.5D AS constant", "'text' AS ignored"
    )
    stats = collect_by_key(approx_describe(df), "feature")
    assert set(stats) == {"position", "constant"}
    assert (stats["position"]["row_count"], stats["position"]["max"]) == (n, n - 1)
    for name, q in QUARTILES.items():
        assert stats["position"][name] == pytest.approx(q * n, abs=0.001 * n)
        assert stats["constant"][name] == 1.5
