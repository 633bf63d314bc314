"""Test that row numbers, running totals and quantiles are exact under every skew-handling strategy."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, physical_plan
from wayrank import settings
from wayrank.operators.ordering import add_row_number, add_running_total
from wayrank.operators.quantiles import exact_median, exact_quantiles
from wayrank.operators.skew import broadcast_if_small, apply_by_group_size

STRATEGIES = {
    "all groups fit": {},
    "one hot group": {settings.MAX_GROUP_ROWS.key: 50},
    "too many hot groups to list": {
        settings.MAX_GROUP_ROWS.key: 5,
        settings.MAX_INLINE_VALUES.key: 2,
    },
}


@pytest.fixture(params=STRATEGIES)
def strategy(request, configure):
    configure(
        {
            **STRATEGIES[request.param],
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    groups = ["hot"] * 200 + [f"g{i % 30}" for i in range(300)] + ["lone"]
    return [
        (n, group, rng.choice([1.0, rng.random()]), rng.randrange(4))
        for n, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "n int, team string, x double, weight int")


def test_rows_are_numbered_within_groups(frame, rows, strategy):
    numbered_rows = collect_by_key(
        add_row_number(frame, "place", [F.desc("x"), "n"], "team"), "n"
    )
    group_counts = defaultdict(int)
    for n, group, _, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        group_counts[group] += 1
        assert numbered_rows[n]["place"] == group_counts[group]


def test_running_total_is_global_without_partition_key(frame, rows, strategy):
    totals = collect_by_key(
        add_running_total(frame, "total", ["x", "n"], None, "weight"), "n"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    assert [totals[row[0]]["total"] for row in sorted_rows] == np.cumsum(
        [row[3] for row in sorted_rows]
    ).tolist()


def test_quantile_interpolation_matches_numpy(frame, rows, strategy):
    quantiles = {"lowest": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "highest": 1.0}
    actual = collect_by_key(
        exact_quantiles(frame, "team", F.col("x"), quantiles), "team"
    )
    assert len(actual) == 32
    for group, row in actual.items():
        expected = np.quantile(
            [x for _, team, x, _ in rows if team == group], list(quantiles.values())
        )
        assert [row[name] for name in quantiles] == pytest.approx(expected, rel=1e-12)


def test_median_of_all_nulls_is_none(frame):
    assert exact_median(frame, F.lit(None).cast("double")) is None


def test_skew_handling_applies_only_to_hot_groups(frame, configure):
    configure({settings.MAX_GROUP_ROWS.key: 50})
    transforms = [
        lambda rows, is_hot=is_hot: rows.withColumn("hot", F.lit(is_hot))
        for is_hot in (False, True)
    ]
    result_df = apply_by_group_size(frame, "team", *transforms)
    assert result_df.count() == frame.count()
    assert result_df.filter("hot <> (team = 'hot')").isEmpty()


@pytest.mark.parametrize(("limit", "broadcast"), [(1_000_000, True), (1_000, False)])
def test_lookup_is_broadcast_only_below_size_limit(frame, configure, limit, broadcast):
    configure(
        {
            settings.MAX_BROADCAST_BYTES.key: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    joined_df = frame.select("n").join(broadcast_if_small(frame), "n")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
