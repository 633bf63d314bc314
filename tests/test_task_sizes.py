"""Per-user feature computation scales by task count rather than task size as the clickstream grows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank import settings
from wayrank.operators.behaviour import (
    build_behaviour_features,
    build_behaviour_for_users,
)


def create_clicks_df(spark, rows: int) -> DataFrame:
    return spark.range(rows).selectExpr(
        "id AS seq", "string(id div 10) AS user_id", "string(id % 10) AS action"
    )


def events_per_task(features_df: DataFrame) -> list[int]:
    return [
        size
        for _, size in features_df.groupBy(F.spark_partition_id())
        .agg(F.sum("total_actions"))
        .collect()
    ]


@pytest.mark.parametrize("rows", [4_000, 16_000])
def test_task_size_stays_bounded_as_clickstream_grows(spark, configure, rows):
    configure({settings.MAX_TASK_ROWS.key: 500})
    sizes = events_per_task(build_behaviour_features(create_clicks_df(spark, rows)))
    assert sum(sizes) == rows and max(sizes) < 1_000


def test_task_size_stays_bounded_for_user_subset(spark, configure):
    configure({settings.MAX_TASK_ROWS.key: 500})
    users_df = spark.range(800).selectExpr("string(id) AS id")
    sizes = events_per_task(
        build_behaviour_for_users(users_df, create_clicks_df(spark, 16_000))
    )
    assert sum(sizes) == 8_000 and max(sizes) < 1_000
