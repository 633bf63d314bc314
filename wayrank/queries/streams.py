"""Streaming queries. Each processes all available input and returns the contents of its sink table."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.queries.inputs import get_table_paths
from wayrank.schemas import (
    PREDICT_REQUESTS,
    SERVING_MODEL,
    SESSION_EVENTS,
    TEST_USERS,
    TRAIN_USERS,
)
from wayrank.sources.workspace import create_scratch_dir
from wayrank.streaming import events, requests


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score the request stream and return the deduplicated response log."""
    output_dir = create_scratch_dir(spark, "scoring-stream")
    requests.stream_score_requests(
        spark, *get_table_paths(data_dir, PREDICT_REQUESTS, SERVING_MODEL), output_dir
    ).awaitTermination()
    return requests.get_response_table(spark, output_dir).read().drop("day")


def request_quota_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and over-quota requests per IP address and 15-minute window."""
    output_dir = create_scratch_dir(spark, "quota-stream")
    requests.stream_quota_windows(
        spark, *get_table_paths(data_dir, PREDICT_REQUESTS), output_dir
    ).awaitTermination()
    return requests.get_window_table(spark, output_dir).read()


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate clickstream events as they arrive."""
    output_dir = create_scratch_dir(spark, "event-stream")
    events.stream_clean_events(
        spark, *get_table_paths(data_dir, SESSION_EVENTS), output_dir
    ).awaitTermination()
    return events.get_event_table(spark, output_dir).read().drop("week")


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's action count, time spent, and first and last activity."""
    output_dir = create_scratch_dir(spark, "activity-stream")
    events.stream_user_activity(
        spark, *get_table_paths(data_dir, SESSION_EVENTS), output_dir
    ).awaitTermination()
    return events.get_activity_table(spark, output_dir).read()


def stream_user_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations for each test user at signup and update the ranking as clickstream events arrive."""
    output_dir = create_scratch_dir(spark, "ranking-stream")
    input_paths = get_table_paths(
        data_dir, SESSION_EVENTS, TEST_USERS, TRAIN_USERS, SERVING_MODEL
    )
    events.stream_user_rankings(spark, *input_paths, output_dir).awaitTermination()
    return events.read_rankings(spark, output_dir)
