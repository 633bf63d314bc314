"""Streaming queries for prediction requests: exactly-once scoring and quota tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType

from wayrank.models.serving import load_ranker
from wayrank.operators.rate_limit import (
    SERVICE_QUOTA,
    Quota,
    filter_requests_with_ip,
    count_requests_per_window,
)
from wayrank.operators.requests import parse_requests
from wayrank.plans.responses import answer, rejections
from wayrank.schemas import (
    LONG,
    PREDICT_REQUESTS,
    RANKING_TYPE,
    REQUEST_FIELDS,
    TEXT,
    TIME,
    struct,
)
from wayrank.session import run_concurrently
from wayrank.sources.insert_only import InsertOnlyTable
from wayrank.sources.keyed_table import KeyedTable
from wayrank.sources.workspace import materialize
from wayrank.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

_RESPONSES_SCHEMA = struct(
    request_id=LONG,
    input=REQUEST_FIELDS,
    predictions=RANKING_TYPE,
    top1_country=TEXT,
    ip_address=TEXT,
    user_agent=TEXT,
    created_at=TIME,
    day=DateType(),
)
_QUARANTINE_SCHEMA = struct(
    request_id=LONG, received_at=TIME, body=TEXT, errors=ArrayType(TEXT), day=DateType()
)
_WINDOWS_SCHEMA = struct(
    ip_address=TEXT, window_start=TIME, window_end=TIME, requests=LONG, excess=LONG
)
_WINDOW_KEY = ("ip_address", "window_start")


def get_response_table(spark: SparkSession, output: str) -> InsertOnlyTable:
    """Return the response log table, partitioned by day."""
    return InsertOnlyTable(
        spark, f"{output}/log", _RESPONSES_SCHEMA, ("request_id",), "day"
    )


def get_quarantine_table(spark: SparkSession, output: str) -> InsertOnlyTable:
    """Return the table of rejected requests, partitioned by day."""
    return InsertOnlyTable(
        spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, ("request_id",), "day"
    )


def get_window_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/windows", _WINDOWS_SCHEMA, _WINDOW_KEY)


def stream_score_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Validate, score and log each incoming request exactly once. The model is loaded once at startup."""
    ranker = load_ranker(spark, model)

    def score_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = materialize(parse_requests(batch_df))
        responses_df = answer(parsed_df, ranker).withColumn(
            "day", F.expr("date(created_at)")
        )
        rejected_df = rejections(parsed_df).withColumn(
            "day", F.expr("date(received_at)")
        )
        run_concurrently(
            spark,
            [
                lambda: get_response_table(spark, output).insert_batch(
                    responses_df, batch_name
                ),
                lambda: get_quarantine_table(spark, output).insert_batch(
                    rejected_df, batch_name
                ),
            ],
        )

    return start(
        read_stream(spark, requests, PREDICT_REQUESTS, pace).dropDuplicates(
            ["request_id"]
        ),
        output,
        score_batch,
        pace,
    )


def stream_quota_windows(
    spark: SparkSession,
    requests: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    quota: Quota = SERVICE_QUOTA,
) -> StreamingQuery:
    """Maintain distinct request counts per IP address and tumbling window."""

    def upsert_counts(batch_df: DataFrame, batch_name: str) -> None:
        get_window_table(spark, output).upsert(materialize(batch_df), batch_name)

    requests_df = filter_requests_with_ip(
        read_stream(spark, requests, PREDICT_REQUESTS, pace)
    ).dropDuplicates(["request_id"])
    return start(
        count_requests_per_window(requests_df, quota), output, upsert_counts, pace
    )
