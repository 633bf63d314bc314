"""Clickstream streaming queries: event deduplication, per-user activity and live rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from wayrank.functions.sql import exprs
from wayrank.models.serving import load_ranker
from wayrank.operators.events import EVENT_COLUMNS, add_event_time, fill_missing
from wayrank.operators.ranking import explode_ranking
from wayrank.operators.session_stats import aggregate_activity
from wayrank.plans.serving_inputs import account_fields, serving_age_median
from wayrank.schemas import (
    DOUBLE,
    LONG,
    RANKING_TYPE,
    SESSION_EVENTS,
    SESSION_FILE_EVENTS,
    TEST_USERS,
    TEXT,
    TIME,
    TRAIN_USERS,
    struct,
)
from wayrank.sources.insert_only import InsertOnlyTable
from wayrank.sources.keyed_table import KeyedTable
from wayrank.sources.tables import read_parquet
from wayrank.sources.workspace import materialize
from wayrank.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start

_EVENTS_SCHEMA = StructType(
    [*SESSION_FILE_EVENTS.schema, *struct(event_time=TIME, week=DateType())]
)
_ACTIVITY_SCHEMA = struct(
    user_id=TEXT, total_actions=LONG, total_time=DOUBLE, first_seen=TIME, last_seen=TIME
)
_RANKINGS_SCHEMA = struct(
    id=TEXT, predictions=RANKING_TYPE, total_actions=LONG, total_time=DOUBLE
)


def get_event_table(spark: SparkSession, output: str) -> InsertOnlyTable:
    """Return the table of deduplicated events, partitioned by week start date (Monday)."""
    return InsertOnlyTable(
        spark, f"{output}/events", _EVENTS_SCHEMA, EVENT_COLUMNS, "week"
    )


def get_activity_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/activity", _ACTIVITY_SCHEMA, ("user_id",))


def read_rankings(spark: SparkSession, output: str) -> DataFrame:
    """Read the current rankings, one row per user and rank, with the activity totals they are based on."""
    rankings_df = explode_ranking(
        _get_ranking_table(spark, output).read(),
        "predictions",
        ["id", "total_actions", "total_time"],
    )
    return rankings_df.select(
        "id", "rank", "country", "probability", "total_actions", "total_time"
    )


def stream_clean_events(
    spark: SparkSession, sessions: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Fill missing values in incoming events, deduplicate them and append them to the event table."""
    filled_df = fill_missing(read_stream(spark, sessions, SESSION_FILE_EVENTS, pace))
    # Normalize -0.0 to 0.0 before deduplicating, because the state store compares keys bytewise.
    deduplicated_df = filled_df.withColumn(
        "secs_elapsed", F.col("secs_elapsed") + 0.0
    ).dropDuplicates()
    events_df = add_event_time(deduplicated_df).withColumn(
        "week", F.expr("trunc(date(event_time), 'week')")
    )
    return start(events_df, output, get_event_table(spark, output).insert_batch, pace)


def stream_user_activity(
    spark: SparkSession, sessions: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each user's action count, total time spent, and first and last event times."""

    def upsert_activity(batch_df: DataFrame, batch_name: str) -> None:
        get_activity_table(batch_df.sparkSession, output).upsert(
            materialize(batch_df), batch_name
        )

    return start(
        _aggregate_user_activity(spark, sessions, pace), output, upsert_activity, pace
    )


def stream_user_rankings(
    spark: SparkSession,
    sessions: str,
    users: str,
    train_users: str,
    model: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Rank destinations for ``users`` at signup, and update each user's ranking as new events arrive.

    Accounts are also read as a stream and kept in the state store with the activity aggregates. Each micro-batch
    can therefore rank its updated users without an account lookup, and accounts and events may arrive in any order.
    """
    ranker = load_ranker(spark, model)
    age_median = serving_age_median(read_parquet(spark, train_users, TRAIN_USERS))
    signups_df = read_stream(spark, users, TEST_USERS, pace).select(
        *read_parquet(spark, users, TEST_USERS).columns
    )
    accounts_df = account_fields(signups_df, age_median).select(
        F.col("id").alias("user_id"), F.struct("*").alias("account")
    )
    combined_df = read_stream(spark, sessions, SESSION_EVENTS, pace).unionByName(
        accounts_df, allowMissingColumns=True
    )

    def upsert_rankings(batch_df: DataFrame, batch_name: str) -> None:
        users_df = materialize(
            batch_df.filter("account IS NOT NULL").select(
                "account.*", "total_actions", "total_time"
            )
        )
        _get_ranking_table(spark, output).upsert(ranker.rank(users_df), batch_name)

    return start(
        aggregate_activity(combined_df, F.max("account").alias("account")),
        output,
        upsert_rankings,
        pace,
    )


def _get_ranking_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/rankings", _RANKINGS_SCHEMA, ("id",))


def _aggregate_user_activity(
    spark: SparkSession, sessions: str, pace: Pace
) -> DataFrame:
    """Aggregate activity with four state values per user. Batches are partially aggregated before state updates."""
    events_df = add_event_time(read_stream(spark, sessions, SESSION_EVENTS, pace))
    return aggregate_activity(
        events_df,
        *exprs("min(event_time) AS first_seen", "max(event_time) AS last_seen"),
    )
