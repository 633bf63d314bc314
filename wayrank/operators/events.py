"""Clickstream cleaning: fill missing values, deduplicate and order events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayrank.functions.dates import parse_timestamp_strict
from wayrank.operators.ordering import add_range_partitioned_total
from wayrank.operators.skew import apply_by_group_size, choose_task_count
from wayrank.schemas import SESSION_FILE_EVENTS, TEXT

UNKNOWN = "Unknown"

# Deduplication key: rows that match on these columns are the same event, resent.
EVENT_COLUMNS = tuple(SESSION_FILE_EVENTS.schema.names)


def event_order() -> list[Column]:
    """Return the sort order for a user's events: event time (nulls last), then arrival order."""
    return [F.asc_nulls_last("event_time"), F.asc("seq")]


def fill_missing(events: DataFrame) -> DataFrame:
    """Replace null and ``nan`` strings with ``Unknown``, and missing ``secs_elapsed`` with 0.

    As a result, all anonymous events share the user id ``Unknown``.
    """
    present_columns = set(events.columns)
    string_columns = [
        name
        for name in EVENT_COLUMNS
        if name in present_columns and events.schema[name].dataType == TEXT
    ]
    filled = events.replace("nan", UNKNOWN, string_columns).fillna(
        UNKNOWN, string_columns
    )
    return (
        filled.fillna(0.0, ["secs_elapsed"])
        if "secs_elapsed" in present_columns
        else filled
    )


def drop_resent(filled: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``seq`` of each."""
    dedup_keys = [name for name in EVENT_COLUMNS if name in filled.columns]
    return filled.groupBy(*dedup_keys).agg(F.expr("min(seq) AS seq"))


def drop_resent_in_small_tasks(filled: DataFrame, rows: int) -> DataFrame:
    """Deduplicate events for hot-key users while keeping task size bounded. ``rows`` is their total event count.

    Events are first deduplicated within salted buckets, so even millions of copies of one event don't land in one task.
    """
    num_tasks = choose_task_count(filled.sparkSession, rows)
    if num_tasks == 1:
        return drop_resent(filled)
    dedup_keys = [name for name in EVENT_COLUMNS if name in filled.columns]
    salted = filled.withColumn(
        "lot", F.expr(f"pmod(xxhash64(seq), {num_tasks})")
    ).repartition(num_tasks, "lot", *dedup_keys)
    partially_deduped = salted.groupBy("lot", *dedup_keys).agg(
        F.expr("min(seq) AS seq")
    )
    return drop_resent(partially_deduped.repartition(num_tasks, *dedup_keys))


def add_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null if the timestamp cannot be parsed or the column is missing."""
    has_timestamp = "timestamp" in events.columns
    parsed = (
        parse_timestamp_strict("timestamp")
        if has_timestamp
        else F.expr("CAST(NULL AS timestamp_ntz)")
    )
    return events.withColumn("event_time", parsed)


def clean_events(events: DataFrame) -> DataFrame:
    """Fill missing values, deduplicate, and add ``event_no``, a 1-based row number per user."""

    def number_regular_keys(rows: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(*event_order())
        deduped = add_event_time(drop_resent(rows.repartition("user_id")))
        return deduped.withColumn(
            "event_no", F.row_number().over(user_window).cast("long")
        )

    def number_hot_keys(rows: DataFrame) -> DataFrame:
        return add_range_partitioned_total(
            add_event_time(drop_resent(rows)), "event_no", event_order(), ["user_id"]
        )

    attribute_columns = [
        name
        for name in EVENT_COLUMNS
        if name in events.columns and name not in ("user_id", "timestamp")
    ]
    numbered = apply_by_group_size(
        fill_missing(events), "user_id", number_regular_keys, number_hot_keys
    )
    return numbered.selectExpr(
        "seq", "user_id", "event_no", *attribute_columns, "event_time"
    )


def flag_active_users(
    users: DataFrame, events: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Add ``has_session``: 1 for users with at least one event, 0 for cold-start users."""
    active_users = (
        events.selectExpr(f"user_id AS {id_column}")
        .distinct()
        .withColumn("has_session", F.lit(1))
    )
    return users.join(active_users, id_column, "left").fillna(0, ["has_session"])
