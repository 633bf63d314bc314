"""Streams match batch results despite out-of-order data, late duplicates, restarts and a mid-batch crash."""

import os
import random
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql
from wayrank.queries import streams_sql
from wayrank.sources.insert_only import InsertOnlyTable
from wayrank.sources.keyed_table import KeyedTable
from wayrank.streaming import events, requests
from wayrank.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_roughly(odd_data_dir, tmp_path, monkeypatch, configure):
    """Stream a table as three files of randomly ordered rows. The first batch crashes just after its first write."""
    configure({"spark.sql.shuffle.partitions": 2})

    def crash_after(write_fn):
        def wrapper(*args):
            write_fn(*args)
            raise OSError("the machine went away")

        return wrapper

    def run(table_name: str, start_query) -> None:
        table = pq.read_table(f"{odd_data_dir}/{table_name}.parquet")
        permutation = random.Random(6).sample(range(len(table)), len(table))
        source = tmp_path / "inbox"
        source.mkdir()
        pq.write_table(table.take(permutation[0::3]), source / "0.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(
                InsertOnlyTable,
                "insert_absent",
                crash_after(InsertOnlyTable.insert_absent),
            )
            patch.setattr(KeyedTable, "upsert", crash_after(KeyedTable.upsert))
            # A job that writes during setup first crashes there, before its query starts.
            with suppress(OSError):
                start_query(str(source)).awaitTermination()
            start_query(str(source)).awaitTermination()
        for file_index in (1, 2):
            pq.write_table(
                table.take(permutation[file_index::3]), source / f"{file_index}.parquet"
            )
        start_query(str(source)).awaitTermination()

    return run


def test_clean_events(spark, odd_data_dir, output, run_roughly):
    run_roughly(
        "session_events",
        lambda source: events.stream_clean_events(
            spark, source, output, ONE_FILE_PER_BATCH
        ),
    )
    assert_matches_sql(
        events.get_event_table(spark, output).read().drop("week"),
        streams_sql.DISTINCT_EVENTS,
        odd_data_dir,
    )


def test_user_activity(spark, odd_data_dir, output, run_roughly):
    run_roughly(
        "session_events",
        lambda source: events.stream_user_activity(
            spark, source, output, ONE_FILE_PER_BATCH
        ),
    )
    assert_matches_sql(
        events.get_activity_table(spark, output).read(),
        streams_sql.USER_ACTIVITY,
        odd_data_dir,
    )


def test_user_rankings_include_users_who_sign_up_after_their_clicks(
    spark, odd_data_dir, output, run_roughly, tmp_path
):
    table_names = "test_users", "train_users", "serving_model"
    all_users_path, train_path, model_path = (
        f"{odd_data_dir}/{name}.parquet" for name in table_names
    )
    initial_users_path = os.path.join(tmp_path, "early.parquet")
    pq.write_table(pq.read_table(all_users_path)[:10], initial_users_path)

    def start_query(source: str, users_path: str = initial_users_path):
        return events.stream_user_rankings(
            spark,
            source,
            users_path,
            train_path,
            model_path,
            output,
            ONE_FILE_PER_BATCH,
        )

    run_roughly("session_events", start_query)
    start_query(str(tmp_path / "inbox"), all_users_path).awaitTermination()
    assert_matches_sql(
        events.read_rankings(spark, output), streams_sql.USER_RANKINGS, odd_data_dir
    )


def test_scored_requests(spark, odd_data_dir, output, run_roughly):
    model_path = f"{odd_data_dir}/serving_model.parquet"
    run_roughly(
        "predict_requests",
        lambda source: requests.stream_score_requests(
            spark, source, model_path, output, ONE_FILE_PER_BATCH
        ),
    )
    logged_df = requests.get_response_table(spark, output).read()
    rejected_df = requests.get_quarantine_table(spark, output).read()
    assert_matches_sql(logged_df.drop("day"), streams_sql.RESPONSES, odd_data_dir)
    assert sorted(
        row.request_id for row in logged_df.collect() + rejected_df.collect()
    ) == list(range(-5, 115))


def test_quota_windows(spark, odd_data_dir, output, run_roughly):
    run_roughly(
        "predict_requests",
        lambda source: requests.stream_quota_windows(
            spark, source, output, ONE_FILE_PER_BATCH
        ),
    )
    assert_matches_sql(
        requests.get_window_table(spark, output).read(),
        streams_sql.QUOTA_WINDOWS,
        odd_data_dir,
    )
