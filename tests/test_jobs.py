"""End-to-end tests for the batch jobs, using learners sized for the smallest test tables."""

import csv
import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_by_key, collect_rows
from wayrank.cli import JOBS, build_parser, main
from wayrank.jobs.refresh import SessionStatsStore
from wayrank.models.boosting import BoostedTrees
from wayrank.models.histograms import TreeSettings
from wayrank.operators.session_stats import session_stats
from wayrank.schemas import TRAIN_USERS
from wayrank.sources import editions
from wayrank.sources.keyed_table import KeyedTable

SHALLOW_LEARNER = BoostedTrees(rounds=6, tree=TreeSettings(max_depth=2))


@pytest.fixture
def table(small_data_dir):
    return lambda name: f"{small_data_dir}/{name}.parquet"


@pytest.fixture
def raw_inputs(table) -> list[str]:
    return [table("train_users"), table("test_users"), table("session_events")]


def read_csv_rows(folder: str) -> list[dict]:
    return [
        row
        for path in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def assert_submission_matches(version: editions.Edition, rankings: list[dict]) -> None:
    sorted_rows = sorted(rankings, key=lambda row: (row["id"], row["rank"]))
    assert read_csv_rows(version.part("submission")) == [
        {"id": row["id"], "country": row["country"]} for row in sorted_rows
    ]
    report = version.manifest["submission"]
    assert (
        report["rows"]
        == 5 * report["users"]
        == sum(report["rows_per_country"].values())
        == len(rankings)
        > 0
    )


def test_batch_merge_is_idempotent_across_retries(spark, table, tmp_path, monkeypatch):
    events_df = spark.read.parquet(table("session_events"))
    old_df = events_df.filter("seq < 3000")
    new_df = events_df.filter("seq >= 3000")
    store = SessionStatsStore(spark, str(tmp_path))
    store.merge(old_df, "old")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        store.merge(new_df, "new")
    store.merge(new_df, "new")
    store.merge(new_df, "new")

    assert_same_rows(
        collect_rows(store.outcomes("new").drop("outcome")),
        collect_rows(session_stats(events_df)),
    )
    old_users, new_users = (
        {row.user_id for row in batch_df.collect()} for batch_df in (old_df, new_df)
    )
    for user, row in collect_by_key(store.outcomes("new"), "user_id").items():
        assert row["outcome"] == (
            "inserted"
            if user not in old_users
            else "updated" if user in new_users else "kept"
        )


def test_cli_runs_jobs_and_reports_failures(
    spark, table, small_data_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "run-query",
                "class_balance",
                "--data-dir",
                small_data_dir,
                "--output",
                str(tmp_path / "q"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(
            json.loads(capsys.readouterr().out)["path"] + "/result"
        ).count()
        == 9
    )

    log_args = [
        "log-requests",
        "--requests",
        table("predict_requests"),
        "--log",
        str(tmp_path / "log"),
        "--model",
    ]
    assert main([*log_args, str(tmp_path / "nowhere")]) == 1
    assert "no model" in capsys.readouterr().err
    assert (
        main([*log_args, table("serving_model")])
        == main([*log_args, table("serving_model")])
        == 0
    )
    assert collect_by_key(spark.read.parquet(str(tmp_path / "log")), "log_id")


def test_every_job_has_a_command():
    assert all(
        job.__name__.replace("_", "-") in build_parser().format_help() for job in JOBS
    )
