"""Tests for versioned outputs, incremental tables and CSV round trips."""

import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from tests.support import collect_by_key, create_table_df, physical_plan
from wayrank.errors import DataQualityError, MissingInputError, WayrankError
from wayrank.schemas import PREDICTION_LOG, TRAIN_USERS
from wayrank.session import run_concurrently
from wayrank.sources import editions, workspace
from wayrank.sources.insert_only import InsertOnlyTable
from wayrank.sources.keyed_table import KeyedTable
from wayrank.sources.lookups import read_lookups
from wayrank.sources.prediction_log import PredictionLog
from wayrank.sources.tables import read_parquet


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    location = str(tmp_path)
    (tmp_path / "notes.txt").write_text("someone else's file")
    with pytest.raises(MissingInputError):
        editions.get_current_version(spark, location)

    with editions.publishing(spark, location) as first:
        first.manifest["rows"] = 1
    with pytest.raises(RuntimeError), editions.publishing(spark, location) as failed:
        spark.range(2).write.parquet(failed.part("table"))
        raise RuntimeError
    assert editions.get_current_version(spark, location) == first

    with editions.publishing(spark, location) as rerun:
        rerun.manifest["rows"] = 2
    assert editions.get_current_version(spark, location) == rerun
    assert (tmp_path / "notes.txt").exists()


def test_keyed_table_upserts_across_compactions_and_ignores_replays(spark, tmp_path):
    def create_df(*pairs):
        return spark.createDataFrame(list(pairs), "key string, value int")

    table = KeyedTable(spark, str(tmp_path), create_df().schema, ("key",), fan=2)
    assert table.read().isEmpty()
    expected = {}
    for i, change in enumerate(
        [{"a": [1], "b": [1, 2]}, {"b": [3]}, {}, {"c": [4], "b": [5, 6]}, {"a": [7]}]
    ):
        table.upsert(
            create_df(
                *((key, value) for key, values in change.items() for value in values)
            ),
            f"change-{i}",
        )
        table.upsert(create_df(("a", -1)), "change-0")
        expected |= change
        assert sorted(table.read().collect()) == [
            (key, value) for key in sorted(expected) for value in expected[key]
        ]


def test_insert_only_table_completes_a_partial_write(spark, tmp_path):
    days = [date(2014, 1, 1), date(2014, 1, 2), None]
    df = spark.createDataFrame([(n, days[n % 3]) for n in range(30)], "n int, day date")
    table = InsertOnlyTable(spark, str(tmp_path / "table"), df.schema, ("n",), "day")
    assert table.read().isEmpty()
    for batch_df in (df.filter("n < 0"), df.filter("n < 10"), df, df):
        table.insert_batch(batch_df.filter("n < 20"), "first")
    table.insert_batch(df.filter("n >= 20"), "second")
    assert collect_by_key(table.read(), "n") == collect_by_key(df, "n")


def test_released_checkpoints_leave_no_files(spark):
    retained_df = workspace.materialize(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(checkpoint_dir))
    with workspace.releasing_checkpoints():
        temp_dfs = run_concurrently(
            spark, [lambda: workspace.materialize(retained_df.limit(2))] * 2
        )
        assert len(set(os.listdir(checkpoint_dir)) - before) == len(temp_dfs)
    assert set(os.listdir(checkpoint_dir)) <= before and retained_df.count() == 3


def test_prediction_log_prunes_by_date_and_rejects_incomplete_entries(spark, tmp_path):
    fields = dict(
        age=30.0,
        gender="x",
        signup_method="basic",
        device_type="x",
        total_actions=1,
        total_time=1.0,
    )
    entry = {
        "log_id": "a",
        "input": fields,
        "predictions": [],
        "created_at": datetime(2014, 9, 1, 23, 30),
    }
    log = PredictionLog(spark, str(tmp_path / "log"))
    log.append(create_table_df(spark, PREDICTION_LOG, [entry]))
    for invalid in (
        {"input": {**fields, "age": None}},
        {"predictions": [{"country": "US"}]},
        {"input": None},
    ):
        with pytest.raises(DataQualityError, match="entry c"):
            log.append(
                create_table_df(
                    spark,
                    PREDICTION_LOG,
                    [{**entry, "log_id": "b"}, {**entry, "log_id": "c", **invalid}],
                )
            )
    assert log.read().select("log_id", "log_date").collect() == [
        ("a", date(2014, 9, 1))
    ]
    assert "PartitionFilters: [isnotnull(log_date" in physical_plan(
        log.read().filter("log_date = DATE'2014-09-02'")
    )

    duplicate = {**entry, "created_at": datetime(2014, 9, 5)}
    later_df = create_table_df(
        spark, PREDICTION_LOG, [duplicate, {**duplicate, "log_id": "b"}]
    )
    assert log.days_that_may_hold(later_df.filter("log_id = 'b'")) is None
    log.append(later_df)
    assert sorted(log.read().selectExpr("log_id", "day(log_date)").collect()) == [
        ("a", 1),
        ("b", 5),
    ]


def test_lookups_handle_padded_and_reordered_headers(spark, tmp_path):
    (tmp_path / "countries.csv").write_text(
        "destination_language ,country_destination,lat_destination,lng_destination,distance_km,destination_km2,"
        "language_levenshtein_distance\nqaa,FR,1,2,3,4,5\n"
    )
    (tmp_path / "buckets.csv").write_text(
        "age_bucket,country_destination,gender,population_in_thousands,year\n100+,FR,male,1,2015\n5-9,XX,male,,2015\n"
    )
    rows = collect_by_key(
        read_lookups(
            spark, str(tmp_path / "countries.csv"), str(tmp_path / "buckets.csv")
        ),
        "age_bucket",
    )
    assert (rows["100+"]["destination_language"], rows["100+"]["distance_km"]) == (
        "qaa",
        3,
    )
    assert (
        rows["5-9"]["destination_language"],
        rows["5-9"]["population_in_thousands"],
    ) == (None, None)


def test_read_parquet_rejects_missing_required_columns(spark, tmp_path):
    spark.createDataFrame([("a", 1.0)], "id string, age double").write.parquet(
        str(tmp_path / "users")
    )
    with pytest.raises(DataQualityError, match="gender"):
        read_parquet(spark, str(tmp_path / "users"), TRAIN_USERS)


def fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    assert (
        workspace.get_checkpoint_dir(
            fake_session("yarn", {workspace.CHECKPOINT_DIR_KEY: "hdfs:/ck"})
        )
        == "hdfs:/ck"
    )
    assert os.path.isdir(workspace.get_checkpoint_dir(fake_session("local[2]", {})))
    with pytest.raises(WayrankError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(fake_session("yarn", {}))
