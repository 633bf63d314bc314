"""Tests for CSV ingestion, with Python's csv module as the reference. The malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_by_key
from wayrank.errors import DataQualityError, MissingInputError
from wayrank.jobs.ingest import (
    ingest_event_folders,
    ingest_sessions,
    ingest_users,
    open_deliveries,
)
from wayrank.schemas import SESSION_FILE_EVENTS, USER_FILES
from wayrank.sources.deliveries import split_fields
from wayrank.sources.lines import read_lines

USER_DELIVERIES = {
    "a b+ü%.csv": "\r\n".join(
        [
            "id,age,gender,signup_flow",
            'u1, 31 ,"MA,""LE",3',
            "",
            "u2,thirty",
            "u3,1,2,3,4",
            ',"NA", None,3.0',
            "",
        ]
    ),
    "b.csv": '\ufeff"gender",note, age\t,id\nFEMALE,x,Infinity,u4\nFEMALE,x,-.5e1,u4',
    "header_only.csv": "id,age,gender\n",
    "no_age.csv": "id,Age,gender\nu5,20,MALE\n",
    "zero_bytes.csv": "",
}


@pytest.fixture
def user_folder(tmp_path) -> str:
    (tmp_path / "users").mkdir()
    for name, text in USER_DELIVERIES.items():
        (tmp_path / "users" / name).write_bytes(text.encode())
    return str(tmp_path / "users")


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(400)
    ] + [['"' * 20_000, ""]]

    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    lines_df = spark.createDataFrame(
        list(enumerate(map(to_csv_line, rows))), "n int, line string"
    )
    assert [
        row[0] for row in lines_df.orderBy("n").select(split_fields("line")).collect()
    ] == rows


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    )
    lines_by_file = {
        "large.csv": [str(n) * (n % 4) for n in range(1, 1500)],
        "small.csv": ["only", "two"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == expected


def test_ingest_users_maps_columns_by_header_and_quarantines_invalid_input(
    spark, user_folder, tmp_path
):
    version = ingest_users(spark, user_folder, str(tmp_path / "out"))
    users_df = spark.read.parquet(version.part("table")).orderBy("file_name", "line_no")
    assert users_df.select(
        "file_name", "line_no", "id", "age", "gender", "signup_flow"
    ).collect() == [
        ("a b+ü%.csv", 2, "u1", 31.0, 'MA,"LE', 3),
        ("a b+ü%.csv", 4, "u2", None, None, None),
        ("a b+ü%.csv", 6, None, None, " None", None),
        ("b.csv", 2, "u4", None, "FEMALE", None),
        ("b.csv", 3, "u4", -5.0, "FEMALE", None),
    ]
    assert set(
        spark.read.parquet(version.part("quarantine"))
        .select("file_name", "line_no", "reason")
        .collect()
    ) == {
        ("a b+ü%.csv", 5, "line has more fields than the header"),
        ("header_only.csv", None, "file has no data lines"),
        ("no_age.csv", 1, "file lacks age"),
        ("no_age.csv", 2, "file lacks age"),
        ("zero_bytes.csv", 1, "file lacks age, gender, id"),
        ("zero_bytes.csv", None, "file has no data lines"),
    }
    checks = collect_by_key(spark.read.parquet(version.part("files")), "file_name")
    assert {name for name, check in checks.items() if check["accepted"]} == {
        "a b+ü%.csv",
        "b.csv",
    }
    assert {
        "column_name": "age",
        "null_count": 3,
        "null_pct": 60.0,
    } in version.manifest["missing_values"]


def test_strict_mode_reports_file_and_missing_columns(spark, user_folder):
    with pytest.raises(DataQualityError, match="no_age.csv: lacks age"):
        open_deliveries(spark, user_folder, USER_FILES, strict=True)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ingest_users(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_events_are_numbered_by_file_and_line_without_gaps(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_dir = tmp_path / "sessions"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "action,user_id\n" + "".join(f"a{n},u\n\nx,y,z\n" for n in range(1_500))
    )
    (input_dir / "Z.csv.gz").write_bytes(
        gzip.compress(b"user_id,action\nu,first\nu,first\n")
    )
    version = ingest_sessions(spark, str(input_dir), str(tmp_path / "out"))
    actions = ["first", "first", *(f"a{n}" for n in range(1_500))]
    events_df = spark.read.parquet(version.part("table"))
    assert sorted(events_df.select("seq", "action").collect()) == list(
        enumerate(actions, 1)
    )


def test_every_file_in_nested_directories_is_read_or_quarantined(spark, tmp_path):
    visible = ["a.csv", "day=1/s.csv", "day=2/s.csv", "sub dir/deep/s.csv"]
    hidden = [".x.csv", "_b.csv", "_old/c.csv"]
    for name in [*visible, *hidden, "_SUCCESS"]:
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(f"user_id,action\nu,{name}\n")
    (tmp_path / "in box" / "nothing.csv.gz").write_bytes(gzip.compress(b""))
    version = ingest_sessions(spark, str(tmp_path / "in box"), str(tmp_path / "out"))
    events_df, quarantine_df = (
        spark.read.parquet(version.part(name)) for name in ("table", "quarantine")
    )
    assert sorted(events_df.select("seq", "file_name", "action").collect()) == list(
        zip(range(1, 5), visible, visible)
    )
    assert {row.file_name for row in quarantine_df.collect()} == {
        *hidden,
        "nothing.csv.gz",
    }
    with pytest.raises(DataQualityError, match="_b.csv: has a name"):
        open_deliveries(
            spark, str(tmp_path / "in box"), SESSION_FILE_EVENTS, strict=True
        )
