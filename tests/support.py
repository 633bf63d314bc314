"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from wayrank.schemas import TableSpec
from wayrank.sources.tables import create_literal_df


def create_table_df(
    spark: SparkSession, table: TableSpec, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the table's full schema, filling omitted columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), table.schema
    )


def write_rows(path: os.PathLike, table: TableSpec, rows: list[dict]) -> str:
    """Write rows to a single Parquet file with the table's full schema."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)
    return str(path)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict[object, dict]:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in os.listdir(data_dir):
            path = os.path.join(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(
                f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the query result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        differences = {
            name: (got[name], wanted[name])
            for name in wanted
            if not _is_close(got[name], wanted[name])
        }
        assert not differences, f"in the row {str(wanted)[:300]}"


def _sort_key(row: dict) -> tuple:
    """Sort by exact values first so that floating-point rounding cannot change which rows are paired."""
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list, dict))
    ]
    return repr(exact_values), repr(
        [value + 0.0 for value in row.values() if isinstance(value, float)]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.values()), list(wanted.values()))
    return got == wanted


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def create_points_df(
    spark: SparkSession, x: np.ndarray, labels: list[str], element_type: str = "double"
) -> DataFrame:
    """Create a DataFrame of labelled points, using the row indices of ``x`` as IDs."""
    rows = [
        (str(i), label, vector)
        for i, (label, vector) in enumerate(zip(labels, x.tolist()))
    ]
    return create_literal_df(
        spark, rows, f"id string, label string, features array<{element_type}>"
    )


def mean_ndcg(rankings: list[dict], labels: dict[str, str]) -> float:
    """Compute mean NDCG@5 from rows with ``id``, ``rank`` and ``country``."""
    hit_ranks = [
        row["rank"]
        for row in rankings
        if row["country"] == labels[row["id"]] and row["rank"] <= 5
    ]
    return sum(1 / math.log2(1 + rank) for rank in hit_ranks) / len(
        {row["id"] for row in rankings}
    )
