"""Ingest folders of raw files into typed Parquet tables.

Each output version contains ``table`` and ``quarantine`` (rejected data, with reasons). For CSV input it also
contains ``files`` (per-file validation results), and its manifest reports the missing values per column.
"""

from pyspark.sql import DataFrame, SparkSession

from wayrank.jobs.reports import as_records
from wayrank.operators.profiling import profile_nulls
from wayrank.schemas import SESSION_FILE_EVENTS, USER_FILES, TableSpec
from wayrank.session import run_concurrently
from wayrank.sources.deliveries import RawCsvFiles
from wayrank.sources.editions import Edition, publishing
from wayrank.sources.event_folders import EventFolder
from wayrank.sources.lines import read_lines


def open_deliveries(
    spark: SparkSession, folder: str, table_spec: TableSpec, strict: bool = False
) -> RawCsvFiles:
    """Open the raw CSV files in a folder. With ``strict``, fail instead of quarantining invalid data."""
    csv_files = RawCsvFiles(read_lines(spark, folder), table_spec)
    if strict:
        csv_files.enforce()
    return csv_files


def ingest_users(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> Edition:
    """Read user CSV files with differing headers into one typed table."""
    csv_files = open_deliveries(spark, folder, USER_FILES, strict)
    return _publish(spark, csv_files, csv_files.rows(), output)


def ingest_sessions(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> Edition:
    """Read clickstream CSV files into one typed table, recording the input order in ``seq``."""
    csv_files = open_deliveries(spark, folder, SESSION_FILE_EVENTS, strict)
    return _publish(spark, csv_files, csv_files.rows_in_order(), output)


def ingest_event_folders(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> Edition:
    """Read nested folders of Parquet clickstream files into one typed table, numbering rows by path and position."""
    event_files = EventFolder(spark, folder)
    if strict:
        event_files.enforce()
    with publishing(spark, output) as version:
        event_files.rows().write.parquet(version.part("table"))
        event_files.quarantine().write.parquet(version.part("quarantine"))
        version.manifest["rejected_files"] = len(event_files.rejected)
    return version


def _publish(
    spark: SparkSession, csv_files: RawCsvFiles, rows: DataFrame, output: str
) -> Edition:
    with publishing(spark, output) as version:

        def write_table() -> None:
            rows.write.parquet(version.part("table"))
            written_df = spark.read.schema(rows.schema).parquet(version.part("table"))
            version.manifest["missing_values"] = as_records(profile_nulls(written_df))

        def write_validation_results() -> None:
            csv_files.checks.write.parquet(version.part("files"))
            csv_files.quarantine().write.parquet(version.part("quarantine"))

        run_concurrently(spark, [write_table, write_validation_results])
    return version
