"""Data quality and profiling reports for the input tables and the feature table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayrank.domain import LABEL
from wayrank.functions.text import strip
from wayrank.operators import drift, profiling
from wayrank.operators.quality import run_quality_checks
from wayrank.operators.users import select_user_labels
from wayrank.plans.feature_table import ORDINAL_COLUMNS, fit_features
from wayrank.queries.inputs import (
    all_users,
    load_session_events,
    compute_feature_table,
    load_test_users,
    train_users,
)
from wayrank.schemas import (
    PREDICT_REQUESTS,
    SESSION_CSV_LINES,
    SESSION_EVENTS,
    SESSION_FILE_EVENTS,
    TEST_USERS,
    TRAIN_USERS,
    USER_CSV_LINES,
    USER_FILES,
)
from wayrank.sources.deliveries import RawCsvFiles
from wayrank.sources.tables import load


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each input file is empty, lacks required columns or has overlong lines."""
    user_files = RawCsvFiles(load(spark, data_dir, USER_CSV_LINES), USER_FILES)
    session_files = RawCsvFiles(
        load(spark, data_dir, SESSION_CSV_LINES), SESSION_FILE_EVENTS
    )
    return user_files.checks.union(session_files.checks)


def training_gate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four pre-training quality checks on the raw users and on the feature table."""
    datasets = {
        "raw": train_users(spark, data_dir),
        "features": compute_feature_table(spark, data_dir),
    }
    return _union_reports(
        "subject", {name: run_quality_checks(df) for name, df in datasets.items()}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column of the raw inputs."""
    tables = (TRAIN_USERS, TEST_USERS, SESSION_EVENTS)
    return _union_reports(
        "table_name",
        {t.name: profiling.profile_nulls(load(spark, data_dir, t)) for t in tables},
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate users, events and requests."""
    keys_by_dataset = {
        "users": all_users(spark, data_dir).select(strip("id").alias("id")),
        "events": load_session_events(spark, data_dir).drop("seq"),
        "requests": load(spark, data_dir, PREDICT_REQUESTS).select("request_id"),
    }
    return _union_reports(
        "subject",
        {name: profiling.count_duplicates(df) for name, df in keys_by_dataset.items()},
    )


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with events and cold-start users in the training and test cohorts."""
    return profiling.compute_session_coverage(
        all_users(spark, data_dir), load_session_events(spark, data_dir)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training users per destination and per gender, most frequent first."""
    return profiling.value_counts(train_users(spark, data_dir), [LABEL, "gender"])


def destination_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the five most common destinations, grouping the rest into one row."""
    return profiling.compute_top_label_shares(
        select_user_labels(train_users(spark, data_dir))
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training users in 40 equal-width age bins after clipping ages to [15, 80]."""
    return profiling.compute_clipped_histogram(
        train_users(spark, data_dir), "age", low=15, high=80, bins=40
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric feature."""
    return profiling.describe(compute_feature_table(spark, data_dir))


def approx_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature in one pass, with bounded-error quartiles."""
    return profiling.approx_describe(compute_feature_table(spark, data_dir))


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, role and numeric range of each column in the feature table."""
    return profiling.summarize_table(compute_feature_table(spark, data_dir))


def _union_reports(column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS {column}", "*") for name, df in reports.items()),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between training and test users for each model feature."""
    events = load_session_events(spark, data_dir)
    state, train_features = fit_features(train_users(spark, data_dir), events)
    test_features = state.transform(load_test_users(spark, data_dir), events)
    return drift.compute_feature_drift(
        train_features,
        test_features,
        profiling.get_numeric_columns(train_features),
        ORDINAL_COLUMNS,
    )
