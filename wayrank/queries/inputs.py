"""Access the tables in a data directory as DataFrames for operators or as paths for jobs."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.operators.users import union_cohorts
from wayrank.plans.feature_table import fit_features
from wayrank.schemas import SESSION_EVENTS, TEST_USERS, TRAIN_USERS, TableSpec
from wayrank.sources.tables import load, get_table_path


def train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TRAIN_USERS)


def load_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TEST_USERS)


def all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_cohorts(train_users(spark, data_dir), load_test_users(spark, data_dir))


def load_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SESSION_EVENTS)


def load_raw_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the training users, test users and session events."""
    return (
        train_users(spark, data_dir),
        load_test_users(spark, data_dir),
        load_session_events(spark, data_dir),
    )


def compute_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training users' feature table without publishing it."""
    _, table = fit_features(
        train_users(spark, data_dir), load_session_events(spark, data_dir)
    )
    return table


def get_table_paths(data_dir: str, *tables: TableSpec) -> list[str]:
    return [get_table_path(data_dir, table) for table in tables]
