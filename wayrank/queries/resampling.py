"""Queries that split, weight and oversample labelled users."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.models.presets import HOLDOUT_FRACTION, SERVING_HOLDOUT_FRACTION
from wayrank.operators import sampling
from wayrank.operators.neighbours import PROBES, minority_points, nearest_neighbours
from wayrank.operators.oversampling import oversample
from wayrank.operators.users import select_user_labels
from wayrank.plans.feature_table import select_training_points
from wayrank.queries.inputs import compute_feature_table, train_users


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled users to stratified train/holdout splits with 20% and 15% held out."""
    fractions = {"split20": HOLDOUT_FRACTION, "split15": SERVING_HOLDOUT_FRACTION}
    return sampling.mark_holdouts(
        select_user_labels(train_users(spark, data_dir)), fractions
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled users to five shuffled, stratified folds."""
    return sampling.add_folds(select_user_labels(train_users(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's label code, share of users and shortfall relative to the majority class."""
    return sampling.class_balance(select_user_labels(train_users(spark, data_dir)))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sample weight per labelled user so that every destination has the same total weight."""
    return sampling.add_balanced_weights(
        select_user_labels(train_users(spark, data_dir))
    )


def class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class user."""
    return nearest_neighbours(minority_points(_load_training_points(spark, data_dir)))


def approx_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each minority-class user's five nearest same-class neighbours, probing nearby cells first."""
    return nearest_neighbours(
        minority_points(_load_training_points(spark, data_dir)), probes=PROBES
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled users plus SMOTE samples that bring every class up to the majority class size."""
    return oversample(_load_training_points(spark, data_dir))


def _load_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_training_points(compute_feature_table(spark, data_dir))
