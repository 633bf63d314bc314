"""Stratified splitting and class weighting for DataFrames with an ``id`` and a non-null ``label``.

Randomness comes from a seeded hash of the id, so results don't depend on the order or partitioning of the
input, and task retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.domain import SEED
from wayrank.operators.ordering import (
    add_row_number,
    add_running_total,
    add_sliced_running_total,
)
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.workspace import materialize

# The leading bits of the hash split each class into 2**12 equal slices that are shuffled independently.
_SLICE_BITS = 12


def count_users_per_class(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy("label").agg(F.expr("count(*) AS users"))


def compute_class_shortfalls(labelled_df: DataFrame) -> DataFrame:
    """Return each label's ``users`` count and its row ``shortfall`` relative to the majority class."""
    class_counts_df = materialize(count_users_per_class(labelled_df))
    return class_counts_df.withColumn(
        "shortfall", class_counts_df.selectExpr("max(users)").scalar() - F.col("users")
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return each label's code, user count, percentage and shortfall."""
    class_counts_df = compute_class_shortfalls(labelled_df)
    return (
        add_row_number(class_counts_df, "place", ["label"])
        .withColumn("everyone", class_counts_df.selectExpr("sum(users)").scalar())
        .selectExpr(
            "label",
            "int(place - 1) AS label_code",
            "users",
            "100D * users / everyone AS pct",
            "shortfall",
        )
    )


def add_label_codes(labelled_df: DataFrame) -> DataFrame:
    """Add ``label_code``: the label's zero-based index among the distinct labels, sorted by code point."""
    codes_df = broadcast_if_small(
        class_balance(labelled_df).select("label", "label_code")
    )
    return labelled_df.join(codes_df, "label").select(
        *labelled_df.columns, "label_code"
    )


def add_balanced_weights(labelled_df: DataFrame) -> DataFrame:
    """Add ``weight`` so that every class has the same total weight and the mean weight is 1."""
    class_counts_df = count_users_per_class(labelled_df)
    weights_df = class_counts_df.select(
        "label",
        (class_counts_df.selectExpr("avg(users)").scalar() / F.col("users")).alias(
            "weight"
        ),
    )
    return labelled_df.join(broadcast_if_small(weights_df), "label").select(
        *labelled_df.columns, "weight"
    )


def shuffle_within_classes(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``position``, a randomly ordered one-based row number within each class, and the class size ``users``."""
    hash_sql = f"xxhash64({seed}L, id)"
    sliced_df = labelled_df.withColumn(
        "_slice", F.expr(f"shiftright({hash_sql}, {64 - _SLICE_BITS})")
    )
    numbered_df = add_sliced_running_total(
        sliced_df,
        "position",
        [F.expr(hash_sql), "id"],
        ["label"],
        "_slice",
        group_total="users",
    )
    return numbered_df.drop("_slice")


def mark_holdouts(
    labelled_df: DataFrame, fractions: Mapping[str, float], seed: int = SEED
) -> DataFrame:
    """Add one column per named fraction that marks each row as ``train`` or ``holdout``.

    Each class's holdout size is rounded to the nearest row, always leaving at least one row for training.
    """
    split_exprs = (
        f"if(position <= least(floor(users * {fraction}D + 0.5), users - 1), 'holdout', 'train') AS {name}"
        for name, fraction in fractions.items()
    )
    return shuffle_within_classes(labelled_df, seed).selectExpr(
        *labelled_df.columns, *split_exprs
    )


def stratified_split(
    labelled_df: DataFrame, holdout_fraction: float, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets, materialized for reuse."""
    split_df = materialize(
        mark_holdouts(labelled_df, {"split": holdout_fraction}, seed)
    )
    return split_df.filter("split = 'train'").drop("split"), split_df.filter(
        "split = 'holdout'"
    ).drop("split")


def add_folds(
    labelled_df: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold``, assigned round-robin with each class continuing where the previous one ended.

    Fold sizes therefore differ by at most one, both within each class and overall.
    """
    cumulative_df = add_running_total(
        materialize(count_users_per_class(labelled_df)),
        "upto",
        ["label"],
        None,
        "users",
    )
    offsets_df = broadcast_if_small(
        cumulative_df.selectExpr("label", "upto - users AS dealt_before")
    )
    return (
        shuffle_within_classes(labelled_df, seed)
        .join(offsets_df, "label")
        .selectExpr(
            *labelled_df.columns,
            f"int((dealt_before + position - 1) % {num_folds} + 1) AS fold",
        )
    )
