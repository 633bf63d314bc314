"""Numeric feature matrices for model comparison, built for training and test users together."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.domain import LABEL, UNKNOWN_CATEGORY, USER_CATEGORIES
from wayrank.operators.encoding import fit_ordinal
from wayrank.operators.quality import require_columns
from wayrank.operators.scaling import Scaler
from wayrank.operators.session_stats import MODE_COLUMNS, SESSION_STATS, session_stats
from wayrank.operators.users import (
    ACCOUNT_FEATURES,
    COARSE_AGE_EDGES,
    FINE_AGE_EDGES,
    add_account_features,
    union_cohorts,
)
from wayrank.session import run_concurrently
from wayrank.sources.workspace import materialize


@dataclass(frozen=True)
class MatrixSpec:
    """Specification of the input features in a feature matrix."""

    account_features: tuple[str, ...]
    session_stats: tuple[str, ...]
    age_edges: tuple[int, ...]
    flags: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return (
            *self.account_features,
            *USER_CATEGORIES,
            "signup_flow",
            *self.session_stats,
            *self.flags,
        )

    def build(
        self, train_df: DataFrame, test_df: DataFrame, events_df: DataFrame
    ) -> DataFrame:
        """Build one row per user with ``cohort``, ``id``, ``label`` and the null-free input features."""
        require_columns(train_df, [LABEL], "training users")
        users_df, stats_df = run_concurrently(
            train_df.sparkSession,
            [
                lambda: add_account_features(
                    encode_categories(union_cohorts(train_df, test_df)), self.age_edges
                ),
                lambda: _build_encoded_stats(events_df, self.session_stats),
            ],
        )
        return (
            users_df.join(stats_df, F.expr("id = user_id"), "left")
            .withColumn("has_session", F.expr("int(user_id IS NOT NULL)"))
            .selectExpr("cohort", "id", f"{LABEL} AS label", *self.inputs)
            .fillna(0)
        )

    def points(self, matrix_df: DataFrame) -> DataFrame:
        """Assemble the matrix's input columns into the ``features`` array that the models expect."""
        elements_sql = ", ".join(f"double({name})" for name in self.inputs)
        return matrix_df.selectExpr(
            "cohort", "id", "label", f"array({elements_sql}) AS features"
        )

    def standardize(self, matrix_df: DataFrame) -> DataFrame:
        """Standardize the matrix's input columns using statistics fitted on its labelled rows."""
        matrix_df = materialize(matrix_df)
        scaled_exprs = Scaler.fit_columns(
            matrix_df.filter("label IS NOT NULL"), self.inputs
        ).scaled(self.inputs)
        return matrix_df.selectExpr(
            "cohort",
            "id",
            *(f"{expr} AS {name}" for expr, name in zip(scaled_exprs, self.inputs)),
        )


RICH = MatrixSpec(
    ACCOUNT_FEATURES, SESSION_STATS, FINE_AGE_EDGES, flags=("has_session",)
)
COMPACT = MatrixSpec(
    tuple(
        name
        for name in ACCOUNT_FEATURES
        if name not in ("age_missing", "dac_quarter", "tfa_dac_gap")
    ),
    (
        "session_count",
        "total_secs",
        "mean_secs",
        "max_secs",
        "unique_actions",
        "unique_devices",
        *MODE_COLUMNS,
    ),
    COARSE_AGE_EDGES,
)


def encode_categories(users_df: DataFrame) -> DataFrame:
    """Ordinal-encode the categories in the output of ``union_cohorts``. Both cohorts share each column's vocabulary."""
    filled_df = users_df.fillna(
        {"gender": UNKNOWN_CATEGORY, "first_affiliate_tracked": "untracked"}
    )
    return fit_ordinal(filled_df, USER_CATEGORIES).transform(filled_df)


def _build_encoded_stats(
    events_df: DataFrame, stat_columns: Sequence[str]
) -> DataFrame:
    stats_df = materialize(
        session_stats(events_df).selectExpr("user_id", *stat_columns)
    )
    return fit_ordinal(stats_df, MODE_COLUMNS).transform(stats_df)
