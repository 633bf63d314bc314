"""Clean user accounts and derive features from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.domain import LABEL, UNKNOWN_CATEGORY, USER_CATEGORIES
from wayrank.functions.dates import date_parts, parse_date_strict, packed_time_parts
from wayrank.functions.numbers import bucket_index, null_if_out_of_range
from wayrank.functions.sql import literal_map
from wayrank.functions.text import strip
from wayrank.operators.quantiles import exact_median, exact_quantiles

UNKNOWN = "Unknown"
VALID_AGES = (15, 90)

# Upper edges of the age buckets.
FINE_AGE_EDGES = (24, 29, 34, 39, 44, 54, 64)
COARSE_AGE_EDGES = (24, 34, 44, 54, 64)

# Account age is measured as of the last day of the training period.
TRAINING_PERIOD_END = "2014-06-30"

# Fallback date parts for an account creation date that can't be parsed.
DEFAULT_DATE_PARTS = {
    "dac_year": 2012,
    "dac_month": 1,
    "dac_day": 1,
    "dac_weekday": 0,
    "dac_quarter": 1,
}

ACCOUNT_FEATURES = (
    "age",
    "age_missing",
    "age_bucket",
    *DEFAULT_DATE_PARTS,
    "days_since_created",
    "tfa_year",
    "tfa_month",
    "tfa_day",
    "tfa_hour",
    "tfa_dac_gap",
)


def select_user_labels(users_df: DataFrame) -> DataFrame:
    """Select ``id`` and ``label`` for users with a known destination."""
    return users_df.filter(f"{LABEL} IS NOT NULL").selectExpr("id", f"{LABEL} AS label")


def union_cohorts(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test sets, tagged by ``cohort``. Columns missing from either side are null-filled."""
    return train_df.selectExpr("'train' AS cohort", "*").unionByName(
        test_df.selectExpr("'test' AS cohort", "*"), allowMissingColumns=True
    )


def median_age(
    users_df: DataFrame, valid_range: tuple[int, int] = VALID_AGES
) -> float | None:
    """Return the exact median of the ages within ``valid_range``, or None if there are none."""
    return exact_median(users_df, null_if_out_of_range("age", valid_range))


def fill_categories(users_df: DataFrame) -> DataFrame:
    """Replace null and placeholder categories with ``Unknown``."""
    columns = [name for name in USER_CATEGORIES if name in users_df.columns]
    return users_df.replace(UNKNOWN_CATEGORY, UNKNOWN, columns).fillna(UNKNOWN, columns)


def clean_users(users_df: DataFrame, age_median: float | None) -> DataFrame:
    """Trim ids, impute invalid ages, fill missing categories and extract account creation date parts.

    Only allowlisted columns are kept, to prevent label leakage. Optional columns missing from the
    input are omitted.
    """
    input_columns = set(users_df.columns)
    keep_columns = [
        name for name in (*USER_CATEGORIES, "signup_flow") if name in input_columns
    ]
    created_parts = (
        date_parts(parse_date_strict("date_account_created"), "dac")
        if "date_account_created" in input_columns
        else {}
    )
    imputed_age = F.coalesce(null_if_out_of_range("age", VALID_AGES), F.lit(age_median))
    return (
        fill_categories(users_df)
        .withColumns({"id": strip("id"), "age": imputed_age, **created_parts})
        .selectExpr(
            "id", "age", *keep_columns, *created_parts, *input_columns & {LABEL}
        )
    )


def add_account_features(
    users_df: DataFrame, age_edges: Sequence[int] = FINE_AGE_EDGES
) -> DataFrame:
    """Add ``ACCOUNT_FEATURES`` to the output of ``union_cohorts``.

    ``dac`` columns derive from ``date_account_created`` and ``tfa`` columns from ``timestamp_first_active``.
    Invalid ages are imputed with the median of their cohort.
    """
    valid_age = null_if_out_of_range("age", VALID_AGES)
    medians = dict(
        exact_quantiles(users_df, "cohort", valid_age, {"median": 0.5}).collect()
    )
    cohort_median = F.try_element_at(literal_map(medians, "double"), "cohort")
    first_active_sql = "try_cast(concat_ws('-', string(tfa_year), string(tfa_month), string(tfa_day)) AS date)"
    parsed_df = users_df.withColumns(
        {
            "age": F.coalesce(valid_age, cohort_median, F.lit(0.0)),
            "age_missing": F.isnull(valid_age).cast("int"),
            "created": parse_date_strict("date_account_created"),
            **packed_time_parts("timestamp_first_active", "tfa"),
        }
    )
    features_df = parsed_df.withColumns(
        {
            "age_bucket": bucket_index("age", age_edges),
            **date_parts("created", "dac"),
            "days_since_created": F.expr(
                f"greatest(datediff(DATE'{TRAINING_PERIOD_END}', created), 0)"
            ),
            "tfa_dac_gap": F.expr(
                f"coalesce(datediff(created, {first_active_sql}), 0)"
            ),
        }
    )
    return features_df.fillna(DEFAULT_DATE_PARTS).drop("created")
