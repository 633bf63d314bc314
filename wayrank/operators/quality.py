"""Data quality checks for job inputs and training feature tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from wayrank.domain import LABEL, LEAKAGE_COLUMNS
from wayrank.errors import DataQualityError


def is_missing(field: StructField) -> str:
    """Return a SQL predicate that matches missing values: null, or NaN in a floating-point column."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"(`{field.name}` IS NULL OR isnan(`{field.name}`))"
    return f"`{field.name}` IS NULL"


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise ``DataQualityError`` if a required column is missing."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise DataQualityError(
            f"{dataset_name}: the required columns {missing} are missing"
        )


def require_rows(df: DataFrame, dataset_name: str) -> None:
    """Raise ``DataQualityError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise DataQualityError(f"{dataset_name}: there are no rows")


def run_quality_checks(df: DataFrame) -> DataFrame:
    """Run the four checks required before training in a single scan, returning one row per check.

    Depending on the check, ``violations`` counts label leakage columns, missing values, duplicate ids, or a
    non-string label column.
    """
    checks = df.selectExpr(
        "count(*) AS row_count", f"{quality_checks_sql(df)} AS checks"
    )
    return checks.selectExpr("row_count", "inline(checks)").selectExpr(
        "check_name", "row_count", "violations", "violations = 0 AS passed"
    )


def quality_checks_sql(df: DataFrame) -> str:
    """Build a SQL array of check names and violation counts, so they can share a scan with other aggregates."""
    is_label_encoded = LABEL in df.columns and not isinstance(
        df.schema[LABEL].dataType, StringType
    )
    missing_per_row_sql = " + ".join(f"int({is_missing(field)})" for field in df.schema)
    violations = {
        "no_leakage": len(set(LEAKAGE_COLUMNS) & set(df.columns)),
        "no_nulls": f"coalesce(sum({missing_per_row_sql}), 0)",
        "unique_id": "count(*) - count(DISTINCT id)",
        "label_is_text": int(is_label_encoded),
    }
    check_exprs = (
        f"struct('{name}' AS check_name, bigint({count}) AS violations)"
        for name, count in violations.items()
    )
    return f"array({', '.join(check_exprs)})"


def raise_if_violated(checks: Iterable[Row], dataset_name: str) -> None:
    """Raise ``DataQualityError`` listing all failed checks, if there are any."""
    failed = {
        check.check_name: check.violations for check in checks if check.violations
    }
    if failed:
        raise DataQualityError(f"{dataset_name}: violations of {failed}")


def enforce_quality_checks(df: DataFrame, dataset_name: str) -> None:
    """Call ``run_quality_checks`` and raise ``DataQualityError`` if any check fails."""
    raise_if_violated(run_quality_checks(df).collect(), dataset_name)
