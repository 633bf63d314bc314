"""Numeric parsing, range checks, bucketing and rounding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Spark's casts also accept 'Infinity', '1d' and hexadecimal floats, which are not valid numbers in the source files.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as a numeric ``data_type``, allowing surrounding whitespace and returning null if invalid.

    For non-numeric types, the column is returned unchanged.
    """
    if isinstance(data_type, IntegralType):
        return F.regexp_substr(text, F.lit(_INTEGER_PATTERN)).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return F.regexp_substr(text, F.lit(_DECIMAL_PATTERN)).try_cast(data_type)
    return text


def null_if_out_of_range(column: str, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null. NaN is always out of range."""
    low, high = bounds
    return F.expr(f"if(`{column}` >= {low} AND `{column}` <= {high}, `{column}`, NULL)")


def bucket_index(column: str, edges: Sequence[float]) -> Column:
    """Return the zero-based bucket index, where each bucket includes its upper edge."""
    return F.expr(" + ".join(f"int(`{column}` > {edge})" for edge in edges))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, correcting for floating-point error that puts a tie such as 100 * 0.2845 just below half."""
    return F.round(F.round(value, decimals + 9), decimals)
