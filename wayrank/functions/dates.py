"""Strict date and timestamp parsing. Results are timezone-naive and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept '2014-6-1' or a trailing time zone, so validate the format first. Year 0 is invalid.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date_strict(column: str) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.expr(
        rf"if(`{column}` RLIKE r'\A{_DATE_PATTERN}\z', try_cast(`{column}` AS date), NULL)"
    )


def parse_timestamp_strict(column: str) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    matches_format = rf"`{column}` RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z'"
    return F.expr(f"if({matches_format}, try_cast(`{column}` AS timestamp_ntz), NULL)")


def date_parts(date: Column | str, prefix: str) -> dict[str, Column]:
    """Extract year, month, day, weekday (Monday is 0) and quarter columns, named with ``prefix``."""
    return {
        f"{prefix}_year": F.year(date),
        f"{prefix}_month": F.month(date),
        f"{prefix}_day": F.dayofmonth(date),
        f"{prefix}_weekday": F.weekday(date),
        f"{prefix}_quarter": F.quarter(date),
    }


def packed_time_parts(column: str, prefix: str) -> dict[str, Column]:
    """Extract year, month, day and hour from a numeric timestamp that starts with ``yyyyMMddHH``.

    The parts are not validated as a calendar date. A null or shorter value yields four zeros.
    """
    spans = {"year": (1, 4), "month": (5, 2), "day": (7, 2), "hour": (9, 2)}
    return {
        f"{prefix}_{part}": F.expr(
            f"if(`{column}` >= 1000000000, int(substring(string(`{column}`), {start}, {length})), 0)"
        )
        for part, (start, length) in spans.items()
    }
