"""DuckDB expressions shared by the reference SQL modules."""

from collections.abc import Iterable

ALL_USERS = """
SELECT 'train' AS cohort, * FROM train_users UNION ALL BY NAME SELECT 'test' AS cohort, * FROM test_users
"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def strip_whitespace(expr: str) -> str:
    whitespace = r"[\pZ\t\n\v\f\r\x1c-\x1f\x85]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def strict_timestamp(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses a timestamp, yielding NULL unless the input round-trips through ``fmt``."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def strict_date(expr: str, fmt: str = "%Y-%m-%d") -> str:
    return f"CAST({strict_timestamp(expr, fmt)} AS DATE)"


def coalesce_numeric(expr: str, default: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN {default} ELSE {expr} END"
