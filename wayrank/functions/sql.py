"""Helpers for building SQL expressions and literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that don't accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def text_literal(text: str) -> str:
    """Return SQL for a string literal. Hex encoding avoids escaping, regardless of the session's parser settings."""
    return f"string(X'{text.encode().hex()}')"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, passed to Spark as one value and constant-folded at planning time."""
    return F.expr(_array_sql(values, element_type))


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys."""
    return F.expr(
        f"map_from_arrays({_array_sql(entries, 'string')}, {_array_sql(entries.values(), value_type)})"
    )


def _array_sql(values: Iterable, element_type: str) -> str:
    return (
        f"from_json({text_literal(json.dumps(list(values)))}, 'array<{element_type}>')"
    )
