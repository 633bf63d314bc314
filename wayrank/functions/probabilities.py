"""Expressions over probability vectors: ``array<double>`` columns in the order of a class list.

Classes rank by falling probability, and a tie goes to the earlier class.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayrank.domain import TOP_K
from wayrank.functions.sql import literal_array, text_literal
from wayrank.schemas import RANKING_TYPE

# Keeps the log loss finite when a model assigns zero probability to the true class.
MIN_PROBABILITY = 1e-15


def class_code(label: Column | str, classes: Sequence[str]) -> Column:
    """Return the label's zero-based index in ``classes``, or -1 if it is not found."""
    label = F.col(label) if isinstance(label, str) else label
    return (F.array_position(literal_array(classes, "string"), label) - 1).cast("int")


def top_classes(
    probabilities: str,
    classes: Sequence[str],
    k: int = TOP_K,
    order_by: str | None = None,
) -> Column:
    """Return the top ``k`` classes as ``array<struct<country, probability>>``.

    ``order_by`` names a vector column to rank by instead, such as raw scores whose probabilities underflow.
    """
    entries = ", ".join(
        f"struct(-`{order_by or probabilities}`[{index}] AS negated, {index} AS code,"
        f" {text_literal(name)} AS country, `{probabilities}`[{index}] AS probability)"
        for index, name in enumerate(classes)
    )
    top_k = f"slice(sort_array(array({entries})), 1, {k})"
    return F.expr(f"arrays_zip({top_k}.country, {top_k}.probability)").cast(
        RANKING_TYPE
    )


def round_probabilities(ranking: str, length: int, decimals: int) -> Column:
    """Round the probabilities in a ranking of known length."""
    entries = (
        f"struct({ranking}[{i}].country, round({ranking}[{i}].probability, {decimals}))"
        for i in range(length)
    )
    return F.expr(f"array({', '.join(entries)})").cast(RANKING_TYPE)


def best_class(probabilities: str, classes: Sequence[str]) -> Column:
    """Return the class with the highest probability."""
    position = F.expr(
        f"int(array_position(`{probabilities}`, array_max(`{probabilities}`)))"
    )
    return F.element_at(literal_array(classes, "string"), position)


def class_rank(probabilities: str, index_col: str, num_classes: int) -> Column:
    """Return the one-based rank of the class whose index is in ``index_col``, or null if the index is -1."""
    class_prob = f"get(`{probabilities}`, `{index_col}`)"
    ranks_higher = [
        f"int(if({i} < `{index_col}`, `{probabilities}`[{i}] >= {class_prob}, `{probabilities}`[{i}] > {class_prob}))"
        for i in range(num_classes)
    ]
    return F.expr(" + ".join(["1", *ranks_higher]))


def gain(rank: str, k: int | str = TOP_K) -> Column:
    """Return the discounted gain of the single relevant item at ``rank``, with cutoff ``k``. Its mean is NDCG@k."""
    return F.expr(f"if(`{rank}` <= {k}, 1 / log2(1 + `{rank}`), 0)")


def row_log_loss(probability: Column | str) -> Column:
    """Return the per-row log loss given the true class probability. A null probability is treated as 0."""
    return F.negate(F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY))))
