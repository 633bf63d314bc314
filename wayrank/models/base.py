"""Shared interfaces and helpers for learners and models.

Training rows have a unique ``id``, a string ``label`` and a numeric ``features`` array.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wayrank.errors import DataQualityError
from wayrank.functions.arrow import to_lists
from wayrank.schemas import DOUBLE

MAX_CLASSES = 1_000


class Model(Protocol):
    classes: Sequence[str]

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``probabilities``, in the order of ``classes``."""


class Learner(Protocol):
    def fit(self, points: DataFrame) -> Model:
        """Fit a model on the training rows."""


def count_classes(points: DataFrame) -> dict[str, int]:
    """Return the row count per label, sorted by label in code-point order."""
    class_counts = points.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if not class_counts:
        raise DataQualityError("there are no labelled rows to train on")
    if len(class_counts) > MAX_CLASSES:
        raise DataQualityError(
            f"the label has more than {MAX_CLASSES} values, so it is no class"
        )
    return dict(sorted(class_counts))


def class_weights(class_counts: dict[str, int], balanced: bool) -> list[float]:
    """Return each class's row weight: 1, or if ``balanced``, the weight that gives all classes the same total."""
    mean_count = sum(class_counts.values()) / len(class_counts)
    return [mean_count / count if balanced else 1.0 for count in class_counts.values()]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of class scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def add_probabilities(
    points: DataFrame, score_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add ``probabilities``: the softmax of the class scores that ``score_fn`` returns for a batch of features."""

    @F.arrow_udf(ArrayType(DOUBLE))
    def predict_probabilities(features: pa.Array) -> pa.Array:
        return to_lists(softmax(score_fn(features)))

    # Mark the UDF nondeterministic so that the optimizer never inlines it into a filter and scores rows twice.
    return points.withColumn(
        "probabilities", predict_probabilities.asNondeterministic()("features")
    )
