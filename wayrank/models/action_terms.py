"""Logistic regression over the dense features plus one TF-IDF feature per action, kept sparse throughout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.models import mllib
from wayrank.models.base import count_classes
from wayrank.operators.action_text import TermVocabulary, count_terms
from wayrank.schemas import struct
from wayrank.sources.workspace import materialize


@dataclass(frozen=True)
class ActionInputs:
    """Term counts for all users, with the vocabulary and IDF fitted on training users only."""

    counts: DataFrame
    vocabulary: TermVocabulary

    @classmethod
    def fit(cls, events: DataFrame, training_points: DataFrame) -> "ActionInputs":
        counts = materialize(count_terms(events))
        return cls(
            counts,
            TermVocabulary.fit(materialize(_filter_by_users(counts, training_points))),
        )

    def add_vector(self, points: DataFrame) -> DataFrame:
        """Add a sparse ``vector``: the features, followed by the TF-IDF weights of the user's in-vocabulary actions.

        Both are long-tailed, so they are transformed with asinh, which preserves zeros and signs.
        Spark has no function that builds a sparse vector, but it can parse one from the JSON of its fields.
        """
        tfidf_df = self.vocabulary.vectors(
            _filter_by_users(self.counts, points), "tfidf"
        ).withColumnRenamed("user_id", "id")
        json_expr = f"""to_json(struct(struct(
            0 AS type,
            size(features) + {self.vocabulary.size} AS size,
            sequence(0, size(features) - 1) || transform(nvl(term_ids, array()), id -> id + size(features)) AS indices,
            transform(features || nvl(term_values, array()), x -> asinh(x)) AS values) AS vector))"""
        vector = F.from_json(F.expr(json_expr), struct(vector=VectorUDT()))["vector"]
        return points.join(tfidf_df, "id", "left").select(
            *points.columns, vector.alias("vector")
        )


@dataclass(frozen=True)
class ActionTermModel:
    classes: Sequence[str]
    inputs: ActionInputs
    regression: LogisticRegressionModel

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``probabilities``, in the order of ``classes``."""
        scored_df = mllib.add_probabilities(
            self.inputs.add_vector(points), self.regression, "probabilities"
        )
        return scored_df.withColumn(
            "probabilities", F.slice("probabilities", 1, len(self.classes))
        ).drop("vector")


@dataclass(frozen=True)
class ActionTermLearner:
    """A learner without class weights. Hundreds of sparse features overfit easily, hence the strong regularization."""

    events: DataFrame
    penalty: float = 0.1
    max_iterations: int = 500
    tolerance: float = 1e-4

    def fit(self, points: DataFrame) -> ActionTermModel:
        class_counts = count_classes(points)
        inputs = ActionInputs.fit(self.events, points)
        regression = LogisticRegression(
            family="multinomial",
            regParam=self.penalty,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            **mllib.COLUMNS,
        )
        train_df = mllib.training_rows(
            inputs.add_vector(points), class_counts, balanced=False
        )
        return ActionTermModel(list(class_counts), inputs, regression.fit(train_df))


def _filter_by_users(counts: DataFrame, users: DataFrame) -> DataFrame:
    return counts.join(users.selectExpr("id AS user_id"), "user_id", "left_semi")
