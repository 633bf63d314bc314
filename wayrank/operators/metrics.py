"""Evaluation metrics for probabilistic classifiers.

Metrics take scored rows with ``model``, the true ``label`` and ``probabilities`` in class order.
A label outside the known classes counts as an incorrect prediction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayrank.domain import DESTINATIONS, TOP_K
from wayrank.functions.probabilities import (
    best_class,
    class_code,
    gain,
    class_rank,
    row_log_loss,
)
from wayrank.functions.sql import exprs


def outcomes(
    scored: DataFrame, classes: Sequence[str], by: Sequence[str] = ("model",)
) -> DataFrame:
    """Count users per ``label``, ``prediction`` and ``label_rank``. All ranking metrics use this small aggregate."""
    return (
        scored.withColumn("label_code", class_code("label", classes))
        .withColumns(
            {
                "prediction": best_class("probabilities", classes),
                "label_rank": class_rank("probabilities", "label_code", len(classes)),
            }
        )
        .groupBy(*by, "label", "prediction", "label_rank")
        .agg(F.expr("count(*) AS users"))
    )


def ndcg_curve(
    scored: DataFrame, classes: Sequence[str] = DESTINATIONS, max_k: int = TOP_K
) -> DataFrame:
    """Compute NDCG@k per model for each ``k`` from 1 to ``max_k``."""
    return (
        outcomes(scored, classes)
        .withColumn("k", F.expr(f"explode(sequence(1, {max_k}))"))
        .groupBy("model", "k")
        .agg(
            F.expr("sum(users) AS users"),
            _user_weighted_mean(gain("label_rank", "k")).alias("ndcg"),
        )
    )


def compute_ranking_metrics(
    scored: DataFrame,
    classes: Sequence[str] = DESTINATIONS,
    by: Sequence[str] = ("model",),
) -> DataFrame:
    """Compute the user count, accuracy and NDCG@5 per group."""
    return (
        outcomes(scored, classes, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(users) AS users"),
            _user_weighted_mean(gain("label_rank", 1)).alias("accuracy"),
            _user_weighted_mean(gain("label_rank")).alias("ndcg5"),
        )
    )


def confusion_matrix(
    scored: DataFrame, classes: Sequence[str] = DESTINATIONS
) -> DataFrame:
    """Count users per model, true class and predicted class. Zero counts are omitted."""
    prediction = best_class("probabilities", classes).alias("prediction")
    return scored.groupBy("model", "label", prediction).agg(F.expr("count(*) AS users"))


def per_class_f1(scored: DataFrame, classes: Sequence[str] = DESTINATIONS) -> DataFrame:
    """Compute F1 for each class in a model's labels or predictions, along with the model's macro F1."""
    return (
        _aggregate_per_class(scored, classes)
        .drop("gains")
        .withColumn("macro_f1", F.expr("avg(f1) OVER (PARTITION BY model)"))
    )


def log_loss(scored: DataFrame, classes: Sequence[str] = DESTINATIONS) -> DataFrame:
    """Compute multiclass log loss per model, without renormalizing the probabilities."""
    loss = row_log_loss(F.get("probabilities", class_code("label", classes)))
    return scored.groupBy("model").agg(
        F.expr("count(*) AS users"), F.avg(loss).alias("log_loss")
    )


def build_leaderboard(
    scored: DataFrame, classes: Sequence[str] = DESTINATIONS
) -> DataFrame:
    """Compute accuracy, macro F1 and NDCG@5 per model. Rank by NDCG@5, breaking ties by ascending model name."""
    per_model = (
        _aggregate_per_class(scored, classes)
        .groupBy("model")
        .agg(
            *exprs(
                "sum(actual) AS users",
                "sum(correct) / sum(actual) AS accuracy",
                "avg(f1) AS macro_f1",
                "sum(gains) / sum(actual) AS ndcg5",
            )
        )
    )
    # Round so that floating-point summation order doesn't affect tie-breaking.
    rank = F.row_number().over(Window.orderBy(F.round("ndcg5", 13).desc(), "model"))
    return per_model.select(
        "model", rank.alias("place"), "users", "accuracy", "macro_f1", "ndcg5"
    )


def get_champion(leaderboard: DataFrame) -> str | None:
    """Return the name of the top-ranked model, or None if no model was evaluated."""
    top_row = leaderboard.filter("place = 1").select("model").first()
    return top_row["model"] if top_row else None


def _user_weighted_mean(value: Column) -> Column:
    return F.try_divide(F.sum(value * F.col("users")), F.sum("users"))


def _aggregate_per_class(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Aggregate per model and class, counting each outcome once for its true class and once for its predicted class."""
    return (
        outcomes(scored, classes)
        .withColumn("gain", gain("label_rank"))
        .selectExpr(
            "*", "stack(2, label, true, prediction, false) AS (country, is_truth)"
        )
        .groupBy("model", "country")
        .agg(
            *exprs(
                "sum(if(is_truth, users, 0)) AS actual",
                "sum(if(is_truth, 0, users)) AS predicted",
                "sum(if(is_truth AND label = prediction, users, 0)) AS correct",
                "sum(if(is_truth, users * gain, 0)) AS gains",
            )
        )
        .withColumn("f1", F.expr("2 * correct / (actual + predicted)"))
    )
