"""Evaluate stored model scores against known labels and select the champion model."""

from pyspark.sql import DataFrame

from wayrank.domain import DESTINATIONS
from wayrank.operators.metrics import get_champion, build_leaderboard
from wayrank.operators.ranking import (
    explode_top_classes,
    get_model_scores,
    with_ensemble,
)
from wayrank.operators.users import select_user_labels


def with_labels(scores: DataFrame, train_users: DataFrame) -> DataFrame:
    """Join each user's ``label`` onto the scores, dropping unlabelled users."""
    return scores.join(
        select_user_labels(train_users).withColumnRenamed("id", "user_id"), "user_id"
    )


def build_stored_leaderboard(scores: DataFrame, train_users: DataFrame) -> DataFrame:
    """Build the leaderboard of the stored models and their ensemble, using labelled users only."""
    return build_leaderboard(
        with_ensemble(with_labels(scores, train_users), keys=("user_id", "label"))
    )


def get_champion_scores(scores: DataFrame, train_users: DataFrame) -> DataFrame:
    """Return all scores from the top model on the leaderboard."""
    return get_model_scores(
        scores, get_champion(build_stored_leaderboard(scores, train_users))
    )


def get_champion_rankings(
    scores: DataFrame, train_users: DataFrame, test_users: DataFrame
) -> DataFrame:
    """Return the champion model's top five destinations for each test user it has scored."""
    champion_scores = get_champion_scores(scores, train_users).withColumnRenamed(
        "user_id", "id"
    )
    ranked = explode_top_classes(
        champion_scores.join(test_users.select("id"), "id", "left_semi"),
        DESTINATIONS,
        ["id", "model"],
    )
    return ranked.select("id", "rank", "country", "probability", "model")
