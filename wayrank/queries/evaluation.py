"""Ranking, ensembling and evaluation queries over stored model scores."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.domain import DESTINATIONS
from wayrank.functions.probabilities import top_classes
from wayrank.jobs.scoring import submit_champion
from wayrank.operators import metrics, ranking
from wayrank.operators.events import flag_active_users
from wayrank.plans import stored_scores
from wayrank.queries.inputs import (
    load_session_events,
    load_test_users,
    get_table_paths,
    train_users,
)
from wayrank.schemas import MODEL_SCORES, TEST_USERS, TRAIN_USERS
from wayrank.sources.tables import load
from wayrank.sources.workspace import create_scratch_dir


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destinations per stored probability vector, by descending probability."""
    top5 = top_classes("probabilities", DESTINATIONS).alias("top5")
    return _scores(spark, data_dir).select("user_id", "model", top5)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the three tree models' probabilities per user and predict the most likely destination."""
    return ranking.soft_vote(_scores(spark, data_dir))


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's NDCG@k for k from 1 to 5."""
    return metrics.ndcg_curve(_load_labelled_scores(spark, data_dir))


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class F1 and macro F1."""
    return metrics.per_class_f1(_load_labelled_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's multiclass log loss."""
    return metrics.log_loss(_load_labelled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by true and predicted destination for each model."""
    return metrics.confusion_matrix(_load_labelled_scores(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models and their ensemble on accuracy, macro F1 and NDCG@5."""
    return stored_scores.build_stored_leaderboard(
        _scores(spark, data_dir), train_users(spark, data_dir)
    )


def cold_start_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking metrics for users with and without clickstream history."""
    flagged = flag_active_users(
        _load_labelled_scores(spark, data_dir),
        load_session_events(spark, data_dir),
        "user_id",
    )
    return metrics.compute_ranking_metrics(flagged, by=("model", "has_session"))


def champion_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the champion submission job and read back its top five destinations per test user."""
    input_paths = get_table_paths(data_dir, MODEL_SCORES, TRAIN_USERS, TEST_USERS)
    return spark.read.parquet(
        submit_champion(
            spark, *input_paths, create_scratch_dir(spark, "champion")
        ).part("rankings")
    )


def predicted_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the champion model's recommendations per destination, with submission row and user totals."""
    cohorts = train_users(spark, data_dir), load_test_users(spark, data_dir)
    return ranking.count_ranked_countries(
        stored_scores.get_champion_rankings(_scores(spark, data_dir), *cohorts)
    )


def predictions_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion model's ranked destinations and probabilities, one row per test user."""
    champion_scores = stored_scores.get_champion_scores(
        _scores(spark, data_dir), train_users(spark, data_dir)
    )
    return ranking.get_user_rankings(load_test_users(spark, data_dir), champion_scores)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MODEL_SCORES)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_scores.with_labels(
        _scores(spark, data_dir), train_users(spark, data_dir)
    )
