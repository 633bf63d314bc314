"""Scoring service queries: requests, responses, the prediction log and rate limiting."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.jobs import scoring
from wayrank.models.serving import load_ranker
from wayrank.operators import monitoring, rate_limit
from wayrank.operators.requests import align_to_model, canonical_requests
from wayrank.plans.responses import change_report
from wayrank.queries.inputs import get_table_paths, train_users
from wayrank.schemas import PREDICT_REQUESTS, PREDICTION_LOG, SERVING_MODEL
from wayrank.sources.prediction_log import PredictionLog
from wayrank.sources.tables import load
from wayrank.sources.workspace import create_scratch_dir


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and list any fields that fail."""
    output = scoring.validate_requests(
        spark,
        *get_table_paths(data_dir, PREDICT_REQUESTS),
        create_scratch_dir(spark, "validation"),
    )
    return spark.read.parquet(output.part("verdicts"))


def canonicalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into typed rows, normalizing categories to the model's vocabulary."""
    return canonical_requests(load(spark, data_dir, PREDICT_REQUESTS))


def align_requests_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align valid requests to a wider model's schema, imputing missing columns with training medians and modes."""
    return align_to_model(
        canonicalize_requests(spark, data_dir), train_users(spark, data_dir)
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five destinations for each valid request using the deployed model."""
    input_paths = get_table_paths(data_dir, PREDICT_REQUESTS, SERVING_MODEL)
    output = scoring.score_requests(
        spark, *input_paths, create_scratch_dir(spark, "responses")
    )
    return spark.read.parquet(output.part("responses"))


def append_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly scored requests to a copy of the prediction log and return the updated log."""
    log_path = f"{create_scratch_dir(spark, 'prediction-log')}/log"
    log = PredictionLog(spark, log_path)
    log.append(load(spark, data_dir, PREDICTION_LOG))
    scoring.log_requests(
        spark, *get_table_paths(data_dir, PREDICT_REQUESTS, SERVING_MODEL), log_path
    )
    return log.read()


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent log entries, excluding client details."""
    return monitoring.get_recent_entries(load(spark, data_dir, PREDICTION_LOG))


def prediction_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode logged rankings into display rows with country names and percentages."""
    return monitoring.build_prediction_cards(load(spark, data_dir, PREDICTION_LOG))


def daily_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count, share and mean probability of top-1 predictions by destination."""
    return monitoring.summarize_daily_top_predictions(
        load(spark, data_dir, PREDICTION_LOG)
    )


def model_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore logged requests with the deployed model and compare the results with the logged predictions."""
    model = load_ranker(spark, *get_table_paths(data_dir, SERVING_MODEL))
    return change_report(load(spark, data_dir, PREDICTION_LOG), model)


def rate_limit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requests allowed under a rate limit of 100 per IP address per 15-minute window."""
    return rate_limit.apply_rate_limit(load(spark, data_dir, PREDICT_REQUESTS))
