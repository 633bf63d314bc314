"""Per-user and per-action clickstream queries."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.operators import action_text, behaviour, events
from wayrank.operators import session_stats as stats
from wayrank.queries.inputs import load_session_events
from wayrank.sources.workspace import materialize


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, fill missing values, parse timestamps and number the events per user."""
    return events.clean_events(load_session_events(spark, data_dir))


def session_action_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's action counts, diversity, entropy, modes, and first and last action."""
    return behaviour.action_profile(load_session_events(spark, data_dir))


def session_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's session span, mean event gap, recency, rates, time of day and elapsed time."""
    return behaviour.build_time_profile(load_session_events(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 25 behaviour features for each user."""
    return behaviour.build_behaviour_features(load_session_events(spark, data_dir))


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's elapsed-time statistics, distinct counts, intent counts and modes."""
    return stats.session_stats(load_session_events(spark, data_dir))


def approx_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's median elapsed time and distinct counts using sketches."""
    return stats.approx_session_stats(load_session_events(spark, data_dir))


def behaviour_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's proportions of search, booking-related and messaging events."""
    return stats.compute_behaviour_ratios(load_session_events(spark, data_dir))


def action_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's actions in time order into documents of up to 1,000 actions."""
    return action_text.action_documents(load_session_events(spark, data_dir))


def action_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's actions as a sparse count vector over the full vocabulary."""
    counts = materialize(action_text.count_terms(load_session_events(spark, data_dir)))
    vocabulary = action_text.TermVocabulary.fit(counts)
    return vocabulary.vectors(counts, "term_count").selectExpr(
        "user_id",
        f"{vocabulary.size} AS vocabulary_size",
        "term_ids",
        "term_values AS term_counts",
    )


def action_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for actions, treating each user as a document."""
    counts = materialize(action_text.count_terms(load_session_events(spark, data_dir)))
    weighted = action_text.TermVocabulary.fit(counts).weigh(counts)
    return weighted.select("user_id", "term", "term_count", "term_users", "tfidf")


def approx_action_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each action's distinct user count and inverse document frequency."""
    return action_text.approx_action_reach(load_session_events(spark, data_dir))
