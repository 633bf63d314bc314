"""Test that every query expressible in SQL returns the same rows, columns and types as its DuckDB reference."""

import pytest

from tests.support import assert_matches_sql
from wayrank.queries import (
    clickstream,
    clickstream_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
    resampling,
    resampling_sql,
    service,
    service_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.narrow_feature_table: features_sql.NARROW_FEATURE_TABLE,
    features.fitted_feature_state: features_sql.FEATURE_STATE,
    features.transform_new_users: features_sql.NEW_USER_FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.clean_users: features_sql.CLEAN_USERS,
    features.engineer_user_features: features_sql.ACCOUNT_FEATURES,
    features.ordinal_encode: features_sql.ORDINAL_CODES,
    features.frequency_encode: features_sql.FREQUENCY_SHARES,
    features.shared_vocabulary_encode: features_sql.SHARED_CODES,
    features.group_categories: features_sql.CATEGORY_GROUPS,
    features.rich_feature_matrix: features_sql.RICH_MATRIX,
    features.compact_feature_matrix: features_sql.COMPACT_MATRIX,
    features.standard_scale: features_sql.SCALED_MATRIX,
    features.serving_training_rows: features_sql.SERVING_TRAINING_ROWS,
    features.assemble_serving_vectors: features_sql.SERVING_VECTORS,
    clickstream.clean_sessions: clickstream_sql.CLEAN_SESSIONS,
    clickstream.session_action_profile: clickstream_sql.SESSION_ACTION_PROFILE,
    clickstream.session_time_profile: clickstream_sql.SESSION_TIME_PROFILE,
    clickstream.session_features: clickstream_sql.SESSION_FEATURES,
    clickstream.session_stats: clickstream_sql.SESSION_STATS,
    clickstream.behaviour_ratios: clickstream_sql.BEHAVIOUR_RATIOS,
    clickstream.action_documents: clickstream_sql.ACTION_DOCUMENTS,
    clickstream.action_count_vectors: clickstream_sql.ACTION_COUNT_VECTORS,
    clickstream.action_tfidf: clickstream_sql.ACTION_TFIDF,
    profiles.check_input_files: profiles_sql.FILE_CHECKS,
    profiles.training_gate_checks: profiles_sql.GATE_CHECKS,
    profiles.null_profile: profiles_sql.NULL_PROFILE,
    profiles.duplicate_report: profiles_sql.DUPLICATE_REPORT,
    profiles.session_coverage: profiles_sql.SESSION_COVERAGE,
    profiles.value_counts: profiles_sql.VALUE_COUNTS,
    profiles.destination_shares: profiles_sql.DESTINATION_SHARES,
    profiles.age_histogram: profiles_sql.AGE_HISTOGRAM,
    profiles.numeric_describe: profiles_sql.NUMERIC_DESCRIPTION,
    profiles.feature_drift: features_sql.FEATURE_DRIFT,
    resampling.class_balance: resampling_sql.CLASS_BALANCE,
    resampling.balanced_class_weights: resampling_sql.BALANCED_WEIGHTS,
    evaluation.top_k_classes: evaluation_sql.TOP_CLASSES,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.soft_vote: evaluation_sql.SOFT_VOTE,
    evaluation.ndcg_at_k: evaluation_sql.NDCG_AT_K,
    evaluation.per_class_f1: evaluation_sql.PER_CLASS_F1,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.cold_start_metrics: evaluation_sql.COLD_START_METRICS,
    evaluation.champion_predictions: evaluation_sql.CHAMPION_PREDICTIONS,
    evaluation.predicted_country_counts: evaluation_sql.PREDICTED_COUNTRY_COUNTS,
    evaluation.predictions_for_users: evaluation_sql.PREDICTIONS_FOR_USERS,
    service.validate_requests: service_sql.REQUEST_VERDICTS,
    service.canonicalize_requests: service_sql.CANONICAL_REQUESTS,
    service.align_requests_to_model: service_sql.ALIGNED_REQUESTS,
    service.score_requests: service_sql.SCORED_REQUESTS,
    service.append_prediction_log: service_sql.EXTENDED_LOG,
    service.recent_predictions: service_sql.RECENT_PREDICTIONS,
    service.prediction_cards: service_sql.PREDICTION_CARDS,
    service.daily_top_picks: service_sql.DAILY_TOP_PICKS,
    service.model_change_report: service_sql.MODEL_CHANGES,
    service.rate_limit_decisions: service_sql.RATE_LIMIT_DECISIONS,
    streams.stream_score_requests: streams_sql.RESPONSES,
    streams.request_quota_windows: streams_sql.QUOTA_WINDOWS,
    streams.stream_clean_events: streams_sql.DISTINCT_EVENTS,
    streams.stream_user_activity: streams_sql.USER_ACTIVITY,
    streams.stream_user_rankings: streams_sql.USER_RANKINGS,
}

# Queries whose execution strategy depends on the size of a group, vocabulary or lookup table.
SIZE_DEPENDENT = (
    features.transform_new_users,
    features.rich_feature_matrix,
    features.assemble_serving_vectors,
    features.group_categories,
    clickstream.clean_sessions,
    clickstream.session_features,
    clickstream.session_stats,
    clickstream.action_documents,
    clickstream.action_count_vectors,
    profiles.check_input_files,
    profiles.numeric_describe,
    profiles.feature_drift,
    resampling.balanced_class_weights,
    service.rate_limit_decisions,
    service.append_prediction_log,
)

# Queries that only reuse steps from other queries or read tables that are tested separately.
COVERED_ELSEWHERE = (
    features.narrow_feature_table,
    features.fitted_feature_state,
    features.training_matrix,
    features.frequency_encode,
    features.compact_feature_matrix,
    profiles.check_input_files,
    profiles.training_gate_checks,
    profiles.numeric_describe,
)


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [query for query in REFERENCE_SQL if query not in COVERED_ELSEWHERE],
    ids=name_of,
)
def test_query_matches_sql_on_edge_cases(spark, odd_data_dir, query):
    assert_matches_sql(query(spark, odd_data_dir), REFERENCE_SQL[query], odd_data_dir)


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=name_of)
def test_query_matches_sql_with_large_data_strategies(
    spark, small_data_dir, tight_limits, query
):
    assert_matches_sql(
        query(spark, small_data_dir), REFERENCE_SQL[query], small_data_dir
    )
