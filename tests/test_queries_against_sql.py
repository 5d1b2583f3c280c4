"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartsignal.plans import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    rollout,
    rollout_sql,
    serving,
    serving_sql,
    sessions,
    sessions_sql,
    store,
    store_sql,
    training,
    training_sql,
    users,
    users_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.archive_raw_stream: ingestion_sql.ARCHIVED_RECORDS,
    ingestion.replay_raw_archive: ingestion_sql.VALID_EVENTS_BY_HOUR,
    ingestion.rejected_events: ingestion_sql.REJECTED_RECORDS,
    ingestion.ingest_counts: ingestion_sql.HOURLY_OUTCOMES,
    ingestion.parse_processed_events: ingestion_sql.PARSED_RECORDS,
    ingestion.deduplicate_event_stream: ingestion_sql.DISTINCT_EVENTS,
    ingestion.merge_into_silver_events: ingestion_sql.MERGED_EVENTS,
    ingestion.export_recent_purchases: ingestion_sql.RECENT_PURCHASES,
    users.user_purchase_features: users_sql.PURCHASE_FEATURES,
    users.preferred_product_category: users_sql.PREFERRED_CATEGORIES,
    users.daily_user_features: users_sql.ONLINE_USERS_AFTER_DAILY_RUN,
    users.user_features_backfill: users_sql.JUNE_SNAPSHOTS,
    users.user_features_incremental: users_sql.SNAPSHOTS_OF_ARRIVED_EVENTS,
    sessions.session_features_batch: sessions_sql.FULL_SESSION_FEATURES,
    sessions.session_feature_backfill: sessions_sql.RUNNING_SESSION_FEATURES,
    sessions.session_features_stream: sessions_sql.LATEST_WINDOWS_FROM_PROCESSED_EVENTS,
    sessions.raw_to_online_session_features: sessions_sql.LATEST_WINDOWS_FROM_RAW_EVENTS,
    sessions.expired_sessions_stream: sessions_sql.EXPIRED_SESSION_WINDOWS,
    sessions.append_session_history: sessions_sql.DISTINCT_UPDATES,
    sessions.upsert_online_sessions: sessions_sql.LATEST_UPDATES,
    store.materialize_user_features: store_sql.ONLINE_USERS_AFTER_EACH_LOAD,
    store.check_user_features: store_sql.RULE_VIOLATIONS_PER_RUN,
    store.publish_feature_snapshots: store_sql.ROWS_FROM_VALID_RUNS,
    store.compact_user_history: store_sql.COMPACTED_USER_HISTORY,
    store.point_in_time_user_features: store_sql.EVENTS_WITH_USER_FEATURES,
    store.lookup_online_features: store_sql.ONLINE_FEATURES_OF_REQUESTS,
    store.feature_coverage_by_day: store_sql.DAILY_FEATURE_COVERAGE,
    training.label_session_events: training_sql.LABELLED_EVENTS,
    training.build_training_set: training_sql.LABELLED_REQUESTS_WITH_FEATURES,
    training.training_set_from_events: training_sql.EXAMPLES_FROM_EVENTS,
    training.check_training_data: training_sql.RULE_VIOLATIONS_PER_SUBSET,
    training.model_matrix: training_sql.FEATURE_ARRAYS,
    training.train_validation_split: training_sql.VALIDATION_FLAGS,
    evaluation.evaluate_candidate_models: evaluation_sql.CANDIDATES_AGAINST_STORED_AUC,
    evaluation.advanced_model_tests: evaluation_sql.CANDIDATE_CHECKS,
    evaluation.accept_and_stage_models: evaluation_sql.NEW_STAGES,
    evaluation.head_to_head_promotion: evaluation_sql.CANDIDATES_AGAINST_PRODUCTION,
    evaluation.validation_loss_curve: evaluation_sql.LOSS_UNTIL_EARLY_STOP,
    evaluation.invariance_violations: evaluation_sql.ID_INVARIANCE_VIOLATIONS,
    evaluation.directional_check: evaluation_sql.CART_INCREMENT_EFFECTS,
    evaluation.live_log_loss: evaluation_sql.DAILY_LOG_LOSS,
    evaluation.live_roc_auc: evaluation_sql.AUC_PER_VERSION,
    evaluation.live_sliced_auc: evaluation_sql.SLICED_AUC_PER_VERSION,
    serving.serve_request_stream: serving_sql.RESPONSES,
    serving.serve_and_monitor_variants: serving_sql.LABELLED_LOG_WITH_VARIANT_QUALITY,
    serving.backfill_request_scores: serving_sql.POINT_IN_TIME_SCORES,
    serving.score_with_traffic_split: serving_sql.SCORES_UNDER_TRAFFIC_SPLIT,
    serving.prediction_outcomes_stream: serving_sql.PREDICTION_OUTCOMES,
    monitoring.daily_drift_check: monitoring_sql.DRIFT_REPORT,
    monitoring.monitor_new_serving_logs: monitoring_sql.DRIFT_REPORTS_ON_NEW_LOGS,
    monitoring.numeric_drift: monitoring_sql.NUMERIC_DISTANCES,
    monitoring.categorical_drift: monitoring_sql.CATEGORICAL_DISTANCES,
    monitoring.target_drift: monitoring_sql.LABEL_AND_SCORE_SHIFTS,
    monitoring.drift_by_day: monitoring_sql.DAILY_DRIFT_RESULTS,
    monitoring.drift_monitor_stream: monitoring_sql.DAILY_CATEGORICAL_DISTANCES,
    rollout.assign_variants: rollout_sql.VARIANTS_PER_WEIGHT,
    rollout.build_experiment_results: rollout_sql.FIRST_EXPOSURES,
    rollout.ab_test_analysis: rollout_sql.EXPERIMENT_TESTS,
    rollout.ab_test_by_day: rollout_sql.CUMULATIVE_EXPERIMENT_TESTS,
    rollout.canary_analysis: rollout_sql.HEALTH_AFTER_BAKING,
    rollout.variant_metric_buckets: rollout_sql.MINUTE_BUCKETS,
    rollout.canary_whole_bake_periods: rollout_sql.HEALTH_PER_BAKE_PERIOD,
    rollout.canary_monitor_stream: rollout_sql.TRAILING_HEALTH,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Yield a future per selected comparison. Several run concurrently because each leaves most cores idle."""
    data_dir = f"{data_root}/sf0.01"

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
