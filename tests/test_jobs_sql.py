"""Feature, operational, monitoring and sampling jobs agree with their
oracle SQL run in DuckDB, on the regular and the dirty tables."""

import pytest

from riskloom.plans import (
    features,
    features_sql,
    learning,
    learning_sql,
    monitoring,
    monitoring_sql,
    operations,
    operations_sql,
    selection,
    selection_sql,
    tables,
)
from tests.conftest import assert_same_rows, duck_rows, sf_dir

CASES = {
    "human_labels": (features.human_labels, features_sql.HUMAN_LABELS_SQL),
    "evaluation_targets": (features.evaluation_targets, features_sql.EVALUATION_TARGETS_SQL),
    "lookback_event_counts": (features.lookback_event_counts, features_sql.LOOKBACK_EVENT_COUNTS_SQL),
    "snapshot_as_of": (features.snapshot_as_of, features_sql.SNAPSHOT_AS_OF_SQL),
    "account_profile_features": (features.account_profile_features, features_sql.ACCOUNT_PROFILE_FEATURES_SQL),
    "lookback_ratios": (features.lookback_ratios, features_sql.LOOKBACK_RATIOS_SQL),
    "snapshot_feature_rows": (features.snapshot_feature_rows, features_sql.SNAPSHOT_FEATURE_ROWS_SQL),
    "labeled_feature_rows": (features.labeled_feature_rows, features_sql.LABELED_FEATURE_ROWS_SQL),
    "labeled_feature_export": (tables.labeled_feature_export, features_sql.LABELED_FEATURE_ROWS_SQL),
    "review_feedback_labels": (features.review_feedback_labels, features_sql.REVIEW_FEEDBACK_LABELS_SQL),
    "stage_accounts": (features.stage_accounts, features_sql.STAGE_ACCOUNTS_SQL),
    "stage_behavior": (features.stage_behavior, features_sql.STAGE_BEHAVIOR_SQL),
    "stage_operator_actions": (features.stage_operator_actions, features_sql.STAGE_OPERATOR_ACTIONS_SQL),
    "labels_from_confirmations": (features.labels_from_confirmations, features_sql.LABELS_FROM_CONFIRMATIONS_SQL),
    "targets_with_negatives": (features.targets_with_negatives, features_sql.TARGETS_WITH_NEGATIVES_SQL),
    "lookback_distinct_counts": (features.lookback_distinct_counts, features_sql.LOOKBACK_DISTINCT_COUNTS_SQL),
    "lookback_event_flag": (features.lookback_event_flag, features_sql.LOOKBACK_EVENT_FLAG_SQL),
    "event_window_features": (features.event_window_features, features_sql.EVENT_WINDOW_FEATURES_SQL),
    "event_feature_rows": (features.event_feature_rows, features_sql.EVENT_FEATURE_ROWS_SQL),
    "event_feature_rows_build": (tables.event_feature_rows_build, features_sql.EVENT_FEATURE_ROWS_SQL),
    "evaluation_tables_build": (tables.evaluation_tables_build, features_sql.EVALUATION_TABLES_BUILD_SQL),
    "score_contract": (operations.score_contract, operations_sql.SCORE_CONTRACT_SQL),
    "decide": (operations.decide, operations_sql.DECIDE_SQL),
    "run_log_read": (operations.run_log_read, operations_sql.RUN_LOG_READ_SQL),
    "run_log_write": (operations.run_log_write, operations_sql.RUN_LOG_WRITE_SQL),
    "latest_score_per_key": (operations.latest_score_per_key, operations_sql.LATEST_SCORE_PER_KEY_SQL),
    "review_queue": (operations.review_queue, operations_sql.REVIEW_QUEUE_SQL),
    "review_queue_top_k": (operations.review_queue_top_k, operations_sql.REVIEW_QUEUE_TOP_K_SQL),
    "candidate_supersede": (operations.candidate_supersede, operations_sql.CANDIDATE_SUPERSEDE_SQL),
    "behavior_log_ingest": (operations.behavior_log_ingest, operations_sql.BEHAVIOR_LOG_INGEST_SQL),
    "scoring_target_selection": (selection.scoring_target_selection, selection_sql.SCORING_TARGET_SELECTION_SQL),
    "label_coverage_by_day": (monitoring.label_coverage_by_day, monitoring_sql.LABEL_COVERAGE_BY_DAY_SQL),
    "score_distribution_drift": (monitoring.score_distribution_drift, monitoring_sql.SCORE_DISTRIBUTION_DRIFT_SQL),
    "production_score_precision": (
        monitoring.production_score_precision,
        monitoring_sql.PRODUCTION_SCORE_PRECISION_SQL,
    ),
    "negative_candidates": (learning.negative_candidates, learning_sql.NEGATIVE_CANDIDATES_SQL),
    "sampling_report": (learning.sampling_report, learning_sql.SAMPLING_REPORT_SQL),
    "split_by_time": (learning.split_by_time, learning_sql.SPLIT_BY_TIME_SQL),
}

ORDERED = {"review_queue": [14], "review_queue_top_k": [0], "labeled_feature_export": [0]}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle_sql(spark, name, scale):
    base = sf_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck_rows(base, sql), ORDERED.get(name))
