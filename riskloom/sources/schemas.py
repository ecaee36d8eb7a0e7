"""Declared schemas of the raw tables, feature rows and operational logs."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, D, DT, B = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ACCOUNTS = struct(("user_id", S), ("created_at", TS), ("signup_method", S), ("initial_country", S), ("plan", S))
ACCOUNT_PROFILES = struct(
    ("user_id", S), ("profile_created_at", TS), ("display_name_length", I), ("bio_length", I), ("avatar_uploaded_at", TS)
)
STATUS_SNAPSHOTS = struct(
    ("user_id", S), ("snapshot_time", TS), ("account_status", S), ("plan", S),
    ("email_verified", I), ("phone_verified", I), ("profile_completeness", I),
)
BEHAVIOR_LOGS = struct(
    ("event_id", S), ("user_id", S), ("event_time", TS), ("event_name", S), ("event_detail", S),
    ("event_properties", S), ("ingested_at", TS),
)
OPERATOR_ACTIONS = struct(
    ("event_id", S), ("user_id", S), ("action_time", TS), ("actor_type", S), ("action_name", S), ("reason_code", S)
)

# The ten numeric features a scorer may read, in contract order.
FEATURE_COLUMNS = [
    "account_age_minutes", "contacts_24h", "messages_1h", "profile_updates_24h", "device_count_24h",
    "failed_login_count_24h", "login_country_changes_24h", "password_reset_24h",
    "recipient_block_rate_24h", "message_link_ratio_1h",
]
COUNT_FEATURES = FEATURE_COLUMNS[:8]
RATIO_FEATURES = FEATURE_COLUMNS[8:]
# What a scorer sees: the ten features and the plan.
SCORER_INPUTS = FEATURE_COLUMNS + ["plan"]
# Required columns of a labeled feature table, in contract order.
LABELED_FEATURE_COLUMNS = ["user_id", "as_of_time", "label_value"] + SCORER_INPUTS
# Required columns of an unlabeled (operational) feature table.
SCORING_REQUEST_COLUMNS = ["user_id", "as_of_time"] + SCORER_INPUTS

FEATURE_ROWS = struct(
    ("user_id", S), ("as_of_time", TS), ("label_value", I),
    *[(name, L) for name in COUNT_FEATURES], *[(name, D) for name in RATIO_FEATURES],
    ("plan", S), ("target_source", S), ("partition_date", DT),
)

SCORE_RESULT_COLUMNS = [
    "score_result_id", "user_id", "as_of_time", "risk_score", "score_source", "score_version",
    "feature_version", "scored_at",
]
SCORE_RESULTS = struct(
    ("score_result_id", S), ("user_id", S), ("as_of_time", TS), ("risk_score", D), ("score_source", S),
    ("score_version", S), ("feature_version", S), ("scored_at", TS), ("run_id", S),
)
DECISION_COLUMNS = ["decision", "decision_reason", "decision_policy_version", "candidate_priority"]
ACTION_CANDIDATE_COLUMNS = [
    "action_candidate_id", "score_result_id", "user_id", "as_of_time", "risk_score", "decision",
    "decision_reason", "decision_policy_version", "candidate_priority", "score_source", "score_version",
    "feature_version", "candidate_status", "created_at",
]
ACTION_CANDIDATES = struct(
    ("action_candidate_id", S), ("score_result_id", S), ("user_id", S), ("as_of_time", TS), ("risk_score", D),
    ("decision", S), ("decision_reason", S), ("decision_policy_version", S), ("candidate_priority", S),
    ("score_source", S), ("score_version", S), ("feature_version", S), ("candidate_status", S),
    ("created_at", TS), ("run_id", S),
)
LOG_MANIFESTS = struct(("run_id", S), ("dataset", S), ("record_count", L), ("part_file", S), ("created_at", TS))
# Threshold sweeps of several scorers over several windows.
EVALUATION_RESULTS = struct(
    ("run_id", S), ("window_start", TS), ("window_end", TS), ("score_version", S), ("threshold", D), ("row_count", L),
    ("positive_count", L), ("precision", D), ("recall", D), ("tp", L), ("fp", L), ("fn", L),
)

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "account_profiles": ACCOUNT_PROFILES,
    "status_snapshots": STATUS_SNAPSHOTS,
    "behavior_logs": BEHAVIOR_LOGS,
    "operator_actions": OPERATOR_ACTIONS,
    "feature_rows": FEATURE_ROWS,
    "score_results": SCORE_RESULTS,
    "action_candidates": ACTION_CANDIDATES,
    "log_manifests": LOG_MANIFESTS,
}
