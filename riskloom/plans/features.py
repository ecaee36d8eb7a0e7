"""Feature jobs over a folder of raw account tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Labels and targets come from the operator log; features come
from one lookback pass over the behaviour log and one as-of pass over the
status snapshots per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features, labeling, temporal
from riskloom.session import materialize
from riskloom.sources import staging
from riskloom.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---- set A: review verdicts and snapshot features -------------------------

def human_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 labels from human review verdicts, with the key 30 minutes earlier."""
    return labeling.human_labels(_t(spark, base_dir, "operator_actions"))


def evaluation_targets(spark: SparkSession, base_dir: str, scheduled_time=labeling.DEFAULT_SCHEDULED_TIME) -> DataFrame:
    """Every verdict's key plus one scheduled key per never-reviewed account."""
    return labeling.evaluation_targets(human_labels(spark, base_dir), _t(spark, base_dir, "accounts"), scheduled_time)


def _stored_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evaluation targets, computed once per job: the lookback, the as-of
    lookup and the joins all read this one stored copy."""
    return materialize(evaluation_targets(spark, base_dir))


def lookback_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour-event counts of each target over 24 hours and 1 hour."""
    return features.event_counts(_stored_targets(spark, base_dir), _t(spark, base_dir, "behavior_logs"))


def snapshot_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account state valid at each target time."""
    return features.snapshot_state(_stored_targets(spark, base_dir), _t(spark, base_dir, "status_snapshots"))


def account_profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account age, composite profile signal, avatar flag, partition date and status per target."""
    targets = _stored_targets(spark, base_dir)
    state = features.snapshot_state(targets, _t(spark, base_dir, "status_snapshots"))
    counts = features.event_counts(targets, _t(spark, base_dir, "behavior_logs"))
    return features.profile_features(
        targets, _t(spark, base_dir, "accounts"), _t(spark, base_dir, "account_profiles"), state, counts
    )


def lookback_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded block rate (24 h) and link share (1 h) per target."""
    return features.ratio_features(lookback_event_counts(spark, base_dir))


def snapshot_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full set A feature rows for targets of active accounts (no label)."""
    return features.snapshot_feature_rows(
        _stored_targets(spark, base_dir),
        _t(spark, base_dir, "accounts"),
        _t(spark, base_dir, "account_profiles"),
        _t(spark, base_dir, "status_snapshots"),
        _t(spark, base_dir, "behavior_logs"),
    )


def labeled_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set A feature rows joined to their verdicts: the 24 export columns."""
    return features.attach_labels(snapshot_feature_rows(spark, base_dir), human_labels(spark, base_dir))


# ---- set B: confirmations and event features ------------------------------

def stage_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_accounts(_t(spark, base_dir, "accounts"))


def stage_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_behavior(_t(spark, base_dir, "behavior_logs"))


def stage_operator_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stage_operator_actions(_t(spark, base_dir, "operator_actions"))


def labels_from_confirmations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive labels from human operators confirming abuse."""
    return labeling.confirmation_labels(stage_operator_actions(spark, base_dir))


def targets_with_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed positives at their label time and never-confirmed accounts a week after creation."""
    return labeling.targets_with_negatives(labels_from_confirmations(spark, base_dir), stage_accounts(spark, base_dir))


def _set_b_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set B targets of existing accounts, computed once per job."""
    return materialize(
        targets_with_negatives(spark, base_dir).join(stage_accounts(spark, base_dir).select("user_id"), "user_id")
    )


def lookback_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices and countries in login events over 24 hours per target."""
    return temporal.lookback(
        _set_b_targets(spark, base_dir), stage_behavior(spark, base_dir), features.login_distinct_measures()
    ).select("user_id", "as_of_time", "device_count_24h", "login_country_changes_24h")


def lookback_event_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether any password reset happened in the 24 hours before each target."""
    return temporal.lookback(
        _set_b_targets(spark, base_dir), stage_behavior(spark, base_dir), features.password_reset_measure()
    ).select("user_id", "as_of_time", "password_reset_24h")


def event_window_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account age, window counts and unrounded ratios per set B target."""
    return features.event_feature_rows(
        materialize(targets_with_negatives(spark, base_dir)),
        stage_accounts(spark, base_dir),
        stage_behavior(spark, base_dir),
        include_login_features=False,
    )


def event_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled set B feature rows with all ten features and the current plan."""
    return features.event_feature_rows(
        materialize(targets_with_negatives(spark, base_dir)), stage_accounts(spark, base_dir),
        stage_behavior(spark, base_dir),
    )


def review_feedback_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current label per account from its review history, honouring reversals."""
    return labeling.current_review_labels(human_labels(spark, base_dir))
