"""Choosing what to score and what to act on.

Scoring-target selection picks, at a run time T, the active accounts that are
new or were recently active and have not been handled by an operator yet.
The execution dry run lists, for every open candidate, what would be executed
and why a candidate would be skipped, without executing anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features, temporal, triage
from riskloom.session import materialize
from riskloom.sources.tables import read_table

DEFAULT_RUN_TIME = dt.datetime(2026, 5, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_DRY_RUN_TIME = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
NEW_ACCOUNT, RECENT_ACTIVITY = "new_account", "recent_activity"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def select_scoring_targets(
    accounts: DataFrame, snapshots: DataFrame, behavior: DataFrame, actions: DataFrame, run_time
) -> DataFrame:
    """Accounts active at ``run_time`` with no operator action so far that
    were created in the last 24 hours or had an event in them.

    The event filter is a constant time range, so it reaches the Parquet scan
    as a pushed predicate; only account ids of the last day are shuffled.
    """
    t = F.lit(run_time).cast("timestamp")
    day_before = t - F.expr("INTERVAL 24 HOURS")
    keys = accounts.select("user_id", "created_at", t.alias("as_of_time"))
    state = features.snapshot_state(keys, snapshots).filter(F.col("account_status") == "active")
    handled = actions.filter(F.col("action_time") <= t).select("user_id")
    active = behavior.filter((F.col("event_time") >= day_before) & (F.col("event_time") < t)).select("user_id").distinct()
    eligible = keys.join(state.select("user_id", "as_of_time"), ["user_id", "as_of_time"], "left_semi").join(
        handled, "user_id", "left_anti"
    )
    is_new = (F.col("created_at") >= day_before) & (F.col("created_at") < t)
    flagged = eligible.join(active.withColumn("__active", F.lit(True)), "user_id", "left")
    chosen = flagged.filter(is_new | F.col("__active").isNotNull())
    return chosen.select(
        "user_id", "as_of_time", F.when(is_new, F.lit(NEW_ACCOUNT)).otherwise(F.lit(RECENT_ACTIVITY)).alias("selection_reason")
    )


def scoring_target_selection(spark: SparkSession, base_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Accounts to score at the run time, with the reason each was picked."""
    return select_scoring_targets(
        _t(spark, base_dir, "accounts"),
        _t(spark, base_dir, "status_snapshots"),
        _t(spark, base_dir, "behavior_logs"),
        _t(spark, base_dir, "operator_actions"),
        run_time,
    )


# Dry-run plan: what each open candidate would trigger.
PLANNED_ACTIONS = {"high": "suspend_account", "standard": "send_to_review"}
SKIP_HANDLED = "already_handled"
SKIP_NOT_ACTIVE = "account_not_active"
SKIP_SUPERSEDED = "superseded_by_newer_candidate"


def dry_run(candidates: DataFrame, snapshots: DataFrame, actions: DataFrame, run_time) -> DataFrame:
    """One row per open action candidate: the planned action and, when it
    would not be executed, the first skip reason of: already handled (an
    operator acted on the account after the scored time, up to the run time),
    account not active at the run time, or a newer open candidate exists for
    the account."""
    t = F.lit(run_time).cast("timestamp")
    # Several branches read the open candidates: store them once.
    open_c = materialize(
        candidates.filter((F.col("decision") == triage.ACTION_CANDIDATE) & (F.col("candidate_status") == triage.OPEN))
    )
    newest = triage.supersede_open(open_c).select("action_candidate_id", F.col("candidate_status").alias("__st"))
    acted = actions.filter(F.col("action_time") <= t).select("user_id", "action_time")
    next_action = temporal.nearest(
        open_c.select("user_id", "as_of_time"), acted, direction=temporal.FORWARD, inclusive=True,
        event_time="action_time",
    )
    handled = (
        open_c.select("action_candidate_id", "user_id", "as_of_time")
        .join(next_action.filter(F.col("found_time").isNotNull()), ["user_id", "as_of_time"])
        .select("action_candidate_id", F.lit(True).alias("__handled"))
    )
    keys = open_c.select("user_id", t.alias("as_of_time")).distinct()
    status = features.snapshot_state(keys, snapshots).select("user_id", F.col("account_status").alias("__status"))
    planned = F.coalesce(
        F.create_map(*[x for k, v in PLANNED_ACTIONS.items() for x in (F.lit(k), F.lit(v))])[F.col("candidate_priority")],
        F.lit("send_to_review"),
    )
    rows = (
        open_c.join(newest, "action_candidate_id", "left")
        .join(handled, "action_candidate_id", "left")
        .join(status, "user_id", "left")
    )
    reason = (
        F.when(F.col("__handled").isNotNull(), F.lit(SKIP_HANDLED))
        .when(~F.coalesce(F.col("__status") == "active", F.lit(False)), F.lit(SKIP_NOT_ACTIVE))
        .when(F.col("__st") == triage.SUPERSEDED, F.lit(SKIP_SUPERSEDED))
    )
    return rows.select(
        "action_candidate_id", "user_id", "candidate_priority", "risk_score",
        planned.alias("planned_action"),
        reason.isNull().alias("would_execute"),
        reason.alias("skip_reason"),
        t.alias("dry_run_at"),
    )


def action_execution_dry_run(spark: SparkSession, base_dir: str, run_time=DEFAULT_DRY_RUN_TIME) -> DataFrame:
    """What would be executed for the open candidates, with skip reasons."""
    return dry_run(
        _t(spark, base_dir, "action_candidates"),
        _t(spark, base_dir, "status_snapshots"),
        _t(spark, base_dir, "operator_actions"),
        run_time,
    )
