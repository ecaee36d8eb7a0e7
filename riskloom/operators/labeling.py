"""Labels and targets from the operator log.

Two labeling schemes exist side by side:

* Review verdicts (feature set A): actor exactly ``human`` with
  ``human_suspend_abuse`` (1) or ``human_review_clean`` (0). The features are
  taken 30 minutes before the verdict, so the review itself never leaks into
  them.
* Confirmations (feature set B): actor exactly ``human_operator`` confirming
  abuse (suspension, account takeover, spam account); positives only, with
  never-confirmed accounts as negatives a week after creation.

Matching is exact, byte for byte: ``Human`` or ``human `` are other actors.
Operator-log rows sharing an ``event_id`` are copies and collapse to one; as
they are identical, a plain ``distinct`` (a hash aggregate) removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.joins import merge_join

# Review verdicts that become labels, with their label value.
REVIEW_ACTOR = "human"
REVIEW_VERDICTS = {"human_suspend_abuse": 1, "human_review_clean": 0}
# Human-operator actions that confirm abuse.
CONFIRM_ACTOR = "human_operator"
CONFIRM_ACTIONS = ("suspend_user", "confirm_account_takeover", "confirm_spam_account")

LABEL_OFFSET = "INTERVAL 30 MINUTES"
NEGATIVE_DELAY = "INTERVAL 7 DAYS"
DEFAULT_SCHEDULED_TIME = dt.datetime(2026, 5, 2, 11, 0, 0, tzinfo=dt.timezone.utc)

HUMAN_LABEL, SCHEDULED = "human_label", "scheduled_unlabeled_sample"


def human_labels(operator_actions: DataFrame) -> DataFrame:
    """One row per review-verdict event: event_id, user_id, label_time,
    as_of_time (30 minutes earlier) and label_value."""
    label = F.when(F.col("action_name") == "human_suspend_abuse", F.lit(1)).when(
        F.col("action_name") == "human_review_clean", F.lit(0)
    )
    return (
        operator_actions.filter((F.col("actor_type") == REVIEW_ACTOR) & F.col("action_name").isin(*REVIEW_VERDICTS))
        .select(
            "event_id",
            "user_id",
            F.col("action_time").alias("label_time"),
            (F.col("action_time") - F.expr(LABEL_OFFSET)).alias("as_of_time"),
            label.cast("int").alias("label_value"),
        )
        .distinct()
    )


def confirmation_labels(staged_actions: DataFrame) -> DataFrame:
    """Positive labels from confirmed abuse: event_id, user_id, label_time,
    label_value (1), reason_code. Reads the staged operator log, whose time
    column is ``event_time``."""
    return (
        staged_actions.filter((F.col("actor_type") == CONFIRM_ACTOR) & F.col("action_name").isin(*CONFIRM_ACTIONS))
        .select(
            "event_id",
            "user_id",
            F.col("event_time").alias("label_time"),
            F.lit(1).cast("int").alias("label_value"),
            "reason_code",
        )
        .distinct()
    )


def evaluation_targets(labels: DataFrame, accounts: DataFrame, scheduled_time=DEFAULT_SCHEDULED_TIME) -> DataFrame:
    """Distinct (user_id, as_of_time, target_source): every verdict's key, and
    one scheduled key (30 minutes before ``scheduled_time``) for each account
    that was never reviewed. The anti join is a plain absence test, so a null
    user id among labels excludes nothing."""
    labeled = labels.select("user_id", "as_of_time").distinct().withColumn("target_source", F.lit(HUMAN_LABEL))
    scheduled_key = F.lit(scheduled_time).cast("timestamp") - F.expr(LABEL_OFFSET)
    reviewed = labels.select("user_id").filter(F.col("user_id").isNotNull())
    never = merge_join(accounts.select("user_id"), reviewed, "user_id", "left_anti").select(
        "user_id", scheduled_key.alias("as_of_time"), F.lit(SCHEDULED).alias("target_source")
    )
    # Both parts are distinct and disjoint (scheduled keys only for accounts
    # without any verdict), so their union needs no further de-duplication.
    return labeled.unionByName(never)


def targets_with_negatives(positives: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Distinct (user_id, as_of_time, label_value): each confirmation at its
    label time, and each never-confirmed account at creation plus 7 days."""
    pos = positives.select("user_id", F.col("label_time").alias("as_of_time"), F.lit(1).cast("int").alias("label_value"))
    neg = (
        staged_accounts.select("user_id", "created_at")
        .join(positives.select("user_id").filter(F.col("user_id").isNotNull()), "user_id", "left_anti")
        .select(
            "user_id",
            (F.col("created_at") + F.expr(NEGATIVE_DELAY)).alias("as_of_time"),
            F.lit(0).cast("int").alias("label_value"),
        )
    )
    return pos.unionByName(neg).distinct()


def current_review_labels(labels: DataFrame) -> DataFrame:
    """One current label per account from its verdict history: the latest
    verdict wins; verdicts disagreeing at that latest instant give a null
    label; ``reversed`` marks an earlier verdict that differs from a latest one.

    Two aggregations, both combined map-side and neither joined back: first
    per (account, instant), then per account, where the latest instant's
    verdicts are read off a max over (time, verdicts) structs. An earlier
    verdict differs from a latest one exactly when there is an earlier
    instant and the account's verdicts are not all the same.
    """
    per_instant = labels.groupBy("user_id", "label_time").agg(
        F.min("label_value").alias("lo"), F.max("label_value").alias("hi"), F.count_distinct("event_id").alias("n")
    )
    per_account = per_instant.groupBy("user_id").agg(
        F.max(F.struct("label_time", "lo", "hi")).alias("__last"),
        F.min("lo").alias("__all_lo"),
        F.max("hi").alias("__all_hi"),
        F.count("*").alias("__instants"),
        F.sum("n").alias("verdict_count"),
    )
    last_lo, last_hi = F.col("__last.lo"), F.col("__last.hi")
    reversed_ = (F.col("__instants") > 1) & (
        ~last_lo.eqNullSafe(last_hi) | ~F.col("__all_lo").eqNullSafe(F.col("__all_hi"))
    )
    return per_account.select(
        "user_id",
        F.col("__last.label_time").alias("label_time"),
        F.when(last_lo == last_hi, last_lo).cast("int").alias("label_value"),
        F.col("verdict_count").cast("bigint").alias("verdict_count"),
        F.coalesce(reversed_, F.lit(False)).alias("reversed"),
    )
