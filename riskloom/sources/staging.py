"""Staging projections of the raw tables for the event feature pipeline
(set B). They rename and select only; values pass through unchanged, so the
Parquet scan reads just these columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Account identifier, creation time and plan."""
    return accounts.select("user_id", "created_at", "plan")


def stage_behavior(behavior: DataFrame) -> DataFrame:
    """The five behaviour-log columns the event features read; properties stay JSON text."""
    return behavior.select("event_id", "user_id", "event_time", "event_name", "event_properties")


def stage_operator_actions(actions: DataFrame) -> DataFrame:
    """Operator log with the action time named ``event_time``."""
    return actions.select(
        "event_id", "user_id", F.col("action_time").alias("event_time"), "actor_type", "action_name", "reason_code"
    )
