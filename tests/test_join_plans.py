"""Feature jobs never send a table that grows with the data to every executor,
however small the table seems to be."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from riskloom.plans import backfill, features, screening, tables
from riskloom.sources import schemas

T = datetime(2026, 3, 5, 12)
ROWS = {
    "accounts": {"user_id": "a", "created_at": datetime(2026, 1, 1)},
    "account_profiles": {"user_id": "a", "profile_created_at": datetime(2026, 1, 1)},
    "status_snapshots": {"user_id": "a", "snapshot_time": datetime(2026, 1, 1), "account_status": "active"},
    "behavior_logs": {"event_id": "e", "user_id": "a", "event_time": datetime(2026, 3, 5, 11), "event_name": "message_sent", "ingested_at": T},
    "operator_actions": {"event_id": "o", "user_id": "a", "action_time": T, "actor_type": "human", "action_name": "human_review_clean"},
}
JOBS = [
    backfill.daily_feature_backfill,
    features.lookback_event_counts,
    features.account_profile_features,
    features.labeled_feature_rows,
    tables.labeled_feature_export,
    features.lookback_ratios,
    screening.scheduled_evaluation_run,
    features.snapshot_feature_rows,
    tables.evaluation_tables_build,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_growing_tables_are_not_broadcast(spark, tmp_path, monkeypatch, job):
    for name, row in ROWS.items():
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    write, checkpoint = DataFrame.write.fget, DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "write", property(lambda df: write(noted(df))))
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: checkpoint(noted(df), eager))
    assert noted(job(spark, str(tmp_path))).count() > 0
    plans = [plan for plan in plans if "user_id" in plan]  # lists of run ids are short
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastHashJoin" in plan for plan in plans)
