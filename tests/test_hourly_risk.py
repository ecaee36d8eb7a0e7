"""Hourly risk scores: the same as a lookback for each hour when nothing is late,
late arrivals, and restarts of the stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.functions.rules import BASELINE
from riskloom.operators import features
from riskloom.sources import schemas
from riskloom.sources.tables import read_table
from riskloom.streaming import hourly_risk
from tests.conftest import norm_rows


def test_scores_equal_a_lookback_for_each_active_hour(spark, small_dir):
    accounts = read_table(spark, small_dir, "accounts")
    events = read_table(spark, small_dir, "behavior_logs").withColumn("ingested_at", F.col("event_time"))
    hour = F.date_trunc("hour", "event_time") + F.expr("INTERVAL 1 HOUR")
    targets = events.select("user_id", hour.alias("as_of_time"), F.lit(0).alias("label_value")).distinct()
    rows = features.event_feature_rows(targets, accounts, events).withColumn("risk_score", BASELINE.score())
    got = hourly_risk.hourly_scores(events, accounts)
    want = rows.select(*got.columns).collect()
    assert len(want) > 100 and len({r.risk_score for r in want}) > 2
    assert norm_rows(got.collect()) == norm_rows(want)


def _at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=minute)


def test_late_events_count_for_later_hours_only(spark):
    accounts = spark.createDataFrame([("a", _at(0), "free")], "user_id string, created_at timestamp, plan string")
    rows = [
        ("e1", "a", _at(1, 10), _at(1, 11)),
        ("e2", "a", _at(1, 20), _at(4)),  # two hours after 02:00: too late for it
        ("e3", "a", _at(4, 30), _at(4, 30)),
        ("e3", "a", _at(4, 30), _at(9)),  # delivered again
        ("e4", "a", _at(6, 0), _at(9)),  # too late for 07:00, so that hour has no score
        ("e5", "a", _at(25, 59), _at(26)),
        ("e6", "nobody", _at(2), _at(2)),
    ]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_time timestamp, ingested_at timestamp")
    events = events.select("*", F.lit("contact_created").alias("event_name"), F.lit(None).cast("string").alias("event_properties"))
    found = {r.as_of_time.astimezone(dt.timezone.utc): r.contacts_24h for r in hourly_risk.hourly_scores(events, accounts).collect()}
    assert {t.replace(tzinfo=dt.timezone.utc): n for t, n in found.items()} == {_at(2): 1, _at(5): 3, _at(26): 3}


def test_windows_are_summed_without_a_row_for_each_of_their_hours(spark):
    accounts = spark.createDataFrame([("a", _at(0), "free")], "user_id string, created_at timestamp, plan string")
    # Logins from made-up devices: d1 again while it is in the window, then after a gap; d2 arrives too late for its hour.
    rows = [("e1", 1, 1, "d1"), ("e2", 10, 10, "d1"), ("e3", 20, 26, "d2"), ("e4", 30, 30, None), ("e5", 60, 60, "d1"), ("e6", 83, 83, None)]
    events = spark.createDataFrame(
        [(i, "a", _at(at, 5), _at(seen, 10), "login", device and f'{{"device_id": "{device}"}}') for i, at, seen, device in rows],
        "event_id string, user_id string, event_time timestamp, ingested_at timestamp, event_name string, event_properties string",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hourly_risk, "SCORE_COLUMNS", ["as_of_time", "device_count_24h"])
        scores = hourly_risk.hourly_scores(events, accounts)
    found = {r.as_of_time.astimezone(dt.timezone.utc): r.device_count_24h for r in scores.collect()}
    assert found == {_at(2): 1, _at(11): 1, _at(31): 2, _at(61): 1, _at(84): 1}
    assert "sequence(" not in scores._jdf.queryExecution().toString()


def test_a_restarted_stream_gives_each_score_once(spark, small_dir, tmp_path):
    events = read_table(spark, small_dir, "behavior_logs").select(*hourly_risk.EVENT_COLUMNS, "ingested_at")
    accounts, source, root = read_table(spark, small_dir, "accounts"), str(tmp_path / "events"), str(tmp_path / "out")
    first, last = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    edges = [first + (last - first) * i / 4 for i in range(4)] + [last + dt.timedelta(days=1)]
    for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        part = events.filter((F.col("ingested_at") >= F.lit(low)) & (F.col("ingested_at") < F.lit(high)))
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        if i % 2:
            stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            hourly_risk.score_closed_hours(stream.parquet(source), accounts, root)
    stored = spark.read.parquet(os.path.join(root, "scores")).select(*hourly_risk.SCORE_COLUMNS)
    want = hourly_risk.hourly_scores(events, accounts, until=hourly_risk._closed(spark, root))
    assert stored.count() > 100
    assert norm_rows(stored.collect()) == norm_rows(want.collect())


def test_no_events_give_no_scores(spark):
    accounts = spark.createDataFrame([], "user_id string, created_at timestamp, plan string")
    assert hourly_risk.hourly_scores(spark.createDataFrame([], schemas.BEHAVIOR_LOGS), accounts).collect() == []
