"""Corrections of stored feature rows, against rows built from what was known at each midnight."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions.rules import BASELINE
from riskloom.operators import features
from riskloom.plans import backfill
from riskloom.sources import schemas
from riskloom.sources.tables import read_table
from tests.conftest import norm_rows, sf_dir

FIRST, LAST = dt.date(2026, 5, 1), dt.date(2026, 5, 4)
TABLES = ("accounts", "account_profiles", "status_snapshots", "behavior_logs")


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def late_folder(spark, tmp_path_factory):
    """Tables made up for the test: account a has late events, b only punctual ones,
    c is suspended, and d was created too late."""
    folder = str(tmp_path_factory.mktemp("late"))
    small = sf_dir("sf0.001")
    rows = {
        "accounts": [dict(user_id=u, created_at=at(1) if u != "d" else at(3), plan="free") for u in "abcd"],
        "account_profiles": [dict(user_id=u, profile_created_at=at(1)) for u in "abcd"],
        "status_snapshots": [
            dict(user_id=u, snapshot_time=at(1), account_status="suspended" if u == "c" else "active", plan="free", email_verified=1, phone_verified=1)
            for u in "abcd"
        ],
    }
    events = [
        ("e1", "a", at(2, 10), "contact_created", None, at(2, 11)),
        ("e2", "a", at(2, 12), "contact_created", None, at(3)),  # just in time
        ("e3", "a", at(2, 13), "contact_created", None, at(3, 0, 1)),
        ("e3", "a", at(2, 13), "contact_created", None, at(3, 0, 1)),
        ("e4", "a", at(2, 23, 30), "message_sent", "link", at(6, 5)),
        ("e5", "a", at(2, 14), "page_view", None, at(8)),  # counts for nothing
        ("e6", "a", at(1, 5), "failed_login", None, at(4, 1)),  # nothing else on that day
        ("e7", "b", at(2, 5), "failed_login", None, at(2, 6)),
        ("e8", "c", at(2, 5), "failed_login", None, at(5)),
        ("e9", "d", at(2, 5), "failed_login", None, at(5)),
    ]
    names = ("event_id", "user_id", "event_time", "event_name", "event_detail", "ingested_at")
    rows["behavior_logs"] = [dict(zip(names, e, strict=True)) for e in events]
    for name, table in rows.items():
        schema = read_table(spark, small, name).schema
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in table]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def known_versions(spark, folder: str, last: dt.date) -> list[tuple]:
    """All rows at every midnight up to ``last``, each built from the events known by then."""
    *tables, events = (read_table(spark, folder, name) for name in TABLES)
    versions: dict[tuple, list] = {}
    for n in range((last - FIRST).days + 1):
        known_at = FIRST + dt.timedelta(days=n)
        until = F.lit(known_at).cast("timestamp")
        targets = backfill.midnight_targets(tables[0], FIRST, min(known_at, LAST))
        rows = features.midnight_feature_rows(targets, *tables, events.filter(F.col("ingested_at") <= until))
        rows = rows.withColumn("risk_score", BASELINE.score()).select("user_id", "as_of_time", until, *schemas.FEATURE_COLUMNS, "risk_score")
        for user, time, known, *values in rows.distinct().collect():
            versions.setdefault((user, time), []).append((known, values))
    found = []
    for key, known in versions.items():
        changes = [now for before, now in zip(known, known[1:], strict=False) if before[1][:-1] != now[1][:-1]]
        found += [(*key, time, n, *values) for n, (time, values) in enumerate(changes, 1)]
    return found


def test_corrections_of_small_tables(spark, late_folder):
    rows = backfill.feature_row_revisions(spark, late_folder, FIRST, LAST).collect()
    short = [(r.user_id, r.as_of_time.day, r.known_at.day, r.revision, r.contacts_24h, r.messages_1h, r.failed_login_count_24h) for r in rows]
    assert sorted(short) == [("a", 2, 5, 1, 0, 0, 1), ("a", 3, 4, 1, 3, 0, 0), ("a", 3, 7, 2, 3, 1, 0)]
    assert norm_rows(rows) == norm_rows(known_versions(spark, late_folder, dt.date(2026, 5, 8)))


def test_arrivals_day_by_day_give_the_same_table(spark, late_folder, tmp_path):
    def run(first: int, last: int):
        days = dt.date(2026, 5, first), dt.date(2026, 5, last)
        return norm_rows(backfill.feature_row_revisions(spark, late_folder, FIRST, LAST, *days, root=str(tmp_path)).collect())

    whole = norm_rows(backfill.feature_row_revisions(spark, late_folder, FIRST, LAST).collect())
    assert sum(run(2, 4).values()) == 1
    assert sum(run(5, 5).values()) == 2
    assert run(6, 8) == whole
    assert run(5, 7) == whole


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_corrections_equal_the_backfill(spark, folder):
    folder = sf_dir(folder)
    rows = backfill.feature_row_revisions(spark, folder).collect()
    assert rows
    last = {}
    for r in sorted(rows, key=lambda r: r.revision):
        last[r.user_id, r.as_of_time] = r
    stored = backfill.daily_feature_backfill(spark, folder).select("user_id", "as_of_time", *schemas.FEATURE_COLUMNS).collect()
    same = {(r.user_id, r.as_of_time): tuple(r)[2:] for r in stored}
    assert all(same[key] == tuple(r[c] for c in schemas.FEATURE_COLUMNS) for key, r in last.items())
    changed = backfill.training_serving_skew(spark, folder).filter("feature != 'risk_score'").select("user_id", "as_of_time")
    assert {tuple(r) for r in changed.collect()} <= set(last)
