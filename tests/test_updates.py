"""Tables and logs that jobs update: repeated, crashed and simultaneous updates,
runs under a taken id, and inputs without rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ingest, triage
from riskloom.plans import backfill, operations, screening, tables
from riskloom.sources import folders, keyed, runlog, schemas
from riskloom.sources.tables import read_table
from riskloom.streaming import hourly_risk
from riskloom.streaming import jobs as streams
from tests.conftest import norm_rows

CANDIDATES = "action_candidate_id string, user_id string, created_at timestamp, candidate_status string, logged_status string"


def _candidates(spark, *rows):
    return spark.createDataFrame([(i, u, dt.datetime(2026, 5, day), s, s) for i, u, day, s in rows], CANDIDATES)


def _statuses(table):
    return {r["action_candidate_id"]: r["candidate_status"] for r in table.collect()}


def test_changed_statuses_arrive_and_closed_candidates_stay_closed(spark, tmp_path):
    def update(*rows):
        return _statuses(keyed.upsert(spark, str(tmp_path), _candidates(spark, *rows), ["user_id"], triage.merge_candidates))

    assert update(("a", "u", 1, "open"), ("b", "u", 2, "open"), ("c", "v", 1, "open")) == {"a": "superseded", "b": "open", "c": "open"}
    assert update(("c", "v", 1, "processed")) == {"a": "superseded", "b": "open", "c": "processed"}
    # The newest was processed; the one that it superseded arrives as open again.
    assert update(("a", "u", 1, "open"), ("b", "u", 2, "processed")) == {"a": "superseded", "b": "processed", "c": "processed"}
    assert update(("d", "u", 3, "open"), ("a", "u", 1, "skipped")) == {"a": "skipped", "b": "processed", "c": "processed", "d": "open"}


def test_an_update_writes_touched_parts_only(spark, tmp_path):
    rows = spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))

    def merge(current, arrived):
        return arrived if current is None else arrived.unionByName(current.join(arrived, "k", "left_anti"))

    keyed.upsert(spark, str(tmp_path), rows, ["k"], merge, parts=16)
    before = keyed.latest(spark, str(tmp_path))
    table = keyed.upsert(spark, str(tmp_path), rows.where("k = '7'").withColumn("v", F.lit(2)), ["k"], merge, parts=16)
    after = keyed.latest(spark, str(tmp_path))
    assert len(before.parts) == 16 and sum(before.parts[p] != after.parts[p] for p in before.parts) == 1
    assert sorted((r["k"], r["v"]) for r in table.collect()) == sorted((str(k), 1 + (k == 7)) for k in range(200))


def test_crashed_and_simultaneous_updates(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    path = str(tmp_path)
    keyed.upsert(spark, path, rows, ["k"], lambda current, arrived: arrived)

    def crash(current, arrived):
        # Fails while rows are written, as a lost job does.
        return arrived.withColumn("v", F.raise_error(F.lit("lost")).cast("int"))

    with pytest.raises(Exception, match="lost"):
        keyed.upsert(spark, path, rows, ["k"], crash)

    def overtaken(current, arrived):
        keyed.upsert(spark, path, arrived.withColumn("v", F.lit(2)), ["k"], lambda current, arrived: arrived)
        return arrived.withColumn("v", F.lit(3))

    with pytest.raises(keyed.ConcurrentUpdateError):
        keyed.upsert(spark, path, rows, ["k"], overtaken)
    assert [r["v"] for r in keyed.read_version(spark, path, keyed.latest(spark, path)).collect()] == [2]


def test_a_refused_run_changes_no_log(spark, small_dir, tmp_path):
    root, later = str(tmp_path), operations.DEFAULT_RUN_TIME - dt.timedelta(hours=5)
    screening.scheduled_screening_run(spark, small_dir, run_id="r", root=root)

    def files():
        return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)

    before = files()
    with pytest.raises(runlog.RunExistsError):
        screening.scheduled_screening_run(spark, small_dir, later, run_id="r", root=root)
    assert files() == before
    marks = runlog.read_manifests(spark, root).collect()
    assert sorted((m["dataset"], m["run_id"]) for m in marks) == [("action_candidates", "r"), ("score_results", "r")]


def test_a_job_claims_all_its_runs_or_none(spark, tmp_path):
    root = str(tmp_path)
    runlog.claim_runs(spark, root, [("b", "r")])
    with pytest.raises(runlog.RunExistsError):
        runlog.claim_runs(spark, root, [("a", "r"), ("b", "r"), ("c", "r")])
    runlog.claim_runs(spark, root, [("a", "r"), ("c", "r")])


def test_emptied_days_of_a_backfill_go(spark, small_dir, tmp_path):
    root, first, last = str(tmp_path / "out"), dt.date(2026, 5, 1), dt.date(2026, 5, 3)
    whole = backfill.daily_feature_backfill(spark, small_dir, first, last, root=root)
    kept = norm_rows(whole.where("partition_date = date'2026-05-01'").collect())
    source = tmp_path / "in"
    for name in ("accounts", "account_profiles", "status_snapshots", "behavior_logs"):
        table = read_table(spark, small_dir, name)
        # Every account was suspended all the time.
        table = table.withColumn("account_status", F.lit("suspended")) if name == "status_snapshots" else table
        table.write.parquet(str(source / f"{name}.parquet"))
    after = backfill.daily_feature_backfill(spark, str(source), first + dt.timedelta(days=1), last, root=root)
    assert kept and norm_rows(after.collect()) == kept


def test_jobs_on_tables_without_rows(spark, small_dir, tmp_path):
    for name in (*tables.WAREHOUSE, "feature_rows", "score_results", "action_candidates", "log_manifests"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert [r["row_count"] for r in tables.evaluation_tables_build(spark, folder).collect()] == [0, 0, 0]
    for job in (operations.behavior_log_ingest, streams.stream_behavior_ingest, operations.candidate_supersede, operations.latest_score_per_key,
                backfill.daily_feature_backfill, hourly_risk.stream_hourly_risk_scores, streams.stream_hourly_event_counts):
        assert job(spark, folder).collect() == []


def test_streams_read_the_dates_they_need(spark, tmp_path, monkeypatch):
    """One event a day for ten days, each in its own micro-batch, then a very late one."""
    days = [dt.datetime(2026, 4, 1 + n, 12) for n in range(10)] + [dt.datetime(2026, 4, 1, 13)]
    source = tmp_path / "source"
    for n, day in enumerate(days):
        row = {"event_id": f"e{n}", "user_id": "u", "event_time": day, "event_name": "contact_created", "ingested_at": max(days[: n + 1])}
        frame = spark.createDataFrame([[row.get(f.name) for f in schemas.BEHAVIOR_LOGS.fields]], schemas.BEHAVIOR_LOGS)
        frame.coalesce(1).write.parquet(str(source / f"part{n:02d}"))
        os.utime(source / f"part{n:02d}", (n, n))
    read = []

    def spy(spark, table, names, schema):
        read.append({name.rpartition("event_date=")[2] for name in names})
        return folders.read_folders(spark, table, names, schema)

    def stream():
        reader = spark.readStream.schema(schemas.BEHAVIOR_LOGS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        return reader.parquet(str(source))

    monkeypatch.setattr(hourly_risk, "read_folders", spy)
    accounts = spark.createDataFrame([("u", dt.datetime(2026, 1, 1), "free")], "user_id string, created_at timestamp, plan string")
    hourly_risk.score_closed_hours(stream(), accounts, str(tmp_path / "risk"))
    assert len(read) == 10 and max(map(len, read)) <= 3

    read.clear()
    monkeypatch.setattr(streams, "read_folders", spy)
    streams.land_event_batches(stream(), str(tmp_path / "events"), str(tmp_path / "checkpoint"))
    assert len(read) == 11 and max(map(len, read)) == 1
    assert operations.read_landed(spark, str(tmp_path / "events"), ingest.CLEAN).count() == 11
