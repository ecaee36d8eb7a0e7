"""Immutable run logs with completion markers, and streaming jobs that equal
their batch counterparts and survive a restart without losing or repeating
rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.operators import ingest
from riskloom.plans import operations
from riskloom.sources import runlog, schemas
from riskloom.sources.tables import read_table, typed
from riskloom.streaming import jobs
from tests.conftest import norm_rows, sf_dir

UTC = dt.timezone.utc


def test_run_written_twice_fails_and_markers_follow_data(spark, tmp_path):
    base = sf_dir("sf0.01")
    root = str(tmp_path)
    scores = read_table(spark, base, "score_results")
    runs = operations.write_score_log(spark, scores, root)
    assert runs
    back = runlog.read_runs(spark, root, "score_results", schemas.SCORE_RESULTS)
    assert back.count() == scores.count()
    manifests = {r.run_id: r.record_count for r in runlog.read_manifests(spark, root, "score_results").collect()}
    expected = dict(scores.groupBy("run_id").count().collect())
    assert manifests == expected
    with pytest.raises(runlog.RunExistsError):
        operations.write_score_log(spark, scores.filter(F.col("run_id") == runs[0][2]), root)
    assert runlog.read_runs(spark, root, "score_results", schemas.SCORE_RESULTS).count() == scores.count()


def test_runs_without_marker_are_not_read(spark, tmp_path):
    base = sf_dir("sf0.01")
    root = str(tmp_path)
    scores = read_table(spark, base, "score_results")
    operations.write_score_log(spark, scores, root)
    # A run folder whose marker was never written, as after a crash mid-run.
    orphan = scores.limit(5).withColumn("run_id", F.lit("crashed_run"))
    runlog.with_run_partitions(orphan, "scored_at").write.mode("append").partitionBy("dt", "hour", "run_id").json(
        os.path.join(root, "score_results")
    )
    back = runlog.read_runs(spark, root, "score_results", schemas.SCORE_RESULTS)
    assert back.filter(F.col("run_id") == "crashed_run").count() == 0
    assert back.count() == scores.count()


def test_empty_run_is_recorded(spark, tmp_path):
    base = sf_dir("sf0.01")
    at = dt.datetime(2026, 6, 1, 7, tzinfo=UTC)
    out = operations.score_results_job(spark, base, run_id="empty", scored_at=at, root=str(tmp_path))
    assert out.count() > 0
    empty = read_table(spark, base, "score_results").filter("false")
    runlog.write_runs(spark, empty, str(tmp_path / "other"), "score_results", time_col="scored_at",
                      empty_runs=[("nothing", at)])
    marks = runlog.read_manifests(spark, str(tmp_path / "other"), "score_results").collect()
    assert [(m.run_id, m.record_count) for m in marks] == [("nothing", 0)]
    assert os.path.isdir(tmp_path / "other" / "score_results" / "dt=2026-06-01" / "hour=07" / "run_id=nothing")


def _split_table(spark, base, name, order_by, parts, folder):
    """Write a table as numbered Parquet files in arrival order (ties broken
    by every column, so each row lands in exactly one file)."""
    table = read_table(spark, base, name)
    df = table.withColumn("__n", F.row_number().over(Window.orderBy(order_by, *table.columns)))
    total = df.count()
    size = -(-total // parts)
    for i in range(parts):
        piece = df.filter((F.col("__n") > i * size) & (F.col("__n") <= (i + 1) * size)).drop("__n")
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return total


def _stream_dir(spark, folder, schema, max_files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_stream_scoring_equals_batch_and_survives_restart(spark, tmp_path):
    base = sf_dir("sf0.01")
    src = str(tmp_path / "src")
    os.makedirs(src)
    pieces = str(tmp_path / "pieces")
    _split_table(spark, base, "feature_rows", "user_id", 4, pieces)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # First run sees two files; the restart sees all four.
    for i, batch in enumerate([["part00", "part01"], ["part02", "part03"]]):
        for name in batch:
            os.rename(os.path.join(pieces, name), os.path.join(src, name))
        scored, _ = jobs.score_stream(_stream_dir(spark, src, schemas.FEATURE_ROWS))
        jobs.run_to_sink(scored, sink, ckpt)
    got = spark.read.parquet(sink).drop("scored_at")
    want, _ = operations.score_results(read_table(spark, base, "feature_rows"), jobs.STREAM_RUN_ID,
                                       dt.datetime(2026, 1, 1, tzinfo=UTC))
    assert norm_rows(got.collect()) == norm_rows(want.drop("scored_at").collect())


def test_stream_ingest_equals_batch(spark, tmp_path):
    base = sf_dir("odd")
    src = str(tmp_path / "src")
    _split_table(spark, base, "behavior_logs", "ingested_at", 3, src)
    table = str(tmp_path / "events")
    jobs.land_event_batches(_stream_dir(spark, src, schemas.BEHAVIOR_LOGS), table, str(tmp_path / "ckpt"))
    got = operations.read_landed(spark, table).select(*ingest.EVENT_COLUMNS, "event_date")
    clean, _ = ingest.split_events(read_table(spark, base, "behavior_logs"))
    assert got.count() == clean.count()
    assert got.select("event_id").distinct().count() == got.count()
    assert got.exceptAll(clean.select(*got.columns)).count() == 0


def test_late_first_deliveries_land_once(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "events")

    def deliver(*days):
        # Events made up for the test, each named by the day on which it arrives.
        times = [dt.datetime(2025, 1, 1, 12, tzinfo=UTC) + dt.timedelta(days=day) for day in days]
        rows = [(f"e{day}", "u", at, "login", None, None, at) for day, at in zip(days, times, strict=True)]
        names = "event_id string, user_id string, event_time timestamp, event_name string, event_detail string, event_properties string, ingested_at timestamp"
        typed(spark.createDataFrame(rows, names), schemas.BEHAVIOR_LOGS).coalesce(1).write.mode("append").parquet(f"{src}/part{len(days)}")
        jobs.land_event_batches(_stream_dir(spark, src, schemas.BEHAVIOR_LOGS), table, str(tmp_path / "ckpt"))

    deliver(100, 99)
    deliver(100, 10, 10)
    deliver(10, 99, 1, 100)
    landed = [r.event_id for r in operations.read_landed(spark, table).collect()]
    assert sorted(landed) == ["e1", "e10", "e100", "e99"]


def test_stream_hourly_counts_equal_batch(spark, tmp_path):
    base = sf_dir("sf0.01")
    src = str(tmp_path / "src")
    _split_table(spark, base, "behavior_logs", "ingested_at", 4, src)
    sink = str(tmp_path / "sink")
    q = jobs.run_to_sink(jobs.hourly_counts(_stream_dir(spark, src, schemas.BEHAVIOR_LOGS)), sink,
                         str(tmp_path / "ckpt"))
    emitted = spark.read.parquet(sink)
    batch = jobs.hourly_counts(read_table(spark, base, "behavior_logs"))
    # Every emitted (closed) hour equals the batch answer; nothing is emitted twice.
    assert emitted.count() == emitted.select("user_id", "window_start").distinct().count()
    assert emitted.exceptAll(batch.select(*emitted.columns)).count() == 0
    assert q is not None


def test_stream_candidates_once_per_score(spark):
    out = jobs.stream_action_candidates(spark, sf_dir("odd"))
    assert out.count() == out.select("score_result_id").distinct().count()
    scores = read_table(spark, sf_dir("odd"), "score_results").filter("risk_score >= 80 AND risk_score <= 100")
    assert out.count() == scores.select("score_result_id").distinct().count()


def test_an_unfinished_run_is_reported_as_such(spark, tmp_path):
    base = sf_dir("sf0.01")
    root = str(tmp_path)
    scores = read_table(spark, base, "score_results").limit(3).withColumn("run_id", F.lit("half_done"))
    # Data without a marker, as a write that failed before completing would leave it.
    runlog.with_run_partitions(scores, "scored_at").write.partitionBy("dt", "hour", "run_id").json(
        os.path.join(root, "score_results")
    )
    with pytest.raises(runlog.RunExistsError, match="incomplete"):
        operations.write_score_log(spark, scores, root)


def test_batch_keyed_scoring_survives_restart(spark, tmp_path):
    base = sf_dir("odd")
    src = str(tmp_path / "src")
    os.makedirs(src)
    pieces = str(tmp_path / "pieces")
    _split_table(spark, base, "feature_rows", "user_id", 4, pieces)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for batch in (["part00"], ["part01", "part02", "part03"]):
        for name in batch:
            os.rename(os.path.join(pieces, name), os.path.join(src, name))
        jobs.score_batches(_stream_dir(spark, src, schemas.FEATURE_ROWS), root, ckpt)
    got = jobs.read_batches(spark, os.path.join(root, "score_results")).drop("scored_at")
    want, rejected = operations.score_results(read_table(spark, base, "feature_rows"), jobs.STREAM_RUN_ID,
                                              dt.datetime(2026, 1, 1, tzinfo=UTC))
    assert norm_rows(got.collect()) == norm_rows(want.drop("scored_at").collect())
    got_rejects = jobs.read_batches(spark, os.path.join(root, "rejects"))
    assert got_rejects.count() == rejected.count()


def test_redelivered_scores_give_one_candidate_across_restarts(spark, tmp_path):
    base = sf_dir("sf0.01")
    scores = read_table(spark, base, "score_results")
    src = str(tmp_path / "src")
    scores.coalesce(1).write.parquet(os.path.join(src, "first"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    jobs.run_to_sink(jobs.candidate_stream(_stream_dir(spark, src, schemas.SCORE_RESULTS)), sink, ckpt)
    # Later redelivery of the selected scores, arriving after a restart.
    scores.filter("risk_score >= 80 AND risk_score <= 100").coalesce(1).write.parquet(os.path.join(src, "again"))
    jobs.run_to_sink(jobs.candidate_stream(_stream_dir(spark, src, schemas.SCORE_RESULTS)), sink, ckpt)
    out = spark.read.parquet(sink)
    selected = scores.filter("risk_score >= 80 AND risk_score <= 100").select("score_result_id").distinct().count()
    assert out.count() == selected
    assert out.select("score_result_id").distinct().count() == selected
