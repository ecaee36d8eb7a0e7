"""Jobs on the inputs that are easy to get wrong: large sorts, hash collisions,
odd run ids, scores out of order and repeated runs on one table."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.functions.ordering import with_position
from riskloom.operators import sampling, triage
from riskloom.operators.temporal import nearest
from riskloom.plans import operations
from riskloom.sources import runlog, schemas
from riskloom.streaming.jobs import candidate_stream, run_to_sink


def test_positions_are_complete_on_a_table_larger_than_the_boundary_sample(spark):
    rows = spark.range(0, 600_000, 1, 8).select(F.xxhash64("id").alias("k"), "id")
    out = with_position(rows, [F.col("k"), F.col("id")], partitions=8)
    found = out.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (600_000, 1, 600_000)
    steps = out.select("k", "position").join(out.selectExpr("k k2", "position - 1 position"), "position")
    assert steps.where("k > k2").count() == 0


def test_rows_that_differ_in_the_place_of_a_null_are_both_kept(spark):
    rows = spark.createDataFrame([(5, None, 1), (None, 5, 1), (7, 7, 1), (7, 7, 1)], "a int, b int, label_value int")
    marked = sampling.first_k_by_hash(rows, {1: 2}, group="label_value", seed=3)
    assert marked.where("__take").count() == 2
    assert sorted(map(str, marked.drop("__take").collect())) == sorted(map(str, rows.collect()))


def test_copies_are_repeated_in_steps(spark):
    rows = spark.createDataFrame([("x", 7), ("y", 0), ("z", 3)], "name string, n bigint")
    assert {r["name"]: r["count"] for r in sampling.repeat_rows(rows, "n", step=3).groupBy("name").count().collect()} == {"x": 7, "z": 3}


@pytest.mark.parametrize("run_id", ["007", "2026-05-01T01:02", "a/b=c%d"])
def test_run_log_keeps_microseconds_and_run_ids(spark, tmp_path, run_id):
    at = datetime(2026, 5, 1, 1, 2, 3, 456789)
    row = {"score_result_id": "s1", "user_id": "u1", "as_of_time": at, "risk_score": 80.0, "scored_at": at, "run_id": run_id}
    rows = spark.createDataFrame([{f.name: row.get(f.name) for f in schemas.SCORE_RESULTS.fields}], schemas.SCORE_RESULTS)
    runlog.write_runs(spark, rows, str(tmp_path), "score_results", time_col="scored_at")
    back = runlog.read_runs(spark, str(tmp_path), "score_results", schemas.SCORE_RESULTS).collect()
    assert [(r["run_id"], r["as_of_time"]) for r in back] == [(run_id, at)]
    assert [(m["run_id"], m["record_count"]) for m in runlog.read_manifests(spark, str(tmp_path)).collect()] == [(run_id, 1)]
    with pytest.raises(runlog.RunExistsError):
        runlog.write_runs(spark, rows, str(tmp_path), "score_results", time_col="scored_at")


def test_a_run_is_claimed_once(spark, tmp_path):
    runlog.claim(spark, str(tmp_path), "scores", "r1")
    with pytest.raises(runlog.RunExistsError):
        runlog.claim(spark, str(tmp_path), "scores", "r1")


def test_candidates_of_old_scores_are_not_lost(spark, tmp_path):
    source, columns = str(tmp_path / "scores"), [f.name for f in schemas.SCORE_RESULTS.fields]
    days = [datetime(2026, 5, 30), datetime(2026, 3, 1), datetime(2026, 5, 31), datetime(2026, 3, 1)]
    for day, score_id in zip(days, ["new", "old", "newer", "old"], strict=True):
        row = {"score_result_id": score_id, "user_id": "u", "as_of_time": day, "risk_score": 95.0, "scored_at": day, "run_id": "r"}
        frame = spark.createDataFrame([[row.get(c) for c in columns]], schemas.SCORE_RESULTS).coalesce(1)
        frame.write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.SCORE_RESULTS).option("maxFilesPerTrigger", 1).parquet(source)
        run_to_sink(candidate_stream(stream), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    found = [r["score_result_id"] for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(found) == ["new", "newer", "old"]


def test_forward_lookup_finds_the_next_event(spark):
    at = [datetime(2026, 5, 1, hour) for hour in range(6)]
    events = spark.createDataFrame([("u", at[2], "a"), ("u", at[4], "b")], "user_id string, event_time timestamp, v string")
    targets = spark.createDataFrame([("u", at[k]) for k in (1, 2, 3, 5)], "user_id string, as_of_time timestamp")
    out = nearest(targets, events, ["v"], direction="forward", inclusive=True, key="user_id", time="as_of_time", event_time="event_time")
    assert {r["as_of_time"].hour: r["v"] for r in out.collect()} == {1: "a", 2: "a", 3: "b", 5: None}
    assert "unboundedfollowing" not in out._jdf.queryExecution().toString().lower()


@pytest.mark.parametrize("job", [operations.candidate_supersede, operations.latest_score_per_key])
def test_a_repeated_update_changes_nothing(spark, small_dir, tmp_path, job):
    first = job(spark, small_dir, root=str(tmp_path)).collect()
    second = job(spark, small_dir, root=str(tmp_path)).collect()
    assert len(first) == len(second) and set(first) == set(second)


def test_landed_files_follow_the_volume(spark, small_dir, tmp_path):
    operations.behavior_log_ingest(spark, small_dir, root=str(tmp_path)).count()
    folders = list((tmp_path / "events").glob("quality=*/event_date=*"))
    files = list((tmp_path / "events").glob("quality=*/event_date=*/part-*"))
    assert folders and len(files) <= 2 * len(folders)


def test_candidates_follow_from_a_written_score_log(spark, small_dir, tmp_path):
    log = str(tmp_path / "scores")
    scores = operations.score_results_job(spark, small_dir, root=log)
    found = operations.action_candidates(spark, small_dir, root=str(tmp_path / "candidates"), score_log=log)
    want = {r.score_result_id for r in triage.decide(scores).filter("decision = 'action_candidate'").collect()}
    assert want and {r.score_result_id for r in found.collect()} == want
