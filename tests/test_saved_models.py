"""Saved models, weekly retraining, evaluation runs, drift, and the queue from a log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions.rules import CONSERVATIVE
from riskloom.operators import learning, metrics, monitoring, triage
from riskloom.plans import features, models, operations, screening
from riskloom.plans.learning import feature_rows
from riskloom.plans import monitoring as monitoring_jobs
from riskloom.plans.monitoring_sql import WEEKLY_FEATURE_DRIFT_SQL
from riskloom.sources import runlog, schemas
from tests.conftest import assert_same_rows, duck_rows, norm_rows, sf_dir


def test_saved_models_carry_their_validation_metrics(spark, mid_dir, tmp_path):
    root = str(tmp_path)
    listed = {r["split_strategy"]: r for r in models.model_registry_build(spark, mid_dir, root).collect()}
    assert set(listed) == {"random", "time"} and listed["random"]["validation_size"] == 0.3 and listed["time"]["random_state"] is None
    assert len({r["training_row_count"] + r["evaluation_row_count"] for r in listed.values()}) == 1
    for strategy, row in listed.items():
        # Judged again later, on the rows that were held out, each model has the metrics it was saved with.
        sweep = models.saved_model_validation_eval(spark, mid_dir, f"{root}/{row['model_version']}").collect()
        at_80 = next(r for r in sweep if r["threshold"] == 80)
        assert [at_80[c] for c in ("tp", "fp", "fn")] == [row[c] for c in ("tp", "fp", "fn")], strategy
        assert at_80["score_version"] == row["model_version"]


def test_a_split_without_validation_rows_fails(spark, mid_dir, tmp_path):
    with pytest.raises(ValueError, match="empty part"):
        models.train_and_save(spark, mid_dir, str(tmp_path), models.TIME, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))


def test_weekly_models_are_trained_on_earlier_rows(spark, mid_dir, tmp_path):
    first = dt.datetime(2026, 5, 14, tzinfo=dt.timezone.utc)
    rows = models.weekly_retraining_backtest(spark, mid_dir, first, root=str(tmp_path)).collect()
    weeks = sorted({r["window_start"] for r in rows})
    assert len(weeks) >= 2 and len(rows) == 2 * len(weeks)
    by_model = {(r["window_start"], r["model"]): r for r in rows}
    assert by_model[weeks[0], "kept"][2:] == by_model[weeks[0], "retrained"][2:]
    usable = feature_rows(spark, mid_dir).filter("label_value in (0, 1)").filter(learning.usable())
    second = by_model[weeks[1], "retrained"]
    start = weeks[1].replace(tzinfo=dt.timezone.utc)
    earlier = usable.filter(F.col("as_of_time") < F.lit(start))
    assert second["training_row_count"] == earlier.count()
    week = usable.filter((F.col("as_of_time") >= F.lit(start)) & (F.col("as_of_time") < F.lit(start + dt.timedelta(days=7))))
    want = metrics.precision_recall(learning.train(earlier).score(week)).first()
    assert [second[c] for c in ("tp", "fp", "fn")] == [want[c] for c in ("tp", "fp", "fn")]
    assert models.weekly_retraining_backtest(spark, mid_dir, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).collect() == []


def test_evaluation_runs_are_kept_apart(spark, mid_dir, tmp_path):
    root = str(tmp_path)
    found = screening.scheduled_evaluation_run(spark, mid_dir, "r1", root=root)
    labeled = features.labeled_feature_rows(spark, mid_dir).withColumn("risk_score", CONSERVATIVE.score())
    want = metrics.window_metrics(labeled, 40.0).select("window_start", "row_count", "positive_count", "tp", "fp", "fn")
    got = found.filter((F.col("score_version") == CONSERVATIVE.version) & (F.col("threshold") == 40)).select(*want.columns)
    assert got.count() > 0 and norm_rows(got.collect()) == norm_rows(want.collect())
    with pytest.raises(runlog.RunExistsError):
        screening.scheduled_evaluation_run(spark, mid_dir, "r1", dt.datetime(2026, 7, 1), root=root)
    assert norm_rows(screening.scheduled_evaluation_run(spark, mid_dir, "r2", root=root).drop("run_id").collect()) == norm_rows(found.drop("run_id").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_drift_matches_its_sql(spark, scale):
    assert_same_rows(monitoring_jobs.weekly_feature_drift(spark, sf_dir(scale)), duck_rows(sf_dir(scale), WEEKLY_FEATURE_DRIFT_SQL))


def test_feature_drift_by_hand(spark):
    before, after = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 21)
    rows = [(before, 1.0, None), (before, 2.0, None), (before, 3.0, None), (before, 4.0, None)]
    rows += [(after, 2.5, 1.0), (after, 2.5, None), (after, float("nan"), None), (after, None, None)]
    frame = spark.createDataFrame(rows, "as_of_time timestamp, a double, b double")
    found = {r["feature"]: r for r in monitoring.feature_drift(frame, dt.datetime(2026, 5, 15), ["a", "b"]).collect()}
    # Half of the earlier values lie below 2.5 and half above it.
    assert (found["a"]["value_count"], found["a"]["missing_share"], found["a"]["drift"]) == (2, 0.5, 0.5)
    assert (found["b"]["value_count"], found["b"]["missing_share"], found["b"]["drift"]) == (1, 0.75, None)


def test_a_queue_holds_the_candidates_of_all_completed_runs(spark, tmp_path):
    at, root = dt.datetime(2026, 5, 1), str(tmp_path)
    names = schemas.ACTION_CANDIDATES.fieldNames()

    def candidates(run_id, *scores):
        rows = [
            {"action_candidate_id": f"{run_id}-{k}", "user_id": f"u{k}", "risk_score": score, "decision": triage.ACTION_CANDIDATE,
             "candidate_priority": "high" if score >= 95 else "standard", "candidate_status": "open", "created_at": at, "run_id": run_id}
            for k, score in enumerate(scores)
        ]
        return spark.createDataFrame([[r.get(c) for c in names] for r in rows], schemas.ACTION_CANDIDATES)

    def queue(**options):
        rows = operations.review_queue_from_log(spark, root, **options).collect()
        return [r["action_candidate_id"] for r in sorted(rows, key=lambda r: r["queue_position"])]

    runlog.write_runs(spark, candidates("r1", 80.0, 99.0, float("nan")), root, "action_candidates", time_col="created_at")
    unfinished = runlog.with_run_partitions(candidates("r2", 97.0, 85.0), "created_at").write.mode("append")
    unfinished.partitionBy("dt", "hour", "run_id").json(f"{root}/action_candidates")
    assert queue() == ["r1-1", "r1-0", "r1-2"]
    mark = spark.createDataFrame([(2, "", at, "action_candidates", "r2")], "record_count long, part_file string, created_at timestamp, dataset string, run_id string")
    mark.write.mode("append").partitionBy("dataset", "run_id").json(f"{root}/_manifests")
    assert queue() == ["r1-1", "r2-0", "r2-1", "r1-0", "r1-2"]
    assert queue(status="processed") == []
