"""Midnight feature rows, feedback from verdicts, the screening run, and models
as scorers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions.rules import RULE_SETS
from riskloom.operators import features, learning, metrics
from riskloom.plans import backfill, evaluation, feedback, screening
from riskloom.plans import learning as model_jobs
from riskloom.sources import runlog, schemas
from riskloom.sources.tables import read_table
from tests.conftest import norm_rows

FIRST, LAST = dt.date(2026, 5, 1), dt.date(2026, 5, 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_midnight_rows_equal_a_lookback_for_each_target(spark, folder):
    from tests.conftest import sf_dir

    names = ("accounts", "account_profiles", "status_snapshots", "behavior_logs")
    tables = [read_table(spark, sf_dir(folder), name) for name in names]
    targets = backfill.midnight_targets(tables[0], FIRST, LAST)
    want = features.snapshot_feature_rows(targets, *tables).select(*backfill.BACKFILL_COLUMNS)
    got = backfill.daily_feature_backfill(spark, sf_dir(folder), FIRST, LAST)
    assert got.count() > 0
    assert norm_rows(got.distinct().collect()) == norm_rows(want.distinct().collect())


def test_states_at_midnights_equal_a_lookup_for_each_target(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)

    snapshots = [
        ("a", at(-9), "active", "free", 10), ("a", at(4, 1), "suspended", None, 20), ("a", at(4, 2), "active", "pro", 30),
        ("a", at(7), "active", "pro", 40), ("a", at(7), "active", "free", 40), ("a", at(7), "active", "free", 40),
        ("b", at(3, 5), None, "free", None), ("b", None, "active", "free", 50), ("b", at(99), "active", "free", 60),
        (None, at(1), "active", "free", 70), ("untargeted", at(1), "active", "free", 80),
    ]
    columns = "user_id string, snapshot_time timestamp, account_status string, plan string, profile_completeness int"
    snapshots = spark.createDataFrame(snapshots, columns).withColumns({c: F.lit(1) for c in ("email_verified", "phone_verified")})
    targets = [(user, at(day)) for user in ("a", "b", "no snapshot", None) for day in (0, 1, 4, 5, 5, 6, 7, 8, 20)] + [("a", None)]
    targets = spark.createDataFrame(targets, "user_id string, as_of_time timestamp")
    want = features.snapshot_state(targets, snapshots)
    got = features.midnight_state(targets, snapshots).join(targets.distinct(), ["user_id", "as_of_time"], "left_semi")
    assert want.count() == 8 + 6
    assert norm_rows(got.select(*want.columns).collect()) == norm_rows(want.collect())


def test_backfill_looks_states_up_once_for_each_snapshot(spark, small_dir, monkeypatch):
    looked_up, as_of = [], features.temporal.as_of
    monkeypatch.setattr(features.temporal, "as_of", lambda targets, *rest: looked_up.append(targets.count()) or as_of(targets, *rest))
    assert backfill.daily_feature_backfill(spark, small_dir).count() > 2 * read_table(spark, small_dir, "status_snapshots").count()
    assert looked_up == [read_table(spark, small_dir, "status_snapshots").count()]


def test_backfill_in_parts_gives_the_same_table(spark, small_dir, tmp_path):
    whole = norm_rows(backfill.daily_feature_backfill(spark, small_dir, FIRST, LAST).collect())
    backfill.daily_feature_backfill(spark, small_dir, FIRST, FIRST + dt.timedelta(days=1), root=str(tmp_path))
    table = backfill.daily_feature_backfill(spark, small_dir, FIRST + dt.timedelta(days=1), LAST, root=str(tmp_path))
    assert norm_rows(table.collect()) == whole


def test_latest_verdict_within_thirty_days_judges_a_score(spark):
    def day(n: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2026, 4, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)

    scores = [("late", day(0)), ("edge", day(0)), ("edge", day(0)), ("same", day(5)), ("turned", day(0)), ("split", day(0)), ("none", day(0))]
    verdicts = [
        ("e1", "late", day(30, 1), 1), ("e2", "edge", day(30), 1), ("e3", "same", day(5), 1),
        ("e4", "turned", day(2), 1), ("e5", "turned", day(9), 0), ("e6", "turned", day(31), 1),
        ("e7", "split", day(3), 0), ("e8", "split", day(3), 1), ("e9", "split", day(1), 1),
    ]
    labels = spark.createDataFrame(verdicts, "event_id string, user_id string, label_time timestamp, label_value int")
    found = feedback.judged_scores(spark.createDataFrame(scores, "user_id string, as_of_time timestamp"), labels)
    assert sorted((r.user_id, r.label_value) for r in found.collect()) == [("edge", 1), ("turned", 0)]


def test_late_events_explain_every_difference(spark, mid_dir):
    rows = backfill.training_serving_skew(spark, mid_dir, dt.date(2026, 5, 1), dt.date(2026, 5, 31)).collect()
    assert rows
    counts = [r for r in rows if r.feature.endswith(("_24h", "_1h")) and "rat" not in r.feature]
    assert counts and all(r.online_value < r.offline_value for r in counts)


def test_screening_run_writes_once_and_reports_the_rest(spark, small_dir, tmp_path):
    root = str(tmp_path)
    rows = screening.scheduled_screening_run(spark, small_dir, run_id="r:1", root=root).collect()
    scores = runlog.read_runs(spark, root, "score_results", schemas.SCORE_RESULTS)
    assert len(rows) == scores.count() > 0
    queue = spark.read.parquet(f"{root}/review_queue")
    assert queue.count() == sum(r.decision == "action_candidate" for r in rows)
    with pytest.raises(runlog.RunExistsError):
        screening.scheduled_screening_run(spark, small_dir, run_id="r:1", root=root)
    assert scores.count() == len(rows)


def test_a_trained_model_is_a_scorer(spark, mid_dir):
    rows = read_table(spark, mid_dir, "feature_rows").filter("label_value IN (0, 1)")
    model = learning.train(rows)
    scored = model.score(rows)
    far = scored.filter(F.abs(F.col("risk_score") - model.column()) > 1e-6)
    assert far.count() == 0
    by_job = evaluation.threshold_sweep(spark, mid_dir, scorer=model.column)
    assert norm_rows(by_job.collect()) == norm_rows(metrics.confusion_sweep(scored).collect())
    assert evaluation.calibration(spark, mid_dir, scorer=model.column).count() > 0


def test_backtest_judges_both_scorers_on_the_same_later_rows(spark, mid_dir, tmp_path):
    rows = model_jobs.ml_time_split_backtest(spark, mid_dir, root=str(tmp_path)).collect()
    sides = {s: [(r.window_start, r.row_count, r.positive_count) for r in rows if r.score_source == s] for s in ("rule_based", "ml_model")}
    assert sides["rule_based"] == sides["ml_model"]
    later = read_table(spark, mid_dir, "feature_rows").filter(learning.usable() & F.col("label_value").isin(0, 1))
    later = later.filter(F.col("as_of_time") >= F.lit(model_jobs.DEFAULT_CUTOFF))
    assert sum(n for _, n, _ in sides["ml_model"]) == later.count()
    _, meta = learning.load(spark, str(tmp_path / model_jobs.DEFAULT_MODEL_VERSION))
    assert meta["split_strategy"] == "time" and meta["cutoff"].startswith("2026-05-15")


# A quiet account: no rule of any set adds a point.
QUIET = dict.fromkeys(schemas.FEATURE_COLUMNS, 0.0) | {"account_age_minutes": 100_000.0, "plan": "free"}
# Feature values on both sides of the rules' limits, and the scores of the
# baseline, conservative and recall-heavy sets, added up by hand.
SCORES = [
    ({}, 0, 0, 0),
    ({"account_age_minutes": 60}, 30, 15, 35),
    ({"account_age_minutes": 61}, 15, 5, 20),
    ({"account_age_minutes": 1441}, 0, 0, 0),
    ({"contacts_24h": 80}, 30, 10, 35),
    ({"contacts_24h": 79}, 15, 10, 35),
    ({"contacts_24h": 100}, 30, 25, 35),
    ({"contacts_24h": 29}, 0, 0, 20),
    ({"messages_1h": 60}, 25, 10, 30),
    ({"messages_1h": 19}, 0, 0, 15),
    ({"contacts_24h": 80, "messages_1h": 60}, 55, 40, 65),
    ({"failed_login_count_24h": 8}, 15, 0, 20),
    ({"failed_login_count_24h": 10}, 15, 10, 20),
    ({"login_country_changes_24h": 2, "failed_login_count_24h": 3}, 25, 25, 30),
    ({"password_reset_24h": 1, "login_country_changes_24h": 1}, 10, 15, 35),
    ({"recipient_block_rate_24h": 0.25}, 20, 0, 20),
    ({"recipient_block_rate_24h": 0.0999}, 0, 0, 10),
    ({"message_link_ratio_1h": 0.6, "messages_1h": 40}, 25, 25, 30),
    ({"contacts_24h": 80, "plan": "PAID"}, 20, 0, 30),
    ({"plan": "enterprise"}, 0, 0, 0),
    ({"contacts_24h": None, "messages_1h": float("nan"), "plan": None}, 0, 0, 0),
    ({"account_age_minutes": 1, "contacts_24h": 100, "messages_1h": 80, "recipient_block_rate_24h": 0.5}, 100, 100, 100),
]


def test_rule_sets_give_the_scores_added_up_by_hand(spark):
    inputs = [tuple((QUIET | given)[c] for c in QUIET) for given, *_ in SCORES]
    inputs = [(i, *(float(v) if isinstance(v, int) else v for v in row)) for i, row in enumerate(inputs)]
    kinds = ", ".join(["i int", *(f"{c} double" for c in schemas.FEATURE_COLUMNS), "plan string"])
    rows = spark.createDataFrame(inputs, kinds).select("i", *[r.score().alias(n) for n, r in RULE_SETS.items()])
    got = {r.i: (r.baseline, r.conservative, r.recall_heavy) for r in rows.collect()}
    assert [got[i] for i in range(len(SCORES))] == [tuple(map(float, want)) for _, *want in SCORES]
