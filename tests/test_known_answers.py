"""Small hand-built cases with known answers for metrics, error analysis,
calibration, windows, negative screening, decisions and the review queue."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.functions.ordering import with_position
from riskloom.operators import metrics, sampling, triage
from riskloom.operators.labeling import current_review_labels
from riskloom.operators.scoring import PandasScorer, add_risk_score
from riskloom.plans.selection import dry_run, select_scoring_targets
from riskloom.operators.contracts import ContractError, require_columns, score_violations
from riskloom.sources import schemas

UTC = dt.timezone.utc


def scored(spark, labels, scores, times=None):
    t0 = dt.datetime(2026, 5, 1, 10, 0, tzinfo=UTC)
    times = times or [t0] * len(labels)
    rows = [(f"u{i}", times[i], labels[i], float(scores[i]) if scores[i] is not None else None)
            for i in range(len(labels))]
    return spark.createDataFrame(rows, "user_id string, as_of_time timestamp, label_value int, risk_score double")


def test_precision_recall(spark):
    row = metrics.precision_recall(scored(spark, [1, 0, 1, 0], [90, 80, 30, 10]), 50).first()
    assert (row.tp, row.fp, row.fn) == (1, 1, 1)
    assert row.precision == 0.5 and row.recall == 0.5


def test_sweep_keeps_order_and_duplicates_and_empty_input(spark):
    empty = scored(spark, [1], [50]).filter("false")
    rows = metrics.confusion_sweep(empty, [50, 10, 50]).collect()
    assert [r.threshold for r in rows] == [50.0, 10.0, 50.0]
    assert all(r.tp == 0 and r.precision == 0.0 for r in rows)


def test_sweep_laws(spark):
    df = scored(spark, [1, 0, 1, 1, 0, 1, None, 2], [95, 85, 40, float("nan"), 10, 100, 99, 99])
    rows = metrics.confusion_sweep(df, [float(t) for t in range(0, 101, 5)]).collect()
    assert len({r.tp + r.fn for r in rows}) == 1
    recalls = [r.recall for r in rows]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    assert rows[0].tp + rows[0].fn == 4  # labels 1 only; the NaN-scored positive counts as missed


def test_false_positives_and_negatives(spark):
    df = scored(spark, [1, 0, 0, 1], [95, 10, 85, 40])
    fp = metrics.false_positives(df, 80).collect()
    fn = metrics.false_negatives(df, 80).collect()
    assert [r.user_id for r in fp] == ["u2"] and [r.user_id for r in fn] == ["u3"]


def test_score_buckets(spark):
    df = scored(spark, [0, 1, 0, 1, 1], [5, 25, 45, 85, 100])
    rows = metrics.score_buckets(df, 20, 80).collect()
    assert [r.score_bucket_start for r in rows] == [0.0, 20.0, 40.0, 80.0]
    assert [r.row_count for r in rows] == [1, 1, 1, 2]
    assert [r.false_negative_count for r in rows] == [0, 1, 0, 0]


def test_calibration(spark):
    df = scored(spark, [0, 1, 1, 1], [10, 30, 70, 90])
    rows = metrics.calibration(df, 50).collect()
    assert [r.positive_rate for r in rows] == [0.5, 1.0]
    assert [r.average_score_probability for r in rows] == [0.2, 0.8]
    with pytest.raises(ValueError):
        metrics.calibration(df, 30)


def test_window_metrics_are_tumbling_from_the_epoch(spark):
    a = dt.datetime(2026, 5, 1, 12, tzinfo=UTC)
    b = dt.datetime(2026, 5, 8, 12, tzinfo=UTC)
    df = scored(spark, [1, 0, 1, 0], [90, 70, 40, 30], [a, a, b, b])
    rows = metrics.window_metrics(df, 80).collect()
    assert [(r.tp, r.fn) for r in rows] == [(1, 0), (0, 1)]
    assert [r.precision for r in rows] == [1.0, 0.0]
    assert all(r.window_start.weekday() == 3 for r in rows)  # Thursday


FEATURE_ROW = {
    "user_id": "u", "as_of_time": dt.datetime(2026, 5, 1, tzinfo=UTC), "label_value": 0,
    "account_age_minutes": 50, "contacts_24h": 88, "messages_1h": 68, "profile_updates_24h": 0,
    "device_count_24h": 0, "failed_login_count_24h": 0, "login_country_changes_24h": 0, "password_reset_24h": 0,
    "recipient_block_rate_24h": 0.0, "message_link_ratio_1h": 0.0, "plan": "free",
}


def feature_rows(spark, changes):
    rows = []
    for ch in changes:
        row = dict(FEATURE_ROW)
        row.update(ch)
        rows.append(tuple(row[c] for c in schemas.LABELED_FEATURE_COLUMNS))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEATURE_ROWS.fields
                    if f.name in schemas.LABELED_FEATURE_COLUMNS)
    return spark.createDataFrame(rows, ddl)


def test_negative_exclusion_reason_order(spark):
    df = feature_rows(spark, [
        {},
        {"label_value": None},
        {"account_age_minutes": 5000, "contacts_24h": 0, "messages_1h": 0},
        {"account_age_minutes": 5000, "contacts_24h": 0, "messages_1h": 0, "recipient_block_rate_24h": float("nan")},
        {"account_age_minutes": 5000, "contacts_24h": 0, "messages_1h": 0, "failed_login_count_24h": 5,
         "recipient_block_rate_24h": 0.25},
    ])
    rows = sampling.annotate_negative_candidates(df).collect()
    assert [r.negative_exclusion_reason for r in rows] == [
        "high_message_volume", "positive_label", "selected_candidate", "selected_candidate", "high_block_rate",
    ]
    assert [r.negative_candidate for r in rows] == [False, False, True, True, False]


def test_missing_columns_are_named_in_contract_order(spark):
    df = feature_rows(spark, [{}]).drop("plan", "user_id", "contacts_24h")
    with pytest.raises(ContractError, match="user_id, contacts_24h, plan"):
        require_columns(df)


def test_score_contract_bounds(spark):
    df = spark.createDataFrame([(s,) for s in [0.0, 100.0, 101.0, -0.1, float("nan"), None]], "risk_score double")
    assert sorted(str(r.risk_score) for r in score_violations(df).collect()) == ["-0.1", "101.0", "None", "nan"]


def test_decisions_and_reasons(spark):
    df = spark.createDataFrame([(42.0,), (88.0,), (98.0,), (79.999999,)], "risk_score double")
    rows = triage.decide(df).collect()
    assert [(r.decision, r.candidate_priority) for r in rows] == [
        ("no_action", None), ("action_candidate", "standard"), ("action_candidate", "high"), ("no_action", None),
    ]
    assert rows[2].decision_reason == "risk_score >= high_priority_threshold (98.0 >= 95.0)"
    assert rows[1].decision_reason == "risk_score >= candidate_threshold (88.0 >= 80.0)"
    assert rows[0].decision_reason == "risk_score < candidate_threshold (42.0 < 80.0)"
    with pytest.raises(ValueError):
        triage.DecisionPolicy(candidate_threshold=96, high_priority_threshold=95)


CANDIDATE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ACTION_CANDIDATES.fields)


def candidate(cid, user, score, priority, status, created=None):
    created = created or dt.datetime(2026, 5, 1, tzinfo=UTC)
    return (cid, "s" + cid, user, created, score, "action_candidate", "r", "decision_policy_v001", priority,
            "rule_based", "v", "f", status, created, "run")


def test_review_queue_order_and_filters(spark):
    df = spark.createDataFrame([
        candidate("c1", "a", 91.0, "standard", "open"),
        candidate("c2", "b", 96.0, "high", "open"),
        candidate("c3", "c", 99.0, "high", "processed"),
    ], CANDIDATE_DDL)
    queue = triage.review_queue(df).collect()
    assert [(r.risk_score, r.queue_position) for r in queue] == [(96.0, 1), (91.0, 2)]
    assert queue[0].review_link == "https://review.example.local/users/b"
    everything = triage.review_queue(df, status=None, base_url="https://x.test/u//").collect()
    assert [r.risk_score for r in everything] == [99.0, 96.0, 91.0]
    assert everything[0].review_link == "https://x.test/u/c"
    top = triage.review_queue_top_k(df, 1).collect()
    assert [(r.queue_position, r.user_id) for r in top] == [(1, "b")]


def test_supersede_keeps_newest_open_and_is_idempotent(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    df = spark.createDataFrame([
        candidate("c1", "a", 90.0, "standard", "open", t),
        candidate("c2", "a", 85.0, "standard", "open", t + dt.timedelta(hours=1)),
        candidate("c3", "a", 99.0, "high", "processed", t + dt.timedelta(hours=2)),
        candidate("c4", "b", 90.0, "standard", "open", t),
        candidate("c5", "b", 90.0, "standard", "open", t),
    ], CANDIDATE_DDL)
    once = triage.supersede_open(df)
    status = {r.action_candidate_id: r.candidate_status for r in once.collect()}
    assert status == {"c1": "superseded", "c2": "open", "c3": "processed", "c4": "superseded", "c5": "open"}
    twice = {r.action_candidate_id: r.candidate_status for r in triage.supersede_open(once).collect()}
    assert twice == status


def test_latest_per_key_merge_is_idempotent(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SCORE_RESULTS.fields)
    rows = [
        ("s1", "u", t, 10.0, "rule_based", "v1", "f", t, "r1"),
        ("s2", "u", t, 20.0, "rule_based", "v1", "f", t + dt.timedelta(hours=1), "r2"),
        ("s3", "u", t, 30.0, "rule_based", "v1", "f", t + dt.timedelta(hours=1), "r2"),
        ("s3", "u", t, 30.0, "rule_based", "v1", "f", t + dt.timedelta(hours=1), "r2"),
    ]
    df = spark.createDataFrame(rows, ddl)
    first = triage.merge_latest(None, df)
    again = triage.merge_latest(first, df)
    assert [r.score_result_id for r in first.collect()] == ["s3"]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_positions_follow_the_global_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), F.col("id").alias("k"))
    rows = with_position(df, [F.col("v").desc(), F.col("k")], "pos", partitions=7).collect()
    assert [r.pos for r in rows] == list(range(1, 501))
    assert [r.v for r in rows] == sorted((r.v for r in rows), reverse=True)


def test_long_threshold_lists_agree_with_short_ones(spark):
    df = scored(spark, [1, 0, 1, 1, 0, 1, None, 0, 1], [95, 85, 40, float("nan"), 10, 100, 99, 80, None])
    long_list = [float(t) for t in range(100, -1, -1)] + [50.0, 50.0]
    long_rows = metrics.confusion_sweep(df, long_list).collect()
    assert [r.threshold for r in long_rows] == long_list
    for r in long_rows:
        short = metrics.confusion_sweep(df, [r.threshold]).first()
        assert tuple(short) == tuple(r)
    empty = metrics.confusion_sweep(df.filter("false"), long_list).collect()
    assert len(empty) == len(long_list) and all(r.tp == 0 and r.fn == 0 for r in empty)
    by = metrics.confusion_sweep(df.withColumn("g", F.col("label_value") % 2), long_list, by=["g"],
                                 extra_counts={"n": F.lit(True)}).collect()
    assert {r.g for r in by} == {0, 1} and len(by) == 2 * len(long_list)


def test_current_review_labels(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    later = t + dt.timedelta(days=1)
    rows = [
        ("a1", "flip", t, 1), ("a2", "flip", later, 0),                   # reversed to clean
        ("b1", "split", t, 0), ("b2", "split", later, 0), ("b3", "split", later, 1),  # disagree at the end
        ("c1", "steady", t, 1), ("c2", "steady", later, 1),               # same verdict twice
        ("d1", "once", t, 0),                                             # a single verdict
        ("e1", "tie", t, 0), ("e2", "tie", t, 1),                         # one instant, two verdicts
    ]
    labels = spark.createDataFrame(rows, "event_id string, user_id string, label_time timestamp, label_value int")
    out = {r.user_id: r for r in current_review_labels(labels).collect()}
    assert (out["flip"].label_value, out["flip"].reversed, out["flip"].verdict_count) == (0, True, 2)
    assert (out["split"].label_value, out["split"].reversed, out["split"].verdict_count) == (None, True, 3)
    assert (out["steady"].label_value, out["steady"].reversed) == (1, False)
    assert (out["once"].label_value, out["once"].reversed, out["once"].verdict_count) == (0, False, 1)
    assert (out["tie"].label_value, out["tie"].reversed) == (None, False)


def test_dry_run_skip_reasons(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    run = dt.datetime(2026, 6, 1, tzinfo=UTC)
    cands = spark.createDataFrame([
        candidate("c1", "ok", 90.0, "standard", "open", t),
        candidate("c2", "acted", 97.0, "high", "open", t),
        candidate("c3", "gone", 91.0, "standard", "open", t),
        candidate("c4", "twice", 92.0, "standard", "open", t),
        candidate("c5", "twice", 93.0, "standard", "open", t + dt.timedelta(hours=1)),
        candidate("c6", "done", 99.0, "high", "processed", t),
    ], CANDIDATE_DDL)
    snaps = spark.createDataFrame(
        [(u, t - dt.timedelta(days=30), "active", "free", 1, 1, 80) for u in ("ok", "acted", "twice", "done")]
        + [("gone", t - dt.timedelta(days=30), "active", "free", 1, 1, 80),
           ("gone", t + dt.timedelta(days=3), "suspended", "free", 1, 1, 80)],
        "user_id string, snapshot_time timestamp, account_status string, plan string, email_verified int, "
        "phone_verified int, profile_completeness int",
    )
    actions = spark.createDataFrame(
        [("a1", "acted", t + dt.timedelta(days=1), "human", "human_suspend_abuse", None),
         ("a2", "ok", t - dt.timedelta(days=1), "human", "human_review_clean", None),     # before the score
         ("a3", "ok", run + dt.timedelta(days=1), "human", "human_review_clean", None)],  # after the run
        "event_id string, user_id string, action_time timestamp, actor_type string, action_name string, "
        "reason_code string",
    )
    out = {r.action_candidate_id: r for r in dry_run(cands, snaps, actions, run).collect()}
    assert set(out) == {"c1", "c2", "c3", "c4", "c5"}
    assert (out["c1"].would_execute, out["c1"].skip_reason, out["c1"].planned_action) == (True, None, "send_to_review")
    assert (out["c2"].skip_reason, out["c2"].planned_action) == ("already_handled", "suspend_account")
    assert out["c3"].skip_reason == "account_not_active"
    assert out["c4"].skip_reason == "superseded_by_newer_candidate" and out["c5"].would_execute


def test_scoring_target_selection(spark):
    run = dt.datetime(2026, 5, 15, tzinfo=UTC)

    def hours(h):
        return run - dt.timedelta(hours=h)

    accounts = spark.createDataFrame(
        [("new", hours(2)), ("busy", hours(24 * 30)), ("quiet", hours(24 * 30)), ("handled", hours(3)),
         ("locked", hours(2)), ("future", run + dt.timedelta(hours=1))],
        "user_id string, created_at timestamp",
    )
    snaps = spark.createDataFrame(
        [(u, hours(48) if u not in ("new", "handled", "locked") else hours(2), "active") for u in
         ("new", "busy", "quiet", "handled", "future")] + [("locked", hours(1), "locked")],
        "user_id string, snapshot_time timestamp, account_status string",
    ).selectExpr("*", "'free' AS plan", "1 AS email_verified", "1 AS phone_verified", "50 AS profile_completeness")
    events = spark.createDataFrame(
        [("busy", hours(5)), ("quiet", hours(25)), ("new", hours(1))], "user_id string, event_time timestamp"
    )
    actions = spark.createDataFrame([("handled", hours(1))], "user_id string, action_time timestamp")
    out = {r.user_id: r.selection_reason for r in select_scoring_targets(accounts, snaps, events, actions, run).collect()}
    assert out == {"new": "new_account", "busy": "recent_activity"}


def test_custom_scorers_see_only_features(spark):
    df = feature_rows(spark, [{}, {"contacts_24h": 5, "plan": "paid"}])
    fair = add_risk_score(df, lambda: F.col("contacts_24h") * 2).collect()
    assert [r.risk_score for r in fair] == [176.0, 10.0]
    with pytest.raises(AnalysisException):
        add_risk_score(df, lambda: F.col("label_value") * 100)
    def pandas_scorer(frame):
        assert "label_value" not in frame.columns
        return frame["contacts_24h"] * 1.0

    out = add_risk_score(df, PandasScorer(pandas_scorer)).collect()
    assert [r.risk_score for r in out] == [88.0, 5.0]
