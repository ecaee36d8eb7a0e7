"""Checks on executed plans: built-in scorers stay in the JVM, a sweep reads
its table once, the lookback reads the event log once and never pairs rows
through a Cartesian or nested-loop join, and filters reach the Parquet scan."""

from __future__ import annotations

import re

from riskloom.plans import evaluation, features, selection
from tests.conftest import sf_dir

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def final_plan(df) -> str:
    """The adaptive plan as executed (final section only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


def test_sweep_is_one_scan_without_python(spark):
    plan = final_plan(evaluation.threshold_sweep(spark, sf_dir("sf0.01")))
    assert scans_of(plan, "feature_rows") == 1
    assert not any(op in plan for op in PYTHON_EVAL)


def test_long_sweep_is_one_scan(spark):
    plan = final_plan(evaluation.threshold_for_target_precision(spark, sf_dir("sf0.01")))
    assert scans_of(plan, "feature_rows") == 1


def test_rule_scores_have_no_python(spark):
    for job in (evaluation.compare_scores, evaluation.score_reason_codes, evaluation.compare_sweeps):
        plan = final_plan(job(spark, sf_dir("sf0.01")))
        assert not any(op in plan for op in PYTHON_EVAL)


def test_lookback_reads_events_once_and_never_pairs(spark):
    plan = final_plan(features.lookback_event_counts(spark, sf_dir("sf0.01")))
    assert scans_of(plan, "behavior_logs") == 1
    assert not any(op in plan for op in PAIRING)


def test_lookback_reads_only_events_in_a_window_and_gathers_no_values(spark):
    for job in (features.lookback_event_flag, features.lookback_distinct_counts):
        plan = final_plan(job(spark, sf_dir("sf0.01")))
        scan = next(line for line in plan.splitlines() if "behavior_logs.parquet" in line)
        pushed = scan.split("PushedFilters:")[1]
        assert "GreaterThanOrEqual(event_time" in pushed and "event_name" in pushed
        assert "collect_set" not in plan and "collect_list" not in plan


def test_feature_rows_never_pair(spark):
    plan = final_plan(features.snapshot_feature_rows(spark, sf_dir("sf0.01")))
    assert not any(op in plan for op in PAIRING)
    plan_b = final_plan(features.event_feature_rows(spark, sf_dir("sf0.01")))
    assert not any(op in plan_b for op in PAIRING)
    assert scans_of(plan_b, "behavior_logs") == 1


def test_time_filter_reaches_the_scan(spark):
    plan = final_plan(selection.scoring_target_selection(spark, sf_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "behavior_logs.parquet" in line]
    assert scan and all("event_time" in line.split("PushedFilters:")[1] for line in scan)
