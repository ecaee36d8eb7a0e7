"""Scheduled jobs from the raw tables: screening accounts, which gives a score log,
action candidates and a review queue for one run time, and evaluating the rule
sets on what humans have confirmed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rules import RULE_SETS
from riskloom.operators import features, metrics, scoring, triage
from riskloom.plans import operations
from riskloom.plans.features import labeled_feature_rows
from riskloom.plans.selection import DEFAULT_RUN_TIME, scoring_target_selection
from riskloom.session import join_path, materialize, new_job_dir
from riskloom.sources import runlog, schemas
from riskloom.sources.tables import read_table


def scheduled_screening_run(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME, run_id: str = "screening_run_0001",
                            root: str | None = None) -> DataFrame:
    """Score the accounts selected at ``run_time`` and decide on each.

    Writes below ``root``: the scores and the candidates built from them, each as
    one immutable run; ``review_queue``, the new candidates in review order; and
    ``unscored``, selected accounts without a feature row. Returns the decision on
    each scored account. An existing ``run_id`` fails and changes nothing, whatever
    its run time was.
    """
    root = root or new_job_dir(spark, "screening")
    chosen = materialize(scoring_target_selection(spark, folder, run_time))
    tables = [read_table(spark, folder, n) for n in ("accounts", "account_profiles", "status_snapshots", "behavior_logs")]
    rows = features.snapshot_feature_rows(chosen.withColumn("target_source", F.lit("scheduled_run")), *tables)
    scored, _rejected = operations.score_results(rows, run_id, run_time)
    run = F.lit(run_id).alias("run_id")

    def write_run(new: DataFrame, dataset: str, time: str, schema) -> DataFrame:
        runlog.write_runs(
            spark, new.select("*", run), root, dataset, time_col=time, empty_runs=[(run_id, run_time)], claimed=True
        )
        return runlog.read_runs(spark, root, dataset, schema).filter(F.col("run_id") == run_id)

    runlog.claim_runs(spark, root, [("score_results", run_id), ("action_candidates", run_id)])
    scores = write_run(scored, "score_results", "scored_at", schemas.SCORE_RESULTS)
    candidates = triage.build_candidates(scores, run_id, run_time)
    candidates = write_run(candidates, "action_candidates", "created_at", schemas.ACTION_CANDIDATES)
    reports = {
        "review_queue": triage.review_queue(candidates),
        "unscored": chosen.join(scores, "user_id", "left_anti"),
    }
    for name, report in reports.items():
        # A folder for each run, so that an empty report has columns too.
        report.drop("run_id").write.parquet(join_path(root, name, f"run_id={runlog.partition_text(spark, run_id)}"))
    decided = triage.decide(scores).join(chosen.select("user_id", "selection_reason"), "user_id")
    return decided.select(
        "user_id", "as_of_time", "selection_reason", "risk_score", "decision", "decision_reason", "candidate_priority"
    )


def scheduled_evaluation_run(spark: SparkSession, folder: str, run_id: str = "evaluation_run_0001",
                             evaluated_at=operations.DEFAULT_RUN_TIME, root: str | None = None) -> DataFrame:
    """Build the labeled feature rows, sweep thresholds for each rule set and
    seven-day window over them, and write the results below ``root`` as one
    immutable run. An existing ``run_id`` fails and changes nothing. Returns the
    run read back."""
    root = root or new_job_dir(spark, "evaluation-results")
    versions = {rules.version: rules for rules in RULE_SETS.values()}
    scored = scoring.long_scores(labeled_feature_rows(spark, folder), versions).withColumnRenamed("scorer", "score_version")
    scored = scored.withColumn("window", F.window("as_of_time", "7 days"))
    counts = {"row_count": F.lit(True), "positive_count": F.col("label_value") == 1}
    sweeps = metrics.confusion_sweep(scored, by=["window", "score_version"], extra_counts=counts)
    sweeps = sweeps.select("*", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), F.lit(run_id).alias("run_id"))
    rows = sweeps.select(*schemas.EVALUATION_RESULTS.fieldNames(), F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"))
    runlog.write_runs(spark, rows, root, "evaluation_results", time_col="evaluated_at", empty_runs=[(run_id, evaluated_at)])
    back = runlog.read_runs(spark, root, "evaluation_results", schemas.EVALUATION_RESULTS)
    return back.filter(F.col("run_id") == run_id).select(*schemas.EVALUATION_RESULTS.fieldNames())
