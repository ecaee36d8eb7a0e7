"""Operational jobs: the score log, decisions, candidate log, review queue and
the tables kept from them.

Jobs that write take their output folder from the session's shared folder
(``spark.checkpoint.dir``) unless given one, write there, and return what
they wrote, read back, as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import stable_id
from riskloom.functions.rules import BASELINE, RuleSet
from riskloom.operators import contracts, ingest, triage
from riskloom.operators.capacity import review_schedule
from riskloom.operators.metrics import DEFAULT_THRESHOLDS
from riskloom.operators.scoring import BASELINE_SOURCE, ScoreSource, Scorer, score_column
from riskloom.plans import evaluation
from riskloom.session import join_path, new_job_dir
from riskloom.sources import keyed, runlog, schemas
from riskloom.sources.folders import read_folders
from riskloom.sources.tables import read_table

FEATURE_VERSION = "feature_v001"
DEFAULT_RUN_TIME = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---- score contract and decisions -------------------------------------------

SCORE_CONTRACT_COLUMNS = ["score_result_id", "user_id", "risk_score", "score_version", "run_id"]


def score_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score-log rows whose score is null, NaN or outside [0, 100]."""
    return contracts.score_violations(_t(spark, base_dir, "score_results")).select(*SCORE_CONTRACT_COLUMNS)


DECIDE_COLUMNS = [
    "score_result_id", "user_id", "risk_score", "decision", "decision_reason", "decision_policy_version",
    "candidate_priority",
]


def decide(spark: SparkSession, base_dir: str, policy: triage.DecisionPolicy = triage.DEFAULT_POLICY) -> DataFrame:
    """The decision policy applied to every in-range score (rejects set aside)."""
    valid, _rejects = runlog.split_in_range(_t(spark, base_dir, "score_results"))
    return triage.decide(valid, policy).select(*DECIDE_COLUMNS)


# ---- run logs --------------------------------------------------------------

SCORE_LOG_COLUMNS = schemas.SCORE_RESULTS.fieldNames()


def write_score_log(spark: SparkSession, scores: DataFrame, root: str) -> list:
    """Write a score log (one run per run_id) with its manifests."""
    return runlog.write_runs(spark, scores.select(*SCORE_LOG_COLUMNS), root, "score_results", time_col="scored_at")


def run_log_write(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write every run of the score log as an immutable folder and return the
    written rows read back, with ``dt`` and ``hour``."""
    root = root or new_job_dir(spark, "score-log")
    write_score_log(spark, _t(spark, base_dir, "score_results"), root)
    return runlog.read_runs(spark, root, "score_results", schemas.SCORE_RESULTS)


def run_log_manifest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the score log and return its completion markers."""
    root = root or new_job_dir(spark, "score-log")
    write_score_log(spark, _t(spark, base_dir, "score_results"), root)
    return runlog.read_manifests(spark, root, "score_results")


def completed_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score-log rows of completed runs with in-range scores."""
    done = runlog.completed_score_rows(_t(spark, base_dir, "score_results"), _t(spark, base_dir, "log_manifests"))
    valid, _rejects = runlog.split_in_range(done)
    return valid


def run_log_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score log of completed runs, out-of-range scores set aside."""
    return completed_scores(spark, base_dir).select(*SCORE_LOG_COLUMNS)


def run_log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of completed runs set aside for a missing, NaN or out-of-range score."""
    done = runlog.completed_score_rows(_t(spark, base_dir, "score_results"), _t(spark, base_dir, "log_manifests"))
    return runlog.split_in_range(done)[1]


# ---- batch scoring and the candidate log -----------------------------------

SCORE_RESULT_COLUMNS = schemas.SCORE_RESULT_COLUMNS


def score_results(
    features: DataFrame,
    run_id: str,
    scored_at,
    scorer: Scorer = BASELINE,
    source: ScoreSource = BASELINE_SOURCE,
    feature_version: str = FEATURE_VERSION,
) -> tuple[DataFrame, DataFrame]:
    """(score results, rejected rows) for unlabeled feature rows.

    A null key, feature or plan rejects the row; NaN ratios are scored and
    earn nothing. Ids hash the key, versions and run, so reruns agree.
    """
    accepted, rejected = contracts.split_scoring_rejects(features)
    scored = accepted.select(
        stable_id(
            "score", ["user_id", "as_of_time", F.lit(source.version), F.lit(feature_version), F.lit(run_id)]
        ).alias("score_result_id"),
        "user_id",
        "as_of_time",
        score_column(scorer).alias("risk_score"),
        F.lit(source.name).alias("score_source"),
        F.lit(source.version).alias("score_version"),
        F.lit(feature_version).alias("feature_version"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
    )
    return scored, rejected


def score_results_job(
    spark: SparkSession,
    base_dir: str,
    run_id: str = "score_run_0001",
    scored_at=DEFAULT_RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Score the feature rows with the baseline rules and append them to the
    score log as one run with a manifest; returns the run read back."""
    root = root or new_job_dir(spark, "score-log")
    scored, _rejects = score_results(_t(spark, base_dir, "feature_rows"), run_id, scored_at)
    runlog.write_runs(
        spark, scored.withColumn("run_id", F.lit(run_id)), root, "score_results", time_col="scored_at",
        empty_runs=[(run_id, scored_at)],
    )
    return runlog.read_runs(spark, root, "score_results", schemas.SCORE_RESULTS).select(*SCORE_RESULT_COLUMNS)


def action_candidates(
    spark: SparkSession,
    base_dir: str,
    run_id: str = "candidate_run_0001",
    created_at=DEFAULT_RUN_TIME,
    policy: triage.DecisionPolicy = triage.DEFAULT_POLICY,
    root: str | None = None,
    score_log: str | None = None,
) -> DataFrame:
    """Candidates for completed, in-range scores the policy selects, written
    as one immutable run with a manifest and returned read back. The scores
    are those of the stored table, or of the log that ``score_results_job``
    wrote below ``score_log``."""
    root = root or new_job_dir(spark, "candidate-log")
    if score_log:
        scores, _rejects = runlog.split_in_range(runlog.read_runs(spark, score_log, "score_results", schemas.SCORE_RESULTS))
    else:
        scores = completed_scores(spark, base_dir)
    cands = triage.build_candidates(scores, run_id, created_at, policy)
    runlog.write_runs(
        spark, cands.withColumn("run_id", F.lit(run_id)), root, "action_candidates", time_col="created_at",
        empty_runs=[(run_id, created_at)],
    )
    back = runlog.read_runs(spark, root, "action_candidates", schemas.ACTION_CANDIDATES)
    return back.select(*triage.CANDIDATE_COLUMNS)


def review_queue(spark: SparkSession, base_dir: str, base_url: str = triage.DEFAULT_REVIEW_BASE_URL) -> DataFrame:
    """Open action candidates in review order with links and positions."""
    return triage.review_queue(_t(spark, base_dir, "action_candidates"), base_url=base_url)


QUEUE_FROM_LOG_COLUMNS = ["queue_position", *[c for c in schemas.ACTION_CANDIDATES.fieldNames()], "review_link"]


def review_queue_from_log(spark: SparkSession, log: str, decision: str | None = triage.ACTION_CANDIDATE, status: str | None = triage.OPEN,
                          base_url: str = triage.DEFAULT_REVIEW_BASE_URL) -> DataFrame:
    """One review queue over the candidates of all completed runs in a candidate
    log, as ``action_candidates`` writes it below ``log``. ``decision`` and
    ``status`` select candidates; None keeps all."""
    logged = runlog.read_runs(spark, log, "action_candidates", schemas.ACTION_CANDIDATES)
    queue = triage.review_queue(logged, decision=decision, status=status, base_url=base_url, keep=["run_id"])
    return queue.select(*QUEUE_FROM_LOG_COLUMNS)


def review_queue_top_k(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The first k entries of the review queue."""
    return triage.review_queue_top_k(_t(spark, base_dir, "action_candidates"), k)


SCHEDULE_COLUMNS = ["action_candidate_id", "user_id", "arrival_date", "review_date", "day_position", "waiting_days"]


def review_capacity_schedule(spark: SparkSession, base_dir: str, capacity: int = 10) -> DataFrame:
    """When each candidate would be reviewed if reviewers took ``capacity`` a day
    in queue order, as if none had been reviewed yet: how long cases wait, and how
    the backlog grows. Candidates of any status count; they arrive on the day of
    their creation."""
    cases = _t(spark, base_dir, "action_candidates").where(F.col("decision") == triage.ACTION_CANDIDATE)
    return review_schedule(cases, triage.queue_order(), F.to_date("created_at"), capacity).select(*SCHEDULE_COLUMNS)


def candidate_supersede(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Update the candidate table under ``root``, keyed by
    ``action_candidate_id``: the stored candidates replace or join its rows, and
    one open candidate per account stays open. A candidate that this job closed
    stays closed while it arrives as open, so a repeated run changes nothing."""
    root = root or new_job_dir(spark, "candidates")
    arrived = _t(spark, base_dir, "action_candidates").withColumn("logged_status", F.col("candidate_status"))
    table = keyed.upsert(spark, join_path(root, "action_candidates"), arrived, ["user_id"], triage.merge_candidates)
    return table.select("action_candidate_id", "user_id", "created_at", "candidate_status")


def latest_score_per_key(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Update the current-score table under ``root`` from completed runs: the
    latest valid score per (account, time, scorer version). A later run replaces
    older scores, and a repeated run changes nothing."""
    root = root or new_job_dir(spark, "current-scores")
    rows = completed_scores(spark, base_dir).select(*SCORE_LOG_COLUMNS)
    table = keyed.upsert(spark, join_path(root, "current_scores"), rows, triage.SCORE_KEY, triage.merge_latest)
    return table.select(*SCORE_LOG_COLUMNS)


# ---- behaviour-log landing ------------------------------------------------

def read_landed(spark: SparkSession, table: str, quality: str = ingest.CLEAN) -> DataFrame:
    """One quality part of a landed event table, keeping ``event_date``."""
    return read_folders(spark, table, [f"quality={quality}"], ingest.LANDED).drop("quality")


def behavior_log_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land the behaviour log: one row per event id, partitioned by quality
    and event date in one write, so unparsable properties sit apart under
    ``quality=quarantine``. Returns the clean table."""
    root = root or new_job_dir(spark, "events")
    table = join_path(root, "events")
    landed = ingest.land_events(_t(spark, base_dir, "behavior_logs"))
    landed.write.mode("errorifexists").partitionBy("quality", "event_date").parquet(table)
    return read_landed(spark, table).select(*ingest.EVENT_COLUMNS, "event_date")


# ---- evaluation history ---------------------------------------------------

HISTORY_COLUMNS = ["run_id", "evaluated_at", "threshold", "precision", "recall", "tp", "fp", "fn", "score_source",
                   "score_version"]


def append_evaluation_run(
    spark: SparkSession,
    sweep: DataFrame,
    root: str,
    run_id: str,
    evaluated_at,
) -> DataFrame:
    """Append a sweep as run ``run_id`` of the evaluation history; an existing
    run id fails. Returns the whole history."""
    path = join_path(root, "evaluation_runs")
    if runlog.path_exists(spark, join_path(path, f"run_id={runlog.partition_text(spark, run_id)}")):
        raise runlog.RunExistsError(f"evaluation run already recorded: {run_id}")
    runlog.claim(spark, root, "evaluation_runs", run_id)
    rows = sweep.select(F.lit(run_id).alias("run_id"), F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"), "*")
    rows.write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*HISTORY_COLUMNS)


def evaluation_run_history(
    spark: SparkSession,
    base_dir: str,
    run_id: str = "eval_run_0001",
    evaluated_at=DEFAULT_RUN_TIME,
    scorer: RuleSet = BASELINE,
    source: ScoreSource = BASELINE_SOURCE,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    root: str | None = None,
) -> DataFrame:
    """Evaluate a scorer and append the sweep to the evaluation history."""
    root = root or new_job_dir(spark, "evaluations")
    _scored, sweep = evaluation.evaluate_scorer_outputs(
        evaluation.feature_rows(spark, base_dir), scorer, source, thresholds
    )
    return append_evaluation_run(spark, sweep, root, run_id, evaluated_at)
