"""From scores to follow-up: the decision policy, action candidates, the
review queue and the upkeep of candidate and current-score tables.

Everything is a projection or a keyed aggregation: deciding a score never
looks at other rows, so decisions stream as well as they batch; the queue
order is a distributed sort; keeping one open candidate per account and one
current score per key are map-side-combined aggregations joined back by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.columns import nan_to_null, stable_id
from riskloom.functions.ordering import with_position

ACTION_CANDIDATE, NO_ACTION = "action_candidate", "no_action"
HIGH, STANDARD = "high", "standard"
OPEN, SUPERSEDED = "open", "superseded"
DEFAULT_REVIEW_BASE_URL = "https://review.example.local/users"


@dataclass(frozen=True)
class DecisionPolicy:
    """Score >= high threshold: high-priority candidate; >= candidate
    threshold: standard candidate; else no action."""

    candidate_threshold: float = 80.0
    high_priority_threshold: float = 95.0
    version: str = "decision_policy_v001"

    def __post_init__(self):
        if not (0 <= self.candidate_threshold <= 100 and 0 <= self.high_priority_threshold <= 100):
            raise ValueError("policy thresholds must lie in [0, 100]")
        if self.candidate_threshold > self.high_priority_threshold:
            raise ValueError("candidate_threshold must not exceed high_priority_threshold")

    def columns(self, score: str = "risk_score") -> dict[str, Column]:
        s = F.col(score)
        shown = F.format_string("%.1f", s)
        high = s >= F.lit(float(self.high_priority_threshold))
        cand = s >= F.lit(float(self.candidate_threshold))
        hi_t, c_t = f"{float(self.high_priority_threshold):.1f}", f"{float(self.candidate_threshold):.1f}"
        return {
            "decision": F.when(cand, F.lit(ACTION_CANDIDATE)).otherwise(F.lit(NO_ACTION)),
            "decision_reason": F.when(
                high, F.concat(F.lit("risk_score >= high_priority_threshold ("), shown, F.lit(f" >= {hi_t})"))
            )
            .when(cand, F.concat(F.lit("risk_score >= candidate_threshold ("), shown, F.lit(f" >= {c_t})")))
            .otherwise(F.concat(F.lit("risk_score < candidate_threshold ("), shown, F.lit(f" < {c_t})"))),
            "decision_policy_version": F.lit(self.version),
            "candidate_priority": F.when(high, F.lit(HIGH)).when(cand, F.lit(STANDARD)),
        }


DEFAULT_POLICY = DecisionPolicy()


def decide(scores: DataFrame, policy: DecisionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every score row with the four decision columns appended. Scores must be
    in range (callers set rejects aside first)."""
    return scores.withColumns(policy.columns())


CANDIDATE_COLUMNS = [
    "action_candidate_id", "score_result_id", "user_id", "as_of_time", "risk_score", "decision",
    "decision_reason", "decision_policy_version", "candidate_priority", "score_source", "score_version",
    "feature_version", "candidate_status", "created_at",
]


def candidate_id(run_id: str | Column, policy_version: str | Column = "decision_policy_version") -> Column:
    """``cand_<32 hex>`` from score id, policy version and run: reruns agree."""
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    return stable_id("cand", ["score_result_id", F.col(policy_version) if isinstance(policy_version, str) else policy_version, run])


def build_candidates(scores: DataFrame, run_id: str, created_at, policy: DecisionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Candidates for the scores the policy selects; one per selected score
    row, no merging per account."""
    decided = decide(scores, policy).filter(F.col("decision") == ACTION_CANDIDATE)
    return decided.select(
        candidate_id(run_id).alias("action_candidate_id"),
        "score_result_id", "user_id", "as_of_time", "risk_score", "decision", "decision_reason",
        "decision_policy_version", "candidate_priority", "score_source", "score_version", "feature_version",
        F.lit(OPEN).alias("candidate_status"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def priority_rank(priority: str = "candidate_priority") -> Column:
    return F.when(F.col(priority) == HIGH, 0).when(F.col(priority) == STANDARD, 1).otherwise(99)


def queue_order() -> list[Column]:
    """Priority rank, then score descending (NaN last), user id, candidate id."""
    return [
        priority_rank().asc(),
        nan_to_null("risk_score").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("action_candidate_id").asc_nulls_last(),
    ]


def review_link(base_url: str = DEFAULT_REVIEW_BASE_URL, user: str = "user_id") -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), F.col(user))


def _queue_rows(candidates: DataFrame, decision: str | None, status: str | None, base_url: str) -> DataFrame:
    rows = candidates
    if decision is not None:
        rows = rows.filter(F.col("decision") == decision)
    if status is not None:
        rows = rows.filter(F.col("candidate_status") == status)
    return rows.withColumn("review_link", review_link(base_url))


def review_queue(
    candidates: DataFrame,
    *,
    decision: str | None = ACTION_CANDIDATE,
    status: str | None = OPEN,
    base_url: str = DEFAULT_REVIEW_BASE_URL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Open candidates in queue order with a review link and a 1-based
    ``queue_position``; the numbering is a distributed sort, not a one-task window.
    ``keep`` names further columns to keep."""
    rows = _queue_rows(candidates, decision, status, base_url)
    out = with_position(rows, queue_order(), "queue_position")
    cols = [c for c in CANDIDATE_COLUMNS if c != "created_at"] + ["review_link", "queue_position", "created_at"]
    return out.select(*cols, *keep)


TOP_K_COLUMNS = [
    "queue_position", "user_id", "risk_score", "candidate_priority", "decision", "candidate_status",
    "decision_reason", "review_link",
]


def review_queue_top_k(candidates: DataFrame, k: int = 20, *, base_url: str = DEFAULT_REVIEW_BASE_URL) -> DataFrame:
    """The first ``k`` queue entries: a top-k (each task keeps its best k),
    then positions over those k rows only."""
    if k < 0:
        raise ValueError("k must not be negative")
    rows = _queue_rows(candidates, ACTION_CANDIDATE, OPEN, base_url).withColumn("__rank", priority_rank())
    order = [F.col("__rank").asc(), *queue_order()[1:]]
    top = rows.orderBy(*order).limit(k)
    positioned = top.withColumn("queue_position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return positioned.select(*TOP_K_COLUMNS).orderBy("queue_position")


def supersede_open(candidates: DataFrame) -> DataFrame:
    """Keep one open candidate per account: the latest ``created_at`` (ties:
    greatest id) stays open, older open ones become ``superseded``. Other
    statuses are kept. Idempotent.

    The newest open candidate per account is a map-side-combined max, joined
    back on the account; adaptive execution splits a hot account's rows on
    the large side of that join.
    """
    is_open = F.col("candidate_status") == OPEN
    newest = (
        candidates.filter(is_open)
        .groupBy("user_id")
        .agg(F.max(F.struct("created_at", "action_candidate_id")).alias("__newest"))
    )
    joined = candidates.join(newest, "user_id", "left")
    keep = (F.col("__newest.created_at").eqNullSafe(F.col("created_at"))) & (
        F.col("__newest.action_candidate_id") == F.col("action_candidate_id")
    )
    status = F.when(is_open & ~F.coalesce(keep, F.lit(False)), F.lit(SUPERSEDED)).otherwise(F.col("candidate_status"))
    return joined.withColumn("candidate_status", status).select(*candidates.columns)


def merge_candidates(current: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """Upsert ``arrived`` into a candidate table and supersede older open ones.
    ``logged_status`` keeps the status that a candidate arrived with: one that was
    only superseded here, and arrives as open again, stays superseded."""
    if current is None:
        return supersede_open(arrived)
    old = current.select("action_candidate_id", F.struct("candidate_status", "logged_status").alias("__old"))
    closed_here = (F.col("__old.candidate_status") == SUPERSEDED) & (F.col("__old.logged_status") == OPEN)
    status = F.when(closed_here & (F.col("candidate_status") == OPEN), F.lit(SUPERSEDED)).otherwise(F.col("candidate_status"))
    merged = arrived.join(old, "action_candidate_id", "left").withColumn("candidate_status", status).select(*arrived.columns)
    kept = current.join(arrived, "action_candidate_id", "left_anti")
    return supersede_open(merged.unionByName(kept))


SCORE_KEY = ["user_id", "as_of_time", "score_version"]


def latest_per_key(scores: DataFrame, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """One row per key: the latest ``scored_at``, ties by the greatest
    ``score_result_id``. A max over a struct, so Spark combines map-side and a
    hot key never gathers its rows in one task."""
    rest = [c for c in scores.columns if c not in key and c not in ("scored_at", "score_result_id")]
    best = scores.groupBy(*key).agg(F.max(F.struct("scored_at", "score_result_id", *rest)).alias("__b"))
    return best.select(*key, *[F.col(f"__b.{c}").alias(c) for c in ["scored_at", "score_result_id", *rest]]).select(
        *scores.columns
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """Upsert ``incoming`` into a current-score table: the union reduced to the
    latest row per key. Merging the same rows again changes nothing."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(rows, key)
