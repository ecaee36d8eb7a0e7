"""Structured Streaming jobs.

Each job has a transformation from an input stream to an output stream and a
runner that starts it against the stored tables with an ``availableNow``
trigger, writes an exactly-once file sink with a checkpoint, and returns the
sink's contents. Restarting a job with the same checkpoint resumes where it
stopped: the source offsets and the sink's commit log together make every
input row land once.

* score results: stateless scoring of arriving feature rows, one read of the
  source per micro-batch, with results and rejects written to folders keyed
  by the batch id (a replayed batch overwrites its own folders);
* action candidates: decisions on arriving score results, one for each
  selected score id in whatever order the log arrives;
* behaviour ingest: landing arriving events once per id, in whatever order
  and however late they arrive, bad properties quarantined. Each micro-batch
  leaves out the ids that have landed, so a replayed batch adds nothing twice;
* hourly counts: per-account hourly event counts where an event counts only
  if it arrived before its hour ended plus two hours. A watermark on the end of
  the hour closes it once no such arrival can come, and it is emitted once, in
  append mode. The ids of events are kept until then, to count repeats once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import in_score_range, is_true
from riskloom.operators import ingest, triage
from riskloom.plans.operations import read_landed, score_results
from riskloom.session import join_path, new_job_dir
from riskloom.sources import runlog, schemas
from riskloom.sources.folders import read_folders
from riskloom.sources.tables import read_table, stream_table

NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows without a date
STREAM_RUN_ID = "stream_scoring"
STREAM_CANDIDATE_RUN_ID = "stream_candidates"
# An hour stays open for two hours after its end; at the watermark itself it is closed.
ALLOWED_LATENESS = "2 hours 1 second"


def run_to_sink(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    partition_by: tuple[str, ...] = (),
    output_mode: str = "append",
    name: str | None = None,
):
    """Run ``stream`` to a Parquet sink until the available input is consumed.
    Returns the finished query (its last progress carries the watermark)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start(sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


# ---- transformations ------------------------------------------------------

def score_stream(features: DataFrame, run_id: str = STREAM_RUN_ID) -> tuple[DataFrame, DataFrame]:
    """(score results, rejected rows) of a stream of feature rows; each batch
    is stamped with its processing time."""
    return score_results(features, run_id, F.current_timestamp())


def candidate_stream(
    scores: DataFrame,
    run_id: str = STREAM_CANDIDATE_RUN_ID,
    policy: triage.DecisionPolicy = triage.DEFAULT_POLICY,
) -> DataFrame:
    """One candidate per selected score id, however late a score or its
    redelivery arrives. The ids are kept for good, but only those of selected
    scores, so the state has as many rows as the candidate table."""
    decided = triage.decide(scores.filter(in_score_range()), policy)
    selected = decided.filter(F.col("decision") == triage.ACTION_CANDIDATE).dropDuplicates(["score_result_id"])
    return selected.select(
        triage.candidate_id(run_id).alias("action_candidate_id"),
        "score_result_id", "user_id", "as_of_time", "risk_score", "decision", "decision_reason",
        "decision_policy_version", "candidate_priority",
        F.lit(triage.OPEN).alias("candidate_status"),
        F.current_timestamp().alias("created_at"),
    )


def hourly_counts(events: DataFrame, lateness: str = ALLOWED_LATENESS, grace_hours: int = 2) -> DataFrame:
    """Per (account, UTC hour of event time): distinct events, messages and
    failed logins among events that arrived before the hour's end plus
    ``grace_hours``. Works on a stream (append mode) and on a batch."""
    ends = F.date_trunc("hour", F.col("event_time")) + F.expr("INTERVAL 1 HOUR")
    rows = events.select("event_id", "user_id", "event_name", "ingested_at", ends.alias("hour_end"))
    rows = rows.filter(F.col("ingested_at") < F.col("hour_end") + F.expr(f"INTERVAL {int(grace_hours)} HOURS"))
    if events.isStreaming:
        rows = rows.withWatermark("hour_end", lateness)
    # Copies of an event have the same time, so an id can go when its hour closes.
    counts = rows.dropDuplicates(["event_id", "hour_end"]).groupBy("user_id", "hour_end").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_name").isin("message_sent", "message_sent_with_link")).alias("message_count"),
        F.count_if(is_true(F.col("event_name") == "failed_login")).alias("failed_login_count"),
    )
    start = (F.col("hour_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start")
    return counts.select("user_id", start, "event_count", "message_count", "failed_login_count")


# ---- runners over stored tables -------------------------------------------

SCORE_COLUMNS = [
    "score_result_id", "user_id", "as_of_time", "risk_score", "score_source", "score_version", "feature_version",
    "scored_at",
]
CANDIDATE_COLUMNS = [
    "action_candidate_id", "score_result_id", "user_id", "as_of_time", "risk_score", "decision", "decision_reason",
    "decision_policy_version", "candidate_priority", "candidate_status", "created_at",
]


def score_batches(features: DataFrame, root: str, checkpoint: str, run_id: str = STREAM_RUN_ID):
    """Run stream scoring with one read of the source: each micro-batch is
    scored once and its score results and rejects are written to folders
    keyed by the batch id. A batch replayed after a restart overwrites its own
    folders with the same rows, so every input row lands exactly once."""
    scores_path, rejects_path = join_path(root, "score_results"), join_path(root, "rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            scored, rejected = score_stream(batch, run_id)
            scored.write.mode("overwrite").parquet(join_path(scores_path, f"batch_id={batch_id}"))
            rejected.write.mode("overwrite").parquet(join_path(rejects_path, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    query = (
        features.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def land_event_batches(events: DataFrame, table: str, checkpoint: str):
    """Land a stream of events in ``table``, partitioned by quality and date,
    one row per event id. Micro-batches are compared with the ids in the table,
    not with a state, so no event is too late. Redeliveries have the time of
    the first copy, so only the dates that a batch has events of are read."""
    landed_schema = T.StructType([f for f in ingest.LANDED.fields if f.name in ("event_id", "quality", "event_date")])

    def write(batch: DataFrame, batch_id: int) -> None:
        tasks = ingest.tasks_for(batch)
        unique = batch.select(*ingest.EVENT_COLUMNS).repartition(tasks, "event_id").dropDuplicates(["event_id"])
        rows = ingest.with_quality(unique).persist()
        try:
            dates = {r["event_date"] or NO_DATE: r["count"] for r in rows.groupBy("event_date").count().collect()}
            folders = [f"quality={quality}/event_date={date}" for quality in (ingest.CLEAN, ingest.QUARANTINE) for date in dates]
            landed = read_folders(batch.sparkSession, table, folders, landed_schema).select(F.col("event_id").alias("landed_id"))
            new = rows.join(landed, F.col("event_id").eqNullSafe(F.col("landed_id")), "left_anti")
            ingest.by_folder(new, tasks, max(dates.values(), default=0)).write.mode("append").partitionBy("quality", "event_date").parquet(table)
        finally:
            rows.unpersist()

    query = (
        events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batch folders written by a batch-keyed streaming job."""
    return spark.read.option("basePath", path).parquet(path).drop("batch_id")


def stream_score_results(spark: SparkSession, base_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score feature rows as they arrive; returns the score log written."""
    root = root or new_job_dir(spark, "stream-scores")
    score_batches(stream_table(spark, base_dir, "feature_rows", max_files_per_trigger), root,
                  join_path(root, "_checkpoints", "scoring"))
    path = join_path(root, "score_results")
    if not runlog.path_exists(spark, path):
        # No input arrived, so no batch was written.
        return spark.createDataFrame([], schemas.SCORE_RESULTS).select(*SCORE_COLUMNS)
    return read_batches(spark, path).select(*SCORE_COLUMNS)


def stream_action_candidates(spark: SparkSession, base_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn arriving score results into action candidates, once per score id."""
    root = root or new_job_dir(spark, "stream-candidates")
    cands = candidate_stream(stream_table(spark, base_dir, "score_results", max_files_per_trigger))
    run_to_sink(cands, join_path(root, "action_candidates"), join_path(root, "_checkpoints", "action_candidates"))
    return spark.read.parquet(join_path(root, "action_candidates")).select(*CANDIDATE_COLUMNS)


def stream_behavior_ingest(spark: SparkSession, base_dir: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Land arriving behaviour events once each, bad properties quarantined."""
    root = root or new_job_dir(spark, "stream-events")
    table = join_path(root, "events")
    land_event_batches(stream_table(spark, base_dir, "behavior_logs", max_files_per_trigger), table,
                       join_path(root, "_checkpoints", "events"))
    return read_landed(spark, table).select(*ingest.EVENT_COLUMNS, "event_date")


def stream_hourly_event_counts(spark: SparkSession, base_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event counts per account from the arriving behaviour log.

    Closed hours come from the stream's append output. When the input is
    finite and fully consumed, the hours still open at the final watermark
    are flushed by one batch aggregation over those last hours only.
    """
    root = root or new_job_dir(spark, "stream-hourly")
    sink = join_path(root, "hourly_counts")
    query = run_to_sink(
        hourly_counts(stream_table(spark, base_dir, "behavior_logs", max_files_per_trigger)),
        sink, join_path(root, "_checkpoints", "hourly_counts"),
    )
    emitted = spark.read.parquet(sink).select("user_id", "window_start", "event_count", "message_count",
                                              "failed_login_count")
    watermark = _last_watermark(query)
    events = read_table(spark, base_dir, "behavior_logs")
    if watermark is not None:
        # Hours ending after the watermark were not closed yet.
        events = events.filter(F.col("event_time") >= F.lit(watermark - dt.timedelta(hours=1)))
        tail = hourly_counts(events).filter(
            F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.lit(watermark)
        )
    else:
        tail = hourly_counts(events)
    return emitted.unionByName(tail.join(emitted.select("user_id", "window_start"), ["user_id", "window_start"], "left_anti"))


def _last_watermark(query) -> dt.datetime | None:
    progress = query.recentProgress
    for p in reversed(progress or []):
        mark = (p.get("eventTime") or {}).get("watermark")
        if mark:
            value = dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
            return value if value.year > 1970 else None
    return None
