"""Risk scores of active accounts after every hour, from arriving events.

An hour is scored once, two hours after its end; what arrives later counts for
later hours only. Each micro-batch stores its events by date, finds which hours
have closed since the batch before, and scores those from the stored events.
Events, closed hours and scores lie in folders named by batch, so a batch that runs
again after a failure overwrites its own results with the same rows, and no
per-account state has to fit in memory.

Events must arrive in the order of ``ingested_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import MICROS_PER_HOUR, is_true
from riskloom.functions.joins import merge_join
from riskloom.functions.rules import BASELINE
from riskloom.operators import features
from riskloom.session import join_path, new_job_dir
from riskloom.sources import runlog, schemas
from riskloom.sources.folders import read_folders
from riskloom.sources.tables import read_table, stream_table

GRACE_HOURS = 2
WINDOW_HOURS = 24
FILES_PER_DATE = 4  # at most, for each micro-batch
EVENT_COLUMNS = ["event_id", "user_id", "event_time", "event_name", "event_properties"]
STORED = T.StructType(
    [f for f in schemas.BEHAVIOR_LOGS.fields if f.name in (*EVENT_COLUMNS, "ingested_at")] + [T.StructField("event_date", T.DateType())]
)
SCORE_COLUMNS = ["user_id", "as_of_time", "contacts_24h", "messages_1h", "risk_score"]


def _hours(n: int) -> Column:
    return F.expr(f"INTERVAL {n} HOURS")


def last_closed_hour(arrived: str = "ingested_at") -> Column:
    """The latest full hour that no event arriving from now on counts for."""
    return F.date_trunc("hour", F.col(arrived) - _hours(GRACE_HOURS))


def hourly_scores(events: DataFrame, accounts: DataFrame, after: int | None = None, until: int | None = None) -> DataFrame:
    """One row for each account and full hour t with an event in the hour before
    t, for t later than ``after`` and up to ``until`` (microseconds since 1970).

    An event counts for t if it arrived before t plus two hours; of repeated
    events the first arrival counts. Accounts without a row in ``accounts``
    get no score.
    """
    measures = [*features.window_measures(), *features.password_reset_measure()]
    distinct = features.login_distinct_measures()
    if after is not None:
        # The first window that is still open begins a day before its hour.
        events = events.filter(F.col("event_time") > F.timestamp_micros(F.lit(after)) - _hours(WINDOW_HOURS))
    # Of the properties, only the values in use and a hash that tells other texts apart are shuffled.
    values = [F.when(is_true(m.condition), m.value.cast("string")).alias(f"__{m.name}") for m in distinct]
    whole = ["event_id", "user_id", "event_time", "event_name", *values, F.xxhash64("event_properties").alias("__properties")]
    # ``hour`` is the end of the event's hour, ``since`` the first t it counts for, ``gone`` the first that it no longer counts for.
    hour = F.date_trunc("hour", F.col("event_time")) + _hours(1)
    timed = events.filter("user_id is not null and event_time is not null").groupBy(*whole).agg(F.min("ingested_at").alias("ingested_at"))
    timed = timed.withColumn("hour", hour).withColumn("since", F.greatest("hour", last_closed_hour() + _hours(1)))
    timed = timed.withColumn("gone", F.col("hour") + _hours(WINDOW_HOURS)).filter("since < gone")

    # Each count is added when it is first known and taken off when its hour leaves the window, so
    # that a running sum over the account's hours has the counts of all windows.
    day = [m.name for m in measures if m.window_micros == features.DAY]
    last = [m.name for m in measures if m.window_micros != features.DAY]
    numbers = [m.name for m in distinct]
    counts = timed.groupBy("user_id", "hour", "since", "gone").agg(*[F.count_if(is_true(m.condition)).alias(m.name) for m in measures])
    in_time = F.col("since") == F.col("hour")
    come = F.struct(F.col("since").alias("as_of_time"), in_time.alias("target"), *day, *last, *[F.lit(0).cast("bigint").alias(n) for n in numbers])
    go = F.struct(
        F.col("gone").alias("as_of_time"), F.lit(False).alias("target"), *[(-F.col(n)).alias(n) for n in day],
        *[F.lit(0).cast("bigint").alias(n) for n in (*last, *numbers)],
    )
    changes = counts.select("user_id", F.inline(F.array(come, go)))

    # A value is in the window for as long as any of its events is.
    named = [F.struct(F.lit(m.name).alias("name"), F.col(f"__{m.name}").alias("value")) for m in distinct]
    seen = timed.select("user_id", "since", "gone", F.inline(F.array(*named))).filter("value is not null")
    seen = seen.groupBy("user_id", "name", "value", "gone").agg(F.min("since").alias("since"))
    earlier = Window.partitionBy("user_id", "name", "value").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("since", F.greatest("since", F.max("gone").over(earlier))).filter("since < gone")
    ends = F.array(F.struct(F.col("since").alias("as_of_time"), F.lit(1).alias("n")), F.struct(F.col("gone").alias("as_of_time"), F.lit(-1).alias("n")))
    seen = seen.select("user_id", "name", F.inline(ends)).groupBy("user_id", "as_of_time").agg(
        *[F.sum(F.when(F.col("name") == n, F.col("n")).otherwise(0)).alias(n) for n in numbers]
    )
    none = [F.lit(0).cast("bigint").alias(n) for n in (*day, *last)]
    changes = changes.unionByName(seen.select("user_id", "as_of_time", F.lit(False).alias("target"), *none, *numbers))

    so_far = Window.partitionBy("user_id").orderBy("as_of_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = changes.select("user_id", "as_of_time", "target", *last, *[F.sum(n).over(so_far).alias(n) for n in (*day, *numbers)]).filter("target")
    if after is not None:
        rows = rows.filter(F.col("as_of_time") > F.timestamp_micros(F.lit(after)))
    if until is not None:
        rows = rows.filter(F.col("as_of_time") <= F.timestamp_micros(F.lit(until)))
    rows = rows.withColumn("password_reset_24h", (F.col("password_reset_24h") > 0).cast("int"))
    rows = merge_join(rows, accounts.select("user_id", "created_at", "plan"), "user_id")
    age = features.minute_boundaries("created_at", "as_of_time").alias("account_age_minutes")
    return rows.select("*", age, *features.event_ratios()).withColumn("risk_score", BASELINE.score()).select(*SCORE_COLUMNS)


def _closed(spark: SparkSession, root: str, batch_id: int | None = None) -> int | None:
    """The last hour closed up to a batch, or by all, in microseconds."""
    path = join_path(root, "closed_hours")
    path = path if batch_id is None else join_path(path, f"batch_id={batch_id}")
    if not runlog.path_exists(spark, path):
        return None
    return spark.read.schema("closed timestamp").parquet(path).agg(F.max(F.unix_micros("closed"))).first()[0]


def _date(at: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=at)).date()


def score_closed_hours(events: DataFrame, accounts: DataFrame, root: str) -> None:
    """Consume the available events of a stream and store the scores of all
    hours that have closed. Called again with the same ``root``, it goes on
    where it stopped.

    Events lie in a folder for each date, and a batch reads only those of the
    hours that it closes and the day before them."""
    table = join_path(root, "events")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(join_path(root, name, f"batch_id={batch_id}"))

        rows = batch.select(*EVENT_COLUMNS, "ingested_at", F.to_date("event_time").alias("event_date"), F.lit(batch_id).cast("long").alias("batch_id"))
        rows = rows.persist()
        try:
            # Run again, a batch has the same dates and replaces its own folders.
            by_date = rows.repartition("event_date", F.pmod(F.xxhash64("event_id"), F.lit(FILES_PER_DATE)))
            by_date = by_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            by_date.partitionBy("event_date", "batch_id").parquet(table)
            found = rows.agg(F.unix_micros(F.max(last_closed_hour())), F.unix_micros(F.min("event_time"))).first()
        finally:
            rows.unpersist()
        before = _closed(spark, root, batch_id - 1)
        now = max((at for at in (before, found[0]) if at is not None), default=None)
        store(spark.range(1).select(F.timestamp_micros(F.lit(now).cast("long")).alias("closed")), "closed_hours")
        if now is not None and now != before:
            since = _date(found[1] if before is None else before - WINDOW_HOURS * MICROS_PER_HOUR)
            dates = [since + dt.timedelta(days=n) for n in range((_date(now) - since).days + 1)]
            landed = read_folders(spark, table, [f"event_date={date}" for date in dates], STORED)
            store(hourly_scores(landed, accounts, before, now), "scores")

    query = (
        events.writeStream.option("checkpointLocation", join_path(root, "_checkpoints", "hourly_scores"))
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def stream_hourly_risk_scores(spark: SparkSession, folder: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each account after every hour in which it was active.

    Returns the stored scores of closed hours and, as the input ends here,
    those of the last hours as they stand; the latter aren't stored.
    """
    root = root or new_job_dir(spark, "stream-hourly-risk")
    accounts = read_table(spark, folder, "accounts")
    score_closed_hours(stream_table(spark, folder, "behavior_logs", max_files_per_trigger), accounts, root)
    if not runlog.path_exists(spark, join_path(root, "events")):
        # No input arrived.
        return hourly_scores(spark.createDataFrame([], schemas.BEHAVIOR_LOGS), accounts)
    closed = _closed(spark, root)
    landed = spark.read.schema(STORED).parquet(join_path(root, "events"))
    if closed is not None:
        landed = landed.filter(F.col("event_date") >= F.lit(_date(closed - WINDOW_HOURS * MICROS_PER_HOUR)))
    last = hourly_scores(landed, accounts, closed)
    path = join_path(root, "scores")
    if not runlog.path_exists(spark, path):
        return last
    return spark.read.option("basePath", path).parquet(path).select(*SCORE_COLUMNS).unionByName(last)
