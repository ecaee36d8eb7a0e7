"""Set A feature rows of every account at every midnight, and what late events
would have changed in them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.joins import merge_join
from riskloom.functions.rules import BASELINE
from riskloom.operators import features
from riskloom.session import join_path, materialize, new_job_dir
from riskloom.sources import keyed, schemas
from riskloom.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 1), dt.date(2026, 6, 1)
DAILY = "daily_backfill"
BACKFILL_COLUMNS = [
    "user_id", "as_of_time", "partition_date", "target_source", *schemas.FEATURE_COLUMNS, "plan",
    *[c for c in features.CONTEXT_COLUMNS if c not in ("partition_date", "target_source")],
]


def midnight_targets(accounts: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each account at each midnight after its creation, both days included."""
    start = F.greatest(F.lit(first_day), F.date_add(F.to_date("created_at"), 1))
    days = accounts.filter(start <= F.lit(last_day)).select("user_id", F.explode(F.sequence(start, F.lit(last_day))).alias("day"))
    return days.select("user_id", F.col("day").cast("timestamp").alias("as_of_time"), F.lit(DAILY).alias("target_source"))


def _events(spark: SparkSession, folder: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The events in the last 24 hours of any of the midnights."""
    time = F.col("event_time")
    since, until = (F.lit(day).cast("timestamp") for day in (first_day - dt.timedelta(days=1), last_day))
    return read_table(spark, folder, "behavior_logs").filter((time >= since) & (time < until))


def _feature_rows(spark: SparkSession, folder: str, targets: DataFrame, events: DataFrame) -> DataFrame:
    tables = [read_table(spark, folder, name) for name in ("accounts", "account_profiles", "status_snapshots")]
    return features.midnight_feature_rows(targets, *tables, events)


def daily_feature_backfill(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                           root: str | None = None) -> DataFrame:
    """Store the feature rows of all active accounts at each midnight by day and
    return the stored table. A later run replaces exactly its days, also those that
    have no rows any more."""
    path = join_path(root or new_job_dir(spark, "daily-features"), "daily_feature_rows")
    targets = midnight_targets(read_table(spark, folder, "accounts"), first_day, last_day)
    rows = _feature_rows(spark, folder, targets, _events(spark, folder, first_day, last_day)).select(*BACKFILL_COLUMNS)
    days = [str(first_day + dt.timedelta(days=n)) for n in range((last_day - first_day).days + 1)]
    table = keyed.replace_parts(spark, path, rows, "partition_date", days, keyed.latest(spark, path))
    return table.select(*BACKFILL_COLUMNS)


def training_serving_skew(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY,
                          last_day: dt.date = LAST_DAY) -> DataFrame:
    """Each feature, and the baseline score, that differs between the backfilled
    row and one built only from events that had arrived by its midnight. Only
    accounts and midnights with a late event are computed."""
    events = _events(spark, folder, first_day, last_day)
    in_time = F.col("ingested_at") <= features.next_midnight()
    late = events.filter(~in_time).select("user_id", features.next_midnight().alias("as_of_time")).distinct()
    targets = midnight_targets(read_table(spark, folder, "accounts"), first_day, last_day)
    targets = materialize(merge_join(targets, late, ["user_id", "as_of_time"], "left_semi"))
    names = [*schemas.FEATURE_COLUMNS, "risk_score"]

    def values(seen: DataFrame, side: str) -> DataFrame:
        rows = _feature_rows(spark, folder, targets, seen).withColumn("risk_score", BASELINE.score())
        return rows.select("user_id", "as_of_time", F.struct(*[F.col(n).cast("double").alias(n) for n in names]).alias(side))

    both = merge_join(values(events, "offline"), values(events.filter(in_time), "online"), ["user_id", "as_of_time"])
    pairs = [
        F.struct(F.lit(n).alias("feature"), F.col(f"offline.{n}").alias("offline_value"), F.col(f"online.{n}").alias("online_value"))
        for n in names
    ]
    found = both.select("user_id", "as_of_time", F.inline(F.array(*pairs)))
    return found.filter(~F.col("offline_value").eqNullSafe(F.col("online_value")))


REVISION_COLUMNS = ["user_id", "as_of_time", "known_at", "revision", *schemas.FEATURE_COLUMNS, "risk_score"]


def feature_row_revisions(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                          first_arrival: dt.date | None = None, last_arrival: dt.date | None = None,
                          root: str | None = None) -> DataFrame:
    """Store dated corrections of the backfilled rows that late events changed, and
    return the stored table.

    A correction holds a row's features and baseline score as known at the midnight
    ``known_at``, if they differ from those known at the midnight before. The
    corrections are stored by that day. A run adds those of the midnights from
    ``first_arrival`` to ``last_arrival``, by default of all until the last event has
    arrived; days that are stored already stay as they are.
    """
    path = join_path(root or new_job_dir(spark, "feature-revisions"), "feature_row_revisions")
    first_arrival = first_arrival or first_day + dt.timedelta(days=1)
    arrival = F.to_date(features.arrival_midnight())
    late = _events(spark, folder, first_day, last_day).filter(F.col("ingested_at") > F.lit(first_arrival - dt.timedelta(days=1)).cast("timestamp"))
    late = late.filter(features.arrival_midnight() > features.next_midnight())
    if last_arrival is not None:
        late = late.filter(F.col("ingested_at") <= F.lit(last_arrival).cast("timestamp"))
    midnight = F.to_date(features.next_midnight())
    oldest, newest, latest = (day or first_day for day in late.agg(F.min(midnight), F.max(midnight), F.max(arrival)).first())
    last_arrival = last_arrival or latest
    stored = keyed.latest(spark, path)
    days = {str(first_arrival + dt.timedelta(days=n)) for n in range((last_arrival - first_arrival).days + 1)} - set(stored.parts)

    # Only rows that these arrivals touch are counted again, from what had arrived by the last of them.
    events = _events(spark, folder, oldest, newest).withColumn("as_of_time", features.next_midnight())
    events = events.filter(F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.lit(last_arrival).cast("timestamp")))
    touched = late.select("user_id", features.next_midnight().alias("as_of_time")).distinct()
    counts = materialize(features.revised_midnight_counts(merge_join(events, touched, ["user_id", "as_of_time"], "left_semi")))
    accounts, profiles, snapshots = (read_table(spark, folder, name) for name in ("accounts", "account_profiles", "status_snapshots"))
    keys = merge_join(counts.select("user_id", "as_of_time").distinct(), accounts.select("user_id", "created_at"), "user_id")
    keys = keys.filter(F.col("created_at") < F.col("as_of_time")).select("user_id", "as_of_time", F.lit(DAILY).alias("target_source")).distinct()
    rows = features.counted_feature_rows(keys, accounts, profiles, snapshots, counts, keep=["known_at"])

    in_turn = Window.partitionBy("user_id", "as_of_time").orderBy("known_at")
    values = F.struct(*schemas.FEATURE_COLUMNS)
    rows = rows.withColumn("risk_score", BASELINE.score()).withColumn("__changed", ~values.eqNullSafe(F.lag(values).over(in_turn)))
    rows = rows.filter(F.col("__changed") & (F.col("known_at") > F.col("as_of_time")))
    rows = rows.withColumn("revision", F.row_number().over(in_turn).cast("bigint")).withColumn("known_date", F.to_date("known_at"))
    rows = rows.filter(F.col("known_date").cast("string").isin(sorted(days))).select(*REVISION_COLUMNS, "known_date")
    return keyed.replace_parts(spark, path, rows, "known_date", days, stored).select(*REVISION_COLUMNS)
