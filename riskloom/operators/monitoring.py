"""Monitoring of production scores: label delay, score drift, precision
against later verdicts, and cheap approximate summaries.

Scores are matched with later verdicts by nearest-event lookups, never by
pairing every score of an account with every verdict, so a busy account stays
linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.columns import in_score_range, is_true, nan_to_null, score_bucket_start
from riskloom.operators import metrics, temporal
from riskloom.operators.features import json_field
from riskloom.session import materialize
from riskloom.sources import schemas


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per score_result_id. Rows sharing an id are identical copies,
    so a ``distinct`` (a hash aggregate combined map-side) removes them."""
    return scores.distinct()


def label_coverage_by_day(scores: DataFrame, labels: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC scoring day: score results, those with a human verdict for the
    account within ``days`` days of scoring, and the share.

    The first verdict at or after each scoring time comes from a
    nearest-event lookup (no pairing of scores with verdicts), then is
    compared with the horizon.
    """
    s = distinct_scores(scores).select("score_result_id", "user_id", "scored_at")
    first_verdict = temporal.nearest(
        s, labels, direction=temporal.FORWARD, inclusive=True, time="scored_at", event_time="label_time"
    )
    flagged = s.join(first_verdict, ["user_id", "scored_at"], "left").withColumn(
        "__labeled",
        is_true(F.col("found_time") < F.col("scored_at") + F.expr(f"INTERVAL {int(days)} DAYS")),
    )
    out = flagged.groupBy(F.to_date("scored_at").alias("score_date")).agg(
        F.count("*").alias("score_count"), F.count_if("__labeled").alias("labeled_count")
    )
    return out.select(
        "score_date",
        F.col("score_count").cast("bigint"),
        F.col("labeled_count").cast("bigint"),
        (F.col("labeled_count") / F.col("score_count")).alias("labeled_share"),
    ).orderBy("score_date")


def score_distribution_drift(scores: DataFrame, bucket_size: float = 20) -> DataFrame:
    """Daily histogram of in-range scores per scorer version with each
    bucket's share of its version and day."""
    s = distinct_scores(scores).filter(in_score_range())
    counts = s.groupBy(
        "score_version",
        F.to_date("scored_at").alias("score_date"),
        score_bucket_start("risk_score", float(bucket_size)).alias("score_bucket_start"),
    ).agg(F.count("*").alias("row_count"))
    # At most 100 / bucket_size rows per (version, day): a small window.
    total = F.sum("row_count").over(Window.partitionBy("score_version", "score_date"))
    return counts.select(
        "score_version", "score_date", "score_bucket_start", F.col("row_count").cast("bigint"),
        (F.col("row_count") / total).alias("share"),
    ).orderBy("score_version", "score_date", "score_bucket_start")


def label_scores_by_later_verdicts(scores: DataFrame, labels: DataFrame, days: int = 30) -> DataFrame:
    """Each score with the account's earliest verdict in (as_of_time,
    as_of_time + days]; verdicts disagreeing at that instant give label 1.
    Unlabeled scores are dropped. A nearest-event lookup finds the first
    verdict after each score time without pairing scores with verdicts."""
    verdicts = labels.select("user_id", "label_time", (-F.col("label_value")).alias("__neg_label"))
    first = temporal.nearest(
        scores.select("user_id", "as_of_time"), verdicts, ["__neg_label"],
        direction=temporal.FORWARD, inclusive=False, event_time="label_time",
    )
    within = first.filter(
        F.col("found_time").isNotNull()
        & (F.col("found_time") <= F.col("as_of_time") + F.expr(f"INTERVAL {int(days)} DAYS"))
    )
    return scores.join(within, ["user_id", "as_of_time"]).select(
        "score_result_id", "score_version", "risk_score", (-F.col("__neg_label")).cast("int").alias("label_value")
    )


def production_score_precision(scores: DataFrame, labels: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Precision and recall per scorer version of logged scores judged by
    later human verdicts."""
    labeled = label_scores_by_later_verdicts(distinct_scores(scores), labels)
    out = metrics.confusion_sweep(
        labeled, [threshold], by=["score_version"], extra_counts={"labeled_count": F.lit(True)}
    )
    return out.select("score_version", F.col("labeled_count").cast("bigint"), *metrics.METRIC_COLUMNS).orderBy(
        "score_version"
    )


def approx_distinct_devices(events: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct device ids per account and UTC day
    from login events: a fixed-size sketch per group, merged map-side."""
    logins = events.filter(F.col("event_name") == "login").select(
        "user_id", F.to_date("event_time").alias("event_date"), json_field("event_properties", "device_id").alias("d")
    ).filter(F.col("d").isNotNull())
    return logins.groupBy("user_id", "event_date").agg(
        F.approx_count_distinct("d", rsd=relative_sd).cast("bigint").alias("approx_devices")
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of in-range scores per scorer version
    (rank error about 1/accuracy of the row count) with exact row counts."""
    s = scores.filter(in_score_range())
    out = s.groupBy("score_version").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("risk_score", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return out.select(
        "score_version", F.col("row_count").cast("bigint"),
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    ).orderBy("score_version")


def feature_drift(rows: DataFrame, cutoff, features: Sequence[str] = schemas.FEATURE_COLUMNS, window: str = "7 days") -> DataFrame:
    """How far each feature of the rows in each window from ``cutoff`` on lies from
    those before it: the greatest difference between the two shares of values up to
    any number. Null and NaN are no values; without values on both sides the drift
    is null.

    Rows are counted by distinct value first, so the running shares pass over
    distinct values only.
    """
    values = [F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value")) for f in features]
    since = F.when(F.col("as_of_time") >= F.lit(cutoff).cast("timestamp"), F.window("as_of_time", window)["start"])
    counts = rows.filter("as_of_time is not null").select(since.alias("window_start"), F.inline(F.array(*values)))
    counts = materialize(counts.groupBy("feature", "window_start", "value").agg(F.count("*").alias("n")))

    later = F.col("window_start").isNotNull()
    before = F.when(~later, F.col("n")).otherwise(0)
    per_value, per_window = Window.partitionBy("feature", "value"), Window.partitionBy("feature", "window_start")
    reference = F.sum(before).over(Window.partitionBy("feature").orderBy("value"))
    steps = counts.filter("value is not null").select(
        "feature", "window_start", "n",
        reference.alias("upto"), (reference - F.sum(before).over(per_value)).alias("below"),
        F.sum(before).over(Window.partitionBy("feature")).alias("reference"),
        F.sum("n").over(per_window.orderBy("value")).alias("own_upto"), F.sum("n").over(per_window).alias("own"),
    )
    # Between two values of the window the reference share only rises, so both ends are looked at.
    here = F.abs(F.try_divide("upto", "reference") - F.col("own_upto") / F.col("own"))
    just_before = F.abs(F.try_divide("below", "reference") - (F.col("own_upto") - F.col("n")) / F.col("own"))
    drift = steps.filter(later).groupBy("feature", "window_start").agg(F.max(F.greatest(here, just_before)).alias("drift"))
    known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    sizes = counts.filter(later).groupBy("feature", "window_start").agg(known.alias("value_count"), F.sum("n").alias("rows"))
    missing = (1 - F.col("value_count") / F.col("rows")).alias("missing_share")
    return sizes.join(drift, ["feature", "window_start"], "left").select("window_start", "feature", "value_count", missing, "drift")
