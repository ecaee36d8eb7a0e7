"""Evaluation of scored rows: confusion counts, sweeps, buckets, calibration,
time windows and error analysis.

A row is predicted abusive when ``risk_score >= threshold``. Every report is
one aggregation over the scored rows: Spark computes partial counts inside the
scan stage and shuffles only one small row per group and task, so a sweep of
many thresholds costs one pass over the data, not one per threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    check_bucket_size,
    is_true,
    nan_to_null,
    safe_ratio,
    score_bucket_start,
    valid_label,
)
from riskloom.sources import schemas

DEFAULT_THRESHOLDS = [float(t) for t in range(0, 101, 10)]
METRIC_COLUMNS = ["threshold", "precision", "recall", "tp", "fp", "fn"]


def labeled_only(df: DataFrame, label: str = "label_value") -> DataFrame:
    """Keep rows whose label is exactly 0 or 1."""
    return df.filter(valid_label(label))


def _predicted(score: str, threshold: float) -> Column:
    return is_true(nan_to_null(F.col(score)) >= F.lit(float(threshold)))


def threshold_bin(score: Column, sorted_thresholds: Sequence[float]) -> Column:
    """How many of the ascending thresholds are <= score, as a balanced CASE
    tree: O(log k) comparisons per row. A null score is in bin 0, so it is
    never predicted positive. NaN must be turned into null first."""

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(score >= F.lit(float(sorted_thresholds[mid])), node(mid + 1, hi)).otherwise(node(lo, mid))

    return node(0, len(sorted_thresholds))


def confusion_sweep(
    scored: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    *,
    by: Sequence[str] = (),
    label: str = "label_value",
    score: str = "risk_score",
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """tp, fp, fn, precision and recall per threshold (and per ``by`` group).

    Rows are kept only with label 0 or 1. Thresholds come out in list order,
    duplicates repeated. Without ``by`` an empty input still gives one row per
    threshold with zero counts. A positive with a null or NaN score counts as
    a false negative. ``extra_counts`` maps output names to conditions whose
    matching rows are counted per group; they come in front of the metrics.

    The rows are read once: each is placed in its threshold bin and counted
    there. A group's bins, one more than there are thresholds, then give all
    of its counts.
    """
    thresholds = [float(t) for t in thresholds]
    distinct = sorted(set(thresholds))
    extras = dict(extra_counts or {})
    hidden = [f"__x{j}" for j in range(len(extras))]
    bins = labeled_only(scored, label).groupBy(*by, threshold_bin(nan_to_null(F.col(score)), distinct).alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
        *[F.count_if(is_true(cond)).alias(x) for x, cond in zip(hidden, extras.values(), strict=True)],
    )
    groups = bins.groupBy(*by).agg(
        F.collect_list(F.struct("bin", "pos", "neg")).alias("__bins"),
        *[F.coalesce(F.sum(x), F.lit(0)).alias(name) for x, name in zip(hidden, extras, strict=True)],
    )

    def total(field: str, after: Column) -> Column:
        """Rows in the bins after one, which are those predicted abusive."""
        return F.aggregate("__bins", F.lit(0).cast("bigint"), lambda n, b: n + F.when(b["bin"] > after, b[field]).otherwise(0))

    wanted = F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(distinct.index(t)).alias("nth")) for t in thresholds])
    counts = F.transform(
        wanted,
        lambda w: F.struct(
            w["threshold"].alias("threshold"),
            total("pos", w["nth"]).alias("tp"),
            total("neg", w["nth"]).alias("fp"),
            total("pos", F.lit(-1)).alias("__positives"),
        ),
    )
    return groups.select(*by, *extras, F.inline(counts)).select(
        *by,
        *extras,
        "threshold",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("__positives")).alias("recall"),
        "tp",
        "fp",
        (F.col("__positives") - F.col("tp")).alias("fn"),
    )


def precision_recall(scored: DataFrame, threshold: float = 80.0, **kw) -> DataFrame:
    """One row of threshold metrics over all labeled rows."""
    return confusion_sweep(scored, [threshold], **kw)


def false_positives(scored: DataFrame, threshold: float = 80.0, *, label="label_value", score="risk_score") -> DataFrame:
    """Rows with label exactly 0 and score >= threshold, highest score first."""
    return scored.filter((F.col(label) == 0) & _predicted(score, threshold)).orderBy(F.col(score).desc())


def false_negatives(scored: DataFrame, threshold: float = 80.0, *, label="label_value", score="risk_score") -> DataFrame:
    """Rows with label exactly 1 and a real score below the threshold (a
    null or NaN score is never listed), highest score first."""
    s = nan_to_null(F.col(score))
    return scored.filter((F.col(label) == 1) & is_true(s < F.lit(float(threshold)))).orderBy(F.col(score).desc())


def _require_scores(scored: DataFrame, score: str) -> DataFrame:
    """Bucketing needs a real score on every row: a null or NaN score fails the job."""
    return scored.withColumn(
        score,
        F.when(nan_to_null(F.col(score)).isNotNull(), F.col(score)).otherwise(
            F.raise_error(F.lit(f"{score} must not be null or NaN for bucketing"))
        ),
    )


def score_buckets(
    scored: DataFrame,
    bucket_size: float = 20,
    threshold: float | None = 80.0,
    *,
    label: str = "label_value",
    score: str = "risk_score",
) -> DataFrame:
    """Per non-empty score bucket: counts by label, mean unclipped score and,
    with a threshold, false positive and false negative counts."""
    size = check_bucket_size(bucket_size)
    rows = _require_scores(labeled_only(scored, label), score)
    start = score_bucket_start(score, size)
    aggs = [
        F.count("*").alias("row_count"),
        F.count_if(F.col(label) == 1).alias("positive_count"),
        F.count_if(F.col(label) == 0).alias("negative_count"),
        F.avg(score).alias("average_score"),
    ]
    if threshold is not None:
        t = F.lit(float(threshold))
        aggs.append(F.count_if((F.col(label) == 0) & (F.col(score) >= t)).alias("false_positive_count"))
        aggs.append(F.count_if((F.col(label) == 1) & (F.col(score) < t)).alias("false_negative_count"))
    out = rows.groupBy(start.alias("score_bucket_start")).agg(*aggs)
    out = out.withColumn("score_bucket_end", F.col("score_bucket_start") + F.lit(size))
    cols = ["score_bucket_start", "score_bucket_end", "row_count", "positive_count", "negative_count", "average_score"]
    if threshold is not None:
        cols += ["false_positive_count", "false_negative_count"]
    return out.select(*cols).orderBy("score_bucket_start")


def calibration(scored: DataFrame, bucket_size: float = 20, *, label: str = "label_value", score: str = "risk_score") -> DataFrame:
    """Observed positive rate against the mean score read as a probability."""
    size = check_bucket_size(bucket_size)
    rows = _require_scores(labeled_only(scored, label), score)
    out = rows.groupBy(score_bucket_start(score, size).alias("score_bucket_start")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label) == 1).alias("positive_count"),
        F.avg(score).alias("average_score"),
    )
    return out.select(
        "score_bucket_start",
        (F.col("score_bucket_start") + F.lit(size)).alias("score_bucket_end"),
        "row_count",
        "positive_count",
        (F.col("positive_count") / F.col("row_count")).alias("positive_rate"),
        "average_score",
        (F.col("average_score") / F.lit(100.0)).alias("average_score_probability"),
        (F.col("average_score") / F.lit(100.0) - F.col("positive_count") / F.col("row_count")).alias("calibration_gap"),
    ).orderBy("score_bucket_start")


def window_metrics(
    scored: DataFrame,
    threshold: float = 80.0,
    window: str = "7 days",
    *,
    by: Sequence[str] = (),
    time_col: str = "as_of_time",
    label: str = "label_value",
    score: str = "risk_score",
) -> DataFrame:
    """Metrics per tumbling event-time window (and per ``by`` group) aligned to
    the Unix epoch (UTC); seven-day windows start on Thursdays. Empty windows
    are absent."""
    rows = scored.filter(F.col(time_col).isNotNull()).withColumn("__w", F.window(time_col, window))
    out = confusion_sweep(
        rows,
        [threshold],
        by=["__w", *by],
        label=label,
        score=score,
        extra_counts={
            "row_count": F.lit(True),
            "positive_count": F.col(label) == 1,
            "negative_count": F.col(label) == 0,
        },
    )
    return out.select(
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        *by,
        "row_count",
        "positive_count",
        "negative_count",
        *METRIC_COLUMNS,
    ).orderBy("window_start", *by)


def segment_metrics(scored: DataFrame, threshold: float = 80.0, *, label="label_value", score="risk_score") -> DataFrame:
    """Metrics per plan segment (trimmed, lower-cased; null is 'unknown')."""
    rows = scored.withColumn("segment", F.coalesce(F.lower(F.trim(F.col("plan"))), F.lit("unknown")))
    out = confusion_sweep(
        rows,
        [threshold],
        by=["segment"],
        label=label,
        score=score,
        extra_counts={"row_count": F.lit(True), "positive_count": F.col(label) == 1},
    )
    return out.select("segment", "row_count", "positive_count", *METRIC_COLUMNS).orderBy("segment")


def sweep_by_scorer(long_scored: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS, **kw) -> DataFrame:
    """Sweeps of several scorers from a stacked (scorer, row) table, tagged by scorer."""
    return confusion_sweep(long_scored, thresholds, by=["scorer"], **kw).orderBy("scorer", "threshold")


def errors_by_scorer(long_scored: DataFrame, threshold: float = 80.0, *, label="label_value", score="risk_score") -> DataFrame:
    """Every misclassified (scorer, row) with ``error_type``."""
    s = nan_to_null(F.col(score))
    t = F.lit(float(threshold))
    kind = (
        F.when((F.col(label) == 0) & is_true(s >= t), F.lit("false_positive"))
        .when((F.col(label) == 1) & is_true(s < t), F.lit("false_negative"))
    )
    out = long_scored.withColumn("error_type", kind).filter(F.col("error_type").isNotNull())
    return out.select("scorer", "error_type", "user_id", "as_of_time", "label_value", F.col(score).alias("risk_score"))


def error_feature_means(
    scored: DataFrame,
    threshold: float = 80.0,
    features: Sequence[str] = schemas.FEATURE_COLUMNS,
    *,
    label: str = "label_value",
    score: str = "risk_score",
) -> DataFrame:
    """Per feature: mean over all labeled rows, false positives and false
    negatives (non-null, non-NaN values), plus the two differences. One
    aggregation computes all 30 means."""
    rows = labeled_only(scored, label)
    s, t = nan_to_null(F.col(score)), F.lit(float(threshold))
    is_fp = (F.col(label) == 0) & is_true(s >= t)
    is_fn = (F.col(label) == 1) & ~is_true(s >= t)
    aggs = []
    for i, f in enumerate(features):
        v = nan_to_null(F.col(f).cast("double"))
        aggs += [
            F.avg(v).alias(f"a{i}"),
            F.avg(F.when(is_fp, v)).alias(f"p{i}"),
            F.avg(F.when(is_fn, v)).alias(f"n{i}"),
        ]
    wide = rows.agg(*aggs)
    items = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"a{i}").alias("all_rows"),
            F.col(f"p{i}").alias("false_positives"),
            F.col(f"n{i}").alias("false_negatives"),
            (F.col(f"p{i}") - F.col(f"a{i}")).alias("fp_minus_all"),
            (F.col(f"n{i}") - F.col(f"a{i}")).alias("fn_minus_all"),
        )
        for i, f in enumerate(features)
    ]
    return wide.select(F.inline(F.array(*items)))


def lowest_threshold_for_precision(
    scored: DataFrame,
    target_precision: float = 0.9,
    thresholds: Sequence[float] = tuple(float(t) for t in range(0, 101)),
    **kw,
) -> DataFrame:
    """The smallest threshold with tp > 0 and precision >= target (no row if none)."""
    sweep = confusion_sweep(scored, thresholds, **kw)
    hit = sweep.filter((F.col("tp") > 0) & (F.col("precision") >= F.lit(float(target_precision))))
    return hit.orderBy("threshold").limit(1)
