"""Negative-candidate screening, exact-size seeded sampling and train /
validation splits.

Exact-size draws order rows by a seeded 64-bit hash of their content and take
the first k per group. A plain ``row_number`` over a label would send half of
the table to one task, so instead the table is read three times:

1. the top 16 bits of the hash give at most 65,536 buckets per group, whose
   sizes are counted (one small aggregate, bounded whatever the table size);
   they also give the group sizes that the quotas depend on;
2. every row outside the bucket that reaches k is marked by its bucket alone;
3. only that bucket is ranked, inside itself, after identical rows are
   collapsed into one row with a count (so a group of copies of any size is
   never gathered in one task).

The draw is fixed by the seed and the row contents, so it does not depend on
partitioning or file order; identical repeated rows are interchangeable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.functions.columns import is_true, nan_to_null, valid_label
from riskloom.session import materialize

BUCKET_SHIFT = 48  # 64 - 48 = 16 bits of bucket


@dataclass(frozen=True)
class NegativeSamplingConfig:
    """Limits that make a label-0 row unfit as a clean negative example."""

    min_account_age_minutes: float = 1440
    contacts_limit: float = 80
    messages_limit: float = 60
    failed_logins_limit: float = 5
    block_rate_limit: float = 0.25
    ratio: float = 1.0
    seed: int = 0


DEFAULT_SAMPLING = NegativeSamplingConfig()


def _holds(c: Column) -> Column:
    return is_true(c)


def annotate_negative_candidates(rows: DataFrame, config: NegativeSamplingConfig = DEFAULT_SAMPLING) -> DataFrame:
    """Add ``negative_candidate`` and ``negative_exclusion_reason``.

    A null or NaN feature makes its condition false. The reason is the first
    that applies, in order: positive_label, high_block_rate,
    high_failed_logins, high_message_volume, high_contact_volume, too_new.
    """
    too_new = _holds(F.col("account_age_minutes") < F.lit(config.min_account_age_minutes))
    contacts = _holds(F.col("contacts_24h") >= F.lit(config.contacts_limit))
    messages = _holds(F.col("messages_1h") >= F.lit(config.messages_limit))
    failed = _holds(F.col("failed_login_count_24h") >= F.lit(config.failed_logins_limit))
    blocks = _holds(nan_to_null("recipient_block_rate_24h") >= F.lit(config.block_rate_limit))
    negative = is_true(F.col("label_value") == 0)
    candidate = negative & ~(too_new | contacts | messages | failed | blocks)
    reason = (
        F.when(~negative, F.lit("positive_label"))
        .when(blocks, F.lit("high_block_rate"))
        .when(failed, F.lit("high_failed_logins"))
        .when(messages, F.lit("high_message_volume"))
        .when(contacts, F.lit("high_contact_volume"))
        .when(too_new, F.lit("too_new"))
        .otherwise(F.lit("selected_candidate"))
    )
    return rows.withColumns({"negative_candidate": candidate, "negative_exclusion_reason": reason})


def seeded_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the seed and every column of the row."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])


def repeat_rows(df: DataFrame, count: str, step: int = 10_000) -> DataFrame:
    """Each row of ``df`` ``count`` times. Rows are repeated in steps, so no
    array grows with the number of copies of a row."""
    blocks = df.filter(F.col(count) > 0).withColumn(
        "__from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1, F.lit(step).cast("bigint")))
    )
    size = F.least(F.col(count) - F.col("__from"), F.lit(step))
    return blocks.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop("__from", "__copy")


def first_k_by_hash(
    df: DataFrame,
    quotas: Mapping[object, int] | Callable[[dict[object, int]], Mapping[object, int]],
    *,
    group: str,
    seed: int,
    flag: str = "__take",
) -> DataFrame:
    """``df`` with a boolean ``flag`` marking, per value of ``group``, the
    ``quotas[value]`` rows with the smallest seeded hash (ties among identical
    rows broken arbitrarily). Groups without a quota take nothing. ``quotas`` may
    be a function of the group sizes, which are counted anyway."""
    spark = df.sparkSession
    hashed = df.withColumn("__h", seeded_hash(df, seed)).withColumn("__b", F.shiftright("__h", BUCKET_SHIFT))
    sizes = hashed.groupBy(group, "__b").agg(F.count("*").alias("n")).collect()
    per_group: dict[object, list[tuple[int, int]]] = {}
    for r in sizes:
        per_group.setdefault(r[group], []).append((r["__b"], r["n"]))
    if callable(quotas):
        quotas = quotas({g: sum(n for _, n in buckets) for g, buckets in per_group.items()})
    cuts = []
    for g, buckets in per_group.items():
        k = int(quotas.get(g, 0))
        if k <= 0:
            cuts.append((g, -(1 << 20), 0))
            continue
        running = 0
        cut, rest = (1 << 20), 0
        for b, n in sorted(buckets):
            if running + n >= k:
                cut, rest = b, k - running
                break
            running += n
        cuts.append((g, cut, rest))
    group_type = df.schema[group].dataType
    cut_schema = T.StructType(
        [T.StructField(group, group_type), T.StructField("__cut", T.LongType()), T.StructField("__rest", T.LongType())]
    )
    # One row per group: a bounded table, safe to broadcast.
    cut_df = spark.createDataFrame(cuts, cut_schema)
    marked = hashed.join(F.broadcast(cut_df), [group], "left")
    decided = marked.filter(~is_true(F.col("__b") == F.col("__cut"))).withColumn(flag, is_true(F.col("__b") < F.col("__cut")))
    # The straddling bucket: identical rows are first collapsed map-side into
    # one row with a count (different rows may share a hash, so the whole row
    # is the key); only distinct rows are ranked, and each is emitted again as
    # many times as its copies are taken and left.
    straddle = marked.filter(F.col("__b") == F.col("__cut"))
    whole_row = F.struct(*[F.col(c) for c in df.columns]).alias("__row")
    distinct_rows = straddle.groupBy(group, "__b", "__h", "__rest", whole_row).agg(F.count("*").alias("__n"))
    before = F.coalesce(
        F.sum("__n").over(Window.partitionBy(group, "__b").orderBy("__h", "__row").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    taken = F.least(F.greatest(F.col("__rest") - before, F.lit(0)), F.col("__n"))
    counted = distinct_rows.select("__row", taken.alias("__t"), (F.col("__n") - taken).alias("__f"))
    taken_rows = repeat_rows(counted, "__t").select(F.col("__row").alias("__r"), F.lit(True).alias(flag))
    left_rows = repeat_rows(counted, "__f").select(F.col("__row").alias("__r"), F.lit(False).alias(flag))
    ranked = taken_rows.unionByName(left_rows).select(*[F.col(f"__r.{c}").alias(c) for c in df.columns], flag)
    return decided.select(*df.columns, flag).unionByName(ranked)


def round_half_even(x: float) -> int:
    return int(round(x))


def negative_sample(rows: DataFrame, config: NegativeSamplingConfig = DEFAULT_SAMPLING) -> DataFrame:
    """Every label-1 row plus exactly min(C, round_half_even(P * ratio))
    clean negative candidates drawn by the seed."""
    annotated = annotate_negative_candidates(rows, config)
    kept = annotated.filter(is_true(F.col("label_value") == 1) | F.col("negative_candidate"))
    drawn = first_k_by_hash(kept, lambda sizes: sample_quotas(sizes, config), group="negative_candidate", seed=config.seed)
    return drawn.filter("__take").drop("__take")


def sample_quotas(sizes: Mapping[object, int], config: NegativeSamplingConfig) -> dict[object, int]:
    """Rows to draw: all positives (key False), and candidates (key True) by the ratio."""
    positives, candidates = sizes.get(False, 0), sizes.get(True, 0)
    return {False: positives, True: min(candidates, round_half_even(positives * config.ratio))}


def label_text(label: str = "label_value") -> Column:
    return F.coalesce(F.col(label).cast("string"), F.lit("null"))


def sampling_report(rows: DataFrame, config: NegativeSamplingConfig = DEFAULT_SAMPLING) -> DataFrame:
    """Counts by label before and after sampling and by exclusion reason. A sample
    has exact sizes, so one aggregate of the rows gives all three."""
    label, candidate = F.col("label_value"), F.col("negative_candidate")
    annotated = annotate_negative_candidates(rows, config)
    # One row for each label and reason.
    groups = materialize(annotated.groupBy("label_value", "negative_candidate", "negative_exclusion_reason").count())
    sizes = groups.agg(F.sum(F.when(is_true(label == 1), F.col("count"))), F.sum(F.when(candidate, F.col("count")))).first()
    quotas = sample_quotas({False: sizes[0] or 0, True: sizes[1] or 0}, config)
    before = groups.groupBy(label_text().alias("value")).agg(F.sum("count").alias("row_count")).withColumn("section", F.lit("before"))
    after = rows.sparkSession.createDataFrame([("1", quotas[False]), ("0", quotas[True])], "value string, row_count long")
    reasons = groups.groupBy(F.col("negative_exclusion_reason").alias("value")).agg(F.sum("count").alias("row_count"))
    out = before.unionByName(after.withColumn("section", F.lit("after"))).unionByName(reasons.withColumn("section", F.lit("reason")))
    return out.select("section", "value", F.col("row_count").cast("bigint").alias("row_count")).filter("row_count > 0")


def example_candidates(rows: DataFrame, config: NegativeSamplingConfig = DEFAULT_SAMPLING, n: int = 10) -> DataFrame:
    """A few candidate rows for inspection (the n with the smallest seeded hash)."""
    cands = annotate_negative_candidates(rows, config).filter("negative_candidate")
    return cands.withColumn("__h", seeded_hash(cands, config.seed)).orderBy("__h").limit(n).drop("__h")


# ---- splits ---------------------------------------------------------------

TRAIN, VALIDATION = "train", "validation"


def stratified_quotas(label_counts: Mapping[int, int], validation_size: float) -> dict[int, int]:
    """Validation rows per label: ceil(size * n) in total, shared in
    proportion to label counts, remainders by largest fraction (ties to
    label 1)."""
    n = sum(label_counts.values())
    total = math.ceil(validation_size * n - 1e-12)
    if n == 0:
        return {label: 0 for label in label_counts}
    exact = {label: total * c / n for label, c in label_counts.items()}
    quotas = {label: math.floor(v) for label, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda label: (-(exact[label] - quotas[label]), -label))
    for label in order[:left]:
        quotas[label] += 1
    return quotas


def split_stratified(rows: DataFrame, validation_size: float = 0.3, seed: int = 0) -> DataFrame:
    """Rows with label 0 or 1 and a ``split`` column: an exact-size,
    label-balanced, seeded validation part; the rest is training."""
    if not 0 < validation_size < 1:
        raise ValueError("validation_size must lie strictly between 0 and 1")
    kept = rows.filter(valid_label())
    marked = first_k_by_hash(kept, lambda sizes: stratified_quotas(sizes, validation_size), group="label_value", seed=seed, flag="__val")
    return marked.withColumn("split", F.when(F.col("__val"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN))).drop("__val")


def split_by_time(rows: DataFrame, cutoff, time_col: str = "as_of_time") -> DataFrame:
    """Rows with label 0 or 1, ``train`` before the cutoff and ``validation``
    at or after it. Fails when either part is empty."""
    kept = rows.filter(valid_label())
    at = F.lit(cutoff).cast("timestamp")
    out = kept.withColumn("split", F.when(F.col(time_col) < at, F.lit(TRAIN)).otherwise(F.lit(VALIDATION)))
    sizes = out.agg(F.count_if(F.col("split") == TRAIN).alias("t"), F.count_if(F.col("split") == VALIDATION).alias("v")).first()
    if not sizes["t"] or not sizes["v"]:
        raise ValueError(f"time split at {cutoff} leaves an empty part (train {sizes['t']}, validation {sizes['v']})")
    return out


def split_columns(df: DataFrame, keep: Sequence[str] = ("user_id", "as_of_time", "label_value", "split")) -> DataFrame:
    return df.select(*keep)
