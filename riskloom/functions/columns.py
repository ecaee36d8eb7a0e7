"""Small Column helpers shared by the operators. All stay inside Spark SQL codegen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null. Spark orders NaN above every number, so comparisons
    must never see it; null comparisons are then forced to false."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_true(predicate: Column) -> Column:
    """A predicate where null (unknown) counts as false."""
    return F.coalesce(predicate, F.lit(False))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")), F.lit(0.0))


def valid_label(label: str | Column = "label_value") -> Column:
    """True only for labels 0 and 1; null and any other value are false."""
    return is_true(col(label).isin(0, 1))


def in_score_range(score: str | Column = "risk_score") -> Column:
    """True for scores in [0, 100]; null and NaN are false."""
    s = col(score)
    return is_true(~F.isnan(s) & (s >= 0) & (s <= 100))


def score_bucket_start(score: str | Column, bucket_size: float) -> Column:
    """Bucket start for a score: clip to [0, 100], floor to the bucket size, and
    put 100 into the top bucket."""
    clipped = F.least(F.greatest(col(score), F.lit(0.0)), F.lit(100.0))
    start = F.floor(clipped / F.lit(float(bucket_size))) * F.lit(float(bucket_size))
    return F.least(start.cast("double"), F.lit(100.0 - bucket_size))


def check_bucket_size(bucket_size: float) -> float:
    if bucket_size <= 0 or (100 / bucket_size) != int(100 / bucket_size):
        raise ValueError(f"bucket_size must be a positive divisor of 100, got {bucket_size}")
    return float(bucket_size)


def stable_id(prefix: str, parts: Iterable[str | Column]) -> Column:
    """Deterministic identifier ``<prefix>_<32 lower-case hex>`` from the given
    parts, so reruns of a job reproduce the same ids."""
    pieces = [F.coalesce(col(p).cast("string"), F.lit("\u0000")) for p in parts]
    return F.concat(F.lit(prefix + "_"), F.md5(F.concat_ws("\u001f", *pieces)))
