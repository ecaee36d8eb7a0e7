"""Point-in-time joins: lookback aggregation over event logs and the as-of
lookup of state snapshots.

Both answer "what was known about account u at instant t" for many targets
``(u, t)`` at once, without reading anything at or after ``t``.

Lookback aggregation
--------------------
A target ``(u, t)`` with a window of width ``w`` counts the events of ``u``
with ``t - w <= event_time < t``. Joining every target with every event of its
account is quadratic for busy accounts, and one busy account can hold a large
share of the log. Instead, events are cut into fixed time buckets (one hour by
default):

1. Events are projected to the few columns the measures need and exact
   repeats are dropped by a ``distinct`` that combines map-side: copies of an
   event collapse before the shuffle, and the shuffle hashes the event id as
   well, so neither a burst of copies nor a hot account-hour lands in one task.
2. Each ``(account, bucket)`` is pre-aggregated into one row of partial
   counts, again combined map-side. A busy account becomes one row per bucket.
3. Each target is expanded to the buckets its widest window touches. Buckets
   that lie wholly inside or wholly outside every window read the
   pre-aggregated row; only the few edge buckets (at most three per target for
   windows of whole hours) are joined with raw events and tested exactly.
4. Distinct values are rows, never sets: one per account, bucket and value
   with its first and last time, which tell whether a window has the value.
5. Partial results and a zero row per target are unioned and summed per
   target, so idle targets get zeros without an outer join.

Only events that a measure counts, between the start of the first window and
the last target, are read. One small query over the targets finds this range
beforehand, so that it reaches the scan as a constant.

The result is exact at microsecond precision. The edge join is an equi-join
on ``(account, bucket)`` whose event side adaptive execution splits when one
bucket is skewed. Both sides are sorted: targets by buckets are too many rows to
send to every executor.

Nearest-event lookup
--------------------
The newest snapshot at or before a target, or the first verdict after a
score, is found by ordering targets and events together rather than by
joining them, first within each (account, day) and then across the days of an
account. This is linear where a join would pair every target with every event
of its account.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.functions.columns import MICROS_PER_HOUR, is_true
from riskloom.functions.joins import merge_join

COUNT, DISTINCT, FLAG = "count", "distinct", "flag"


@dataclass(frozen=True, eq=False)
class Measure:
    """One lookback aggregate.

    ``kind`` is ``count`` (events meeting ``condition``), ``distinct`` (number
    of distinct non-null ``value`` texts among them) or ``flag`` (1 if any).
    ``window_micros`` is the width of the window ending at the target time.
    """

    name: str
    window_micros: int
    condition: Column
    kind: str = COUNT
    value: Column | None = None


def count_of(name: str, window_micros: int, condition: Column) -> Measure:
    return Measure(name, window_micros, condition, COUNT)


def distinct_of(name: str, window_micros: int, condition: Column, value: Column) -> Measure:
    return Measure(name, window_micros, condition, DISTINCT, value)


def flag_of(name: str, window_micros: int, condition: Column) -> Measure:
    return Measure(name, window_micros, condition, FLAG)


def _bucket(micros: Column, size: int) -> Column:
    return F.floor(micros / F.lit(size)).cast("bigint")


def lookback(
    targets: DataFrame,
    events: DataFrame,
    measures: Sequence[Measure],
    *,
    key: str = "user_id",
    time: str = "as_of_time",
    event_time: str = "event_time",
    event_id: str = "event_id",
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """One row per distinct ``(key, time)`` of ``targets`` with one column per
    measure: counts and flags as BIGINT/INT, zero when nothing matched.

    Events are de-duplicated by ``event_id``; rows sharing an id must be
    copies. Events or targets with a null key or time never match.
    """
    if not measures:
        raise ValueError("lookback needs at least one measure")
    widths = sorted({m.window_micros for m in measures})
    widest = widths[-1]
    # No window may begin and end inside one bucket.
    bucket_micros = min(bucket_micros, widths[0])
    distinct = [i for i, m in enumerate(measures) if m.kind == DISTINCT]
    counted = [i for i, m in enumerate(measures) if m.kind != DISTINCT]

    tg = (
        targets.select(F.col(key).alias("__k"), F.col(time).alias("__t"))
        .filter(F.col("__k").isNotNull() & F.col("__t").isNotNull())
        .distinct()
        .withColumn("__tm", F.unix_micros("__t"))
    )
    first, last = tg.agg(F.min("__tm"), F.max("__tm")).first()
    if first is None:
        first = last = 0  # without targets no event is read
    since, until = F.timestamp_micros(F.lit(first - widest)), F.timestamp_micros(F.lit(last))

    # 1. Project, bucket and de-duplicate events in one hash partitioning.
    proj = [F.col(key).alias("__k"), F.unix_micros(F.col(event_time)).alias("__et"), F.col(event_id).alias("__id")]
    proj += [is_true(measures[i].condition).alias(f"__c{i}") for i in counted]
    # Only rows meeting the condition need the value (often parsed from JSON).
    proj += [F.when(is_true(measures[i].condition), measures[i].value.cast("string")).alias(f"__v{i}") for i in distinct]
    # Events that no measure counts go before the first shuffle.
    used = reduce(or_, [m.condition for m in measures])
    ev = (
        events.filter((F.col(event_time) >= since) & (F.col(event_time) < until) & F.col(key).isNotNull() & used)
        .select(*proj)
        .withColumn("__b", _bucket(F.col("__et"), bucket_micros))
        .distinct()
    )

    # 2. Expand each distinct target to the buckets of its widest window.
    first_b = _bucket(F.col("__tm") - F.lit(widest), bucket_micros)
    last_b = _bucket(F.col("__tm") - F.lit(1), bucket_micros)
    expanded = tg.withColumn("__b", F.explode(F.sequence(first_b, last_b)))
    b_start = F.col("__b") * F.lit(bucket_micros)
    b_end = b_start + F.lit(bucket_micros)

    def inside(width: int) -> Column:
        return (b_start >= F.col("__tm") - F.lit(width)) & (b_end <= F.col("__tm"))

    def outside(width: int) -> Column:
        return (b_end <= F.col("__tm") - F.lit(width)) | (b_start >= F.col("__tm"))

    def partial(hits: dict[int, Column]) -> list[Column]:
        """A row of partial counts: zero for all measures that aren't in ``hits``."""
        counts = [hits.get(i, F.lit(0)).cast("bigint").alias(f"__m{i}") for i in range(len(measures))]
        return [F.col("__k"), F.col("__t"), *counts]

    parts = tg.select(*partial({}))
    if counted:
        whole = F.lit(True)
        for w in {measures[i].window_micros for i in counted}:
            whole = whole & (inside(w) | outside(w))

        # 3. Whole buckets read one pre-aggregated row per (account, bucket).
        # The latest event time keeps ``__et`` in this branch's projection, so
        # all branches read the same de-duplicated events (one scan and one
        # de-duplicating exchange of the event log).
        pre_aggs = [F.count_if(F.col(f"__c{i}")).alias(f"__n{i}") for i in counted]
        per_bucket = ev.groupBy("__k", "__b").agg(*pre_aggs, F.max("__et").alias("__last_et"))
        whole_rows = merge_join(expanded.filter(whole), per_bucket.filter("__last_et is not null"), ["__k", "__b"])
        from_whole = {i: F.when(inside(measures[i].window_micros), F.col(f"__n{i}")).otherwise(0) for i in counted}
        parts = parts.unionByName(whole_rows.select(*partial(from_whole)))

        # Edge buckets are tested event by event.
        def in_window(i: int) -> Column:
            start = F.col("__tm") - F.lit(measures[i].window_micros)
            return F.col(f"__c{i}") & (F.col("__et") >= start) & (F.col("__et") < F.col("__tm"))

        edge_rows = merge_join(expanded.filter(~whole), ev, ["__k", "__b"])
        parts = parts.unionByName(edge_rows.select(*partial({i: in_window(i).cast("int") for i in counted})))

    if distinct:
        # 4. A bucket is no wider than a window, so its first and last event
        # with a value tell whether one of them lies in the window.
        widths_of = F.array(*[F.lit(measures[i].window_micros) for i in distinct])
        named = F.array(*[F.struct(F.lit(n).alias("__i"), F.col(f"__v{i}").alias("__v")) for n, i in enumerate(distinct)])
        values = ev.select("__k", "__b", "__et", F.inline(named)).filter(F.col("__v").isNotNull())
        values = values.groupBy("__k", "__b", "__i", "__v").agg(F.min("__et").alias("__first"), F.max("__et").alias("__last"))
        seen = (F.col("__first") < F.col("__tm")) & (F.col("__last") >= F.col("__tm") - widths_of[F.col("__i")])
        seen_values = merge_join(expanded, values, ["__k", "__b"]).filter(seen).select("__k", "__t", "__i", "__v").distinct()
        parts = parts.unionByName(seen_values.select(*partial({i: (F.col("__i") == n).cast("int") for n, i in enumerate(distinct)})))

    # 5. One sum per target.
    final_aggs = []
    for i, m in enumerate(measures):
        total = F.sum(f"__m{i}")
        final_aggs.append((F.when(total > 0, 1).otherwise(0).cast("int") if m.kind == FLAG else total).alias(m.name))
    out = parts.groupBy("__k", "__t").agg(*final_aggs)
    return out.withColumnRenamed("__k", key).withColumnRenamed("__t", time)


BACKWARD, FORWARD = "backward", "forward"
DAY_MICROS = 24 * MICROS_PER_HOUR


def nearest(
    targets: DataFrame,
    events: DataFrame,
    value_columns: Sequence[str] = (),
    *,
    direction: str = BACKWARD,
    inclusive: bool = True,
    key: str = "user_id",
    time: str = "as_of_time",
    event_time: str = "event_time",
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """For each distinct target ``(key, time)``, the event of the same key
    nearest in time on one side: ``backward`` takes the latest event at or
    before the target (strictly before when not ``inclusive``), ``forward``
    the earliest at or after it (strictly after). Events sharing a key and
    time are first resolved to the smallest ``value_columns`` struct (nulls
    first, text by bytes). Output: key, time, ``found_time`` (null when there
    is none) and the value columns.

    Two levels, neither of which pairs targets with events:

    * within each (key, day) the events and targets are unioned and ordered
      by time, and a running ``last``/``first`` hands each target the nearest
      event of its own day;
    * across days, each (key, day) with events is summarised by its latest
      (backward) or earliest (forward) event, and a per-key window over those
      summaries and the targets' days hands each target the nearest other day.

    A task holds at most one key-day of raw rows, and a per-key window holds
    one row per day; this stays linear for a key with any share of the rows.
    """
    if direction not in (BACKWARD, FORWARD):
        raise ValueError("direction must be 'backward' or 'forward'")
    back = direction == BACKWARD
    values = list(value_columns)
    value_struct = F.struct(*[F.col(c) for c in values]) if values else F.struct(F.lit(True).alias("__present"))
    ev = (
        events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull())
        .groupBy(F.col(key).alias("__k"), F.col(event_time).alias("__et"))
        .agg(F.min(value_struct).alias("__v"))
        .withColumn("__b", _bucket(F.unix_micros("__et"), bucket_micros))
    )
    tg = (
        targets.select(F.col(key).alias("__k"), F.col(time).alias("__t"))
        .filter(F.col("__k").isNotNull() & F.col("__t").isNotNull())
        .distinct()
        .withColumn("__b", _bucket(F.unix_micros("__t"), bucket_micros))
    )
    value_type = ev.schema["__v"].dataType
    hit = F.struct(F.col("__et").alias("t"), F.col("__v").alias("v"))
    hit_type = T.StructType([T.StructField("t", T.TimestampType()), T.StructField("v", value_type)])

    # At equal times the event sorts first when it should be visible to the
    # target's frame: before it going backward inclusively, after it going
    # forward inclusively.
    event_first = inclusive if back else not inclusive
    ev_order, tg_order = (0, 1) if event_first else (1, 0)
    target_days = tg.select("__k", "__b").distinct()
    # Only events on a day that holds a target take part in the same-day pass.
    ev_on_target_days = merge_join(ev, target_days, ["__k", "__b"], "left_semi")
    rows = ev_on_target_days.select(
        "__k", "__b", F.col("__et").alias("__at"), F.lit(ev_order).alias("__o"), hit.alias("__hit")
    ).unionByName(
        tg.select("__k", "__b", F.col("__t").alias("__at"), F.lit(tg_order).alias("__o"),
                  F.lit(None).cast(hit_type).alias("__hit"))
    )
    # Forward, the rows are read from the latest to the earliest, so that in
    # both directions the frame grows row by row and each row costs the same.
    def nearest_hit(keys: Sequence[str], order: Sequence[str]) -> Column:
        sorted_by = [F.col(c) if back else F.col(c).desc() for c in order]
        rows_so_far = Window.partitionBy(*keys).orderBy(*sorted_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("__hit", ignorenulls=True).over(rows_so_far)

    same_day = nearest_hit(["__k", "__b"], ["__at", "__o"])
    level1 = rows.select("__k", "__b", "__at", "__o", same_day.alias("__same")).filter(F.col("__o") == tg_order)

    # One summary per (key, day) with events, and the targets' days.
    pick = F.max(hit) if back else F.min(hit)
    summaries = ev.groupBy("__k", "__b").agg(pick.alias("__hit"))
    # A target's day must not see its own day's summary (level 1 covers it).
    sum_order, day_order = (1, 0) if back else (0, 1)
    days = summaries.select("__k", "__b", F.lit(sum_order).alias("__o"), "__hit").unionByName(
        target_days.select("__k", "__b", F.lit(day_order).alias("__o"), F.lit(None).cast(hit_type).alias("__hit"))
    )
    other = nearest_hit(["__k"], ["__b", "__o"])
    level2 = days.select("__k", "__b", "__o", other.alias("__other")).filter(F.col("__o") == day_order).drop("__o")

    joined = merge_join(level1, level2, ["__k", "__b"], "left")
    best = F.coalesce(F.col("__same"), F.col("__other"))
    return joined.select(
        F.col("__k").alias(key),
        F.col("__at").alias(time),
        best["t"].alias("found_time"),
        *[best["v"][c].alias(c) for c in values],
    )


def as_of(
    targets: DataFrame,
    snapshots: DataFrame,
    value_columns: Sequence[str],
    *,
    key: str = "user_id",
    time: str = "as_of_time",
    snapshot_time: str = "snapshot_time",
) -> DataFrame:
    """For each distinct target ``(key, time)`` the newest snapshot with
    ``snapshot_time <= time``; targets without one are dropped.

    Snapshots sharing an account and time are resolved to the smallest by
    ``value_columns`` in order (text by bytes, nulls first), so the result is
    deterministic. Output: key, time, snapshot_time, then ``value_columns``.
    """
    found = nearest(
        targets, snapshots, value_columns, direction=BACKWARD, inclusive=True,
        key=key, time=time, event_time=snapshot_time,
    )
    return found.filter(F.col("found_time").isNotNull()).select(
        key, time, F.col("found_time").alias(snapshot_time), *value_columns
    )
