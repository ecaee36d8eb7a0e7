"""The two point-in-time feature sets, built from the lookback and as-of
operators.

Set A (snapshot features): counts of named events over 24 hours and 1 hour,
ratios rounded to four decimals, a composite profile signal, the plan and
state from the as-of status snapshot, and ten context columns. Only targets of
accounts that are ``active`` at the target time get a row.

Set B (event features): counts over the same windows, distinct devices and
countries from login-event properties, a password-reset flag, unrounded
ratios, minute-boundary account age and the account's current plan.

Both sets share column names for the ten scorer features, so every scorer and
evaluation operator runs on either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import MICROS_PER_HOUR, is_true, safe_ratio
from riskloom.functions.joins import merge_join
from riskloom.operators import temporal
from riskloom.operators.temporal import count_of, distinct_of, flag_of

DAY = 24 * MICROS_PER_HOUR
HOUR = MICROS_PER_HOUR

# Behaviour-log event names the features read (matched exactly).
CONTACT_CREATED = "contact_created"
MESSAGE_SENT = "message_sent"
MESSAGE_SENT_WITH_LINK = "message_sent_with_link"
PROFILE_UPDATED = "profile_updated"
NEW_DEVICE_LOGIN = "new_device_login"
FAILED_LOGIN = "failed_login"
COUNTRY_CHANGED = "country_changed"
PASSWORD_RESET = "password_reset"
RECIPIENT_BLOCKED = "recipient_blocked"
LOGIN = "login"

SNAPSHOT_COLUMNS = ["account_status", "plan", "email_verified", "phone_verified", "profile_completeness"]


def _named(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def event_count_measures():
    """Raw event counts per target (set A vocabulary)."""
    return [
        count_of("contacts_24h", DAY, _named(CONTACT_CREATED)),
        count_of("messages_1h", HOUR, _named(MESSAGE_SENT)),
        count_of("messages_24h", DAY, _named(MESSAGE_SENT)),
        count_of("link_messages_1h", HOUR, _named(MESSAGE_SENT) & (F.col("event_detail") == F.lit("link"))),
        count_of("profile_updated_24h", DAY, _named(PROFILE_UPDATED)),
        count_of("new_device_logins_24h", DAY, _named(NEW_DEVICE_LOGIN)),
        count_of("failed_logins_24h", DAY, _named(FAILED_LOGIN)),
        count_of("country_changes_24h", DAY, _named(COUNTRY_CHANGED)),
        count_of("password_resets_24h", DAY, _named(PASSWORD_RESET)),
        count_of("recipient_blocks_24h", DAY, _named(RECIPIENT_BLOCKED)),
    ]


EVENT_COUNT_COLUMNS = [
    "contacts_24h", "messages_1h", "messages_24h", "link_messages_1h", "profile_updated_24h",
    "new_device_logins_24h", "failed_logins_24h", "country_changes_24h", "password_resets_24h",
    "recipient_blocks_24h",
]


def event_counts(targets: DataFrame, behavior: DataFrame) -> DataFrame:
    """Set A lookback counts per distinct target (zeros when idle)."""
    return temporal.lookback(targets, behavior, event_count_measures()).select(
        "user_id", "as_of_time", *EVENT_COUNT_COLUMNS
    )


def next_midnight(time: str = "event_time") -> Column:
    """The first midnight (UTC) after a time: the one whose last 24 hours hold it."""
    return F.date_trunc("day", F.col(time)) + F.expr("INTERVAL 1 DAY")


def _midnight_hits(behavior: DataFrame, *keep: Column) -> DataFrame:
    """The events that count for the midnight after them, with a flag for each set A count."""
    midnight, hits = next_midnight(), {}
    for m in event_count_measures():
        start = F.unix_micros(midnight) - F.lit(m.window_micros)
        hits[m.name] = is_true(m.condition) & (F.unix_micros("event_time") >= start)
    rows = behavior.select("event_id", "user_id", midnight.alias("as_of_time"), *[c.alias(n) for n, c in hits.items()], *keep)
    return rows.filter(F.greatest(*hits))


def midnight_event_counts(behavior: DataFrame) -> DataFrame:
    """Set A counts of each account at each midnight that has any. An event lies
    in the window of one midnight only, so one grouping answers all midnights."""
    rows = _midnight_hits(behavior).distinct()
    return rows.groupBy("user_id", "as_of_time").agg(*[F.count_if(F.col(n)).alias(n) for n in EVENT_COUNT_COLUMNS])


def arrival_midnight(time: str = "ingested_at") -> Column:
    """The first midnight (UTC) at which an event that arrived then is known."""
    return F.date_trunc("day", F.col(time) - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 DAY")


def revised_midnight_counts(behavior: DataFrame) -> DataFrame:
    """Set A counts as they were known at each midnight ``known_at`` that brought
    late events, for the accounts and midnights that have any.

    Each of them begins with the counts known at ``as_of_time`` itself. Copies of an
    event arrive with the first one; an event without arrival time was there in time.
    """
    known = F.greatest(next_midnight(), arrival_midnight()).alias("known_at")
    events = _midnight_hits(behavior, known)
    events = events.groupBy("event_id", "user_id", "as_of_time", *EVENT_COUNT_COLUMNS).agg(F.min("known_at").alias("known_at"))
    counts = events.groupBy("user_id", "as_of_time", "known_at").agg(*[F.count_if(F.col(n)).alias(n) for n in EVENT_COUNT_COLUMNS])

    key = Window.partitionBy("user_id", "as_of_time")
    counts = counts.withColumn("__first", F.min("known_at").over(key)).withColumn("__last", F.max("known_at").over(key))
    counts = counts.filter(F.col("__last") > F.col("as_of_time"))
    # Where nothing arrived in time, a row of zeros comes first.
    none_in_time = (F.col("known_at") == F.col("__first")) & (F.col("known_at") > F.col("as_of_time"))
    times = F.when(none_in_time, F.array("as_of_time", "known_at")).otherwise(F.array("known_at"))
    counts = counts.withColumn("__time", F.explode(times))
    so_far = key.orderBy("__time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrived = [F.sum(F.when(F.col("__time") == F.col("known_at"), F.col(n)).otherwise(0)).over(so_far).alias(n) for n in EVENT_COUNT_COLUMNS]
    return counts.select("user_id", "as_of_time", F.col("__time").alias("known_at"), *arrived)


def rounded_ratio(numerator: str, denominator: str, digits: int = 4) -> Column:
    """numerator / denominator rounded half away from zero; 0.0 without a denominator."""
    return F.round(safe_ratio(numerator, denominator), digits)


def ratio_features(counts: DataFrame) -> DataFrame:
    return counts.select(
        "user_id",
        "as_of_time",
        rounded_ratio("recipient_blocks_24h", "messages_24h").alias("recipient_block_rate_24h"),
        rounded_ratio("link_messages_1h", "messages_1h").alias("message_link_ratio_1h"),
    )


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, exact to the microsecond, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    # Integral division truncates toward zero, as wanted for accounts created after t.
    return F.try_divide(F.unix_micros(e) - F.unix_micros(s), F.lit(60_000_000)).cast("bigint")


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed: both times truncated to the minute, then subtracted."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (
        F.floor(F.unix_micros(e) / F.lit(60_000_000)) - F.floor(F.unix_micros(s) / F.lit(60_000_000))
    ).cast("bigint")


def snapshot_state(targets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The as-of status snapshot of each distinct target."""
    return temporal.as_of(targets, snapshots, SNAPSHOT_COLUMNS)


def midnight_state(targets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The same for targets at midnights, without ordering each of them among the snapshots.

    The state is looked up for the first midnight after each snapshot. It holds until the
    next of these, and is repeated for the days from the account's first target to its last.
    """
    changes = snapshots.select("user_id", arrival_midnight("snapshot_time").alias("as_of_time"))
    in_turn, day = Window.partitionBy("user_id").orderBy("as_of_time"), F.expr("INTERVAL 1 DAY")
    found = snapshot_state(changes, snapshots).withColumn("__next", F.lead("as_of_time").over(in_turn))
    days = targets.groupBy("user_id").agg(F.min("as_of_time").alias("__first"), F.max("as_of_time").alias("__last"))
    since, until = F.greatest("as_of_time", "__first"), F.least(F.col("__next") - day, "__last")
    found = merge_join(found, days, "user_id").filter(since <= until)
    return found.select("user_id", F.explode(F.sequence(since, until, day)).alias("as_of_time"), "snapshot_time", *SNAPSHOT_COLUMNS)


def _not_one(c: str) -> Column:
    return F.coalesce(F.col(c) != F.lit(1), F.lit(True))


def _target_rows(keys: DataFrame, accounts: DataFrame, profiles: DataFrame, state: DataFrame, counts: DataFrame,
                 account_cols: list[str], profile_cols: list[str]) -> DataFrame:
    """Each target key with its as-of state, lookback counts, account and
    profile columns: the two keyed results join on the target key first, then
    the dimensions on the account."""
    rows = merge_join(merge_join(keys, state, ["user_id", "as_of_time"]), counts, ["user_id", "as_of_time"])
    rows = merge_join(rows, accounts.select("user_id", *account_cols), "user_id")
    return merge_join(rows, profiles.select("user_id", *profile_cols), "user_id")


def _profile_columns() -> dict[str, Column]:
    """Account age, composite profile signal, avatar flag, partition date and
    status of a joined target row."""
    t = F.col("as_of_time")
    avatar = F.coalesce(F.col("avatar_uploaded_at") < t, F.lit(False))
    signal = (
        F.col("profile_updated_24h")
        + F.when(F.coalesce(F.col("profile_created_at") < t, F.lit(False)), 1).otherwise(0)
        + F.when(avatar, 1).otherwise(0)
        + F.when(_not_one("email_verified"), 1).otherwise(0)
        + F.when(_not_one("phone_verified"), 1).otherwise(0)
        + F.when(F.coalesce(F.col("profile_completeness") < 50, F.lit(False)), 1).otherwise(0)
    )
    return {
        "account_age_minutes": elapsed_minutes("created_at", "as_of_time"),
        "profile_updates_24h": signal.cast("bigint"),
        "avatar_uploaded": F.when(avatar, 1).otherwise(0).cast("int"),
        "partition_date": F.to_date(t),
        "account_status_as_of": F.col("account_status"),
    }


def profile_features(targets: DataFrame, accounts: DataFrame, profiles: DataFrame, state: DataFrame,
                     counts: DataFrame) -> DataFrame:
    """Account age, composite profile signal, avatar flag, partition date and
    status, for targets with an account, a profile and an as-of snapshot."""
    keys = targets.select("user_id", "as_of_time").distinct()
    rows = _target_rows(keys, accounts, profiles, state, counts.select("user_id", "as_of_time", "profile_updated_24h"),
                        ["created_at"], ["profile_created_at", "avatar_uploaded_at"])
    return rows.select("user_id", "as_of_time", *[c.alias(n) for n, c in _profile_columns().items()])


SET_A_COLUMNS = [
    "user_id", "as_of_time", "account_age_minutes", "contacts_24h", "messages_1h", "profile_updates_24h",
    "device_count_24h", "failed_login_count_24h", "login_country_changes_24h", "password_reset_24h",
    "recipient_block_rate_24h", "message_link_ratio_1h", "plan", "partition_date", "target_source",
    "signup_method", "initial_country", "account_status_as_of", "email_verified", "phone_verified",
    "profile_completeness", "bio_length", "avatar_uploaded",
]
CONTEXT_COLUMNS = [
    "partition_date", "target_source", "signup_method", "initial_country", "account_status_as_of",
    "email_verified", "phone_verified", "profile_completeness", "bio_length", "avatar_uploaded",
]


def snapshot_feature_rows(targets: DataFrame, accounts: DataFrame, profiles: DataFrame, snapshots: DataFrame,
                          behavior: DataFrame) -> DataFrame:
    """Set A feature rows: one per distinct target whose account exists, has a
    profile and is ``active`` in its as-of snapshot; no label.

    The as-of state and the lookback counts are each computed once per
    distinct target; inactive targets are dropped before the joins, and each
    table is joined once.
    """
    keys = targets.select("user_id", "as_of_time", "target_source").dropDuplicates(["user_id", "as_of_time"])
    return counted_feature_rows(keys, accounts, profiles, snapshots, event_counts(keys, behavior))


def midnight_feature_rows(keys: DataFrame, accounts: DataFrame, profiles: DataFrame, snapshots: DataFrame,
                          behavior: DataFrame) -> DataFrame:
    """The same rows for distinct targets at midnights, without a lookback per target."""
    counts = merge_join(keys.select("user_id", "as_of_time"), midnight_event_counts(behavior), ["user_id", "as_of_time"], "left")
    return counted_feature_rows(keys, accounts, profiles, snapshots, counts.fillna(0, EVENT_COUNT_COLUMNS), state_of=midnight_state)


def counted_feature_rows(keys: DataFrame, accounts: DataFrame, profiles: DataFrame, snapshots: DataFrame, counts: DataFrame,
                         keep: Sequence[str] = (), state_of: Callable[[DataFrame, DataFrame], DataFrame] = snapshot_state) -> DataFrame:
    """Set A feature rows of distinct targets from their event counts: one for each
    row of ``counts``, with its columns ``keep``. ``state_of`` finds their as-of snapshots."""
    state = state_of(keys, snapshots).filter(F.col("account_status") == F.lit("active"))
    rows = _target_rows(
        keys, accounts, profiles, state.drop("snapshot_time"), counts,
        ["created_at", "signup_method", "initial_country"],
        ["profile_created_at", "avatar_uploaded_at", "bio_length"],
    )
    prof = _profile_columns()
    return rows.select(
        "user_id",
        "as_of_time",
        prof["account_age_minutes"].alias("account_age_minutes"),
        F.col("contacts_24h").cast("bigint").alias("contacts_24h"),
        F.col("messages_1h").cast("bigint").alias("messages_1h"),
        prof["profile_updates_24h"].alias("profile_updates_24h"),
        F.col("new_device_logins_24h").cast("bigint").alias("device_count_24h"),
        F.col("failed_logins_24h").cast("bigint").alias("failed_login_count_24h"),
        F.col("country_changes_24h").cast("bigint").alias("login_country_changes_24h"),
        F.col("password_resets_24h").cast("bigint").alias("password_reset_24h"),
        rounded_ratio("recipient_blocks_24h", "messages_24h").alias("recipient_block_rate_24h"),
        rounded_ratio("link_messages_1h", "messages_1h").alias("message_link_ratio_1h"),
        "plan",
        prof["partition_date"].alias("partition_date"),
        "target_source",
        "signup_method",
        "initial_country",
        prof["account_status_as_of"].alias("account_status_as_of"),
        "email_verified",
        "phone_verified",
        "profile_completeness",
        "bio_length",
        prof["avatar_uploaded"].alias("avatar_uploaded"),
        *keep,
    )


def attach_labels(feature_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Labeled set A rows: one per label whose key has a feature row, in the
    24-column export order (labeled feature columns, then context)."""
    labeled = merge_join(feature_rows, labels.select("user_id", "as_of_time", "label_value"), ["user_id", "as_of_time"])
    return labeled.select(
        "user_id", "as_of_time", "label_value", "account_age_minutes", "contacts_24h", "messages_1h",
        "profile_updates_24h", "device_count_24h", "failed_login_count_24h", "login_country_changes_24h",
        "password_reset_24h", "recipient_block_rate_24h", "message_link_ratio_1h", "plan", *CONTEXT_COLUMNS,
    )


# ---- set B ---------------------------------------------------------------

def json_field(text: str | Column, field: str) -> Column:
    """Top-level field of a JSON object as text; null when the text is null,
    not valid JSON, has no such field, or holds JSON null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, "map<string,string>")[field]


def login_distinct_measures():
    login = _named(LOGIN)
    props = F.col("event_properties")
    return [
        distinct_of("device_count_24h", DAY, login, json_field(props, "device_id")),
        distinct_of("login_country_changes_24h", DAY, login, json_field(props, "country_code")),
    ]


def password_reset_measure():
    return [flag_of("password_reset_24h", DAY, _named(PASSWORD_RESET))]


def window_measures():
    """Set B counts for the age-and-window feature block."""
    return [
        count_of("contacts_24h", DAY, _named(CONTACT_CREATED)),
        count_of("messages_1h", HOUR, _named(MESSAGE_SENT)),
        count_of("__messages_24h", DAY, _named(MESSAGE_SENT)),
        count_of("profile_updates_24h", DAY, _named(PROFILE_UPDATED)),
        count_of("failed_login_count_24h", DAY, _named(FAILED_LOGIN)),
        count_of("__blocks_24h", DAY, _named(RECIPIENT_BLOCKED)),
        count_of("__links_1h", HOUR, _named(MESSAGE_SENT_WITH_LINK)),
    ]


def event_ratios() -> list[Column]:
    """The unrounded ratios of set B from its window counts."""
    return [
        safe_ratio("__blocks_24h", "__messages_24h").alias("recipient_block_rate_24h"),
        safe_ratio("__links_1h", "messages_1h").alias("message_link_ratio_1h"),
    ]


def event_feature_rows(targets: DataFrame, staged_accounts: DataFrame, staged_behavior: DataFrame,
                       *, include_login_features: bool = True) -> DataFrame:
    """Set B labeled feature rows: one per distinct (user_id, as_of_time,
    label_value) of an existing account, with all measures from one lookback
    pass over the behaviour log."""
    tg = merge_join(
        targets.select("user_id", "as_of_time", "label_value").distinct(),
        staged_accounts.select("user_id", "created_at", "plan"), "user_id",
    )
    measures = window_measures()
    if include_login_features:
        measures = measures + login_distinct_measures() + password_reset_measure()
    counts = temporal.lookback(tg, staged_behavior, measures)
    rows = merge_join(tg, counts, ["user_id", "as_of_time"])
    cols = [
        "user_id",
        "as_of_time",
        "label_value",
        minute_boundaries("created_at", "as_of_time").alias("account_age_minutes"),
        "contacts_24h",
        "messages_1h",
        "profile_updates_24h",
    ]
    if include_login_features:
        cols.append("device_count_24h")
    cols.append("failed_login_count_24h")
    if include_login_features:
        cols += ["login_country_changes_24h", "password_reset_24h"]
    cols += [*event_ratios(), "plan"]
    return rows.select(*cols)
