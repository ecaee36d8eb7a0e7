"""Point-in-time operators on small hand-built tables: window edges, idle
targets, snapshot ties, and a randomized comparison of the bucketed lookback
and the as-of lookup with brute-force Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.rules import RULE_SETS
from riskloom.operators import features, temporal
from riskloom.plans import features as jobs
from riskloom.sources.tables import read_table
from tests.conftest import norm_rows, sf_dir
from riskloom.operators.temporal import count_of, distinct_of, flag_of

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, 10, 30, 0, tzinfo=UTC)
HOUR = features.HOUR
DAY = features.DAY

EVENT_SCHEMA = "event_id string, user_id string, event_time timestamp, event_name string, event_detail string"
TARGET_SCHEMA = "user_id string, as_of_time timestamp"


def naive(t: dt.datetime) -> dt.datetime:
    """Collected timestamps come back as naive UTC (the test process runs in UTC)."""
    return t.astimezone(UTC).replace(tzinfo=None)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _targets(spark, rows):
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def test_window_edges(spark):
    t = T0
    events = _events(spark, [
        ("e1", "u1", t, "contact_created", None),                            # exactly at t: excluded
        ("e2", "u1", t - dt.timedelta(hours=24), "contact_created", None),   # exactly t - 24h: included
        ("e3", "u1", t - dt.timedelta(hours=24, microseconds=1), "contact_created", None),  # just outside
        ("e4", "u1", t - dt.timedelta(minutes=65), "message_sent", "link"),  # in 24h only
        ("e5", "u1", t - dt.timedelta(minutes=55), "message_sent", "text"),  # in 1h
        ("e6", "u1", t - dt.timedelta(minutes=30), "recipient_blocked", None),
        ("e6", "u1", t - dt.timedelta(minutes=30), "recipient_blocked", None),  # a redelivered copy
        ("e7", "u1", t - dt.timedelta(minutes=10), "Message_Sent", None),    # other spelling: not a message
        ("e8", "u2", t - dt.timedelta(minutes=5), "contact_created", None),  # other account
    ])
    targets = _targets(spark, [("u1", t), ("u1", t), ("u3", t)])
    out = {r["user_id"]: r for r in features.event_counts(targets, events).collect()}
    assert set(out) == {"u1", "u3"}
    u1 = out["u1"]
    assert u1["contacts_24h"] == 1
    assert u1["messages_24h"] == 2 and u1["messages_1h"] == 1
    assert u1["link_messages_1h"] == 0
    assert u1["recipient_blocks_24h"] == 1
    assert all(out["u3"][c] == 0 for c in features.EVENT_COUNT_COLUMNS)
    ratios = {r["user_id"]: r for r in features.ratio_features(features.event_counts(targets, events)).collect()}
    assert ratios["u1"]["recipient_block_rate_24h"] == 0.5
    assert ratios["u3"]["recipient_block_rate_24h"] == 0.0 and ratios["u3"]["message_link_ratio_1h"] == 0.0


def test_all_events_later_give_zeros(spark):
    events = _events(spark, [("e1", "u1", T0 + dt.timedelta(hours=1), "contact_created", None)])
    row = features.event_counts(_targets(spark, [("u1", T0)]), events).first()
    assert row["contacts_24h"] == 0


def test_target_on_the_hour_and_off_it(spark):
    on_hour = dt.datetime(2026, 5, 1, 10, 0, 0, tzinfo=UTC)
    off_hour = on_hour + dt.timedelta(minutes=1)
    events = _events(spark, [
        ("a", "u", on_hour - dt.timedelta(minutes=1), "message_sent", None),
        ("b", "u", on_hour - dt.timedelta(hours=1), "message_sent", None),
        ("c", "u", on_hour - dt.timedelta(hours=23, minutes=59, seconds=59), "failed_login", None),
        ("d", "u", on_hour - dt.timedelta(hours=24), "failed_login", None),
        ("e", "u", on_hour, "message_sent", None),
    ])
    counts = features.event_counts(_targets(spark, [("u", on_hour), ("u", off_hour)]), events)
    rows = {r["as_of_time"]: r for r in counts.collect()}
    a = rows[naive(on_hour)]
    assert a["messages_1h"] == 2 and a["failed_logins_24h"] == 2
    b = rows[naive(off_hour)]
    assert b["messages_1h"] == 2  # a, e; b is 61 minutes before
    assert b["failed_logins_24h"] == 0  # c and d both lie before 10:01 of the day before


def test_distinct_and_flag_measures(spark):
    events = spark.createDataFrame(
        [
            ("1", "u", T0 - dt.timedelta(hours=2), "login", '{"device_id": "d1", "country_code": "US"}'),
            ("2", "u", T0 - dt.timedelta(hours=3), "login", '{"device_id": "d1", "country_code": "us"}'),
            ("3", "u", T0 - dt.timedelta(hours=4), "login", '{"device_id": null, "country_code": "US"}'),
            ("4", "u", T0 - dt.timedelta(hours=5), "login", '{"device_id": "d2", "country'),  # cut off, made up
            ("5", "u", T0 - dt.timedelta(hours=6), "login", None),
            ("6", "u", T0 - dt.timedelta(hours=7), "password_reset", "{}"),
        ],
        "event_id string, user_id string, event_time timestamp, event_name string, event_properties string",
    )
    out = temporal.lookback(
        _targets(spark, [("u", T0), ("v", T0)]), events,
        features.login_distinct_measures() + features.password_reset_measure(),
    )
    rows = {r["user_id"]: r for r in out.collect()}
    assert rows["u"]["device_count_24h"] == 1
    assert rows["u"]["login_country_changes_24h"] == 2
    assert rows["u"]["password_reset_24h"] == 1
    assert rows["v"]["device_count_24h"] == 0 and rows["v"]["password_reset_24h"] == 0


SNAP_SCHEMA = (
    "user_id string, snapshot_time timestamp, account_status string, plan string, email_verified int, "
    "phone_verified int, profile_completeness int"
)


def test_as_of_snapshot(spark):
    snaps = spark.createDataFrame(
        [
            ("u1", T0 - dt.timedelta(days=3), "active", "free", 0, 0, 10),
            ("u1", T0 + dt.timedelta(minutes=5), "suspended", "free", 0, 0, 10),  # after t: ignored
            ("u2", T0, "active", "paid", 1, 1, 90),  # exactly at t: used
            ("u3", T0 - dt.timedelta(days=1), "suspended", "free", 1, 1, 50),  # tie at one instant:
            ("u3", T0 - dt.timedelta(days=1), "active", "free", 1, 1, 50),  # smallest status wins
            ("u4", T0 + dt.timedelta(days=1), "active", "free", 1, 1, 50),  # only later: no row
        ],
        SNAP_SCHEMA,
    )
    targets = _targets(spark, [("u1", T0), ("u2", T0), ("u3", T0), ("u4", T0), ("u5", T0)])
    out = {r["user_id"]: r for r in features.snapshot_state(targets, snaps).collect()}
    assert set(out) == {"u1", "u2", "u3"}
    assert out["u1"]["account_status"] == "active"
    assert out["u2"]["plan"] == "paid"
    assert out["u3"]["account_status"] == "active"


def test_elapsed_minutes_are_exact(spark):
    created = T0 - dt.timedelta(days=3, hours=16, minutes=10)
    df = spark.createDataFrame([(created, T0)], "c timestamp, t timestamp")
    row = df.select(
        features.elapsed_minutes("c", "t").alias("a"), features.elapsed_minutes("t", "c").alias("b")
    ).first()
    assert row["a"] == 5290 and row["b"] == -5290


# ---- randomized comparison with brute force ------------------------------------

BASE = dt.datetime(2026, 5, 1, 0, 0, 0, tzinfo=UTC)
offsets = st.integers(min_value=0, max_value=3 * 24 * 3600 * 1_000_000)
names = st.sampled_from(["message_sent", "contact_created", "login"])


@settings(max_examples=12, deadline=None)
@given(
    events=st.lists(st.tuples(st.sampled_from(["a", "b"]), offsets, names, st.integers(0, 3)), max_size=40),
    targets=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), offsets), min_size=1, max_size=8),
)
def test_lookback_equals_brute_force(spark, events, targets):
    ev_rows = [
        (f"e{i}", u, BASE + dt.timedelta(microseconds=off), name, f"d{dev}")
        for i, (u, off, name, dev) in enumerate(events)
    ]
    ev = spark.createDataFrame(ev_rows or [("x", "z", BASE, "login", "d0")], EVENT_SCHEMA)
    tg_rows = [(u, BASE + dt.timedelta(microseconds=off)) for u, off in targets]
    measures = [
        count_of("m24", DAY, F.col("event_name") == "message_sent"),
        count_of("m1", HOUR, F.col("event_name") == "message_sent"),
        distinct_of("devices", DAY, F.col("event_name") == "login", F.col("event_detail")),
        flag_of("contact", HOUR, F.col("event_name") == "contact_created"),
    ]
    got = {
        (r["user_id"], r["as_of_time"]): (r["m24"], r["m1"], r["devices"], r["contact"])
        for r in temporal.lookback(_targets(spark, tg_rows), ev, measures).collect()
    }
    day, hour = dt.timedelta(hours=24), dt.timedelta(hours=1)
    for u, t in set(tg_rows):

        def within(e, w, u=u, t=t):
            return e[1] == u and t - w <= e[2] < t

        want = (
            sum(1 for e in ev_rows if within(e, day) and e[3] == "message_sent"),
            sum(1 for e in ev_rows if within(e, hour) and e[3] == "message_sent"),
            len({e[4] for e in ev_rows if within(e, day) and e[3] == "login"}),
            int(any(within(e, hour) and e[3] == "contact_created" for e in ev_rows)),
        )
        assert got[(u, naive(t))] == want, (u, t)


times = st.integers(min_value=0, max_value=6 * 24 * 3600).map(lambda s: BASE + dt.timedelta(seconds=s * 60 % (6 * 86400)))


@settings(max_examples=10, deadline=None)
@given(
    events=st.lists(st.tuples(st.sampled_from(["a", "b"]), times, st.integers(0, 2)), max_size=25),
    targets=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), times), min_size=1, max_size=8),
    direction=st.sampled_from([temporal.BACKWARD, temporal.FORWARD]),
    inclusive=st.booleans(),
)
def test_nearest_equals_brute_force(spark, events, targets, direction, inclusive):
    ev = spark.createDataFrame(events or [("z", BASE, 0)], "user_id string, event_time timestamp, v int")
    tg = _targets(spark, targets)
    out = {
        (r["user_id"], r["as_of_time"]): (r["found_time"], r["v"])
        for r in temporal.nearest(tg, ev, ["v"], direction=direction, inclusive=inclusive).collect()
    }
    for u, t in set(targets):
        if direction == temporal.BACKWARD:
            cands = [e for e in events if e[0] == u and (e[1] <= t if inclusive else e[1] < t)]
            best = max((e[1] for e in cands), default=None)
        else:
            cands = [e for e in events if e[0] == u and (e[1] >= t if inclusive else e[1] > t)]
            best = min((e[1] for e in cands), default=None)
        want_v = min((e[2] for e in cands if e[1] == best), default=None)
        got_t, got_v = out[(u, naive(t))]
        assert (got_t, got_v) == ((naive(best) if best else None), want_v), (u, t, direction, inclusive)


def test_lookback_does_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = norm_rows(jobs.event_feature_rows(spark, sf_dir("odd")).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        b = norm_rows(jobs.event_feature_rows(spark, sf_dir("odd")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_rule_scores_ignore_the_label(spark):
    rows = read_table(spark, sf_dir("odd"), "feature_rows")
    flipped = rows.withColumn("label_value", 1 - F.coalesce(F.col("label_value"), F.lit(0)))
    for rules in RULE_SETS.values():
        a = [r[0] for r in rows.select(rules.score()).collect()]
        b = [r[0] for r in flipped.select(rules.score()).collect()]
        assert a == b
