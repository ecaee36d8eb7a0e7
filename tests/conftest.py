"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB runner for the oracle SQL."""

from __future__ import annotations

import math
import os
import tempfile
import time

# Collected timestamps are rendered in the process zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest

from riskloom.session import build_session

TABLES = [
    "accounts", "account_profiles", "status_snapshots", "behavior_logs", "operator_actions",
    "feature_rows", "score_results", "action_candidates", "log_manifests",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="riskloom-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, ordered_by: list[int] | None = None):
    """Compare as multisets of rounded rows; optionally check an ordering key."""
    got = [tuple(r) for r in spark_df.collect()]
    a, b = norm_rows(got), norm_rows(expected_rows)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected_rows)}; missing {missing}; extra {extra}")
    if ordered_by:
        keys = [tuple(_norm(r[i]) for i in ordered_by) for r in got]
        want = [tuple(_norm(r[i]) for i in ordered_by) for r in expected_rows]
        assert keys == want, "row order differs"
