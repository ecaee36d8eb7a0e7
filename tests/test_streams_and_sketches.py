"""Final results of the streaming jobs against oracle SQL, and the
approximate summaries against exact answers."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from riskloom.operators.features import json_field
from riskloom.plans import monitoring
from riskloom.streaming import jobs, jobs_sql
from tests.conftest import assert_same_rows, duck_rows, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_hourly_counts_final_result(spark, scale, tmp_path):
    base = sf_dir(scale)
    got = jobs.stream_hourly_event_counts(spark, base, root=str(tmp_path))
    assert_same_rows(got, duck_rows(base, jobs_sql.STREAM_HOURLY_EVENT_COUNTS_SQL))


def test_stream_ingest_final_result(spark, tmp_path):
    base = sf_dir("odd")
    got = jobs.stream_behavior_ingest(spark, base, root=str(tmp_path))
    assert_same_rows(got, duck_rows(base, jobs_sql.STREAM_BEHAVIOR_INGEST_SQL))


def test_approx_distinct_devices_within_tolerance(spark):
    base = sf_dir("sf0.01")
    approx = monitoring.approx_distinct_devices(spark, base)
    events = spark.read.parquet(f"{base}/behavior_logs.parquet")
    exact = (
        events.filter(F.col("event_name") == "login")
        .select("user_id", F.to_date("event_time").alias("event_date"), json_field("event_properties", "device_id").alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(F.countDistinct("d").alias("exact"))
    )
    rows = approx.join(exact, ["user_id", "event_date"], "full").collect()
    assert rows and all(r.approx_devices is not None and r.exact is not None for r in rows)
    close = sum(1 for r in rows if abs(r.approx_devices - r.exact) <= max(0.1 * r.exact, 0.5))
    assert close >= 0.95 * len(rows)


def test_approx_quantiles_within_rank_tolerance(spark):
    base = sf_dir("sf0.01")
    got = {r.score_version: r for r in monitoring.approx_score_quantiles(spark, base).collect()}
    con = duckdb.connect()
    scores = con.execute(
        f"SELECT score_version, risk_score FROM read_parquet('{base}/score_results.parquet') "
        "WHERE NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 100"
    ).fetchall()
    by_version: dict[str, list[float]] = {}
    for v, s in scores:
        by_version.setdefault(v, []).append(s)
    assert set(got) == set(by_version)
    for version, values in by_version.items():
        values.sort()
        n = len(values)
        assert got[version].row_count == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            value = getattr(got[version], col)
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1
