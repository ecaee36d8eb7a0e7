"""The review schedule against a simulation of the reviewers day by day."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import triage
from riskloom.operators.capacity import backlog, first_free_days, review_schedule
from riskloom.plans import operations


def simulate(arrived: list[int], capacity: int) -> list[tuple[int, int]]:
    """Review day and place of cases in queue order, each day taking the first that wait."""
    waiting, found, day = set(range(len(arrived))), {}, 0
    while waiting:
        today = sorted(case for case in waiting if arrived[case] <= day)[:capacity]
        found |= {case: (day, place) for place, case in enumerate(today, 1)}
        waiting -= set(today)
        day += 1
    return [found[case] for case in range(len(arrived))]


def test_a_backlog_grows_and_drains():
    assert backlog(np.array([5, 0, 0, 1, 4]), 2).tolist() == [3, 1, 0, 0, 2]


@pytest.mark.parametrize("seed", range(20))
def test_blocks_of_the_queue_fit_together(seed):
    rng = np.random.default_rng(seed)
    days, capacity, size = int(rng.integers(1, 30)), int(rng.integers(1, 6)), int(rng.integers(1, 40))
    arrived = rng.integers(0, days, int(rng.integers(1, 150)))
    found = []
    for low in range(0, len(arrived), size):
        ahead = np.bincount(arrived[:low], minlength=days)
        found += zip(*(c.tolist() for c in first_free_days(arrived[low : low + size], ahead, capacity)), strict=True)
    assert found == simulate(arrived.tolist(), capacity)


@pytest.mark.parametrize("block_cases", [7, 50_000])
def test_schedule_of_small_queue(spark, block_cases):
    rng, start = np.random.default_rng(3), datetime(2026, 3, 1, 12)
    scores = [None, float("nan"), 80.0, 95.0, 95.0]
    # Made up for the test: 60 candidates with ties, missing scores and priorities, over 12 days with a gap.
    rows = [
        (f"c{i:02}", f"u{i % 7}", scores[i % 5], ["high", "standard", None][i % 3], start + timedelta(days=d + 30 * (d > 8)))
        for i, d in enumerate(rng.integers(0, 12, 60).tolist())
    ]
    rows.append(("c99", "u1", 99.0, "high", None))
    cases = spark.createDataFrame(rows, "action_candidate_id string, user_id string, risk_score double, candidate_priority string, created_at timestamp")
    out = review_schedule(cases, triage.queue_order(), F.to_date("created_at"), 3, block_cases)
    got = {r["action_candidate_id"]: r for r in out.collect()}
    assert len(got) == 61
    never = got.pop("c99")
    assert [never[c] for c in ("arrival_date", "review_date", "day_position", "waiting_days")] == [None] * 4

    def place(row):
        score = -1.0 if row[2] is None or row[2] != row[2] else row[2]
        return {"high": 0, "standard": 1}.get(row[3], 99), -score, row[1], row[0]

    queue = sorted(rows[:-1], key=place)
    expected = simulate([(r[4] - start).days for r in queue], 3)
    for row, (day, position) in zip(queue, expected, strict=True):
        found = got[row[0]]
        assert found["review_date"] == (start + timedelta(days=day)).date()
        assert (found["day_position"], found["waiting_days"]) == (position, day - (row[4] - start).days)


def test_all_stored_candidates_get_a_review(spark, small_dir):
    rows = operations.review_capacity_schedule(spark, small_dir, capacity=2).collect()
    candidates = spark.read.parquet(f"{small_dir}/action_candidates.parquet").where("decision = 'action_candidate'")
    assert sorted(r["action_candidate_id"] for r in rows) == sorted(r[0] for r in candidates.select("action_candidate_id").collect())
    assert all(r["waiting_days"] >= 0 and 1 <= r["day_position"] <= 2 for r in rows)
    assert len({(r["review_date"], r["day_position"]) for r in rows}) == len(rows)


def test_no_candidates_and_no_capacity(spark):
    cases = spark.createDataFrame([], "action_candidate_id string, user_id string, risk_score double, candidate_priority string, created_at timestamp")
    assert review_schedule(cases, triage.queue_order(), F.to_date("created_at"), 10).count() == 0
    with pytest.raises(ValueError):
        review_schedule(cases, triage.queue_order(), F.to_date("created_at"), 0)
