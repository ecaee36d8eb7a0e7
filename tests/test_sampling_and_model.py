"""Exact-size seeded sampling and splits, and the logistic model against a
NumPy Newton solver of the same objective."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import learning, sampling
from riskloom.plans import learning as jobs
from riskloom.sources.tables import read_table
from tests.conftest import norm_rows, sf_dir


@pytest.fixture(scope="module")
def rows(spark):
    return read_table(spark, sf_dir("sf0.01"), "feature_rows")


def test_negative_sample_sizes_and_determinism(spark, rows):
    for ratio in (1.0, 0.25, 0.5):
        config = sampling.NegativeSamplingConfig(ratio=ratio, seed=3)
        sample = sampling.negative_sample(rows, config)
        counts = dict(sample.groupBy("label_value").count().collect())
        p = rows.filter("label_value = 1").count()
        c = sampling.annotate_negative_candidates(rows).filter("negative_candidate").count()
        assert counts[1] == p
        assert counts.get(0, 0) == min(c, round(p * ratio))
        again = sampling.negative_sample(rows, config)
        assert norm_rows(sample.collect()) == norm_rows(again.collect())
        assert sample.filter("label_value = 0 AND NOT negative_candidate").count() == 0


def test_first_k_takes_exactly_k_per_group(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).alias("v"))
    quotas = {0: 0, 1: 7, 2: 1500}
    marked = sampling.first_k_by_hash(df, quotas, group="g", seed=9)
    got = dict(marked.filter("__take").groupBy("g").count().collect())
    assert got.get(0, 0) == 0 and got[1] == 7 and got[2] == 1000
    assert marked.count() == 3000


def test_stratified_quotas():
    assert sampling.stratified_quotas({0: 937, 1: 268}, 0.3) == {0: 281, 1: 81}
    q = sampling.stratified_quotas({0: 5, 1: 5}, 0.3)
    assert sum(q.values()) == 3 and q[1] == 2


def test_split_is_exact_disjoint_and_complete(spark, rows):
    split = sampling.split_stratified(rows, 0.3, 0)
    kept = rows.filter("label_value IN (0, 1)")
    n = kept.count()
    assert split.count() == n
    assert split.filter("split = 'validation'").count() == math.ceil(0.3 * n)
    assert norm_rows(split.drop("split").collect()) == norm_rows(kept.collect())


def test_time_split_fails_when_a_part_is_empty(spark, rows):
    import datetime as dt

    with pytest.raises(ValueError):
        sampling.split_by_time(rows, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))


def test_logistic_model_matches_newton_solution(spark, rows):
    train, _ = jobs._split(spark, sf_dir("sf0.01"))
    trained = learning.train(train)
    got = np.array([r.coefficient for r in trained.coefficients(spark).collect()])
    usable = train.filter(learning.usable())
    data = learning.preprocess(usable, trained.prep).collect()
    x = np.array([r.x for r in data])
    y = np.array([r.label_value for r in data], dtype=float)
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    penalty = np.r_[np.ones(len(w) - 1), 0.0]
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + penalty * w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(penalty)
        w -= np.linalg.solve(hess, grad)
    assert np.abs(got - w).max() < 1e-4
    scores = trained.score(usable).select("risk_score").collect()
    assert all(0.0 <= r.risk_score <= 100.0 for r in scores)


def test_saved_model_reloads_and_replays_split(spark, tmp_path):
    out = jobs.ml_saved_model_eval(spark, sf_dir("sf0.01"), root=str(tmp_path))
    rows = out.collect()
    assert [r.threshold for r in rows] == [float(t) for t in range(0, 101, 10)]
    assert len({r.tp + r.fn for r in rows}) == 1
    assert {r.score_source for r in rows} == {"ml_model"}
    _, meta = learning.load(spark, str(tmp_path / "logreg_v001"))
    assert meta["model_version"] == "logreg_v001" and meta["random_state"] == 0


def test_first_k_with_many_identical_rows(spark):
    # Two thirds of the rows are copies of one row.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit(7)).otherwise(F.col("id")).alias("v"), F.lit("g").alias("g")
    )
    for k in (1, 500, 1999, 2500, 3000):
        marked = sampling.first_k_by_hash(df, {"g": k}, group="g", seed=1)
        assert marked.filter("__take").count() == k
        assert marked.count() == 3000
        assert marked.groupBy("v").count().filter("v = 7").first()["count"] == 2000


def test_samples_read_their_rows_three_times_at_most(spark):
    table = spark.range(3000).selectExpr(
        "id", "cast(id % 4 = 0 as int) label_value", "5000L account_age_minutes", "id % 100 contacts_24h", "0L messages_1h",
        "0L failed_login_count_24h", "0.0D recipient_block_rate_24h",
    )
    for job, reads in ((sampling.negative_sample, 3), (sampling.split_stratified, 3), (sampling.sampling_report, 1)):
        read = spark.sparkContext.accumulator(0)

        def count(batches, read=read):
            for batch in batches:
                read.add(len(batch))
                yield batch

        job(table.mapInPandas(count, table.schema)).collect()
        assert 0 < read.value <= 3000 * reads
