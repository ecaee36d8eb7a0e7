"""Monitoring jobs over the stored score log, operator log and behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import labeling, monitoring
from riskloom.plans.learning import DEFAULT_CUTOFF
from riskloom.plans.operations import completed_scores
from riskloom.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeling.human_labels(_t(spark, base_dir, "operator_actions"))


def label_coverage_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scoring day, the share of score results with a verdict within seven days."""
    return monitoring.label_coverage_by_day(_t(spark, base_dir, "score_results"), _labels(spark, base_dir))


def score_distribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily score histogram per scorer version."""
    return monitoring.score_distribution_drift(_t(spark, base_dir, "score_results"))


def production_score_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged scores of completed runs judged against later verdicts, per scorer version."""
    return monitoring.production_score_precision(completed_scores(spark, base_dir), _labels(spark, base_dir))


def approx_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct devices per account and day from login events."""
    return monitoring.approx_distinct_devices(_t(spark, base_dir, "behavior_logs"))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate score percentiles per scorer version."""
    return monitoring.approx_score_quantiles(_t(spark, base_dir, "score_results"))


def weekly_feature_drift(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """How far each feature has drifted, week by week, from the rows before the
    cutoff, which a model was trained on."""
    return monitoring.feature_drift(_t(spark, base_dir, "feature_rows"), cutoff)
