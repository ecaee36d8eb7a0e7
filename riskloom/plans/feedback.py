"""Production scores judged by later verdicts, as labeled rows for evaluation, and
the evaluation of saved models on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features, temporal
from riskloom.plans import learning, operations
from riskloom.plans.features import human_labels
from riskloom.session import join_path, materialize, new_job_dir
from riskloom.sources import schemas
from riskloom.sources.tables import read_table

JUDGED_WITHIN = "INTERVAL 30 DAYS"


def judged_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct (user_id, as_of_time) of ``scores`` with the latest verdict of
    the following 30 days: label_value and label_time. Keys without a verdict, and
    those whose latest verdicts disagree, are left out."""
    verdicts = labels.groupBy("user_id", "label_time").agg(F.min("label_value").alias("low"), F.max("label_value").alias("high"))
    keys = scores.select("user_id", (F.col("as_of_time") + F.expr(JUDGED_WITHIN)).alias("deadline"))
    found = temporal.nearest(keys, verdicts, ["low", "high"], time="deadline", event_time="label_time")
    found = found.withColumn("as_of_time", F.col("deadline") - F.expr(JUDGED_WITHIN))
    judged = found.filter((F.col("found_time") > F.col("as_of_time")) & (F.col("low") == F.col("high")))
    return judged.select("user_id", "as_of_time", F.col("low").alias("label_value"), F.col("found_time").alias("label_time"))


def production_feedback_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled feature rows for every scored account and time that a human judged
    within 30 days."""
    judged = materialize(judged_scores(operations.completed_scores(spark, folder), human_labels(spark, folder)))
    tables = [read_table(spark, folder, n) for n in ("accounts", "account_profiles", "status_snapshots", "behavior_logs")]
    rows = features.snapshot_feature_rows(judged.withColumn("target_source", F.lit("production_score")), *tables)
    columns = ["user_id", "as_of_time", "label_value", "label_time", *schemas.FEATURE_COLUMNS, "plan"]
    return rows.join(judged, ["user_id", "as_of_time"]).select(*columns)


def saved_model_feedback_eval(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Threshold sweep of a saved model over the rows fed back from production.
    Without ``model_path``, the release model is trained and saved first."""
    if model_path is None:
        root = new_job_dir(spark, "model")
        learning.ml_release_model_report(spark, folder, root=root)
        model_path = join_path(root, learning.DEFAULT_MODEL_VERSION)
    return learning.evaluate_saved_model(spark, model_path, production_feedback_rows(spark, folder))
