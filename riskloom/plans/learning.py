"""Sampling, splitting and model jobs over stored labeled feature rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import valid_label
from riskloom.functions.rules import BASELINE
from riskloom.operators import learning, metrics, sampling
from riskloom.operators.contracts import require_columns
from riskloom.session import join_path, new_job_dir
from riskloom.sources import schemas
from riskloom.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 5, 15, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_MODEL_VERSION = "logreg_v001"
VALIDATION_SIZE, RANDOM_STATE = 0.3, 0
TRAINING_WARNING = "This learning baseline evaluates on the same fixture used for training."


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_rows")


def negative_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labeled row marked as a clean negative candidate or not, with the reason."""
    return sampling.annotate_negative_candidates(feature_rows(spark, base_dir))


def negative_sample(spark: SparkSession, base_dir: str, ratio: float = 1.0, seed: int = 0) -> DataFrame:
    """All positives plus an exact-size seeded draw of clean negatives."""
    config = sampling.NegativeSamplingConfig(ratio=ratio, seed=seed)
    return sampling.negative_sample(feature_rows(spark, base_dir), config)


def sampling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by label before and after sampling, and by exclusion reason."""
    return sampling.sampling_report(feature_rows(spark, base_dir))


def sampling_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten example negative candidates."""
    return sampling.example_candidates(feature_rows(spark, base_dir))


def split_stratified(spark: SparkSession, base_dir: str, validation_size: float = VALIDATION_SIZE,
                     seed: int = RANDOM_STATE) -> DataFrame:
    """Seeded, exact-size, label-balanced train/validation split."""
    return sampling.split_columns(sampling.split_stratified(feature_rows(spark, base_dir), validation_size, seed))


def split_by_time(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Train before the cutoff, validation at or after it."""
    return sampling.split_columns(sampling.split_by_time(feature_rows(spark, base_dir), cutoff))


# ---- model ------------------------------------------------------------------

def _split(spark: SparkSession, base_dir: str, validation_size: float = VALIDATION_SIZE, seed: int = RANDOM_STATE):
    split = sampling.split_stratified(feature_rows(spark, base_dir), validation_size, seed)
    return split.filter(F.col("split") == sampling.TRAIN), split.filter(F.col("split") == sampling.VALIDATION)


def _trained(spark: SparkSession, base_dir: str) -> tuple[learning.TrainedModel, DataFrame, DataFrame]:
    """Fit on the training split; the training rows are cached only while
    the optimiser passes over them."""
    train_rows, validation_rows = _split(spark, base_dir)
    cached = train_rows.persist()
    try:
        trained = learning.train(cached)
    finally:
        cached.unpersist()
    return trained, train_rows, validation_rows


def ml_preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised features and one-hot plan of every labeled, usable row,
    with statistics from the training rows."""
    train_rows, _ = _split(spark, base_dir)
    prep = learning.fit_preprocessing(train_rows.filter(learning.usable()))
    return learning.preprocess(feature_rows(spark, base_dir).filter(valid_label()), prep)


def ml_train(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fit the logistic regression on the training rows, save it with its
    metadata, and return one row per weight."""
    trained, _, _ = _trained(spark, base_dir)
    root = root or new_job_dir(spark, "model")
    learning.save(trained, root, {"model_version": DEFAULT_MODEL_VERSION, "validation_size": VALIDATION_SIZE,
                                  "random_state": RANDOM_STATE})
    return trained.coefficients(spark)


def ml_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 x the model's abuse probability for every row with usable features."""
    trained, _, _ = _trained(spark, base_dir)
    return trained.score(feature_rows(spark, base_dir)).select("user_id", "as_of_time", "risk_score")


def model_report(trained: learning.TrainedModel, validation_rows: DataFrame, model_version: str,
                 threshold: float = 80.0) -> DataFrame:
    """One-row report of a model on its validation rows."""
    scored = trained.score(validation_rows)
    pr = metrics.confusion_sweep(scored, [threshold], extra_counts={"evaluation_row_count": F.lit(True)})
    return pr.select(
        F.lit(model_version).alias("model_version"),
        F.lit(int(trained.training_row_count)).cast("bigint").alias("training_row_count"),
        F.col("evaluation_row_count").cast("bigint"),
        F.lit("validation").alias("evaluation_data_role"),
        F.lit(float(threshold)).alias("evaluation_threshold"),
        "precision", "recall", "tp", "fp", "fn",
        F.lit(VALIDATION_SIZE).alias("validation_size"),
        F.lit(RANDOM_STATE).cast("int").alias("random_state"),
    )


def ml_model_report(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Version, row counts and validation precision/recall at threshold 80."""
    trained, _, validation_rows = _trained(spark, base_dir)
    return model_report(trained, validation_rows, model_version)


def ml_saved_model_eval(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                        root: str | None = None) -> DataFrame:
    """Train and save a model with its metadata, reload it, and sweep
    thresholds over the validation rows of the split the metadata records."""
    trained, _, _ = _trained(spark, base_dir)
    root = root or new_job_dir(spark, "model")
    path = join_path(root, model_version)
    learning.save(trained, path, {"model_version": model_version, "validation_size": VALIDATION_SIZE,
                                  "random_state": RANDOM_STATE, "training_data": base_dir})
    _, meta = learning.load(spark, path)
    _, validation_rows = _split(spark, base_dir, float(meta["validation_size"]), int(meta["random_state"]))
    return evaluate_saved_model(spark, path, validation_rows)


def evaluate_saved_model(spark: SparkSession, path: str, rows: DataFrame,
                         thresholds=tuple(metrics.DEFAULT_THRESHOLDS)) -> DataFrame:
    """Threshold sweep of the model saved in ``path`` over any labeled feature
    rows; nothing is fitted. Fails if a required column is missing."""
    require_columns(rows, schemas.LABELED_FEATURE_COLUMNS)
    model, meta = learning.load(spark, path)
    sweep = metrics.confusion_sweep(model.score(rows), list(thresholds))
    return sweep.withColumns({"score_source": F.lit("ml_model"), "score_version": F.lit(meta["model_version"])})


def ml_release_model_report(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_MODEL_VERSION,
                            threshold: float = 80.0, root: str | None = None) -> DataFrame:
    """Train on all labeled rows with usable features, save the model with its
    report as metadata, and return the report. Its metrics are those of the
    training rows, which ``warning`` says."""
    rows = feature_rows(spark, base_dir).filter(valid_label() & learning.usable())
    trained = learning.train(rows)
    found = metrics.precision_recall(trained.score(rows), threshold).first()
    report = {
        "model_version": model_version,
        "training_row_count": trained.training_row_count,
        "evaluation_row_count": trained.training_row_count,
        "evaluation_data_role": "training",
        "evaluation_threshold": float(threshold),
        **{name: found[name] for name in ("precision", "recall", "tp", "fp", "fn")},
        "warning": TRAINING_WARNING,
    }
    learning.save(trained, join_path(root or new_job_dir(spark, "model"), model_version), report)
    return spark.createDataFrame(
        [tuple(report.values())],
        "model_version string, training_row_count long, evaluation_row_count long, evaluation_data_role string, "
        "evaluation_threshold double, precision double, recall double, tp long, fp long, fn long, warning string",
    )


def ml_time_split_backtest(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF, threshold: float = 80.0,
                           model_version: str = DEFAULT_MODEL_VERSION, root: str | None = None) -> DataFrame:
    """Train on the rows before the cutoff, save and reload the model, and judge
    it and the baseline rules on the same later rows, week by week."""
    split = sampling.split_by_time(feature_rows(spark, base_dir).filter(learning.usable()), cutoff)
    trained = learning.train(split.filter(F.col("split") == sampling.TRAIN))
    path = join_path(root or new_job_dir(spark, "model"), model_version)
    learning.save(trained, path, {"model_version": model_version, "split_strategy": "time", "cutoff": cutoff.isoformat()})
    model, _ = learning.load(spark, path)
    scored = model.score(split.filter(F.col("split") == sampling.VALIDATION))
    scorers = [(BASELINE.source, BASELINE.version, BASELINE.score()), ("ml_model", model_version, F.col("risk_score"))]
    stacked = scored.select("as_of_time", "label_value", F.inline(F.array(*[
        F.struct(F.lit(source).alias("score_source"), F.lit(version).alias("score_version"), score.alias("risk_score"))
        for source, version, score in scorers
    ])))
    weeks = metrics.window_metrics(stacked, threshold, by=["score_source", "score_version"])
    return weeks.drop("negative_count")


def rule_vs_ml_sweeps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold sweeps of the baseline rules and the logistic model on the
    same validation rows (usable features), stacked and tagged by scorer."""
    trained, _, validation_rows = _trained(spark, base_dir)
    scored = trained.score(validation_rows).select(
        "label_value", F.col("risk_score").alias("ml_model"), BASELINE.score().alias("baseline")
    )
    stacked = scored.select(
        "label_value",
        F.explode(F.array(
            F.struct(F.lit("baseline").alias("scorer"), F.col("baseline").alias("risk_score")),
            F.struct(F.lit("ml_model").alias("scorer"), F.col("ml_model").alias("risk_score")),
        )).alias("s"),
    ).select("s.scorer", "label_value", "s.risk_score")
    return metrics.sweep_by_scorer(stacked, metrics.DEFAULT_THRESHOLDS)
