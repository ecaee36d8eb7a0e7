"""Saved models: training them with their validation metrics, listing them, and
judging them later without training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import valid_label
from riskloom.operators import learning, metrics, sampling
from riskloom.plans.learning import DEFAULT_CUTOFF, RANDOM_STATE, VALIDATION_SIZE, evaluate_saved_model, feature_rows
from riskloom.session import join_path, materialize, new_job_dir

RANDOM, TIME = "random", "time"
FIRST_RETRAINING = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
REGISTRY = (
    "split_strategy string, model_version string, training_row_count long, evaluation_row_count long, "
    "evaluation_data_role string, evaluation_threshold double, precision double, recall double, tp long, fp long, fn long, "
    "validation_size double, random_state int, validation_start timestamp"
)


def recorded_split(rows: DataFrame, settings: dict) -> DataFrame:
    """``rows`` with the ``split`` that the settings in a model's metadata describe."""
    if settings["split_strategy"] == TIME:
        return sampling.split_by_time(rows, dt.datetime.fromisoformat(settings["validation_start"]))
    return sampling.split_stratified(rows, float(settings["validation_size"]), int(settings["random_state"]))


def train_and_save(spark: SparkSession, folder: str, root: str, strategy: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                   threshold: float = 80.0) -> str:
    """Train a model on one part of the feature rows, judge it on the other, and
    save it with both the split and the metrics in its metadata. Returns its
    folder. Fails if a part has no usable row."""
    settings = {"split_strategy": strategy}
    settings |= {"validation_start": cutoff.isoformat()} if strategy == TIME else {"validation_size": VALIDATION_SIZE, "random_state": RANDOM_STATE}
    rows = materialize(recorded_split(feature_rows(spark, folder), settings).filter(learning.usable()))
    trained = learning.train(rows.filter(F.col("split") == sampling.TRAIN))
    held_out = trained.score(rows.filter(F.col("split") == sampling.VALIDATION))
    found = metrics.precision_recall(held_out, threshold, extra_counts={"evaluation_row_count": F.lit(True)}).first()
    if not found["evaluation_row_count"]:
        raise ValueError(f"the {strategy} split leaves no row to judge the model on")
    version = f"logreg_{strategy}_v001"
    path = join_path(root, version)
    report = {"model_version": version, "evaluation_data_role": "validation", "evaluation_threshold": float(threshold)}
    report |= {name: found[name] for name in ("evaluation_row_count", "precision", "recall", "tp", "fp", "fn")}
    learning.save(trained, path, settings | report)
    return path


def saved_models(spark: SparkSession, root: str) -> DataFrame:
    """The models saved below ``root`` with their split and metrics."""
    metadata = spark.read.text(join_path(root, "*", "metadata"))
    return metadata.select(F.from_json("value", REGISTRY).alias("model")).select("model.*")


def model_registry_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train and save a model for each way to split the rows, and list them."""
    root = root or new_job_dir(spark, "models")
    for strategy in (RANDOM, TIME):
        train_and_save(spark, folder, root, strategy)
    return saved_models(spark, root)


def saved_model_validation_eval(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Threshold sweep of a saved model over the rows that its recorded split held
    out; nothing is fitted."""
    _, settings = learning.load(spark, model_path)
    split = recorded_split(feature_rows(spark, folder), settings)
    return evaluate_saved_model(spark, model_path, split.filter(F.col("split") == sampling.VALIDATION))


def weekly_retraining_backtest(spark: SparkSession, folder: str, first: dt.datetime = FIRST_RETRAINING, threshold: float = 80.0,
                               root: str | None = None) -> DataFrame:
    """Judge two ways to run the model on each week from ``first``: trained anew on
    all rows before the week, and trained once, before the first week. Weeks
    without rows, or with only one label before them, are left out. Each model is
    saved with its cutoff."""
    root = root or new_job_dir(spark, "weekly-models")
    rows = feature_rows(spark, folder).filter(valid_label() & learning.usable())
    rows = materialize(rows.withColumn("window_start", F.window("as_of_time", "7 days")["start"]))
    # One row for each week.
    weeks = rows.groupBy("window_start").agg(F.count_if(F.col("label_value") == 1).alias("pos"), F.count_if(F.col("label_value") == 0).alias("neg"))
    weeks = weeks.select("*", F.unix_timestamp("window_start").alias("at")).orderBy("at").collect()
    models: list[tuple[int, learning.TrainedModel]] = []
    positives = negatives = 0
    for week in weeks:
        if week["at"] >= first.timestamp() and positives and negatives:
            cutoff = dt.datetime.fromtimestamp(week["at"], dt.timezone.utc)
            trained = learning.train(rows.filter(F.col("as_of_time") < F.lit(cutoff)))
            name = f"logreg_weekly_{cutoff:%Y%m%d}"
            learning.save(trained, join_path(root, name), {"model_version": name, "cutoff": cutoff.isoformat()})
            models.append((week["at"], trained))
        positives, negatives = positives + week["pos"], negatives + week["neg"]
    columns = ["window_start", "model", "training_row_count", "row_count", "positive_count", *metrics.METRIC_COLUMNS[1:]]
    if not models:
        return spark.createDataFrame([], "window_start timestamp, model string, training_row_count long, row_count long, "
                                         "positive_count long, precision double, recall double, tp long, fp long, fn long")
    at, kept = F.unix_timestamp("window_start"), models[0][1]
    own = F.coalesce(*[F.when(at == week, model.column()) for week, model in models])
    size = F.coalesce(*[F.when(at == week, F.lit(model.training_row_count)) for week, model in models])
    both = [("retrained", size, own), ("kept", F.lit(kept.training_row_count), kept.column())]
    scored = rows.filter(at.isin([week for week, _ in models])).select("window_start", "label_value", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), count.cast("long").alias("training_row_count"), score.alias("risk_score"))
        for name, count, score in both
    ])))
    counts = {"row_count": F.lit(True), "positive_count": F.col("label_value") == 1}
    found = metrics.confusion_sweep(scored, [threshold], by=["window_start", "model", "training_row_count"], extra_counts=counts)
    return found.select(*columns)
