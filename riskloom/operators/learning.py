"""Logistic-regression scorer on Spark ML.

Preprocessing standardises the ten numeric features with the mean and
population standard deviation of the training rows (a deviation of 0 becomes
1) and one-hot encodes ``plan`` over the plan values seen in training, sorted
by bytes; an unseen plan, null included, is all zeros. The statistics come
from one aggregate over the training rows and are baked into a
``SQLTransformer``, so the saved ``PipelineModel`` replays them exactly.

The fit minimises the summed log loss plus half the squared weight norm, with
an unpenalised intercept and no class weights. Spark averages the loss over
the n training rows, so the same optimum is reached with ``regParam = 1/n``,
no elastic net and no internal standardisation. Each optimiser step is one
distributed aggregation over the cached training vectors.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import is_true
from riskloom.sources import schemas

FEATURES = list(schemas.FEATURE_COLUMNS)


def usable(features: Sequence[str] = FEATURES) -> Column:
    """Every feature present and not NaN."""
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~is_true(F.isnan(F.col(c).cast("double")))
    return ok


@dataclass
class Preprocessing:
    means: list[float]
    stds: list[float]
    plans: list[str]
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def names(self) -> list[str]:
        return list(self.features) + [f"plan={p}" for p in self.plans]

    def columns(self) -> list[Column]:
        out = [
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(f"__z{i}")
            for i, (c, m, s) in enumerate(zip(self.features, self.means, self.stds))
        ]
        out += [
            F.when(F.col("plan") == F.lit(p), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"__p{i}")
            for i, p in enumerate(self.plans)
        ]
        return out

    def sql(self) -> str:
        """The same transformation as a SQL statement for a SQLTransformer."""
        parts = [
            f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS __z{i}"
            for i, (c, m, s) in enumerate(zip(self.features, self.means, self.stds))
        ]
        for i, p in enumerate(self.plans):
            quoted = p.replace("\\", "\\\\").replace("'", "\\'")
            parts.append(f"CASE WHEN plan = '{quoted}' THEN 1.0 ELSE 0.0 END AS __p{i}")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def input_columns(self) -> list[str]:
        return [f"__z{i}" for i in range(len(self.features))] + [f"__p{i}" for i in range(len(self.plans))]

    def to_dict(self) -> dict:
        return {"means": self.means, "stds": self.stds, "plans": self.plans, "features": self.features}

    @classmethod
    def from_dict(cls, d: Mapping) -> "Preprocessing":
        return cls(list(d["means"]), list(d["stds"]), list(d["plans"]), list(d["features"]))


def fit_preprocessing(train: DataFrame, features: Sequence[str] = FEATURES) -> Preprocessing:
    """Means, population deviations and plan categories of the training rows
    (already restricted to usable features): one aggregate, one small result."""
    aggs = []
    for i, c in enumerate(features):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    aggs.append(F.sort_array(F.collect_set("plan")).alias("plans"))
    row = train.agg(*aggs).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(features))]
    plans = sorted(row["plans"] or [], key=lambda p: p.encode("utf-8"))
    return Preprocessing(means, stds, plans, list(features))


def preprocess(rows: DataFrame, prep: Preprocessing) -> DataFrame:
    """user_id, as_of_time, label_value and the model input ``x`` as an array."""
    return rows.filter(usable(prep.features)).select(
        "user_id", "as_of_time", "label_value", F.array(*prep.columns()).alias("x")
    )


def build_pipeline(prep: Preprocessing, n_train: int, max_iter: int = 1000, tol: float = 1e-10) -> Pipeline:
    if n_train <= 0:
        raise ValueError("no usable training rows")
    return Pipeline(
        stages=[
            SQLTransformer(statement=prep.sql()),
            VectorAssembler(inputCols=prep.input_columns(), outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                regParam=1.0 / n_train,
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=max_iter,
                tol=tol,
            ),
        ]
    )


@dataclass
class TrainedModel:
    model: PipelineModel
    prep: Preprocessing
    training_row_count: int

    def coefficients(self, spark: SparkSession) -> DataFrame:
        lr = self.model.stages[-1]
        weights = [float(w) for w in lr.coefficients.toArray()]
        rows = list(zip(self.prep.names(), weights)) + [("intercept", float(lr.intercept))]
        return spark.createDataFrame(rows, "feature string, coefficient double")

    def column(self) -> Column:
        """The same score as an expression, so that the model can stand wherever
        a scorer can (pass ``model.column``); null without usable features."""
        lr = self.model.stages[-1]
        total = F.lit(float(lr.intercept))
        for value, weight in zip(self.prep.columns(), lr.coefficients.toArray()):
            total = total + value * F.lit(float(weight))
        return F.when(usable(self.prep.features), F.lit(100.0) / (F.lit(1.0) + F.exp(-total)))

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with usable features plus ``risk_score`` = 100 * P(abuse), clamped."""
        scored = self.model.transform(rows.filter(usable(self.prep.features)))
        p1 = vector_to_array(F.col("probability"))[1] * F.lit(100.0)
        keep = [c for c in rows.columns]
        return scored.select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(100.0), p1)).alias("risk_score"))


def train(train_rows: DataFrame, features: Sequence[str] = FEATURES) -> TrainedModel:
    """Fit preprocessing and the regularised logistic regression on the
    training rows (label 0/1 and usable features)."""
    rows = train_rows.filter(usable(features))
    prep = fit_preprocessing(rows, features)
    data = rows.withColumn("label", F.col("label_value").cast("double"))
    n = data.count()
    model = build_pipeline(prep, n).fit(data)
    return TrainedModel(model, prep, n)


def save(trained: TrainedModel, path: str, metadata: Mapping | None = None) -> dict:
    """Save the pipeline and a metadata record; caller keys win over the
    defaults. Returns the metadata written."""
    meta = {
        "model_name": "logistic_regression",
        "model_type": "pyspark.ml.PipelineModel",
        "feature_columns": list(trained.prep.features),
        "label_column": "label_value",
        "training_row_count": trained.training_row_count,
        "preprocessing": trained.prep.to_dict(),
    }
    meta.update(dict(metadata or {}))
    trained.model.write().overwrite().save(path.rstrip("/") + "/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta, default=str),)], "metadata string").coalesce(1).write.mode(
        "overwrite"
    ).text(path.rstrip("/") + "/metadata")
    return meta


def load(spark: SparkSession, path: str) -> tuple[TrainedModel, dict]:
    """Reload a saved model and its metadata."""
    model = PipelineModel.load(path.rstrip("/") + "/model")
    meta = json.loads(spark.read.text(path.rstrip("/") + "/metadata").first()[0])
    prep = Preprocessing.from_dict(meta["preprocessing"])
    return TrainedModel(model, prep, int(meta.get("training_row_count", 0))), meta
