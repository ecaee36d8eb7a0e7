"""Scoring operators: add a risk score (and lineage) to feature rows.

A scorer is one of:

* a :class:`~riskloom.functions.rules.RuleSet` (pure Column expression),
* a function taking no arguments that returns a Column over the eleven
  scorer inputs (the fast path for custom rules),
* a vectorised pandas function ``f(features: pandas.DataFrame) -> pandas.Series``
  over the eleven scorer inputs, run as an Arrow-batched pandas UDF.

Scorers never see the label: only the ten features and the plan are passed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.rules import BASELINE, RuleSet
from riskloom.operators.contracts import require_columns
from riskloom.sources import schemas


@dataclass(frozen=True)
class ScoreSource:
    """Lineage of a score: scorer family and version."""

    name: str
    version: str


BASELINE_SOURCE = ScoreSource(BASELINE.source, BASELINE.version)


@dataclass(frozen=True)
class PandasScorer:
    """A user scoring function over a pandas frame of the scorer inputs.

    ``fn`` receives a frame with the ten feature columns and ``plan`` and
    returns one score per row. Spark calls it on Arrow batches.
    """

    fn: Callable[[pd.DataFrame], pd.Series]

    def column(self) -> Column:
        fn = self.fn
        names = list(schemas.SCORER_INPUTS)

        @F.pandas_udf(T.DoubleType())
        def _score(*cols: pd.Series) -> pd.Series:
            frame = pd.concat(list(cols), axis=1, keys=names)
            return pd.Series(fn(frame), index=frame.index).astype("float64")

        return _score(*[F.col(c) for c in names])


Scorer = RuleSet | PandasScorer | Callable[[], Column]


def score_column(scorer: Scorer) -> Column:
    if isinstance(scorer, RuleSet):
        return scorer.score()
    if isinstance(scorer, PandasScorer):
        return scorer.column()
    if callable(scorer):
        return scorer().cast("double")
    raise TypeError(f"not a scorer: {scorer!r}")


def add_risk_score(
    df: DataFrame,
    scorer: Scorer = BASELINE,
    source: ScoreSource | None = None,
    *,
    score_col: str = "risk_score",
    required=schemas.LABELED_FEATURE_COLUMNS,
) -> DataFrame:
    """Validate the feature columns, append ``risk_score`` and, when a source
    is given, ``score_source`` and ``score_version``. Input columns are kept
    unchanged and in order."""
    require_columns(df, required)
    column = score_column(scorer)
    if not isinstance(scorer, (RuleSet, PandasScorer)):
        # Resolve the expression against the scorer inputs alone (analysis
        # only, no job): a scorer that reads the label or any other column fails.
        df.select(*schemas.SCORER_INPUTS).select(column).schema
    out = df.withColumn(score_col, column)
    if source is not None:
        out = out.withColumns({"score_source": F.lit(source.name), "score_version": F.lit(source.version)})
    return out


def score_rows(df: DataFrame, scorer: Scorer = BASELINE, keys=("user_id", "as_of_time")) -> DataFrame:
    """Key columns and the risk score, one row per input row."""
    return df.select(*keys, score_column(scorer).alias("risk_score"))


def reason_codes(df: DataFrame, rules: RuleSet = BASELINE) -> DataFrame:
    """Score plus the ordered list of rules that added or removed points."""
    return df.select("user_id", "as_of_time", rules.score().alias("risk_score"), rules.reason_codes().alias("reason_codes"))


def compare_scores(df: DataFrame, scorers: Mapping[str, Scorer], order_by: str | None = None) -> DataFrame:
    """One ``<name>_score`` column per scorer on every row, in one projection
    (one scan, no join), sorted by the first scorer's score descending."""
    names = list(scorers)
    out = df.select("user_id", "as_of_time", "label_value", *[score_column(s).alias(f"{n}_score") for n, s in scorers.items()])
    first = order_by or f"{names[0]}_score"
    return out.orderBy(F.col(first).desc())


def long_scores(df: DataFrame, scorers: Mapping[str, Scorer], keep=("user_id", "as_of_time", "label_value")) -> DataFrame:
    """Stack the scores of several scorers: one row per (scorer, input row)
    with ``scorer`` and ``risk_score``, computed from one scan."""
    wide = df.select(*keep, *[score_column(s).alias(f"__score_{n}") for n, s in scorers.items()])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("scorer"), F.col(f"__score_{n}").alias("risk_score")) for n in scorers])
    ).alias("s")
    return wide.select(*keep, stacked).select("s.scorer", *keep, "s.risk_score")
