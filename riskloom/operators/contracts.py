"""Table contracts for feature rows and score logs.

Evaluation needs the labeled columns; operational scoring needs the same
columns without the label. A missing column fails the job, naming every
missing column in contract order. Row-level problems are reported per row
rather than raised, so one bad row never stops a large job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import in_score_range, is_true
from riskloom.sources import schemas


class ContractError(ValueError):
    """A table does not meet its column contract."""


def missing_columns(columns: Sequence[str], required: Sequence[str] = schemas.LABELED_FEATURE_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = schemas.LABELED_FEATURE_COLUMNS) -> DataFrame:
    missing = missing_columns(df.columns, required)
    if missing:
        raise ContractError("missing required columns: " + ", ".join(missing))
    return df


def _unusable(name: str) -> Column:
    c = F.col(name)
    if name == "label_value":
        return ~is_true(c.isin(0, 1))
    if name in schemas.RATIO_FEATURES:
        return c.isNull() | is_true(F.isnan(c))
    return c.isNull()


def feature_problems(required: Sequence[str] = schemas.LABELED_FEATURE_COLUMNS) -> Column:
    """ARRAY<STRING> of the required columns that are null, NaN, or (for the
    label) not 0 or 1, in contract order."""
    items = [F.when(_unusable(name), F.lit(name)) for name in required]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_feature_rows(df: DataFrame, required: Sequence[str] = schemas.LABELED_FEATURE_COLUMNS) -> DataFrame:
    """Every row with ``valid`` and its ``problems`` appended."""
    require_columns(df, required)
    return df.withColumn("problems", feature_problems(required)).withColumn("valid", F.size("problems") == 0)


def cast_scoring_request(df: DataFrame) -> DataFrame:
    """Coerce the scoring columns to their declared types by name (bad values
    become null and are then rejected); extra columns pass through."""
    require_columns(df, schemas.SCORING_REQUEST_COLUMNS)
    types = {f.name: f.dataType for f in schemas.FEATURE_ROWS.fields}
    return df.withColumns({c: F.col(c).try_cast(types[c]) if c in types else F.col(c) for c in schemas.SCORING_REQUEST_COLUMNS})


def split_scoring_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for operational scoring: a null key, feature or
    plan rejects the row; NaN ratios are accepted and earn no points."""
    df = cast_scoring_request(df)
    bad = F.lit(False)
    for c in schemas.SCORING_REQUEST_COLUMNS:
        bad = bad | F.col(c).isNull()
    flagged = df.withColumn("_rejected", bad)
    return flagged.filter(~F.col("_rejected")).drop("_rejected"), flagged.filter(F.col("_rejected")).drop("_rejected")


def score_violations(df: DataFrame, score: str = "risk_score") -> DataFrame:
    """Rows whose score is null, NaN or outside [0, 100]."""
    return df.filter(~in_score_range(score))


def split_score_range(df: DataFrame, score: str = "risk_score") -> tuple[DataFrame, DataFrame]:
    """(valid, rejects) by the score range contract."""
    ok = in_score_range(score)
    return df.filter(ok), df.filter(~ok)
