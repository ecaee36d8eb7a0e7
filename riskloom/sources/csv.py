"""Headed CSV exchange of labeled feature rows.

Reading binds columns by name, never by position: the file is read with every
column as text and each contract column is then cast to its declared type, so
a file with reordered or extra columns loads the same. Missing contract
columns fail the load, all named in contract order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.contracts import require_columns
from riskloom.sources import schemas

# Keep values byte for byte: no trimming, microsecond timestamps with offset.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Declared types of the columns a labeled feature file may carry.
DECLARED = {f.name: f.dataType for f in schemas.FEATURE_ROWS.fields}


def load_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    """Contract columns in contract order with declared types, then any other
    columns in file order (declared type when known, else text)."""
    raw = read_text_csv(spark, path)
    require_columns(raw, schemas.LABELED_FEATURE_COLUMNS)
    extras = [c for c in raw.columns if c not in schemas.LABELED_FEATURE_COLUMNS]

    def typed(c: str):
        kind = DECLARED.get(c)
        return (F.col(c).cast(kind) if kind is not None else F.col(c)).alias(c)

    return raw.select(*[typed(c) for c in schemas.LABELED_FEATURE_COLUMNS], *[typed(c) for c in extras])


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with every column as text."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_feature_csv(df: DataFrame, path: str, *, sort_by: str = "user_id") -> None:
    """Write a headed CSV sorted by ``sort_by``: the sort range-partitions the
    rows, so the part files in name order hold the rows in order, each with
    its header, and no single task writes the whole export."""
    write_csv(df.orderBy(sort_by), path)
