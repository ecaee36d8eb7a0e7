"""Reading some folders of a partitioned table without listing the others."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.session import join_path
from riskloom.sources.runlog import path_exists


def read_folders(spark: SparkSession, table: str, folders: Iterable[str], schema: T.StructType) -> DataFrame:
    """The rows in those ``folders`` of ``table`` (such as ``event_date=2026-05-01``)
    that exist. ``schema`` names all columns, partition columns too."""
    found = [path for path in (join_path(table, folder) for folder in folders) if path_exists(spark, path)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*found).select(*schema.fieldNames())
