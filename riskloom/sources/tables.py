"""Typed scans of the stored tables.

Each table is a Parquet dataset ``<base>/<name>.parquet``. A scan selects the
declared columns by name and casts them to the declared types, so later
operators can rely on names and types whatever the physical file layout; the
projection lets Catalyst prune unread columns at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import configure, join_path
from riskloom.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def typed(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema. Dates, hours and
    windows of the jobs are UTC, so the session's time zone is set to UTC."""
    configure(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    schema = schemas.TABLES.get(name)
    return typed(df, schema) if schema is not None else df


def warehouse_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five raw warehouse tables the feature jobs read, typed."""
    names = ["accounts", "account_profiles", "status_snapshots", "behavior_logs", "operator_actions"]
    return {name: read_table(spark, base_dir, name) for name in names}


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of arriving files.

    A table stored as one file is addressed with a glob so the file source can
    list it; a folder of files streams file by file.
    """
    configure(spark)
    path = table_path(base_dir, name)
    source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed(reader.parquet(source), schemas.TABLES[name])
