"""Table-building jobs: typed scans of the raw warehouse tables and the
stored evaluation and training tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import features
from riskloom.session import join_path, new_job_dir
from riskloom.sources import csv, schemas
from riskloom.sources.tables import warehouse_tables

WAREHOUSE = ["accounts", "account_profiles", "status_snapshots", "behavior_logs", "operator_actions"]


def warehouse_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every value of the five raw tables in its declared type and report,
    per column, its type, the rows and how many of them are null, with the
    smallest and largest value as text (one aggregate per table)."""
    tables = warehouse_tables(spark, base_dir)
    parts = []
    for name in WAREHOUSE:
        df = tables[name]
        counted = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                F.count("*").alias("row_count"), F.count_if(F.col(f.name).isNull()).alias("null_count"),
                F.min(f.name).cast("string").alias("smallest"), F.max(f.name).cast("string").alias("largest"),
            )
            for f in df.schema.fields
        ]
        parts.append(df.agg(F.array(*counted).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labeled_feature_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Export labeled set A feature rows (24 columns) as a headed CSV sorted
    by account (range-partitioned part files in name order); returns the
    export read back with declared types."""
    path = path or join_path(new_job_dir(spark, "export"), "labeled_feature_rows.csv")
    csv.write_feature_csv(features.labeled_feature_rows(spark, base_dir), path)
    raw = csv.read_text_csv(spark, path)
    kinds = {f.name: f.dataType for f in schemas.FEATURE_ROWS.fields}
    kinds.update({"email_verified": "int", "phone_verified": "int", "profile_completeness": "int",
                  "bio_length": "int", "avatar_uploaded": "int"})
    typed = raw.select(*[F.col(c).cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in raw.columns])
    return typed.orderBy("user_id")


def evaluation_tables_build(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build and store human labels, evaluation targets and set A feature
    rows (partitioned by date), replacing earlier outputs. Returns the row
    count of each stored table, read back."""
    root = root or new_job_dir(spark, "evaluation-tables")
    labels = features.human_labels(spark, base_dir)
    targets = features.evaluation_targets(spark, base_dir)
    rows = features.snapshot_feature_rows(spark, base_dir)
    paths = {name: join_path(root, name) for name in ("eval_labels", "eval_targets", "eval_feature_rows")}
    labels.write.mode("overwrite").parquet(paths["eval_labels"])
    targets.write.mode("overwrite").parquet(paths["eval_targets"])
    rows.write.mode("overwrite").partitionBy("partition_date").parquet(paths["eval_feature_rows"])
    stored = zip(paths.items(), (labels, targets, rows), strict=True)
    counts = [
        spark.read.schema(df.schema).parquet(p).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for (n, p), df in stored
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def event_feature_rows_build(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the labeled set B feature rows from raw accounts, behaviour and
    operator logs and store them; returns the stored table."""
    root = root or new_job_dir(spark, "event-features")
    path = join_path(root, "event_feature_rows")
    features.event_feature_rows(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

