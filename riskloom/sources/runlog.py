"""Append-only run logs: immutable JSON-lines runs plus completion markers.

Layout under a log root::

    <root>/<dataset>/dt=YYYY-MM-DD/hour=HH/run_id=<id>/part-*.json   data
    <root>/_manifests/dataset=<dataset>/run_id=<id>/part-*.json       markers

Date and hour are those of the run's time column in UTC. A run is never written
twice, whatever its time: a write claims the ids of its runs first, and fails
before anything is written if one is taken. A job that writes to several datasets
claims its run id for all of them at once. All runs of one write go out in a single partitioned
Spark job. The markers are written only after the data, with the record count
and part files read back from what was actually written, so a reader that
keeps only runs with a marker never sees a half-written run. Manifests live
outside the data folder, so data scans never pick them up.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import in_score_range
from riskloom.session import join_path
from riskloom.sources import schemas

MANIFESTS, CLAIMS = "_manifests", "_claims"
# Timestamps keep their microseconds.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("part_file", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


class RunExistsError(RuntimeError):
    """A run folder exists already; runs are immutable."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def partition_text(spark: SparkSession, value: str) -> str:
    """``value`` as it stands in the name of a partition folder."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(value)


def run_folder(spark: SparkSession, root: str, dataset: str, dt: str, hour: str, run_id: str) -> str:
    return join_path(root, dataset, f"dt={dt}", f"hour={hour}", f"run_id={partition_text(spark, run_id)}")


def claim(spark: SparkSession, root: str, *names: str) -> None:
    """Create the claim file of a run. Of several writers at once only one can."""
    fs, hpath = _fs(spark, join_path(root, CLAIMS, *(partition_text(spark, name) for name in names)))
    if not fs.createNewFile(hpath):
        raise RunExistsError(f"run already written or being written: {'/'.join(names)}")


def claim_runs(spark: SparkSession, root: str, runs: Collection[tuple[str, str]]) -> None:
    """Claim all (dataset, run id) of a job, or none if one of them is taken."""
    claimed = []
    for dataset, run_id in sorted(set(runs)):
        marker = join_path(root, MANIFESTS, f"dataset={dataset}", f"run_id={partition_text(spark, run_id)}")
        try:
            if path_exists(spark, marker):
                raise RunExistsError(f"run already written: {dataset}/{run_id}")
            claim(spark, root, dataset, run_id)
        except RunExistsError:
            for names in claimed:
                fs, hpath = _fs(spark, join_path(root, CLAIMS, *(partition_text(spark, name) for name in names)))
                fs.delete(hpath, False)
            raise
        claimed.append((dataset, run_id))


def with_run_partitions(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``dt`` ('YYYY-MM-DD') and ``hour`` ('HH') of the time column in UTC."""
    return df.withColumns(
        {"dt": F.date_format(F.col(time_col), "yyyy-MM-dd"), "hour": F.date_format(F.col(time_col), "HH")}
    )


def write_runs(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    dataset: str,
    *,
    time_col: str,
    run_col: str = "run_id",
    empty_runs: Sequence[tuple[str, object]] = (),
    claimed: bool = False,
) -> list[tuple[str, str, str]]:
    """Write every run of ``df`` (rows grouped by ``run_col``) as an immutable
    folder, then its manifest. Returns the (dt, hour, run_id) written.

    The list of runs is one row per run, gathered to check the folders before
    any data is written. ``empty_runs`` names runs to record even if they have no
    rows, as (run_id, run time) pairs. With ``claimed`` the caller has claimed them.
    """
    staged = with_run_partitions(df, time_col)
    runs = [(r["dt"], r["hour"], r[run_col]) for r in staged.select("dt", "hour", run_col).distinct().collect()]
    for run_id, at in empty_runs:
        if run_id in {run[2] for run in runs}:
            continue
        stamp = spark.range(1).select(F.lit(at).cast("timestamp").alias("t"))
        stamp = stamp.select(F.date_format("t", "yyyy-MM-dd").alias("d"), F.date_format("t", "HH").alias("h")).first()
        runs.append((stamp["d"], stamp["h"], run_id))
    for dt, hour, run_id in runs:
        if run_id is None:
            raise ValueError(f"{run_col} must not be null")
        folder = run_folder(spark, root, dataset, dt, hour, run_id)
        if path_exists(spark, folder):
            marker = join_path(root, MANIFESTS, f"dataset={dataset}", f"run_id={partition_text(spark, run_id)}")
            state = "completed" if path_exists(spark, marker) else "left incomplete by a failed write (no marker)"
            raise RunExistsError(f"run already written, {state}: {folder}")
    if not claimed:
        claim_runs(spark, root, [(dataset, run_id) for _, _, run_id in runs])
    data_root = join_path(root, dataset)
    (
        staged.write.mode("append")
        .partitionBy("dt", "hour", run_col)
        .options(ignoreNullFields="false", **JSON_TIME)
        .json(data_root)
    )
    for dt, hour, run_id in runs:
        folder = run_folder(spark, root, dataset, dt, hour, run_id)
        if not path_exists(spark, folder):
            fs, hpath = _fs(spark, folder)
            fs.mkdirs(hpath)
    _write_manifests(spark, root, dataset, runs, run_col)
    return runs


def _write_manifests(spark: SparkSession, root: str, dataset: str, runs, run_col: str) -> None:
    """Count what was written, per run, and record it after the data."""
    run_ids = sorted({r[2] for r in runs})
    written = (
        spark.read.schema(
            T.StructType([T.StructField(c, T.StringType()) for c in ("__any", "dt", "hour", run_col)])
        )
        .option("basePath", join_path(root, dataset))
        .json([run_folder(spark, root, dataset, *r) for r in runs])
        .select(F.col(run_col), F.input_file_name().alias("__file"))
    )
    counts = written.groupBy(run_col).agg(
        F.count("*").alias("record_count"),
        F.concat_ws(",", F.sort_array(F.collect_set(F.regexp_extract("__file", r"([^/]+)$", 1)))).alias("part_file"),
    )
    every = spark.createDataFrame([(r,) for r in run_ids], T.StructType([T.StructField(run_col, T.StringType())]))
    manifests = every.join(counts, run_col, "left").select(
        F.lit(dataset).alias("dataset"),
        F.col(run_col).alias("run_id"),
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce(F.col("part_file"), F.lit("")).alias("part_file"),
        F.current_timestamp().alias("created_at"),
    )
    manifests.write.mode("append").partitionBy("dataset", "run_id").json(join_path(root, MANIFESTS))


def read_manifests(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Completion markers, one row per completed run."""
    path = join_path(root, MANIFESTS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    df = spark.read.schema(MANIFEST_SCHEMA).json(path).select(*MANIFEST_SCHEMA.fieldNames())
    return df.filter(F.col("dataset") == dataset) if dataset else df


def read_runs(spark: SparkSession, root: str, dataset: str, schema: T.StructType, *, run_col: str = "run_id") -> DataFrame:
    """All rows of completed runs of a dataset, typed by ``schema`` plus the
    ``dt`` and ``hour`` partition texts. Runs without a marker are skipped;
    the semi join on the small marker table lets Spark prune run folders."""
    data_schema = T.StructType([f for f in schema.fields if f.name != run_col])
    full = T.StructType(
        data_schema.fields
        + [T.StructField("dt", T.StringType()), T.StructField("hour", T.StringType()), T.StructField(run_col, T.StringType())]
    )
    data = spark.read.schema(full).options(**JSON_TIME).json(join_path(root, dataset))
    done = read_manifests(spark, root, dataset).select(F.col("run_id").alias(run_col))
    return data.join(done, run_col, "left_semi").select(*schema.fieldNames(), "dt", "hour")


def completed_score_rows(score_results: DataFrame, log_manifests: DataFrame, dataset: str = "score_results") -> DataFrame:
    """Score-log rows of runs that have a completion marker (all columns)."""
    done = log_manifests.filter(F.col("dataset") == dataset).select("run_id")
    return score_results.join(done, "run_id", "left_semi").select(*score_results.columns)


def split_in_range(df: DataFrame, score: str = "risk_score") -> tuple[DataFrame, DataFrame]:
    """(rows with a score in [0, 100], rows set aside as rejects)."""
    ok = in_score_range(score)
    return df.filter(ok), df.filter(~ok)


SCORE_LOG_SCHEMA = schemas.SCORE_RESULTS
CANDIDATE_LOG_SCHEMA = schemas.ACTION_CANDIDATES
