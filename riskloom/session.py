"""Spark session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamps, adaptive execution for
# runtime re-planning of joins, coalescing of small shuffle partitions and
# splitting of skewed ones (a partition over 5x the median and 256 MB is
# split), 128 MB scan splits and shuffle targets, and a broadcast limit that
# Spark checks against the measured size of each join side.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.ui.explainMode": "formatted",
    # Stored intermediate results are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "riskloom", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It comes from ``spark.checkpoint.dir``. Only a local-mode session without
    one gets a fresh folder of its own, because a machine-local folder is not
    visible to executors of a real cluster.
    """
    folder = _checkpoint_dir(spark)
    if folder:
        return folder
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="riskloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of a job under the shared folder."""
    root = shared_dir(spark)
    return join_path(root, f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as file: or s3a: intact."""
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def materialize(df):
    """Write a DataFrame that several branches of one job read to the shared
    checkpoint folder and return the stored copy: it is computed once, and a
    lost executor re-reads it instead of recomputing its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
