"""Spark session settings for roster jobs and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so dates never shift, AQE to size shuffles
# and split skewed joins at run time.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


# Runtime settings every job applies to its session.  Constraint inference
# copies the cleaning expressions into every join condition it can, and on
# plans with many wide projections that analysis grows faster than the plan;
# the jobs state their filters explicitly and do not need it.  The JVM never
# compiles methods of more than 8000 bytes, so longer generated ones would be
# interpreted; beyond this limit Spark runs the expressions as smaller methods.
# Stored rows grow many times over in memory, so a task reads few of them and can
# sort them without spilling; landing files are small, so it reads many of those.
# The raw layer has a folder for each file.  By default Spark starts a job for each
# period to list them, with a task for each folder, which takes longer than listing.
RUNTIME_SETTINGS: dict[str, str] = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_SETTINGS` to a session the jobs run in."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app: str = "rosterflow", **conf: str) -> SparkSession:
    """A session with :data:`JOB_SETTINGS` plus ``conf`` (dots written as '__')."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    set for the session; a cluster session without one is an error, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterflow-"))
    return sc.getCheckpointDir().rstrip("/")
