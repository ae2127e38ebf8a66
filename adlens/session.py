"""Session helpers: a configured SparkSession and the shared output folder.

Jobs that write (exports, dictionary versions, stream checkpoints) put their
files under the folder named by `spark.checkpoint.dir`, which on a cluster
must be shared storage visible to every executor. When a local session has
no such folder, one is created for it; a cluster session without one is an
error, because a machine-local folder would not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "adlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one for a local
    session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, with its lineage cut.

    The rows are cached while the checkpoint is written, because a reliable
    checkpoint otherwise computes them twice (once for the action, once for
    the checkpoint files); the cache is dropped once the files exist.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/adlens/{name}-{uuid.uuid4().hex}"


OUTPUT_ROOT_CONF = "spark.adlens.output.dir"


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job that continues its earlier runs keeps its files.

    With the session setting `spark.adlens.output.dir` this is the same folder in
    every run, so a restarted stream resumes; without it, a fresh one.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else run_dir(spark, name)
