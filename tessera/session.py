"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or text output of
their own place them under the cluster's checkpoint folder, read from the
session (``spark.checkpoint.dir``); that folder is shared storage, so the
files survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for the jobs: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed join partitions; ANSI mode
# makes an overflow or a bad cast fail instead of producing a wrong value.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a session without a local SparkContext has only the setting
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the cluster names none."""
    root = _context_dir(spark) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder, or a new local one for a local-mode session."""
    if _context_dir(spark):
        return checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # without a local SparkContext the setting is all there is
        return checkpoint_root(spark)
    if configured:
        context.setCheckpointDir(configured)
        return checkpoint_root(spark)
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return checkpoint_root(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` that also deletes the shuffle files of the rows it has written.

    Spark keeps such files until its driver happens to collect garbage, so those of a job of many steps would add up
    on the executors' disks.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return df.select("*").checkpoint()  # a plan takes the setting as it is when the plan is made
    finally:
        conf.set(name, before)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of job ``name``."""
    return f"{ensure_checkpoint_dir(spark)}/tessera/{name}-{uuid.uuid4().hex}"


def local_session(cores: int = 8, partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local-mode session with the recommended settings, for trials and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
