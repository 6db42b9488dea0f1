"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "recordmill",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    UTC session time (all timestamps are UTC instants), adaptive execution
    with skew-join splitting and partition coalescing, and Arrow transfer for
    the few pandas UDFs.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs that cut lineage or keep restart state write below this folder.  On a
    cluster the deployment must set it (``spark.checkpoint.dir``), because a
    machine-local folder does not survive the loss of an executor.  A session
    that runs in one process gets a new temporary folder if none is set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^,]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="recordmill-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root for one job's state or outputs."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Set the checkpoint folder only where the session has none (tests, local runs)."""
    if not spark.conf.get(CHECKPOINT_CONF, None):
        os.makedirs(folder, exist_ok=True)
        spark.conf.set(CHECKPOINT_CONF, folder)
        spark.sparkContext.setCheckpointDir(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used at stage boundaries of long jobs: later stages read the written
    data instead of recomputing it, and the plan they analyse starts from a
    leaf instead of the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
