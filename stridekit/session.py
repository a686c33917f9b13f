"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; the
# session zone is pinned so that no result depends on the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "stridekit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and checkpoints of the jobs live under it, so they survive
    the loss of any executor. When the session names none, a local session
    gets a temporary folder; on a cluster, where executors could not see it,
    this raises.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stridekit-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root


def lasting_path(spark: SparkSession, name: str) -> str:
    """The path of a table that later applications find again.

    Spark gives each application a folder of its own under ``spark.checkpoint.dir``; this lies beside it.
    """
    return os.path.join(os.path.dirname(checkpoint_root(spark)), "stridekit", name)


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A fresh path for a table written by a job, under :func:`checkpoint_root`."""
    base = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return os.path.join(base, "stridekit", leaf)
