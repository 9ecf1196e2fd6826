"""Spark session settings and shared storage locations.

Every job runs with the session time zone pinned to UTC (all timestamps are
``TIMESTAMP_NTZ``), adaptive execution on, and a shared folder for checkpoints
and written tables that is read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.shoplens.lake.dir"


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once nothing references them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It comes from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shoplens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.shoplens.lake.dir`` or a folder beside the checkpoints."""
    root = spark.conf.get(LAKE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/shoplens-lake"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the lake for one run of a job."""
    return f"{lake_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os`` calls."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "checkpoint_root", "lake_root", "run_folder", "local_path"]
