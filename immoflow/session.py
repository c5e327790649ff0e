"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "immoflow") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no web UI."""
    session = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("IMMOFLOW_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    shared_dir(session)  # some jobs checkpoint
    return session


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only when the
    session names none, as in local tests, a fresh local folder is made and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server manages checkpoints itself.
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="immoflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
