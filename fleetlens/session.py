"""Session helpers: a UTC session for local runs, and the shared work folder for staged writes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def utc_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "fleetlens",
                driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution, no web UI.

    With ``master=None`` the master comes from the launcher (``spark-submit --master ...``). In local mode
    the driver is the only JVM, so ``driver_memory`` sizes everything (it applies when the session starts
    the JVM).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def pin_utc(spark: SparkSession) -> None:
    """All telemetry timestamps are UTC; day and hour boundaries are computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set to a shared filesystem; an unset one is an error there. In local mode a
    fresh local folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if sc.getCheckpointDir() else spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="fleetlens-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of one job; never reused between runs."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (local, HDFS or object store); it may hold ``*`` for any name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(p)) if "*" in path else fs.exists(p)
