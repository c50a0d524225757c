"""Session settings and the shared storage folder for written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "spendlens",
    driver_memory: str = "8g",
) -> SparkSession:
    """A session with the settings the engine expects: AQE on, UTC, Arrow batches, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def storage_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own, kept in the Spark context so
    later calls reuse it; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    context = spark.sparkContext
    conf = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not conf:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="spendlens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(conf)
    return conf.rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared storage folder."""
    return os.path.join(storage_dir(spark), *parts)
