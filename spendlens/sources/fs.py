"""Small file-system queries through Hadoop's FileSystem API.

Paths may live on any store the cluster's Hadoop configuration can reach
(HDFS, object stores, or local disk in local mode), so listing and marker
checks go through the JVM rather than Python's ``os`` module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Child directories of ``path`` (empty if it does not exist), sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(out)


def committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has committed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")
