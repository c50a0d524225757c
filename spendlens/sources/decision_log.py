"""The append-only audit log of review decisions.

The log is a folder of Parquet batches, one subfolder per append.  A batch
counts only once its write has committed (Spark's ``_SUCCESS`` marker), so a
job that dies mid-append leaves nothing half-visible and a rerun simply
appends again.  Rows carry ``log_seq``; readers keep one row per
(account_id, log_seq), so retried appends never duplicate a decision, and
batches written under an older schema read with NULL in the newer columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources import fs
from spendlens.sources.schemas import DECISION_LOG
from spendlens.sources.tables import conform

LOG_KEY = ("account_id", "log_seq")


def _committed_batches(spark: SparkSession, log_dir: str) -> list[str]:
    return [
        p for p in fs.list_dirs(spark, log_dir)
        if p.rstrip("/").rsplit("/", 1)[-1].startswith("batch=") and fs.committed(spark, p)
    ]


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per (account_id, log_seq); retried appends repeat a row whole."""
    return conform(log, DECISION_LOG).dropDuplicates(list(LOG_KEY))


def read_log_dir(spark: SparkSession, log_dir: str) -> DataFrame:
    """All committed batches of the log under the current schema, deduplicated."""
    batches = _committed_batches(spark, log_dir)
    if not batches:
        return spark.createDataFrame([], DECISION_LOG)
    frames = [conform(spark.read.parquet(b), DECISION_LOG) for b in batches]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return dedupe_log(out)


def append_to_log(rows: DataFrame, log_dir: str) -> str:
    """Write ``rows`` as one new committed batch; returns the batch path."""
    path = f"{log_dir.rstrip('/')}/batch={uuid.uuid4().hex}"
    conform(rows, DECISION_LOG).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def append_rejected(spark: SparkSession, invalid: DataFrame, log_dir: str) -> DataFrame:
    """Store reviews that can't be applied beside the log, unless they are there; return all stored ones."""
    folder = f"{log_dir.rstrip('/')}/rejected"
    stored = _committed_batches(spark, folder)
    new = invalid
    if stored:
        new = invalid.join(spark.read.schema(invalid.schema).parquet(*stored).select(*LOG_KEY), list(LOG_KEY), "left_anti")
    new.select(*invalid.columns).write.parquet(f"{folder}/batch={uuid.uuid4().hex}")
    return spark.read.schema(invalid.schema).parquet(*_committed_batches(spark, folder)).select(*invalid.columns)


def newest_first(log: DataFrame) -> DataFrame:
    return log.orderBy(F.col("account_id"), F.col("log_seq").desc())
