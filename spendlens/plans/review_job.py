"""The review job: validate reviews, append their decisions to the audit log once.

Decisions are keyed by (account_id, log_seq).  Only keys not yet in the log
are appended, as one committed batch, so a retried or restarted run appends
nothing twice and existing rows are never rewritten.  The first run against
an empty log folder imports the existing log table as its first batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators import decisions
from spendlens.sources import decision_log as dlog


def _opened_log(spark: SparkSession, log_dir: str, existing_log: DataFrame | None) -> DataFrame:
    """The stored log; an empty one first imports the existing log table."""
    current = dlog.read_log_dir(spark, log_dir)
    if existing_log is not None and current.isEmpty():
        dlog.append_to_log(existing_log, log_dir)
        current = dlog.read_log_dir(spark, log_dir)
    return current


def record_review_decisions(
    spark: SparkSession,
    reviews: DataFrame,
    recommendations: DataFrame,
    guardrails: DataFrame,
    log_dir: str,
    existing_log: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append new decisions; return (the log as read back, the invalid reviews).

    Invalid reviews are stored beside the log with their reason, each once.
    """
    current = _opened_log(spark, log_dir, existing_log)
    applied = decisions.apply_reviews(reviews, recommendations)
    records = decisions.decision_records(applied, reviews, recommendations, guardrails)
    new = records.join(current.select(*dlog.LOG_KEY), list(dlog.LOG_KEY), "left_anti")
    if new.limit(1).count() > 0:
        dlog.append_to_log(new, log_dir)
    invalid = decisions.invalid_reviews(reviews, recommendations)
    rejected = dlog.append_rejected(spark, invalid, log_dir)
    return dlog.read_log_dir(spark, log_dir), rejected


def record_standing_approvals(spark: SparkSession, records: DataFrame, log_dir: str, existing_log: DataFrame | None = None) -> DataFrame:
    """Append approvals under standing rules (``decisions.standing_records``); return the log as read back.

    They follow the account's last log position.  One whose account and note are in the log already is
    left out, so a repeated run over the same data appends nothing.
    """
    current = _opened_log(spark, log_dir, existing_log)
    last = current.groupBy("account_id").agg(F.max("log_seq").alias("last"))
    place = F.row_number().over(Window.partitionBy("account_id").orderBy("note"))
    new = (
        records.join(current.select("account_id", "note"), ["account_id", "note"], "left_anti")
        .join(last, "account_id", "left")
        .withColumn("log_seq", F.coalesce("last", F.lit(0)) + place)
        .withColumn("timestamp", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss"))
    )
    if not new.isEmpty():
        dlog.append_to_log(new, log_dir)
    return dlog.read_log_dir(spark, log_dir)
