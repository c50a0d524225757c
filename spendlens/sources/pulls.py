"""Stored export pulls: plain Parquet folders of validated rows, good and bad ones together.

Every write makes a folder of its own, which counts once Spark has committed it, so a writer
that stops half-way leaves nothing behind that readers see.  Nothing is rewritten: the
current facts are the latest pull of each row key over all stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.ingest import FACT_COLUMNS, latest_per_key
from spendlens.sources import fs
from spendlens.sources.schemas import MEASURES


def committed_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """For each name that was written, its last committed folder."""
    folders = [p for p in fs.list_dirs(spark, root) if fs.committed(spark, p)]
    return {p.rstrip("/").rsplit("/", 1)[-1].rpartition("-")[0]: p for p in folders}


def new_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def current_facts(pulls: DataFrame) -> DataFrame:
    """Zero-filled facts with the latest pull of each row key."""
    return latest_per_key(pulls.where("reason is null").fillna(0, subset=list(MEASURES))).select(*FACT_COLUMNS)


def quarantined(pulls: DataFrame) -> DataFrame:
    """The stored rows that failed validation, repeats included."""
    return pulls.where("reason is not null").select(
        "account_id", "platform", "reason", "raw_date", F.col("platform_product_id").alias("product_id"), "spend", "export_ts"
    )
