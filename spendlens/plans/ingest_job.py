"""The whole load: validated facts and rejected rows, each written as a table."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.connectors import connector_facts, rejected_pages
from spendlens.operators.identity import build_crosswalk, reconcile_skus
from spendlens.operators.ingest import keyed_exports, latest_by_day, quarantine_bad_rows
from spendlens.operators.normalize import PLATFORMS
from spendlens.sources.tables import read_catalog_csv, read_csv_table

# Rows that one task takes, and rows of a day that go into one file, at most (about).
TASK_ROWS = 500_000
FILE_ROWS = 250_000
# A crosswalk of at most so many rows is copied to every executor, about 100 MB.
COPIED_ROWS = 1_000_000


def load_exports(spark: SparkSession, meta_raw: DataFrame, google_raw: DataFrame, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the facts, partitioned by date, and the quarantined rows; return scans of both.

    Every run writes a folder of its own, so a load that stops half-way leaves
    earlier ones whole and can simply be run again.  Rows are counted while the
    quarantined ones are written, so that the facts are shuffled once, into parts of bounded size.
    """
    seen, run = [Observation() for _ in PLATFORMS], _new_run(store_dir)
    size = lambda m: (F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(m.date).alias("days"))
    counted = [raw.observe(o, *size(m)) for raw, o, m in zip((meta_raw, google_raw), seen, PLATFORMS, strict=True)]
    bad = _stored(quarantine_bad_rows(*counted), f"{run}/quarantine")
    rows, days = sum(o.get["rows"] for o in seen), max(1, *(o.get["days"] for o in seen))
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    facts = latest_by_day(keyed_exports(meta_raw, google_raw), tasks, max(1, math.ceil(rows / days / FILE_ROWS)))
    return _stored(facts, f"{run}/facts", "date"), bad


def load_connector_pages(pages: DataFrame, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the facts that report pages hold and the pages that can't be loaded; return scans of both.

    The facts follow from the pages alone, so loading the same pages again, or a report
    that was fetched again unchanged, gives the same table.
    """
    run = _new_run(store_dir)
    # One writer for each day, or several for a large one, instead of a file per day from every task.
    facts = _stored(connector_facts(pages).hint("rebalance", "date"), f"{run}/facts", "date")
    return facts, _stored(rejected_pages(pages), f"{run}/quarantine")


def _new_run(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"


def _stored(table: DataFrame, path: str, *parts: str) -> DataFrame:
    """Write a table, partitioned by ``parts``; return a scan of it."""
    table.write.partitionBy(*parts).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def load_csv_exports(
    spark: SparkSession, meta_paths: list[str], google_paths: list[str], catalog_paths: list[str], store_dir: str
) -> DataFrame:
    """Load headed CSV exports and the catalog into one stored, reconciled fact table; return a scan of it.

    Each file's columns are bound by its own header.  Facts, quarantined rows and the
    reconciled table, partitioned by date, are written below ``store_dir``.  A CSV file is
    read by one task, because quoted fields may hold line breaks: deliver large exports as several files.
    """
    meta, google = read_csv_table(spark, meta_paths, "meta_export"), read_csv_table(spark, google_paths, "google_export")
    facts, _ = load_exports(spark, meta, google, store_dir)
    crosswalk = build_crosswalk(read_catalog_csv(spark, catalog_paths))
    if crosswalk.count() <= COPIED_ROWS:
        # The facts stay where they are, in files of one day each.
        reconciled = reconcile_skus(facts, F.broadcast(crosswalk))
    else:
        reconciled = reconcile_skus(facts, crosswalk).hint("rebalance", "date")
    return _stored(reconciled, f"{store_dir.rstrip('/')}/reconciled-{uuid.uuid4().hex[:12]}", "date")
