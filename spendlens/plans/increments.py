"""Apply export pulls day by day to a stored fact table.

Each pull day (the UTC day of ``export_ts``) is one increment.  A run stores the days
that are new, or whose rows differ from those stored, in one write, each row with its pull
day and a fingerprint of that day's rows.  So a run that stops half-way, or that is
told to take a few days only, is continued by the next one, and a rerun over the same
exports writes nothing.  Of a day that was delivered again, only the last delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions import row_hash, utc_date
from spendlens.operators.ingest import tagged_exports
from spendlens.sources.pulls import committed_folders, current_facts, new_folder


def stored_increments(spark: SparkSession, store_dir: str, rows: T.StructType) -> DataFrame:
    """All stored rows of the last delivery of each pull day; ``reason`` tells why a row is quarantined."""
    schema = T.StructType([*rows.fields, T.StructField("delivery", T.StringType()), T.StructField("pull_day", T.DateType())])
    runs = sorted(committed_folders(spark, store_dir).items())
    if not runs:
        return spark.createDataFrame([], schema)
    scans = [spark.read.schema(schema).parquet(path).withColumn("run", F.lit(int(name))) for name, path in runs]
    stored = scans[0]
    for scan in scans[1:]:
        stored = stored.unionByName(scan)
    last = stored.groupBy("pull_day").agg(F.max("run").alias("last_run")).withColumnRenamed("pull_day", "last_day")
    current = F.col("pull_day").eqNullSafe(F.col("last_day")) & (F.col("run") == F.col("last_run"))
    # One row for each day: a small table whatever the size of the exports.
    return stored.join(F.broadcast(last), current, "left_semi").drop("run")


def apply_increments(
    spark: SparkSession, meta_raw: DataFrame, google_raw: DataFrame, store_dir: str, max_days: int | None = None
) -> DataFrame:
    """Store every pull day that isn't stored yet, at most ``max_days`` of them in order; return all stored rows."""
    rows = tagged_exports(meta_raw, google_raw)
    schema = rows.schema
    rows = rows.withColumn("pull_day", utc_date("export_ts"))
    # The same for the same rows in any order, repeats included.
    delivery = F.concat_ws("-", F.count("*"), F.sum(row_hash(schema.names).cast("decimal(38,0)")))
    days = {r.pull_day: r.delivery for r in rows.groupBy("pull_day").agg(delivery.alias("delivery")).collect()}
    stored = stored_increments(spark, store_dir, schema)
    known = {r.pull_day: r.delivery for r in stored.select("pull_day", "delivery").distinct().collect()}
    todo = sorted(((day, d) for day, d in days.items() if known.get(day) != d), key=lambda r: (r[0] is None, r[0]))[:max_days]
    if todo:
        new = F.broadcast(spark.createDataFrame(todo, "new_day date, delivery string"))
        run = f"{len(committed_folders(spark, store_dir)):06d}"
        rows = rows.join(new, F.col("pull_day").eqNullSafe(F.col("new_day"))).select(*schema.names, "delivery", "pull_day")
        if len(todo) < len(days):  # each task has few new rows then: gather them, for few files
            rows = rows.hint("rebalance", "pull_day")
        rows.write.parquet(new_folder(store_dir, run))
    return stored_increments(spark, store_dir, schema)


def merge_export_increments(
    spark: SparkSession, meta_raw: DataFrame, google_raw: DataFrame, store_dir: str, max_days: int | None = None
) -> DataFrame:
    """Apply the pull days that are missing from the store; return the current fact table."""
    return current_facts(apply_increments(spark, meta_raw, google_raw, store_dir, max_days))
