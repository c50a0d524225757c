"""Scans of the input tables with declared schemas, binding columns by name.

Parquet and CSV files carry their own column order and sometimes extra or
missing columns.  Every reader selects the declared columns by name and casts
them, so later operators see one schema whatever the file layout; a missing
column reads as NULL and unknown columns are dropped.  The scans stay lazy, so
Catalyst prunes unused columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.sources import fs
from spendlens.sources.schemas import TABLE_SCHEMAS

# Tokens an export writes for a missing cell; they read as NULL in numeric columns.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` under its declared schema.

    The audit log may not exist yet, which means that it is empty, and may hold
    files from before a column was added, which is null there.
    """
    path, schema = table_path(base_dir, name), TABLE_SCHEMAS[name]
    if name == "decision_log":
        if not fs.exists(spark, path):
            return spark.createDataFrame([], schema)
        return conform(spark.read.option("mergeSchema", True).parquet(path), schema)
    return conform(spark.read.parquet(path), schema)


def read_csv_table(spark: SparkSession, paths: str | list[str], name: str) -> DataFrame:
    """Read headed CSV exports, binding columns by header name, not position.

    Every column is read as text first; numeric columns then map the usual
    missing-value tokens to NULL before a tolerant cast.  An empty field is
    NULL, quoted or not.  Quoted fields may hold newlines and doubled quotes.
    """
    frames = [_bind_csv(raw, TABLE_SCHEMAS[name]) for raw in _csv_frames(spark, paths)]
    return reduce(DataFrame.unionByName, frames)


def _csv_frames(spark: SparkSession, paths: str | list[str]) -> list[DataFrame]:
    """One all-text frame for each header among the files.

    Read together, all files would get the first one's header, and columns
    in another order would change places.
    """
    first_lines = (
        spark.read.text(paths)
        .where(F.col("_metadata.file_block_start") == 0)
        .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
        .groupBy("file")
        .agg(F.min_by("value", "at").alias("header"))
    )
    files: dict[str, list[str]] = {}
    for row in first_lines.orderBy("file").collect():
        files.setdefault(row.header, []).append(unquote(row.file))
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("inferSchema", False)
    return [reader.csv(group) for group in files.values()] or [reader.csv(paths)]


def _bind_csv(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of an all-text frame, by header name."""
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(F.when(c != "", c).alias(field.name))
        else:
            cleaned = F.when(~F.trim(c).isin(*NULL_TOKENS), F.trim(c))
            cols.append(cleaned.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_catalog_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Catalog CSV read all-text; blanks stay empty strings and 'NA' stays literal."""
    schema = TABLE_SCHEMAS["sku_catalog"]
    raw = reduce(DataFrame.unionByName, [conform(frame, schema) for frame in _csv_frames(spark, paths)])
    # Spark reads an empty unquoted field as NULL; the catalog keeps it as text.
    return raw.fillna(
        "", subset=["sku", "product_name", "meta_product_id", "google_item_id"]
    )
