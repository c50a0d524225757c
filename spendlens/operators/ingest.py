"""Validated ingest: quarantine bad rows, keep the latest pull of each row key.

Exports are delivered more than once: a pull may repeat whole rows, and a
later pull may restate a key with revised figures.  The row key is (account,
platform, date, campaign, ad set, product ID), NULLs equal to NULLs.  The
latest pull is chosen with one hash aggregation on the key taking the max of
a struct led by ``export_ts``: partial aggregation collapses repeats before
the shuffle, and the struct order makes ties deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import parse_iso_day, row_hash, utc_date
from spendlens.operators.normalize import GOOGLE, META, PlatformMapping, canonical_columns
from spendlens.sources.schemas import CANONICAL_COLUMNS, MEASURES

ROW_KEY = ("account_id", "platform", "date", "campaign", "adset", "platform_product_id")

FACT_COLUMNS = CANONICAL_COLUMNS + ("export_ts",)


def validation_reason(m: PlatformMapping):
    """The first validation failure of an export row, or NULL for a good row."""
    return (
        F.when(F.col("account_id").isNull(), F.lit("null_account"))
        .when(F.col(m.date).isNull(), F.lit("null_date"))
        .when(parse_iso_day(m.date).isNull(), F.lit("invalid_date"))
    )


def quarantine_export(raw: DataFrame, m: PlatformMapping) -> DataFrame:
    """Export rows that fail validation, with the first reason that applies."""
    return (
        raw.select(
            F.col("account_id").cast("bigint").alias("account_id"),
            F.lit(m.platform).alias("platform"),
            validation_reason(m).alias("reason"),
            F.col(m.date).alias("raw_date"),
            F.col(m.product_id).alias("product_id"),
            F.col(m.spend).cast("double").alias("spend"),
            F.col("export_ts"),
        )
        .where(F.col("reason").isNotNull())
    )


def quarantine_bad_rows(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    return quarantine_export(meta_raw, META).unionByName(quarantine_export(google_raw, GOOGLE))


def tag_export(raw: DataFrame, m: PlatformMapping) -> DataFrame:
    """Every export row in canonical form, nulls kept, with its date text and the ``reason`` it is bad (null if good)."""
    return raw.select(
        *canonical_columns(m, parse_iso_day(m.date)),
        F.col(m.adset).cast("string").alias("adset"),
        F.col("export_ts"),
        F.col(m.date).alias("raw_date"),
        validation_reason(m).alias("reason"),
    )


def tagged_exports(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    return tag_export(meta_raw, META).unionByName(tag_export(google_raw, GOOGLE))


def keyed_facts(raw: DataFrame, m: PlatformMapping) -> DataFrame:
    """Valid rows in canonical form plus the ad set and ``export_ts`` (zero-filled)."""
    day = parse_iso_day(m.date)
    return (
        raw.where(F.col("account_id").isNotNull() & day.isNotNull())
        .select(
            *canonical_columns(m, day),
            F.col(m.adset).cast("string").alias("adset"),
            F.col("export_ts"),
        )
        .fillna(0, subset=list(MEASURES))
    )


def keyed_exports(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    return keyed_facts(meta_raw, META).unionByName(keyed_facts(google_raw, GOOGLE))


def latest_per_key(keyed: DataFrame, *first: str) -> DataFrame:
    """One row per row key: the pull with the greatest ``export_ts``.

    Rows are grouped by the columns ``first``, which must follow from the row key, before the rest of it.
    """
    payload = ["export_ts", "funnel_stage", *MEASURES]
    latest = keyed.groupBy(*dict.fromkeys((*first, *ROW_KEY))).agg(F.max(F.struct(*payload)).alias("p"))
    return latest.select(*[F.col(c) if c in ROW_KEY else F.col(f"p.{c}").alias(c) for c in FACT_COLUMNS])


def latest_by_day(keyed: DataFrame, tasks: int, shares: int) -> DataFrame:
    """The rows of ``latest_per_key``, each day's in at most ``shares`` of ``tasks`` tasks.

    The one shuffle that brings the pulls of a key together also sorts them by day, for tables partitioned by date.
    """
    share = F.pmod(F.xxhash64(*[c for c in ROW_KEY if c != "date"]), F.lit(shares))
    return latest_per_key(keyed.withColumn("share", share).repartition(tasks, "date", "share"), "date", "share")


def ingest_exports(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Validated canonical facts holding only the latest pull per row key."""
    return latest_per_key(keyed_exports(meta_raw, google_raw))


def _duplicate_keys(raw: DataFrame, m: PlatformMapping) -> DataFrame:
    """Per row key of one export: rows, distinct whole rows, pulls, late rows and lag."""
    day = parse_iso_day(m.date)
    valid = raw.where(F.col("account_id").isNotNull() & day.isNotNull()).select(
        F.col("account_id").cast("bigint").alias("account_id"),
        day.alias("date"),
        F.col(m.campaign).alias("campaign"),
        F.col(m.adset).alias("adset"),
        F.col(m.product_id).alias("platform_product_id"),
        F.struct(row_hash(raw.columns), row_hash(raw.columns, 1)).alias("whole_row"),  # 128 bits instead of the row itself
        F.col("export_ts"),
    )
    key = ["account_id", "date", "campaign", "adset", "platform_product_id"]
    lag_micros = F.unix_micros("export_ts") - F.unix_date("date").cast("bigint") * F.lit(86_400_000_000)
    # Identical whole rows collapse first; their multiplicity feeds repeated_rows.
    per_row = valid.groupBy(*key, "whole_row", "export_ts").agg(F.count(F.lit(1)).alias("n"))
    per_row = per_row.select(
        *key, "export_ts", "n",
        F.when(lag_micros > 172_800_000_000, F.col("n")).otherwise(F.lit(0)).alias("late_n"),
        F.datediff(utc_date("export_ts"), F.col("date")).alias("lag_days"),
    )
    return per_row.groupBy(*key).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("export_ts").alias("pulls"),
        F.sum("late_n").alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    ).withColumn("platform", F.lit(m.platform))


def export_duplicate_audit(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Per account and platform: repeated rows, restated keys and late pulls."""
    per_key = _duplicate_keys(meta_raw, META).unionByName(_duplicate_keys(google_raw, GOOGLE))
    return per_key.groupBy("account_id", "platform").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("pulls") >= 2).alias("restated_keys"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.max("max_lag_days").cast("int").alias("max_lag_days"),
    )
