"""Data-quality reports over the canonical fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def source_coverage(facts: DataFrame) -> DataFrame:
    """Per account, rows, distinct days and date range per platform plus an all-platform total.

    ``rollup`` computes both levels in one aggregation; the account level of
    the rollup (platform NULL) is the total.  The grand total over all
    accounts is dropped.
    """
    agg = (
        facts.rollup("account_id", "platform")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.grouping_id().alias("gid"),
        )
        .where(F.col("gid") < 3)
    )
    return agg.select("account_id", "platform", "rows", "days", "first_date", "last_date")


def data_quality_issues(
    facts: DataFrame, unmatched: DataFrame, missing: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Per account: unknown product IDs, imputed cells and unequal platform day counts."""
    days = lambda platform: F.when(F.col("platform") == platform, F.col("days")).alias(f"{platform.lower()}_days")
    parts = [
        facts.select("account_id").distinct(),
        unmatched.select("account_id", F.lit(True).alias("has_unmatched")),
        missing.select("account_id", (F.col("total_imputed_cells") > 0).alias("has_imputed")),
        coverage.where(F.col("platform").isNotNull()).select("account_id", days("Meta"), days("Google")),
    ]
    # Grouping, unlike a join, finds the rows without an account too.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    out = rows.groupBy("account_id").agg(
        *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("has_unmatched", "has_imputed")),
        *(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("meta_days", "google_days")),
    )
    mismatch = F.col("meta_days") != F.col("google_days")

    def flag(c):
        return c.cast("int")

    return out.select(
        "account_id",
        "has_unmatched",
        "has_imputed",
        mismatch.alias("day_mismatch"),
        (flag(F.col("has_unmatched")) + flag(F.col("has_imputed")) + flag(mismatch)).alias("issues"),
        (flag(F.col("has_unmatched")) + flag(F.col("has_imputed"))).alias("overview_issues"),
        "meta_days",
        "google_days",
    )
