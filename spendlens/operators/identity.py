"""Product identity: the SKU crosswalk, the reconciled fact table and its reports.

The crosswalk is small next to the fact table, but its size grows with the
number of accounts, so the join is left to the planner: with adaptive
execution on, Spark broadcasts it only when its measured size is under the
broadcast threshold and otherwise runs a sort-merge join, splitting skewed
product keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, strip_ws
from spendlens.operators.normalize import PLATFORMS

MATCHED = "matched"
UNMATCHED = "unmatched_no_crosswalk"
XWALK_KEY = ("account_id", "platform", "platform_product_id")


def build_crosswalk(catalog: DataFrame) -> DataFrame:
    """Wide catalog -> one row per (SKU, platform) with a non-blank stripped ID."""
    stacked = catalog.select(
        "account_id",
        "sku",
        "product_name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m.platform).alias("platform"),
                        strip_ws(F.col(m.catalog_id_column)).alias("platform_product_id"),
                    )
                    for m in PLATFORMS
                ]
            )
        ).alias("x"),
    )
    return stacked.where(
        F.col("x.platform_product_id").isNotNull() & (F.col("x.platform_product_id") != "")
    ).select(
        "account_id",
        F.col("x.platform").alias("platform"),
        F.col("x.platform_product_id").alias("platform_product_id"),
        "sku",
        "product_name",
    )


def reconcile_skus(facts: DataFrame, crosswalk: DataFrame, strict: bool = False) -> DataFrame:
    """Left join facts to the crosswalk on the exact (account, platform, product ID).

    A fact row matching n crosswalk rows appears n times, as the catalog
    states.  With ``strict=True`` an ID listed under two SKUs raises instead
    of silently multiplying spend (checked by one aggregation over the
    crosswalk).
    """
    if strict:
        dup = crosswalk.groupBy(*XWALK_KEY).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise ValueError(f"catalog maps one product ID to several SKUs: {dup[0][:3]}")
    joined = facts.join(crosswalk, list(XWALK_KEY), "left")
    return joined.select(
        *facts.columns,
        "sku",
        "product_name",
        F.when(F.col("sku").isNull(), F.lit(UNMATCHED)).otherwise(F.lit(MATCHED)).alias("match_status"),
    )


def unmatched_product_ids(reconciled: DataFrame) -> DataFrame:
    """Per unmatched (account, platform, product ID): rows, spend and revenue."""
    return (
        reconciled.where(F.col("match_status") == UNMATCHED)
        .groupBy(*XWALK_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(exact_sum("spend"), F.lit(0.0)).alias("spend"),
            F.coalesce(exact_sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def reconciliation_report(reconciled: DataFrame) -> DataFrame:
    """Per account: matched and unmatched rows, matched SKUs, unmatched keys and spend."""
    unmatched = F.col("match_status") == UNMATCHED
    key_struct = F.struct("platform", "platform_product_id")
    agg = reconciled.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("match_status") == MATCHED).alias("matched_rows"),
        F.count_if(unmatched).alias("unmatched_rows"),
        F.count_distinct(F.when(F.col("match_status") == MATCHED, F.col("sku"))).alias("matched_skus"),
        F.count_distinct(F.when(unmatched, key_struct)).alias("unmatched_keys"),
        F.coalesce(exact_sum(F.when(unmatched, F.col("spend"))), F.lit(0.0)).alias("unmatched_spend"),
    )
    return agg.select(
        "*",
        (F.lit(100.0) * F.col("matched_rows") / F.greatest(F.col("total_rows"), F.lit(1))).alias(
            "match_rate_pct"
        ),
    )


def crosswalk_conflicts(crosswalk: DataFrame, facts: DataFrame) -> DataFrame:
    """Product IDs listed under two or more crosswalk rows and the spend they double count."""
    multi = (
        crosswalk.groupBy(*XWALK_KEY)
        .agg(
            F.count(F.lit(1)).alias("crosswalk_rows"),
            F.count_distinct("sku").alias("distinct_skus"),
            F.array_sort(F.collect_set("sku")).alias("skus"),
        )
        .where(F.col("crosswalk_rows") >= 2)
    )
    # Aggregate facts on the key first so the join only sees one row per key.
    fact_keys = facts.where(F.col("platform_product_id").isNotNull()).groupBy(*XWALK_KEY).agg(
        F.count(F.lit(1)).alias("fact_rows"), exact_sum("spend").alias("fact_spend")
    )
    joined = multi.join(fact_keys, list(XWALK_KEY), "left")
    return joined.select(
        *XWALK_KEY,
        "crosswalk_rows",
        "distinct_skus",
        "skus",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        ((F.col("crosswalk_rows") - 1) * F.coalesce(F.col("fact_spend"), F.lit(0.0))).alias("excess_spend"),
    )


def matched_skus(reconciled: DataFrame) -> DataFrame:
    """Distinct SKUs with matched rows, per account."""
    return (
        reconciled.where((F.col("match_status") == MATCHED) & F.col("sku").isNotNull())
        .select("account_id", "sku")
        .distinct()
    )
