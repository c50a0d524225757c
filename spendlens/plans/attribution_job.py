"""Compare the revenue that ad platforms claim with what the shop sold."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, safe_div, utc_date
from spendlens.operators.summaries import channel_name
from spendlens.streaming.conversions import credited

UNATTRIBUTED = "Unattributed"
SUMS = ("spend", "claimed_revenue", "orders", "shop_revenue", "new_customer_revenue")


def counting_orders(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """The last version of each order, if it is paid and has an amount, with the channel that it is credited to."""
    latest = orders.groupBy("order_id").agg(F.max_by(F.struct(*orders.columns), "version_id").alias("o")).select("o.*")
    paid = latest.where("status = 'paid' and amount is not null")
    visit = credited(paid, visits).select("version_id", "visit_id", channel_name("platform", "funnel_stage").alias("channel"))
    return paid.join(visit, "version_id").withColumn("channel", F.coalesce("channel", F.lit(UNATTRIBUTED)))


def weekly_comparison(credited_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Per account, Monday-based week and channel: claimed and real revenue; a side without rows is 0."""
    week = lambda day: F.trunc(day, "week").alias("week_start")
    claims = facts.select("account_id", week("date"), channel_name("platform", "funnel_stage").alias("channel"), "spend", F.col("revenue").alias("claimed_revenue"))
    new = F.when(F.col("new_customer"), F.col("amount"))
    sold = credited_orders.select(
        "account_id", week(utc_date("ordered_at")), "channel", F.lit(1).alias("orders"), F.col("amount").alias("shop_revenue"), new.alias("new_customer_revenue")
    )
    totals = [F.coalesce(F.sum(c) if c == "orders" else exact_sum(c), F.lit(0)).alias(c) for c in SUMS]
    both = claims.unionByName(sold, allowMissingColumns=True).groupBy("account_id", "week_start", "channel").agg(*totals)
    return both.select(
        "*",
        safe_div(F.col("claimed_revenue"), F.col("shop_revenue")).alias("claim_ratio"),
        safe_div(F.col("shop_revenue"), F.col("spend")).alias("shop_roas"),
    )


def reconcile_shop_revenue(facts: DataFrame, visits: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the credited orders, then the weekly comparison, each run in a folder of its own; return the latter."""
    run, spark = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}", facts.sparkSession
    counting_orders(orders, visits).write.parquet(f"{run}/orders")
    report = weekly_comparison(spark.read.parquet(f"{run}/orders"), facts)
    report.write.parquet(f"{run}/weeks")
    return spark.read.schema(report.schema).parquet(f"{run}/weeks")
