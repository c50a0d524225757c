"""Reports for any period from one small stored summary per account, platform and day.

Summaries are merged, never recomputed: a report reads as many rows as its period has days,
however many visits or facts there were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import utc_date

DAY = ("account_id", "platform", "date")
#: Size of a visitor sketch: its counts are off by less than 1% as a rule, and by 2.5% at most.
SKETCH_BITS = 14
#: A day's products with a smaller share of its clicks are left out of its summary, so a period's count of
#: a product lacks at most this share.  Products with ``REPORTED`` or more after that are reported.
KEPT, REPORTED = 0.005, 0.015


def write_summaries(summaries: DataFrame, store_dir: str) -> DataFrame:
    """Write one run's daily summaries and return a scan of them."""
    path = f"{store_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    summaries.write.parquet(path)
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)


def by_period(summaries: DataFrame) -> DataFrame:
    """Each summary once for its month (``yyyy-MM``) and once for ``all``."""
    month = F.date_format("date", "yyyy-MM")
    return summaries.withColumn("period", F.explode(F.array(month, F.lit("all"))))


def visitor_summaries(visits: DataFrame) -> DataFrame:
    """A sketch of each day's distinct visitors, per account and platform."""
    known = visits.where(F.col("visitor_id").isNotNull() & F.col("platform").isin("Meta", "Google"))
    return known.groupBy("account_id", "platform", utc_date("visited_at").alias("date")).agg(
        F.theta_sketch_agg("visitor_id", F.lit(SKETCH_BITS)).alias("visitors")
    )


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Per account and period: visitors from Meta, from Google, and from both, whether or not on one day."""
    of = lambda platform: F.theta_union_agg(F.when(F.col("platform") == platform, F.col("visitors")), F.lit(SKETCH_BITS))
    merged = by_period(summaries).groupBy("account_id", "period").agg(of("Meta").alias("meta"), of("Google").alias("google"))
    return merged.select(
        "account_id", "period",
        *(F.coalesce(F.theta_sketch_estimate(p), F.lit(0)).alias(f"{p}_visitors") for p in ("meta", "google")),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("meta", "google")), F.lit(0)).alias("both_visitors"),
    )


def click_summaries(facts: DataFrame) -> DataFrame:
    """Each day's clicks per account and platform, and the products with a good share of them."""
    products = facts.where((F.col("clicks") > 0) & F.col("platform_product_id").isNotNull()).groupBy(*DAY, "platform_product_id").agg(
        F.sum("clicks").alias("clicks")
    )
    totals = products.groupBy(*DAY).agg(F.sum("clicks").alias("total"))
    return products.join(totals, list(DAY)).where(F.col("clicks") >= KEPT * F.col("total")).groupBy(*DAY, "total").agg(
        F.collect_list(F.struct("platform_product_id", "clicks")).alias("products")
    )


def top_products(summaries: DataFrame) -> DataFrame:
    """Per account, platform and period, the products with the most clicks: all above 2% of them, none below 1%."""
    key = ("account_id", "platform", "period")
    periods = by_period(summaries)
    totals = periods.groupBy(*key).agg(F.sum("total").alias("total"))
    clicks = periods.select(*key, F.inline("products")).groupBy(*key, "platform_product_id").agg(F.sum("clicks").alias("clicks"))
    return clicks.join(totals, list(key)).where(F.col("clicks") >= REPORTED * F.col("total")).select(*key, "platform_product_id", "clicks")
