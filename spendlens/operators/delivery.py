"""How campaigns deliver day by day: products that several of them advertise, and pauses.

Facts are summed per campaign and day before anything is compared, so the work after the
first aggregation depends on the calendar, not on the rows of a large account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.operators.identity import XWALK_KEY

CAMPAIGN = ("account_id", "platform", "campaign")


def campaign_overlap(facts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per account and SKU: the days on which two or more campaigns spend on it, and that spend.

    A product ID with several SKUs counts for each of them, however often the catalog repeats a line.
    Campaigns without a name are one per platform.
    """
    skus = crosswalk.select(*XWALK_KEY, "sku").distinct()
    # A product's facts are one row per campaign and day before they meet its SKUs.
    spent = facts.where("spend > 0").groupBy(*CAMPAIGN, "date", "platform_product_id").agg(exact_sum("spend").alias("spend"))
    own = spent.join(skus, list(XWALK_KEY)).groupBy("account_id", "sku", "date", "platform", "campaign").agg(exact_sum("spend").alias("spend"))
    days = own.groupBy("account_id", "sku", "date").agg(F.count("*").alias("campaigns"), exact_sum("spend").alias("spend"))
    return days.where("campaigns >= 2").groupBy("account_id", "sku").agg(
        F.count("*").alias("contested_days"),
        exact_sum("spend").alias("contested_spend"),
        F.max("campaigns").alias("max_campaigns"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def delivery_gaps(facts: DataFrame) -> DataFrame:
    """Each pause of a campaign between two days with spend, and what it spent a day before and after."""
    days = facts.groupBy(*CAMPAIGN, "date").agg(exact_sum("spend").alias("spend")).where("spend > 0")
    earlier = F.lag(F.struct("date", "spend")).over(Window.partitionBy(*CAMPAIGN).orderBy("date"))
    missing = F.datediff("date", "earlier.date") - 1
    return days.withColumn("earlier", earlier).where(missing > 0).select(
        *CAMPAIGN,
        F.date_add("earlier.date", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        missing.alias("days"),
        F.col("earlier.spend").alias("spend_before"),
        F.col("spend").alias("spend_after"),
    )
