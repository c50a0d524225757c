"""How sure an account's ROAS is: bootstrap intervals over its days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, safe_div

DRAWS, MIN_DAYS = 4000, 14


def roas_intervals(facts: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per account: blended ROAS with its 90% interval, null below ``MIN_DAYS`` days.

    Whole days are drawn with replacement, as many as the account has, because rows of one day move together.
    Which days a draw takes follows from hashes of its number alone, so reruns agree and accounts don't
    influence one another.  An account is one row that holds a pair of sums for each of its days.
    """
    daily = facts.groupBy("account_id", "date").agg(exact_sum("spend").alias("spend"), exact_sum("revenue").alias("revenue"))
    accounts = daily.groupBy("account_id").agg(
        F.count("*").alias("days"),
        safe_div(exact_sum("revenue"), exact_sum("spend")).alias("roas"),
        F.array_sort(F.collect_list(F.struct("date", "spend", "revenue"))).alias("by_day"),
    )

    def add(total, k):
        day = F.element_at("by_day", (F.pmod(F.xxhash64("draw", k), F.col("days")) + 1).cast("int"))
        return F.struct((total["spend"] + day["spend"]).alias("spend"), (total["revenue"] + day["revenue"]).alias("revenue"))

    nothing = F.struct(F.lit(0.0).alias("spend"), F.lit(0.0).alias("revenue"))
    drawn = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("days")), nothing, add)
    sure = accounts.where((F.col("days") >= MIN_DAYS) & F.col("roas").isNotNull())
    # Draws of one account are spread over tasks: together they cost far more than reading it.
    sums = sure.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).repartition("account_id", "draw").select(
        "account_id", drawn.alias("sum")
    )
    ends = sums.groupBy("account_id").agg(F.percentile(safe_div(F.col("sum.revenue"), F.col("sum.spend")), [0.05, 0.95]).alias("ends"))
    return accounts.select("account_id", "days", "roas").join(ends, "account_id", "left").select(
        "account_id", "days", "roas", F.col("ends")[0].alias("roas_low"), F.col("ends")[1].alias("roas_high")
    )
