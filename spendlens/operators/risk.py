"""Move budget only where the forecast band leaves little doubt that it pays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.operators.allocation import bound_transfer
from spendlens.operators.features import CHANNEL


def cautious_channels(channels: DataFrame, forecast: DataFrame) -> DataFrame:
    """Channels with the marginal ROAS at the low and the high end of their forecast band."""
    band = forecast.groupBy(*CHANNEL).agg(*(exact_sum(f"pred_{c}").alias(c) for c in ("revenue", "low", "high")))
    known = channels.where(F.col("marginal_roas").isNotNull() & F.col("current_spend").isNotNull()).join(band, list(CHANNEL))
    at = lambda end: F.when(F.col("revenue") == 0, F.col("marginal_roas")).otherwise(F.col("marginal_roas") * F.col(end) / F.col("revenue"))
    return known.select("account_id", "channel", "current_spend", "confidence", "marginal_roas", at("low").alias("marginal_low"), at("high").alias("marginal_high"))


def risk_adjusted_reallocation(channels: DataFrame, forecast: DataFrame, guardrails: DataFrame) -> DataFrame:
    """One recommendation per account: move budget if the recipient's cautious return beats the donor's hopeful one.

    The donor has the least cautious return below the account's floor, the recipient the greatest above it.
    Both are shown with their figures even if nothing moves; ``reason_code`` tells why.
    """
    facts = F.struct("marginal_low", "channel", "marginal_roas", "marginal_high", "current_spend")
    low, floor = F.col("marginal_low"), F.col("roas_floor")
    # One aggregation finds both sides; the rest is arithmetic on one row per account.
    sides = cautious_channels(channels, forecast).join(guardrails, "account_id").groupBy("account_id").agg(
        F.min(F.when(low < floor, facts)).alias("d"), F.max(F.when(low > floor, facts)).alias("r")
    )
    accounts = channels.select("account_id").distinct().join(sides, "account_id", "left")
    pair = accounts.select(
        "account_id", F.col("d.channel").alias("donor"), F.col("d.current_spend").alias("donor_spend"),
        F.col("r.channel").alias("recipient"), F.col("r.current_spend").alias("recipient_spend"),
    )
    reason = (
        F.when(F.col("d").isNull(), "no_donor")
        .when(F.col("r").isNull(), "no_recipient")
        .when(F.col("r.marginal_low") <= F.col("d.marginal_high"), "uncertain")
        .otherwise("move")
    )
    moved = F.col("reason_code") == "move"
    return accounts.join(bound_transfer(pair, guardrails).select("account_id", "shift"), "account_id", "left").withColumn("reason_code", reason).select(
        "account_id",
        F.when(moved, "reallocate").otherwise("no_change").alias("status"),
        "reason_code",
        F.col("d.channel").alias("donor"),
        F.col("d.marginal_roas").alias("donor_marginal_roas"),
        F.col("d.marginal_high").alias("donor_marginal_high"),
        F.col("r.channel").alias("recipient"),
        F.col("r.marginal_roas").alias("recipient_marginal_roas"),
        F.col("r.marginal_low").alias("recipient_marginal_low"),
        F.when(moved, F.coalesce("shift", F.lit(0.0))).otherwise(F.lit(0.0)).alias("budget_shift"),
    )
