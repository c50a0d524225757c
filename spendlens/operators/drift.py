"""Forecast drift: how far realized daily revenue strays from a one-step-ahead forecast.

For each channel and day, the forecast made the evening before is the day's
spend times the channel's ROAS over the preceding seven calendar days.
Rolling seven-day error (MAPE) and bias of those forecasts flag channels
whose response has shifted enough that the fitted models deserve a look.
Windows run over per-day channel sums, so they stay small for any account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.features import CHANNEL, channel_daily
from spendlens.operators.summaries import channel_name

MAPE_LIMIT = 0.30
BIAS_LIMIT = 0.15


def forecast_drift_monitor(features: DataFrame, days: int = 7) -> DataFrame:
    daily = channel_daily(features).withColumn("dn", F.unix_date("date"))
    prior = Window.partitionBy(*CHANNEL).orderBy("dn").rangeBetween(-days, -1)
    with_pred = daily.select(
        "*",
        F.sum("spend").over(prior).alias("prior_spend"),
        F.sum("revenue").over(prior).alias("prior_revenue"),
    ).select(
        "*",
        F.when(F.col("prior_spend") > 0, F.col("spend") * F.col("prior_revenue") / F.col("prior_spend")).alias(
            "predicted_revenue"
        ),
    )
    err = F.when(
        (F.col("revenue") > 0) & F.col("predicted_revenue").isNotNull(),
        F.abs(F.col("revenue") - F.col("predicted_revenue")) / F.col("revenue"),
    )
    scored = with_pred.select("*", err.alias("abs_pct_error"))
    recent = Window.partitionBy(*CHANNEL).orderBy("dn").rangeBetween(-(days - 1), 0)
    has_pred = F.col("predicted_revenue").isNotNull()
    rolled = scored.select(
        "*",
        F.avg("abs_pct_error").over(recent).alias("rolling_mape_7d"),
        F.sum(F.when(has_pred, F.col("revenue"))).over(recent).alias("r7"),
        F.sum("predicted_revenue").over(recent).alias("p7"),
    )
    bias = F.when(F.col("p7") > 0, (F.col("r7") - F.col("p7")) / F.col("p7"))
    return rolled.select(
        *CHANNEL,
        channel_name("platform", "funnel_stage").alias("channel"),
        "date", "spend", "revenue", "predicted_revenue", "abs_pct_error", "rolling_mape_7d",
        bias.alias("bias_7d"),
        F.coalesce((F.col("rolling_mape_7d") > MAPE_LIMIT) | (F.abs(bias) > BIAS_LIMIT), F.lit(False)).alias("drift"),
    )
