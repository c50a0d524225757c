"""Per-platform and per-channel summaries of the forecast: the allocator's input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import accuracy_label, confidence_label, exact_sum, r2
from spendlens.operators.elasticity import DEFAULT_ELASTICITY
from spendlens.operators.features import HORIZON, filter_scope

SPEND_PROBE = 0.10


def forecast_confidence(quality: DataFrame) -> DataFrame:
    """Confidence score = clip(1 - MAPE, 0, 1), rounded, with a label from the unrounded score.

    Without a MAPE the confidence is unknown: null, not 0.
    """
    clipped = F.least(F.greatest(F.lit(1.0) - F.col("mape"), F.lit(0.0)), F.lit(1.0))
    score = F.when(F.col("mape").isNotNull(), clipped)
    return quality.select(
        "account_id", "platform",
        r2(score).alias("confidence"),
        confidence_label(score).alias("confidence_label"),
    )


def _attach_confidence(df: DataFrame, confidence: DataFrame) -> DataFrame:
    return df.join(confidence, ["account_id", "platform"], "left").withColumn(
        "confidence_label", F.coalesce(F.col("confidence_label"), F.lit("Unknown"))
    )


def platform_summary(
    forecast: DataFrame, confidence: DataFrame, horizon: int = HORIZON, sku: str | None = None
) -> DataFrame:
    """Daily spend, revenue, ROAS and +10% probe marginal ROAS per platform (optionally for one SKU)."""
    agg = filter_scope(forecast, None, sku).groupBy("account_id", "platform").agg(
        exact_sum("assumed_spend").alias("S"),
        exact_sum("pred_revenue").alias("R"),
        exact_sum("pred_revenue_bump").alias("B"),
    )
    pos = F.col("S") > 0
    out = agg.select(
        "account_id", "platform",
        r2(F.col("S") / F.lit(float(horizon))).alias("current_spend"),
        r2(F.col("R") / F.lit(float(horizon))).alias("forecast_revenue"),
        r2(F.when(pos, F.col("R") / F.col("S"))).alias("forecast_roas"),
        r2(F.when(pos, (F.col("B") - F.col("R")) / (F.lit(SPEND_PROBE) * F.col("S")))).alias("marginal_roas"),
    )
    return _attach_confidence(out, confidence).select(
        "account_id", "platform", "current_spend", "forecast_revenue", "forecast_roas",
        "confidence", "confidence_label", "marginal_roas",
    )


def channel_name(platform, funnel_stage) -> F.Column:
    """'Meta Retargeting' from ('Meta', 'retargeting')."""
    fs = F.col(funnel_stage) if isinstance(funnel_stage, str) else funnel_stage
    pf = F.col(platform) if isinstance(platform, str) else platform
    return F.concat(pf, F.lit(" "), F.upper(F.substring(fs, 1, 1)), F.substring(fs, 2, 1 << 20))


def channel_summary(
    forecast: DataFrame, elasticity: DataFrame, confidence: DataFrame, horizon: int = HORIZON, sku: str | None = None
) -> DataFrame:
    """Per channel: daily spend and revenue, ROAS, elasticity x ROAS marginal, confidence."""
    agg = filter_scope(forecast, None, sku).groupBy("account_id", "platform", "funnel_stage").agg(
        exact_sum("assumed_spend").alias("S"), exact_sum("pred_revenue").alias("R")
    )
    joined = agg.join(
        elasticity.select("account_id", "platform", "funnel_stage", "elasticity"),
        ["account_id", "platform", "funnel_stage"],
        "left",
    )
    e = F.coalesce(F.col("elasticity"), F.lit(DEFAULT_ELASTICITY))
    pos = F.col("S") > 0
    out = joined.select(
        "account_id",
        channel_name("platform", "funnel_stage").alias("channel"),
        "platform", "funnel_stage",
        r2(F.col("S") / F.lit(float(horizon))).alias("current_spend"),
        r2(F.col("R") / F.lit(float(horizon))).alias("forecast_revenue"),
        r2(F.when(pos, F.col("R") / F.col("S"))).alias("forecast_roas"),
        r2(F.when(pos, F.greatest(F.lit(0.0), e * F.col("R") / F.col("S")))).alias("marginal_roas"),
        r2(e).alias("elasticity"),
    )
    return _attach_confidence(out, confidence).select(
        "account_id", "channel", "platform", "funnel_stage", "current_spend", "forecast_revenue",
        "forecast_roas", "marginal_roas", "elasticity", "confidence", "confidence_label",
    )


def forecast_accuracy(quality: DataFrame) -> DataFrame:
    """Per account: MAPE and accuracy per platform and n_train-weighted over all platforms."""
    per_platform = quality.select("account_id", F.col("platform").alias("scope"), "mape")
    has = F.col("mape").isNotNull()
    overall = quality.groupBy("account_id").agg(
        (F.sum(F.when(has, F.col("mape") * F.col("n_train")))
         / F.sum(F.when(has, F.col("n_train")))).alias("mape")
    ).select("account_id", F.lit("All").alias("scope"), "mape")
    both = per_platform.unionByName(overall)
    return both.select(
        "account_id", "scope", "mape",
        (F.lit(1.0) - F.col("mape")).alias("accuracy"),
        accuracy_label("mape").alias("accuracy_label"),
    )
