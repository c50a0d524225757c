"""Daily forecast series and headline forecast figures for charts and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, round_half_even, safe_div
from spendlens.operators.features import filter_scope


def forecast_timeline(forecast: DataFrame, platform: str | None = None, sku: str | None = None) -> DataFrame:
    """Per account and future date: summed spend, revenue and segment bounds (optionally scoped)."""
    return filter_scope(forecast, platform, sku).groupBy("account_id", "date").agg(
        exact_sum("assumed_spend").alias("spend"),
        exact_sum("pred_revenue").alias("revenue"),
        exact_sum("pred_low").alias("revenue_low"),
        exact_sum("pred_high").alias("revenue_high"),
        F.lit("Forecast").alias("type"),
    )


def combined_timeline(history: DataFrame, forecast_tl: DataFrame) -> DataFrame:
    """History and forecast revenue in one series, with the last history date on every row."""
    both = history.select("account_id", "date", "revenue", "type").unionByName(
        forecast_tl.select("account_id", "date", "revenue", "type")
    )
    last = history.groupBy("account_id").agg(F.max("date").alias("last_history_date"))
    return both.join(last, "account_id", "left").select(
        "account_id", "date", "revenue", "type", "last_history_date"
    )


def forecast_kpis(forecast_tl: DataFrame, trailing: DataFrame) -> DataFrame:
    """Horizon revenue, spend, ROAS and change against the trailing seven days."""
    agg = forecast_tl.groupBy("account_id").agg(
        exact_sum("revenue").alias("horizon_revenue"), exact_sum("spend").alias("horizon_spend")
    )
    return agg.join(trailing.select("account_id", "trailing_revenue"), "account_id", "left").select(
        "account_id", "horizon_revenue", "horizon_spend",
        safe_div(F.col("horizon_revenue"), F.col("horizon_spend")).alias("horizon_roas"),
        (F.col("horizon_revenue") - F.coalesce(F.col("trailing_revenue"), F.lit(0.0))).alias("revenue_change"),
    )


def _by_setting(df: DataFrame, *also: str):
    """Group by every setting of the platform and SKU filters; null stands for all."""
    keys = ("account_id", "platform", "sku", *also)
    settings = [[k for k in keys if k not in left_out] for left_out in ((), ("sku",), ("platform",), ("platform", "sku"))]
    # A missing platform or SKU is no setting of its own; it counts in the wider ones.
    return df.groupingSets(settings, *keys), (
        (F.col("platform").isNotNull() | (F.col("all_platforms") == 1)) & (F.col("sku").isNotNull() | (F.col("all_skus") == 1))
    )


def forecast_filter_kpis(forecast: DataFrame, features: DataFrame, accuracy: DataFrame, days: int = 7) -> DataFrame:
    """Headline forecast figures for every platform and SKU a reader may choose, and for all.

    The change compares with the revenue of the setting's own latest ``days`` observed dates.
    Filters act on the finished forecast, so nothing is fitted again.
    """
    level = (F.grouping("platform").alias("all_platforms"), F.grouping("sku").alias("all_skus"))
    grouped, real = _by_setting(forecast)
    ahead = grouped.agg(
        exact_sum("pred_revenue").alias("horizon_revenue"), exact_sum("assumed_spend").alias("horizon_spend"), *level
    ).where(real)
    grouped, real = _by_setting(features, "date")
    daily = grouped.agg(exact_sum("revenue").alias("revenue"), *level).where(real)
    latest = Window.partitionBy("account_id", "platform", "sku").orderBy(F.col("date").desc())
    past = (
        daily.withColumn("nth", F.row_number().over(latest))
        .where(F.col("nth") <= days)
        .groupBy("account_id", "platform", "sku")
        .agg(exact_sum("revenue").alias("trailing_revenue"))
    )
    a, b = ahead.alias("a"), past.alias("b")
    same = F.col("a.account_id") == F.col("b.account_id")
    for key in ("platform", "sku"):
        same &= F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    out = a.join(b, same, "left").select("a.*", "trailing_revenue", F.coalesce("a.platform", F.lit("All")).alias("scope"))
    return out.join(accuracy.select("account_id", "scope", "mape"), ["account_id", "scope"], "left").select(
        "account_id", "platform", "sku", "horizon_revenue", "horizon_spend",
        safe_div(F.col("horizon_revenue"), F.col("horizon_spend")).alias("horizon_roas"),
        (F.col("horizon_revenue") - F.coalesce(F.col("trailing_revenue"), F.lit(0.0))).alias("revenue_change"),
        "mape",
    )


def forecast_detail(forecast_tl: DataFrame) -> DataFrame:
    """The user-facing forecast table: whole units, ROAS to two places."""
    return forecast_tl.select(
        "account_id", "date",
        round_half_even("spend").alias("forecast_spend"),
        round_half_even("revenue").alias("forecast_revenue"),
        round_half_even("revenue_low").alias("revenue_p10"),
        round_half_even("revenue_high").alias("revenue_p90"),
        round_half_even(safe_div(F.col("revenue"), F.col("spend")), 2).alias("roas"),
    )


def sku_forecast_timeline(features: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per account and SKU: daily history and forecast, filtered after forecasting."""
    hist = features.groupBy("account_id", "sku", "date").agg(
        F.lit("History").alias("type"),
        exact_sum("spend").alias("spend"),
        exact_sum("revenue").alias("revenue"),
        F.lit(None).cast("double").alias("revenue_low"),
        F.lit(None).cast("double").alias("revenue_high"),
    )
    fut = forecast.groupBy("account_id", "sku", "date").agg(
        F.lit("Forecast").alias("type"),
        exact_sum("assumed_spend").alias("spend"),
        exact_sum("pred_revenue").alias("revenue"),
        exact_sum("pred_low").alias("revenue_low"),
        exact_sum("pred_high").alias("revenue_high"),
    )
    return hist.unionByName(fut)


__all__ = [
    "combined_timeline",
    "forecast_detail",
    "forecast_filter_kpis",
    "forecast_kpis",
    "forecast_timeline",
    "sku_forecast_timeline",
]
