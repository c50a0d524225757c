"""Forecast tables downstream of the model: band ordering and the closed-form stand-in.

Everything after the model reads a *predictions table* with columns
raw_point, raw_low, raw_high and raw_bump per future-grid row, so the model
is replaceable.  ``standin_forecast`` and ``standin_model_quality`` give a
closed-form predictions table and backtest: they let every downstream report
be checked exactly against an independent SQL statement of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_sum
from spendlens.operators.features import SEGMENT

FORECAST_COLUMNS = (
    *SEGMENT, "date", "assumed_spend", "pred_revenue", "pred_low", "pred_high", "pred_revenue_bump",
)


def segment_roas(features: DataFrame) -> DataFrame:
    """Per segment, historical revenue / spend (0 when spend sums to 0)."""
    agg = features.groupBy(*SEGMENT).agg(
        exact_sum("revenue").alias("rev"), exact_sum("spend").alias("spd")
    )
    return agg.select(
        *SEGMENT, F.when(F.col("spd") != 0, F.col("rev") / F.col("spd")).otherwise(F.lit(0.0)).alias("rho")
    )


def standin_forecast(features: DataFrame, grid: DataFrame) -> DataFrame:
    """Closed-form raw predictions per grid row; a test input, not a forecaster."""
    rho = segment_roas(features)
    joined = grid.alias("g").join(
        rho.alias("r"), [F.col(f"g.{k}").eqNullSafe(F.col(f"r.{k}")) for k in SEGMENT], "left"
    )
    point = F.coalesce(F.col("r.rho"), F.lit(0.0)) * F.col("g.spend") * (F.lit(97) + F.col("g.dow")).cast("double") / F.lit(100.0)
    out = joined.select(
        *[F.col(f"g.{k}").alias(k) for k in SEGMENT],
        F.col("g.date").alias("date"),
        F.col("g.spend").alias("assumed_spend"),
        F.col("g.dow").alias("dow"),
        point.alias("raw_point"),
    )
    return out.select(
        *SEGMENT, "date", "assumed_spend", "raw_point",
        (F.col("raw_point") * F.when(F.col("dow") == 0, F.lit(1.02)).otherwise(F.lit(0.85))).alias("raw_low"),
        (F.col("raw_point") * F.when(F.col("dow") == 6, F.lit(0.98)).otherwise(F.lit(1.15))).alias("raw_high"),
        (F.col("raw_point") * F.lit(1.07)).alias("raw_bump"),
    )


def order_forecast_band(raw: DataFrame) -> DataFrame:
    """Non-negative ordered band: 0 <= low <= point <= high on every row."""
    p = F.col("raw_point")
    return raw.select(
        *SEGMENT, "date", "assumed_spend",
        F.greatest(p, F.lit(0.0)).alias("pred_revenue"),
        F.greatest(F.least(F.col("raw_low"), p), F.lit(0.0)).alias("pred_low"),
        F.greatest(F.col("raw_high"), p, F.lit(0.0)).alias("pred_high"),
        F.greatest(F.col("raw_bump"), F.lit(0.0)).alias("pred_revenue_bump"),
    )


def standin_model_quality(features: DataFrame, split: DataFrame) -> DataFrame:
    """Backtest error scoring test days with the train-period ROAS of the pair."""
    rows = features.select("account_id", "platform", "date", "spend", "revenue").join(
        split.select("account_id", "platform", "cutoff_date"), ["account_id", "platform"]
    )
    train = F.col("date") < F.col("cutoff_date")
    rho = rows.groupBy("account_id", "platform").agg(
        exact_sum(F.when(train, F.col("revenue"))).alias("rev"),
        exact_sum(F.when(train, F.col("spend"))).alias("spd"),
    ).select(
        "account_id", "platform",
        F.when(F.col("spd") != 0, F.col("rev") / F.col("spd")).alias("rho"),
    )
    test = rows.where((F.col("date") >= F.col("cutoff_date")) & (F.col("revenue") > 0)).join(
        rho, ["account_id", "platform"]
    )
    err = F.abs((F.col("revenue") - F.col("rho") * F.col("spend")) / F.col("revenue"))
    mape = test.where(F.col("rho").isNotNull()).groupBy("account_id", "platform").agg(F.avg(err).alias("mape"))
    return split.select("account_id", "platform", "n_train").join(
        mape, ["account_id", "platform"], "left"
    ).select("account_id", "platform", "mape", "n_train")
