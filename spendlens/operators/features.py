"""Model features and history reports over matched fact rows.

Anything anchored on an account (its first and last kept date) is computed
as a small per-account aggregate and joined back, never as a window over the
account's raw rows: one account may hold a large share of all rows, and a
window partitioned by account alone would put them in one task.  Windows are
used only on per-day aggregates, whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import exact_sum, safe_div
from spendlens.operators.identity import MATCHED

SEGMENT = ("account_id", "platform", "sku", "funnel_stage", "campaign", "platform_product_id")
CHANNEL = ("account_id", "platform", "funnel_stage")
HORIZON = 7
HOLDOUT_DAYS = 3
SPEND_LOOKBACK_DAYS = 7


def weekday0(c) -> F.Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(c)


def account_span(kept: DataFrame) -> DataFrame:
    """Per account: earliest and latest kept date."""
    return kept.groupBy("account_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def matched_rows(reconciled: DataFrame) -> DataFrame:
    """The rows that forecasts build on: their product is in the catalog, spend and revenue are known."""
    return reconciled.where(
        (F.col("match_status") == MATCHED) & F.col("spend").isNotNull() & F.col("revenue").isNotNull()
    )


def prepare_features(reconciled: DataFrame) -> DataFrame:
    """Matched rows with spend and revenue, plus dow, t_index and funnel."""
    return with_calendar(matched_rows(reconciled))


def with_calendar(kept: DataFrame) -> DataFrame:
    """Add day of week, days since the account's first date, and the funnel flag."""
    span = account_span(kept).select("account_id", "first_date")
    return kept.join(span, "account_id").select(
        *kept.columns,
        weekday0("date").alias("dow"),
        F.datediff("date", "first_date").alias("t_index"),
        (F.col("funnel_stage") == "retargeting").cast("int").alias("funnel"),
    )


def filter_scope(df: DataFrame, platform: str | None = None, sku: str | None = None) -> DataFrame:
    """Optional equality filters on platform and SKU; None (or 'All') keeps everything.

    Applied to forecast output and history only: filtering the model's input
    would change the fitted models and their date anchors.
    """
    if platform is not None and platform != "All":
        df = df.where(F.col("platform") == platform)
    if sku is not None and sku != "All":
        df = df.where(F.col("sku") == sku)
    return df


def history_timeline(features: DataFrame, platform: str | None = None, sku: str | None = None) -> DataFrame:
    """Daily spend and revenue of kept rows per account, optionally for one platform or SKU."""
    return filter_scope(features, platform, sku).groupBy("account_id", "date").agg(
        exact_sum("spend").alias("spend"),
        exact_sum("revenue").alias("revenue"),
        F.lit("History").alias("type"),
    )


def trailing_revenue(history: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of each account's latest ``days`` observed dates."""
    w = Window.partitionBy("account_id").orderBy(F.col("date").desc())
    recent = history.select("account_id", "revenue", F.row_number().over(w).alias("rn")).where(
        F.col("rn") <= days
    )
    return recent.groupBy("account_id").agg(
        exact_sum("revenue").alias("trailing_revenue"), F.count(F.lit(1)).cast("int").alias("days_used")
    )


def holdout_split(features: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per account and platform: the first of the last ``holdout_days`` dates is the cutoff.

    Needs at least ``holdout_days + 3`` distinct dates; otherwise there is no
    split.  Works on per-day row counts, so the window sees one row per day.
    """
    daily = features.groupBy("account_id", "platform", "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("account_id", "platform").orderBy(F.col("date").desc())
    ranked = daily.select("*", F.row_number().over(w).alias("rn"))
    per_pair = ranked.groupBy("account_id", "platform").agg(
        F.count(F.lit(1)).alias("distinct_dates"),
        F.max(F.when(F.col("rn") == holdout_days, F.col("date"))).alias("cut"),
        F.sum(F.when(F.col("rn") <= holdout_days, F.col("n")).otherwise(F.lit(0))).alias("tail_rows"),
        F.sum("n").alias("n_train"),
    )
    enough = F.col("distinct_dates") >= holdout_days + 3
    return per_pair.select(
        "account_id",
        "platform",
        "distinct_dates",
        F.when(enough, F.col("cut")).alias("cutoff_date"),
        F.when(enough, F.col("n_train") - F.col("tail_rows")).otherwise(F.lit(0)).cast("bigint").alias(
            "train_rows"
        ),
        F.when(enough, F.col("tail_rows")).otherwise(F.lit(0)).cast("bigint").alias("test_rows"),
        F.col("n_train").cast("bigint").alias("n_train"),
    )


def assumed_spend(features: DataFrame, lookback_days: int = SPEND_LOOKBACK_DAYS) -> DataFrame:
    """Per segment, mean spend over the account's last ``lookback_days`` days, else over all rows."""
    span = account_span(features).select("account_id", "last_date")
    recent = F.col("date") >= F.date_sub(F.col("last_date"), lookback_days - 1)
    seg = (
        features.join(span, "account_id")
        .groupBy(*SEGMENT)
        .agg(
            F.count_if(recent).alias("recent_rows"),
            exact_sum(F.when(recent, F.col("spend"))).alias("recent_spend"),
            F.count(F.lit(1)).alias("all_rows"),
            exact_sum("spend").alias("all_spend"),
        )
    )
    return seg.select(
        *SEGMENT,
        F.when(F.col("recent_rows") > 0, F.col("recent_spend") / F.col("recent_rows"))
        .otherwise(F.col("all_spend") / F.col("all_rows"))
        .alias("assumed_spend"),
        F.col("recent_rows").cast("bigint").alias("recent_rows"),
    )


def future_grid(features: DataFrame, spend: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every segment on each day 1..horizon after its account's last kept date."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    span = account_span(features)
    grid = spend.join(span, "account_id").select(
        *SEGMENT, "assumed_spend", "first_date", "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    day = F.date_add(F.col("last_date"), F.col("h"))
    return grid.select(
        *SEGMENT,
        day.alias("date"),
        F.col("assumed_spend").alias("spend"),
        weekday0(day).alias("dow"),
        F.datediff(day, F.col("first_date")).alias("t_index"),
        (F.col("funnel_stage") == "retargeting").cast("int").alias("funnel"),
    )


def history_rollup(features: DataFrame) -> DataFrame:
    """Spend and revenue at platform x SKU, platform, and account level."""
    agg = (
        features.rollup("account_id", "platform", "sku")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            exact_sum("spend").alias("spend"),
            exact_sum("revenue").alias("revenue"),
            F.grouping_id().alias("gid"),
        )
        .where(F.col("gid") < 7)
    )
    return agg.select(
        "account_id", "platform", "sku", "rows", "spend", "revenue",
        safe_div(F.col("revenue"), F.col("spend")).alias("roas"),
    )


def channel_daily(features: DataFrame) -> DataFrame:
    """Daily spend and revenue sums per channel."""
    return features.groupBy(*CHANNEL, "date").agg(
        exact_sum("spend").alias("spend"), exact_sum("revenue").alias("revenue")
    )


def rolling_channel_roas(features: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day spend, revenue and ROAS per channel and date."""
    daily = channel_daily(features).withColumn("dn", F.unix_date("date"))
    w = Window.partitionBy(*CHANNEL).orderBy("dn").rangeBetween(-(days - 1), 0)
    out = daily.select(
        *CHANNEL,
        "date",
        F.sum("spend").over(w).alias("spend_7d"),
        F.sum("revenue").over(w).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )
    return out.select(
        *CHANNEL, "date", "spend_7d", "revenue_7d",
        safe_div(F.col("revenue_7d"), F.col("spend_7d")).alias("roas_7d"), "days_7d",
    )


def daily_revenue_quantiles(features: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate P10, P50 and P90 of daily channel revenue (rank error well under 1%)."""
    q = F.percentile_approx("revenue", [0.1, 0.5, 0.9], accuracy)
    agg = channel_daily(features).groupBy(*CHANNEL).agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return agg.select(
        *CHANNEL, "days",
        F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"),
    )


def channel_efficiency_kpis(facts: DataFrame) -> DataFrame:
    """Whole-history ROAS and new-customer cost per channel, matched or not."""
    agg = facts.groupBy(*CHANNEL).agg(
        exact_sum("spend").alias("spend"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("conversions").alias("conversions"),
        F.sum("new_customers").alias("new_customers"),
    )
    return agg.select(
        *CHANNEL, "spend", "revenue", "conversions", "new_customers",
        safe_div(F.col("revenue"), F.col("spend")).alias("roas"),
        safe_div(F.col("spend"), F.col("new_customers")).alias("nc_cpa"),
        safe_div(F.col("new_customers"), F.col("conversions")).alias("new_customer_share"),
    )
