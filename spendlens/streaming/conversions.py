"""Credit shop orders to ad visits, with both arriving as streams.

A stream-stream join with a time limit keeps a visit only while an order can still match it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import funnel_stage
from spendlens.sources.schemas import AD_VISITS, SHOP_ORDERS
from spendlens.streaming.closing import BATCH, closable, close, run_to_end

#: A visit earns the orders of so many hours after it; rows may arrive so late.
CREDIT_HOURS, LATE = 168, datetime.timedelta(days=30)


def credited(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Each order version with the latest visit of its visitor that can have led to it, if there is one."""
    o, v = orders.alias("o"), visits.alias("v")
    led = (
        (F.col("o.account_id") == F.col("v.account_id"))
        & (F.col("o.visitor_id") == F.col("v.visitor_id"))
        & (F.col("v.visited_at") <= F.col("o.ordered_at"))
        & (F.col("v.visited_at") >= F.col("o.ordered_at") - F.expr(f"interval {CREDIT_HOURS} hours"))
    )
    visit = F.struct("v.visited_at", "v.visit_id", "v.platform", "v.campaign")
    return (
        o.join(v, led, "left")
        .groupBy("o.version_id", "o.order_id", "o.account_id", "o.ordered_at")
        .agg(F.max(F.when(F.col("v.visit_id").isNotNull(), visit)).alias("visit"))
        .select(
            "version_id", "order_id", "account_id", "visit.visit_id", "visit.visited_at", "visit.platform", "visit.campaign",
            F.when(F.col("visit").isNotNull(), funnel_stage(F.col("visit.campaign"))).alias("funnel_stage"),
        )
    )


def stream_conversion_match(
    spark: SparkSession, visits_path: str, orders_path: str, store_dir: str, complete: bool = True, batch: int = BATCH
) -> DataFrame:
    """Read the files that are new since the last run; return all order versions whose visit is settled.

    An order is settled once no visit can arrive for it any more, or at once if the input is ``complete``.
    """
    store_dir = store_dir.rstrip("/")
    late = f"{LATE.total_seconds():.0f} seconds"
    visits = closable(spark, visits_path, AD_VISITS, f"{store_dir}/closing-visits", batch).withWatermark("visited_at", late)
    orders = closable(spark, orders_path, SHOP_ORDERS, f"{store_dir}/closing-orders", batch).withWatermark("ordered_at", late)
    run_to_end(credited(orders, visits), store_dir)
    if complete:
        given = [spark.read.schema(s).parquet(p) for s, p in ((AD_VISITS, visits_path), (SHOP_ORDERS, orders_path))]
        ends = [rows.agg(F.max(time)).first()[0] for rows, time in zip(given, ("visited_at", "ordered_at"))]
        last = max((e for e in ends if e), default=None)
        if last is not None:
            last += LATE + datetime.timedelta(hours=2 * CREDIT_HOURS)
            close(given[0], f"{store_dir}/closing-visits", "visited_at", last, ("account_id", "visitor_id"))
            close(given[1], f"{store_dir}/closing-orders", "ordered_at", last)
            run_to_end(credited(orders, visits), store_dir)
    return spark.read.parquet(f"{store_dir}/results").where("version_id is not null")
