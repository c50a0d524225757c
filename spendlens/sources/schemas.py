"""Declared schemas of every input table and of the canonical fact table."""

from __future__ import annotations

from pyspark.sql import types as T

META_EXPORT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("adset_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("purchases", T.DoubleType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("new_customers", T.LongType()),
        T.StructField("export_ts", T.TimestampType()),
    ]
)

GOOGLE_EXPORT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("day", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("ad_group", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("impr", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("conv_value", T.DoubleType()),
        T.StructField("new_cust", T.LongType()),
        T.StructField("export_ts", T.TimestampType()),
    ]
)

SKU_CATALOG = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("meta_product_id", T.StringType()),
        T.StructField("google_item_id", T.StringType()),
    ]
)

GUARDRAIL_COLUMNS = (
    "roas_floor",
    "max_change_pct",
    "confidence_threshold",
    "min_spend_pct",
    "max_spend_mult",
)

ACCOUNT_SETTINGS = T.StructType(
    [T.StructField("account_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in GUARDRAIL_COLUMNS]
)

SCENARIO_GRID = T.StructType(
    [T.StructField("scenario_id", T.LongType()), T.StructField("label", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in GUARDRAIL_COLUMNS]
)

DECISION_LOG = T.StructType(
    [
        T.StructField("log_seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("approver", T.StringType()),
        T.StructField("donor", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("optimizer_shift", T.DoubleType()),
        T.StructField("budget_shift", T.DoubleType()),
        T.StructField("modified", T.BooleanType()),
        T.StructField("expected_revenue_gain", T.DoubleType()),
        T.StructField("blended_roas_before", T.DoubleType()),
        T.StructField("blended_roas_after", T.DoubleType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("binding_constraint", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("constraints", T.StringType()),
        T.StructField("explanation_source", T.StringType()),
    ]
)

REVIEW_REQUESTS = T.StructType(
    [
        T.StructField("log_seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("approver", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("approve", T.BooleanType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

MEASURES = ("spend", "impressions", "clicks", "conversions", "revenue", "new_customers")

CANONICAL = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("funnel_stage", T.StringType()),
        T.StructField("platform_product_id", T.StringType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("new_customers", T.LongType()),
    ]
)

CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL.fields)

AD_VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("visited_at", T.TimestampType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("new_customer", T.BooleanType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

CONNECTOR_PAGES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("report_day", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page", T.LongType()),
        T.StructField("pages", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

STANDING_APPROVALS = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("approver", T.StringType()),
        T.StructField("min_confidence", T.DoubleType()),
        T.StructField("max_daily_shift", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "meta_export": META_EXPORT,
    "google_export": GOOGLE_EXPORT,
    "sku_catalog": SKU_CATALOG,
    "sku_catalog_next": SKU_CATALOG,
    "ad_visits": AD_VISITS,
    "shop_orders": SHOP_ORDERS,
    "events": EVENTS,
    "account_settings": ACCOUNT_SETTINGS,
    "scenario_grid": SCENARIO_GRID,
    "decision_log": DECISION_LOG,
    "review_requests": REVIEW_REQUESTS,
    "connector_pages": CONNECTOR_PAGES,
    "standing_approvals": STANDING_APPROVALS,
}
