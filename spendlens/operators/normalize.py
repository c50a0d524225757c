"""Canonical ad fact table: per-platform column mappings, union, zero fill.

Platforms are data: each is a column mapping from its export to the canonical
schema.  Meta and Google are the two presets; another platform only needs
its mapping.  All functions here are narrow (no shuffle) except the reports,
which aggregate per account with partial (map-side) aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import funnel_stage, parse_iso_day
from spendlens.sources.schemas import CANONICAL, CANONICAL_COLUMNS, MEASURES


@dataclass(frozen=True)
class PlatformMapping:
    """Where each canonical column comes from in one platform's export."""

    platform: str
    date: str
    campaign: str
    adset: str
    product_id: str
    spend: str
    impressions: str
    clicks: str
    conversions: str
    revenue: str
    new_customers: str
    catalog_id_column: str


META = PlatformMapping(
    platform="Meta",
    date="date",
    campaign="campaign_name",
    adset="adset_name",
    product_id="product_id",
    spend="spend",
    impressions="impressions",
    clicks="clicks",
    conversions="purchases",
    revenue="purchase_value",
    new_customers="new_customers",
    catalog_id_column="meta_product_id",
)

GOOGLE = PlatformMapping(
    platform="Google",
    date="day",
    campaign="campaign",
    adset="ad_group",
    product_id="item_id",
    spend="cost",
    impressions="impr",
    clicks="clicks",
    conversions="conversions",
    revenue="conv_value",
    new_customers="new_cust",
    catalog_id_column="google_item_id",
)

PLATFORMS = (META, GOOGLE)

IMPUTE_RULE = "missing numeric values filled with 0"

_TYPES = {f.name: f.dataType for f in CANONICAL.fields}


def canonical_columns(m: PlatformMapping, day) -> list:
    measure_src = {
        "spend": m.spend,
        "impressions": m.impressions,
        "clicks": m.clicks,
        "conversions": m.conversions,
        "revenue": m.revenue,
        "new_customers": m.new_customers,
    }
    return [
        F.col("account_id").cast("bigint").alias("account_id"),
        day.alias("date"),
        F.lit(m.platform).alias("platform"),
        F.col(m.campaign).cast("string").alias("campaign"),
        funnel_stage(m.campaign).alias("funnel_stage"),
        F.col(m.product_id).cast("string").alias("platform_product_id"),
    ] + [F.col(src).cast(_TYPES[name]).alias(name) for name, src in measure_src.items()]


def normalize_export(raw: DataFrame, m: PlatformMapping) -> DataFrame:
    """One canonical row per export row with a valid date; measures keep their NULLs."""
    day = parse_iso_day(m.date)
    return raw.where(day.isNotNull()).select(*canonical_columns(m, day))


def normalize_meta(raw: DataFrame) -> DataFrame:
    return normalize_export(raw, META)


def normalize_google(raw: DataFrame) -> DataFrame:
    return normalize_export(raw, GOOGLE)


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of normalized exports; no deduplication."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def impute_missing(facts: DataFrame) -> DataFrame:
    """NULL measures become 0; dimensions are left as they are."""
    return facts.fillna(0, subset=list(MEASURES))


def unify_exports(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Both exports normalized, concatenated and zero-filled."""
    return impute_missing(union_exports([normalize_meta(meta_raw), normalize_google(google_raw)]))


def missing_value_report(unfilled: DataFrame) -> DataFrame:
    """Per account and measure column, the NULL cells that zero-filling replaces."""
    counts = unfilled.groupBy("account_id").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in MEASURES]
    )
    total = sum((F.col(c) for c in MEASURES[1:]), F.col(MEASURES[0]))
    stacked = counts.select(
        "account_id",
        total.alias("total_imputed_cells"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_cells"))
                    for c in MEASURES
                ]
            )
        ).alias("m"),
    )
    return stacked.where(F.col("m.missing_cells") > 0).select(
        "account_id",
        F.col("m.column_name").alias("column_name"),
        F.col("m.missing_cells").alias("missing_cells"),
        "total_imputed_cells",
        F.lit(IMPUTE_RULE).alias("rule"),
    )


def classify_funnel_stage(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Every distinct (platform, campaign) of both exports with its funnel stage and row count."""
    names = union_exports(
        [
            raw.select(F.lit(m.platform).alias("platform"), F.col(m.campaign).alias("campaign"))
            for raw, m in ((meta_raw, META), (google_raw, GOOGLE))
        ]
    )
    return (
        names.groupBy("platform", "campaign")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("platform", "campaign", funnel_stage("campaign").alias("funnel_stage"), "rows")
    )


__all__ = [
    "CANONICAL_COLUMNS",
    "GOOGLE",
    "META",
    "PLATFORMS",
    "PlatformMapping",
    "classify_funnel_stage",
    "impute_missing",
    "missing_value_report",
    "normalize_export",
    "normalize_google",
    "normalize_meta",
    "union_exports",
    "unify_exports",
]
