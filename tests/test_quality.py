"""Data-quality flags of rows without an account."""

from __future__ import annotations

from spendlens.operators import identity, normalize, quality


def test_rows_without_an_account_are_flagged(spark):
    """Made-up facts: one account without faults, and rows without an account that miss a measure."""
    facts = spark.createDataFrame(
        [(1, "2025-07-01", "Meta", "A", 1.0), (1, "2025-07-01", "Google", "A", 1.0), (None, "2025-07-01", "Meta", "A", None), (None, "2025-07-02", "Meta", "A", 1.0)],
        "account_id long, date string, platform string, platform_product_id string, spend double",
    ).selectExpr(
        "account_id", "date(date) as date", "platform", "'c' as campaign", "'prospecting' as funnel_stage", "platform_product_id", "spend",
        "1L as impressions", "1L as clicks", "1d as conversions", "1d as revenue", "1L as new_customers",
    )
    catalog = spark.createDataFrame([(1, "s", "p", "A", "A")], "account_id long, sku string, product_name string, meta_product_id string, google_item_id string")
    reconciled = identity.reconcile_skus(facts, identity.build_crosswalk(catalog))
    found = quality.data_quality_issues(
        facts, identity.unmatched_product_ids(reconciled), normalize.missing_value_report(facts), quality.source_coverage(facts)
    )
    assert {tuple(r) for r in found.collect()} == {(1, False, False, False, 0, 0, 1, 1), (None, True, True, True, 3, 2, 2, 0)}
