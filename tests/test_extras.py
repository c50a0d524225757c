"""Jobs without a fixed output: water-filling laws, drift against a brute-force pass, suggestions."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from spendlens import jobs
from spendlens.operators import allocation as alloc
from spendlens.operators import drift, identity, suggest, water_filling
from tests.conftest import data_dir
from tests.test_allocation import CHANNEL_SCHEMA, GOLDEN


def test_water_filling_is_budget_neutral_and_equalizes(spark):
    ch = spark.createDataFrame(GOLDEN, CHANNEL_SCHEMA)
    guard = alloc.resolve_guardrails(ch.select("account_id"), None)
    rows = water_filling.water_filling_allocation(ch, guard).collect()
    cur = sum(r["current_spend"] for r in rows)
    new = sum(r["recommended_spend"] for r in rows)
    assert new == pytest.approx(cur, abs=0.05)
    for r in rows:
        c = r["current_spend"]
        assert 0.8 * c - 0.01 <= r["recommended_spend"] <= 1.2 * c + 0.01  # 20% change limit
        if r["bound"] is None:
            assert r["marginal_roas_after"] == pytest.approx(r["equalized_marginal_roas"], rel=1e-6)
    by = {r["channel"]: r for r in rows}
    assert by["Meta Retargeting"]["delta"] < 0 < by["Google PMax"]["delta"]


def test_drift_matches_brute_force(spark):
    base = data_dir("sf0.001")
    feats = jobs.Tables(spark, base).features
    got = drift.forecast_drift_monitor(feats).toPandas()
    daily = (
        feats.groupBy("account_id", "platform", "funnel_stage", "date").sum("spend", "revenue").toPandas()
        .rename(columns={"sum(spend)": "spend", "sum(revenue)": "revenue"})
    )
    checked = 0
    for _, g in daily.groupby(["account_id", "platform", "funnel_stage"]):
        g = g.sort_values("date").reset_index(drop=True)
        for i, row in g.iterrows():
            prior = g[(g.date < row.date) & (g.date >= row.date - datetime.timedelta(days=7))]
            ps = prior.spend.sum()
            pred = row.spend * prior.revenue.sum() / ps if ps > 0 else None
            mine = got[
                (got.account_id == row.account_id) & (got.platform == row.platform)
                & (got.funnel_stage == row.funnel_stage) & (got.date == row.date)
            ].iloc[0]
            if pred is None:
                assert pd.isna(mine.predicted_revenue)
            else:
                assert mine.predicted_revenue == pytest.approx(pred, rel=1e-9)
                checked += 1
    assert checked > 0


def test_suggestions_find_planted_matches(spark):
    # A made-up catalog and fact table with IDs that differ only in case, padding or prefix.
    catalog = spark.createDataFrame(
        [
            (1, "TEE-BLK-M", "Tee", "FB-1001", "tee-blk-m"),
            (1, "SOCK-WHT-L", "Sock", "FB-1002", "feed_US_70001_40000037740"),
            (1, "K-1", "Wool Scarf Blue", "FB-1004", None),
            (1, "K-2", "Wool Scarf Grey", "FB-1005", None),
            (1, "CAP-RED", "Cap", "FB-1003", "feed_US_70001_40000037999"),
        ],
        "account_id bigint, sku string, product_name string, meta_product_id string, google_item_id string",
    )
    facts = spark.createDataFrame(
        [
            (1, "Google", "TEE-BLK-M", 5.0),
            (1, "Google", "FEED-US-70001-40000037740", 7.0),
            (1, "Meta", "FB-1001 ", 3.0),
            (1, "Meta", "zzz-unknown", 1.0),
            (1, "Meta", "scarf_grey_wool", 1.0),
        ],
        "account_id bigint, platform string, platform_product_id string, spend double",
    )
    xwalk = identity.build_crosswalk(catalog)
    rec = identity.reconcile_skus(facts, xwalk)
    got = {(r["platform_product_id"], r["rank"]): r for r in suggest.suggest_crosswalk_matches(rec, catalog, xwalk).collect()}
    assert got[("TEE-BLK-M", 1)]["suggested_sku"] == "TEE-BLK-M"
    named = got[("scarf_grey_wool", 1)]
    assert (named["suggested_sku"], named["match_basis"]) == ("K-2", "product_name")
    assert ("scarf_grey_wool", 2) not in got
    assert got[("FEED-US-70001-40000037740", 1)]["suggested_sku"] == "SOCK-WHT-L"
    assert got[("FB-1001 ", 1)]["suggested_sku"] == "TEE-BLK-M"
    assert not any(k[0] == "zzz-unknown" for k in got)
    assert np.isclose(got[("TEE-BLK-M", 1)]["score"], 1.0)
