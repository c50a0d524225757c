"""Filter-level forecast figures, decision outcomes and campaign budgets; hand-built rows are made up."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, timedelta

import pytest

from spendlens import jobs
from spendlens.operators import outcomes
from tests.conftest import data_dir

FACTS = "account_id long, date date, platform string, campaign string, funnel_stage string, spend double, revenue double"
LOG = (
    "account_id long, log_seq long, timestamp string, action string, donor string, recipient string, "
    "budget_shift double, expected_revenue_gain double"
)
META, GOOGLE = "Meta Prospecting", "Google Retargeting"


@pytest.fixture(scope="module")
def facts(spark):
    """20 days: Meta spends 10 + 30 a day on two campaigns, Google 20; revenue doubles after the tenth day."""
    rows = []
    for k in range(20):
        day, gain = date(2025, 6, 1) + timedelta(k), 2.0 if k > 9 else 1.0
        rows += [(1, day, "Meta", "a", "prospecting", 10.0, 30.0 * gain), (1, day, "Meta", None, "prospecting", 30.0, 0.0)]
        rows.append((1, day, "Google", "a", "retargeting", 20.0, 30.0 * gain))
    return spark.createDataFrame(rows, FACTS)


def test_outcomes_compare_the_weeks_around_a_decision(spark, facts):
    log = spark.createDataFrame(
        [
            (1, 1, "2025-06-10T09:00:00", "approved", META, GOOGLE, 5.0, 7.0),
            (1, 2, "2025-06-03T09:00:00", "modified_approved", META, GOOGLE, 5.0, 7.0),  # too early
            (1, 3, "soon", "approved", META, None, 5.0, None),
            (1, 4, "2025-06-10T09:00:00", "rejected", META, GOOGLE, 5.0, 7.0),
            (2, 1, "2025-06-10T09:00:00", "approved", META, GOOGLE, 5.0, 7.0),  # no facts
        ],
        LOG,
    )
    got = {(r.account_id, r.log_seq): r for r in outcomes.decision_outcomes(log, facts).collect()}
    assert {k: r.complete for k, r in got.items()} == {(1, 1): True, (1, 2): False, (1, 3): False, (2, 1): False}
    assert tuple(got[1, 1])[7:] == (40.0, 40.0, 20.0, 20.0, 60.0, 120.0, 60.0, 1.0, 2.0)
    assert set(tuple(got[1, 3])[7:]) == {None}


@pytest.mark.parametrize(("shift", "limit", "moved"), [(5.0, 0.5, 5.0), (50.0, 0.5, 10.0), (0.0, 0.5, None), (None, 0.5, None)])
def test_campaigns_share_a_shift(spark, facts, shift, limit, moved):
    log = spark.createDataFrame(
        [(1, 1, "", "rejected", META, GOOGLE, 1.0, 1.0), (1, 2, "", "approved", META, GOOGLE, shift, 1.0)], LOG
    )
    guardrails = spark.createDataFrame([(1, limit)], "account_id long, max_change_pct double")
    got = {(r.platform, r.campaign): (r.old_budget, r.change) for r in outcomes.campaign_budgets(log, facts, guardrails).collect()}
    expected = {("Meta", "a"): (10.0, -0.25), ("Meta", None): (30.0, -0.75), ("Google", "a"): (20.0, 1.0)}
    assert got == ({k: (old, part * moved) for k, (old, part) in expected.items()} if moved else {})
    newest_rejected = log.withColumn("log_seq", 3 - log.log_seq)
    assert outcomes.campaign_budgets(newest_rejected, facts, guardrails).isEmpty()


def test_filter_figures_add_up(spark):
    folder = data_dir("sf0.001")
    rows = jobs.forecast_filter_kpis(spark, folder).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    whole = {r.account_id: tuple(r)[3:7] for r in rows if r.platform is None and r.sku is None}
    assert whole == {r.account_id: tuple(r)[1:] for r in jobs.forecast_kpis(spark, folder).collect()}
    parts, platforms = defaultdict(float), {}
    for r in rows:
        if r.platform and r.sku:
            parts[r.account_id, r.platform] += r.horizon_revenue
        elif r.platform:
            platforms[r.account_id, r.platform] = r.horizon_revenue
    assert parts == pytest.approx(platforms)


def test_stored_plan_keeps_totals(spark):
    changes = defaultdict(float)
    for r in jobs.plan_campaign_budgets(spark, data_dir("sf0.001")).collect():
        changes[r.account_id] += r.change
        assert r.new_budget == pytest.approx(r.old_budget + r.change)
    assert all(abs(c) < 1e-6 for c in changes.values())


def test_fact_sheet_names_the_selected_pair(spark):
    for row in jobs.recommendation_facts(spark, data_dir("sf0.001")).collect():
        sheet = json.loads(row.facts_json)
        chosen = {c["selected"]: c["channel"] for c in sheet["ranking"] if c["selected"]}
        moved = row.status == "reallocate"
        assert chosen == ({k: sheet["headline"][k] for k in ("donor", "recipient")} if moved else {})
        assert {c["channel"]: c["marginal_roas"] for c in sheet["allocation"]} == {
            c["channel"]: c["marginal_roas"] for c in sheet["ranking"]
        }
