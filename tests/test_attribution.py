"""Shop revenue against claims, and moves that heed the forecast band, against plain loops."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from spendlens import jobs
from spendlens.operators.risk import risk_adjusted_reallocation
from tests.conftest import data_dir
from tests.test_delivery import same


def test_shop_revenue(spark):
    folder = data_dir("odd")
    t = jobs.Tables(spark, folder)
    latest = {}
    for o in t.read("shop_orders").collect():
        if o.order_id not in latest or o.version_id > latest[o.order_id].version_id:
            latest[o.order_id] = o
    visits = defaultdict(list)
    for v in t.read("ad_visits").collect():
        visits[v.account_id, v.visitor_id].append(v)
    title = lambda platform, campaign: f"{platform} {'Retargeting' if any(k in (campaign or '').lower() for k in ('retarget', 'remarket')) else 'Prospecting'}"
    sums = defaultdict(lambda: [0.0, 0.0, 0, 0.0, 0.0])
    monday = lambda day: day - datetime.timedelta(days=day.weekday())
    for o in latest.values():
        if o.status == "paid" and o.amount is not None:
            led = [v for v in visits[o.account_id, o.visitor_id] if o.visitor_id is not None and datetime.timedelta(0) <= o.ordered_at - v.visited_at <= datetime.timedelta(days=7)]
            v = max(led, key=lambda v: (v.visited_at, v.visit_id), default=None)
            own = sums[o.account_id, monday(o.ordered_at.date()), title(v.platform, v.campaign) if v else "Unattributed"]
            own[2] += 1
            own[3] += o.amount
            own[4] += o.amount if o.new_customer else 0
    for f in t.latest_facts.collect():
        own = sums[f.account_id, monday(f.date), title(f.platform, f.campaign)]
        own[0] += f.spend
        own[1] += f.revenue
    expected = {k: (*v, v[1] / v[3] if v[3] > 0 else None, v[3] / v[0] if v[0] > 0 else None) for k, v in sums.items()}
    assert {k[2] for k in expected} > {"Unattributed"}
    same(jobs.reconcile_shop_revenue(spark, folder).collect(), expected, 3)


def test_moves_need_a_clear_difference(spark):
    """Made-up accounts with a donor at 2 and a recipient at 8: clear, blurred by the band, and without either side."""
    bands = {1: (0.9, 1.1), 2: (0.4, 1.8), 3: (0.9, 1.1), 4: (0.9, 1.1)}
    marginal = {1: (2.0, 8.0), 2: (2.0, 8.5), 3: (5.0, 8.0), 4: (2.0, 3.0)}
    stages = ("prospecting", "retargeting")
    channels = [(a, f"Meta {s.capitalize()}", "Meta", s, 100.0 * (k + 1), m, 0.9) for a, ms in marginal.items() for k, (s, m) in enumerate(zip(stages, ms))]
    channels.append((5, "Meta Prospecting", "Meta", "prospecting", 1.0, None, None))
    forecast = [(a, "Meta", s, 50.0, 50 * low, 50 * high) for a, (low, high) in bands.items() for s in stages]
    guardrails = [(a, 4.0 if a != 2 else 3.0, 0.2, 0.6, 0.1, 3.0) for a in range(1, 6)]
    found = risk_adjusted_reallocation(
        spark.createDataFrame(channels, "account_id long, channel string, platform string, funnel_stage string, current_spend double, marginal_roas double, confidence double"),
        spark.createDataFrame(forecast, "account_id long, platform string, funnel_stage string, pred_revenue double, pred_low double, pred_high double"),
        spark.createDataFrame(guardrails, "account_id long, roas_floor double, max_change_pct double, confidence_threshold double, min_spend_pct double, max_spend_mult double"),
    )
    got = {r.account_id: (r.status, r.reason_code, r.donor, r.recipient, r.budget_shift) for r in found.collect()}
    low, high = "Meta Prospecting", "Meta Retargeting"
    assert got == {
        1: ("reallocate", "move", low, high, pytest.approx(20.0)), 2: ("no_change", "uncertain", low, high, 0.0),
        3: ("no_change", "no_donor", None, high, 0.0), 4: ("no_change", "no_recipient", low, None, 0.0), 5: ("no_change", "no_donor", None, None, 0.0),
    }
