"""Delivery, audience and decision reports against plain loops over the dirty tables."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from spendlens import jobs
from spendlens.operators import intervals, snapshots
from spendlens.plans import period_reports
from spendlens.sources.decision_log import dedupe_log
from tests.conftest import data_dir

DAY = datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def facts(spark, odd):
    return jobs.Tables(spark, odd).latest_facts.collect()


def same(rows, expected, key):
    """Compare rows with expected tuples by their first ``key`` columns, amounts to a cent's fraction."""
    got = {tuple(r)[:key]: tuple(r)[key:] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for k, values in expected.items():
        assert got[k] == tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in values), k


def test_campaign_overlap(spark, odd, facts):
    skus = defaultdict(set)
    for r in jobs.build_crosswalk(spark, odd).collect():
        skus[r.account_id, r.platform, r.platform_product_id].add(r.sku)
    spend = defaultdict(lambda: defaultdict(float))
    for r in facts:
        for sku in skus[r.account_id, r.platform, r.platform_product_id] if r.spend > 0 else ():
            spend[r.account_id, sku, r.date][r.platform, r.campaign] += r.spend
    contested = defaultdict(list)
    for (account, sku, day), own in spend.items():
        if len(own) > 1:
            contested[account, sku].append((day, len(own), sum(own.values())))
    expected = {
        k: (len(v), float(sum(x[2] for x in v)), max(x[1] for x in v), min(v)[0], max(v)[0]) for k, v in contested.items()
    }
    assert expected
    same(jobs.campaign_overlap(spark, odd).collect(), expected, 2)


def test_delivery_gaps(spark, odd, facts):
    spend = defaultdict(lambda: defaultdict(float))
    for r in facts:
        spend[r.account_id, r.platform, r.campaign][r.date] += r.spend
    expected = {}
    for campaign, days in spend.items():
        active = sorted(d for d, s in days.items() if s > 0)
        for a, b in zip(active, active[1:]):
            if b - a > DAY:
                expected[*campaign, a + DAY] = (b - DAY, (b - a).days - 1, days[a], days[b])
    assert any(v[1] == 1 for v in expected.values())
    same(jobs.delivery_gaps(spark, odd).collect(), expected, 4)


def test_decision_in_force(spark, odd, facts):
    log = dedupe_log(jobs.Tables(spark, odd).read("decision_log"))
    # Made-up decisions: several on one day, a channel that gives to itself, and one without a real day.
    first = log.where("action = 'approved' and donor is not null").first()
    extra = [
        first.asDict() | {"log_seq": 10**12 + k, "timestamp": stamp, "donor": donor, "recipient": "Meta Retargeting", "budget_shift": float(k)}
        for k, (stamp, donor) in enumerate(
            [("2025-07-01T10:00:00", "Meta Prospecting"), ("2025-07-01T08:00:00", "Meta Prospecting"), ("2025-07-09T00:00:00", "Meta Retargeting"), ("2025-13-09T00", "Meta Prospecting")]
        )
    ]
    log = log.unionByName(spark.createDataFrame(extra, log.schema))
    daily = defaultdict(lambda: [0.0, 0.0])
    for r in facts:
        sums = daily[r.account_id, f"{r.platform} {r.funnel_stage.capitalize()}", r.date]
        sums[0] += r.spend
        sums[1] += r.revenue
    made = []
    for r in log.where("action in ('approved', 'modified_approved')").collect():
        try:
            made.append((datetime.date.fromisoformat(r.timestamp[:10]), r.log_seq, r))
        except ValueError:
            pass
    expected = {}
    for (account, channel, day), sums in daily.items():
        ours = [(d, seq, r) for d, seq, r in made if r.account_id == account and channel in (r.donor, r.recipient) and d < day]
        d, seq, r = max(ours, key=lambda m: m[:2]) if ours else (None,) * 3
        rest = (seq, "donor" if r.donor == channel else "recipient", r.budget_shift, (day - d).days) if r else (None,) * 4
        expected[account, channel, day] = (*sums, *rest)
    assert {v[3] for v in expected.values()} == {None, "donor", "recipient"}
    from spendlens.operators.outcomes import decision_in_force

    same(decision_in_force(log, jobs.Tables(spark, odd).latest_facts).collect(), expected, 3)


def test_snapshot_changes_turn_the_old_delivery_into_the_new(spark, odd):
    t = jobs.Tables(spark, odd)
    before, after = (Counter(tuple(r) for r in x.collect()) for x in (t.catalog, t.read("sku_catalog_next")))
    changes = jobs.export_snapshot_changes(spark, odd).collect()
    for r in changes:
        line = tuple(r)[:5]
        assert before[line] == r.copies_before != r.copies_after
        before[line] = r.copies_after
    assert +before == after and {r.change for r in changes} == {"added", "changed", "withdrawn"}
    kinds = defaultdict(set)
    for r in changes:
        kinds[r.account_id, r.sku].add(r.copies_after > r.copies_before)
        assert (r.change == "changed") or r.change == ("added" if r.copies_after > r.copies_before else "withdrawn")
    assert all((len(kinds[r.account_id, r.sku]) == 2) == (r.change == "changed") for r in changes)
    assert snapshots.snapshot_changes(t.catalog, t.catalog, ["account_id", "sku"]).count() == 0


def test_roas_intervals_are_those_of_drawn_days(spark):
    draw = np.random.default_rng(2)
    spend = {1: draw.uniform(50, 150, 60), 2: draw.uniform(1, 900, 14), 3: draw.uniform(1, 9, 13), 4: np.zeros(20)}
    rows = [(a, datetime.date(2025, 6, 1) + k * DAY, float(s), float(s * draw.uniform(1, 6))) for a, own in spend.items() for k, s in enumerate(own)]
    table = spark.createDataFrame(rows, "account_id long, date date, spend double, revenue double")
    got = {r.account_id: r for r in intervals.roas_intervals(table).collect()}
    assert [got[a].roas_low for a in (3, 4)] == [None, None] and got[4].roas is None and got[3].days == 13
    for account in (1, 2):
        s, r = np.array([x[2:] for x in rows if x[0] == account]).T
        taken = draw.integers(0, len(s), (200_000, len(s)))
        low, high = np.quantile(r[taken].sum(axis=1) / s[taken].sum(axis=1), [0.05, 0.95])
        assert abs(got[account].roas_low - low) < 0.1 * (high - low) > abs(got[account].roas_high - high)
    alone = intervals.roas_intervals(table.where("account_id = 2")).first()
    assert alone == got[2]


def test_audience_overlap(spark):
    """Made-up visits: far more visitors than a sketch holds, who return in other months and on the other platform."""
    visits = spark.range(120_000).selectExpr(
        "id as visit_id", "1L as account_id", "nullif(id % 50000, 7) as visitor_id",
        "timestamp'2025-06-20 00:00:00' + make_interval(0, 0, 0, int(id % 37)) as visited_at",
        "case when id < 70000 then 'Meta' when id < 119000 then 'Google' else 'Other' end as platform", "'c' as campaign",
    )
    sets = defaultdict(set)
    for r in visits.where("visitor_id is not null").collect():
        for period in (r.visited_at.strftime("%Y-%m"), "all"):
            sets[period, r.platform].add(r.visitor_id)
    summaries = period_reports.visitor_summaries(visits)
    got = {r.period: r for r in period_reports.audience_overlap(summaries).collect()}
    assert set(got) == {"2025-06", "2025-07", "all"}
    for period, r in got.items():
        meta, google = sets[period, "Meta"], sets[period, "Google"]
        room = 0.05 * len(meta | google)
        assert max(abs(r.meta_visitors - len(meta)), abs(r.google_visitors - len(google)), abs(r.both_visitors - len(meta & google))) < room


def test_top_products(spark, odd, facts):
    clicks = defaultdict(Counter)
    for r, period in product(facts, ("month", "all")):
        if r.clicks > 0 and r.platform_product_id is not None:
            clicks[r.account_id, r.platform, r.date.strftime("%Y-%m") if period == "month" else "all"][r.platform_product_id] += r.clicks
    found = defaultdict(dict)
    for r in jobs.top_products_any_period(spark, odd).collect():
        found[r.account_id, r.platform, r.period][r.platform_product_id] = r.clicks
    assert clicks
    for key, own in clicks.items():
        total = sum(own.values())
        assert {p for p, n in own.items() if n > 0.02 * total} <= found[key].keys() <= {p for p, n in own.items() if n >= 0.01 * total}
        assert all(abs(own[p] - n) <= 0.01 * total for p, n in found[key].items())
