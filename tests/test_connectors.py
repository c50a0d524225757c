"""Report pages of further platforms, and standing approvals, against plain loops and small made-up rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from spendlens import jobs
from spendlens.operators import decisions
from spendlens.plans.ingest_job import load_connector_pages
from spendlens.plans.review_job import record_standing_approvals
from spendlens.sources.schemas import CONNECTOR_PAGES, STANDING_APPROVALS
from tests.conftest import data_dir


def rows_of(body):
    try:
        rows = json.loads(body)["rows"]
        return rows if isinstance(rows, list) else None
    except (TypeError, ValueError, KeyError):
        return None


def test_field_profile_counts_every_value(spark):
    folder = data_dir("odd")
    want = defaultdict(list)
    kinds = {str: "text", bool: "boolean", int: "number", float: "number", type(None): "null", list: "list", dict: "object"}

    def walk(page, prefix, fields):
        for key, value in fields.items():
            want[page.platform, prefix + key, kinds[type(value)]].append(page.report_day)
            if isinstance(value, dict):
                walk(page, f"{prefix}{key}.", value)

    for page in jobs.Tables(spark, folder).read("connector_pages").collect():
        rows = rows_of(page.body)
        if rows is None:
            want[page.platform, "", "unreadable"].append(page.report_day)
        for record in rows or []:
            walk(page, "", record)
    got = {(r.platform, r.field, r.kind): (r["count"], r.first_day, r.last_day) for r in jobs.connector_field_profile(spark, folder).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_loaded_facts_equal_a_plain_loop(spark):
    folder = data_dir("odd")
    fetches = defaultdict(dict)
    pages = jobs.Tables(spark, folder).read("connector_pages").collect()
    for p in sorted(pages, key=lambda p: p.response_id):
        if rows_of(p.body) is not None:
            fetches[p.report_id, p.fetched_at][p.page] = p
    latest = {}
    for (report, at), copies in sorted(fetches.items()):
        if set(range(1, next(iter(copies.values())).pages + 1)) <= set(copies):
            latest[report] = copies.values()
    want = Counter()
    for p in (p for copies in latest.values() for p in copies):
        for r in rows_of(p.body):
            flat = {**r, **r.get("metrics", {})}
            number = lambda *names: next((float(flat[n]) for n in names if flat.get(n) is not None), 0.0)
            key = (p.account_id, p.platform, p.report_day, r.get("campaignName"), r.get("asin") or r.get("itemId"))
            want[*key, number("cost", "spend"), number("purchases14d", "conversions"), number("sales14d", "revenue"), number("clicks")] += 1
    got = Counter(
        (r.account_id, r.platform, str(r.date), r.campaign, r.platform_product_id, r.spend, r.conversions, r.revenue, float(r.clicks))
        for r in jobs.load_connector_pages(spark, folder).collect()
    )
    assert got == want and got


# The pages below are made up for the tests.
def page(response, report, hour, number, pages, rows, day="2025-03-01", body=None):
    return (response, report, 7, "Shopfront", day, datetime(2025, 3, 2, hour), number, pages, body or json.dumps({"rows": rows}))


def test_latest_complete_fetch_and_odd_values(spark, tmp_path):
    old, new = {"campaignName": "Old", "cost": 1}, {"campaignName": "ReMarketing", "itemId": 12, "cost": None, "spend": "2.5", "clicks": True}
    nested = {"campaignName": None, "asin": "B1", "metrics": {"cost": " 4 ", "impressions": "9007199254740993", "clicks": "many", "sales14d": [1]}}
    pages = [
        page(1, 1, 1, 1, 1, [old]),
        page(2, 1, 2, 1, 2, [old]),  # replaced by a repeated delivery
        page(3, 1, 2, 1, 2, [new, new]),
        page(4, 1, 2, 2, 2, [nested]),
        page(5, 1, 2, 2, 2, None, body='{"rows": ['),  # a broken copy doesn't replace a readable one
        page(6, 1, 3, 1, 2, [old]),  # a later fetch without its second page
        page(7, 2, 1, 1, 1, [old], day="2025-02-30"),
    ]
    frame = spark.createDataFrame(pages, CONNECTOR_PAGES)
    for _ in range(2):
        facts, bad = load_connector_pages(frame, str(tmp_path))
        found = sorted((r.campaign or "", r.funnel_stage, r.platform_product_id, r.spend, r.impressions, r.clicks, r.revenue) for r in facts.collect())
        assert found == [("", "prospecting", "B1", 4.0, 9007199254740993, 0, 0.0)] + 2 * [("ReMarketing", "retargeting", "12", 2.5, 0, 0, 0.0)]
        assert {r.response_id: r.reason for r in bad.collect()} == {5: "unreadable", 6: "incomplete_fetch", 7: "invalid_day"}


def test_standing_rules(spark, tmp_path):
    # account: (rule, recipient's confidence) -> action and shift; every move is 100 a day
    cases = {
        1: (None, 0.9, "held", 0.0),
        2: ((None, None), None, "approved", 100.0),
        3: ((0.8, None), 0.7, "held", 0.0),
        4: ((0.8, None), None, "held", 0.0),
        5: ((0.8, 40.0), 0.8, "modified_approved", 40.0),
        6: ((None, 0.0), 0.9, "held", 0.0),
        7: ((None, 100.0), 0.9, "approved", 100.0),
    }
    moves = spark.createDataFrame(
        [(a, "reallocate", "A", "B", 1.0, 3.0, 100.0) for a in cases] + [(8, "no_change", "A", "B", 1.0, 3.0, 0.0)],
        "account_id long, status string, donor string, recipient string, donor_marginal_roas double, recipient_marginal_roas double, budget_shift double",
    )
    channels = spark.createDataFrame([(a, "B", c[1]) for a, c in cases.items()], "account_id long, channel string, confidence double")
    rules = [(10 + a, a, "kim", *c[0]) for a, c in cases.items() if c[0]] + [(1, 7, "old", 1.0, 0.0)]
    judged = decisions.standing_approvals(moves, spark.createDataFrame(rules, STANDING_APPROVALS), channels)
    got = {r.account_id: r for r in judged.collect()}
    assert {a: (r.action, r.approved_shift) for a, r in got.items()} == {a: c[2:] for a, c in cases.items()}
    assert got[5].expected_revenue_gain == pytest.approx(80.0) and got[1].rule_id is None and got[7].rule_id == 17

    guardrails = spark.createDataFrame([(a, 4.0, 0.2, 0.6, 0.1, 3.0) for a in cases], "account_id long, roas_floor double, max_change_pct double, confidence_threshold double, min_spend_pct double, max_spend_mult double")
    earlier = spark.createDataFrame([(41, 5, "rejected")], "log_seq long, account_id long, action string")
    for day, total in ((1, 4), (1, 4), (2, 7)):
        days = spark.createDataFrame([(a, date(2025, 3, day)) for a in cases], "account_id long, last_date date")
        records = decisions.standing_records(judged, moves, channels, guardrails, days)
        log = record_standing_approvals(spark, records, str(tmp_path), earlier).collect()
        assert len(log) == total
    assert sorted(r.log_seq for r in log if r.account_id == 5) == [41, 42, 43]
    assert sorted(r.log_seq for r in log if r.account_id == 2) == [1, 2]


def test_standing_approvals_of_the_tables(spark):
    folder = data_dir("sf0.001")
    judged = jobs.apply_standing_approvals(spark, folder).collect()
    open_moves = [r.account_id for r in jobs.risk_adjusted_reallocation(spark, folder).collect() if r.status == "reallocate"]
    assert sorted(r.account_id for r in judged) == sorted(open_moves)
