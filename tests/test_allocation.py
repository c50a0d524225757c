"""Allocator golden cases, edge cases and properties on small hand-built channel tables."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendlens.operators import allocation as alloc
from spendlens.operators import decisions

CHANNEL_SCHEMA = (
    "account_id bigint, channel string, platform string, funnel_stage string, current_spend double, "
    "forecast_revenue double, forecast_roas double, marginal_roas double, elasticity double, "
    "confidence double, confidence_label string"
)

# The worked allocation example: four channels, confidence 0.90 each.
GOLDEN = [
    (1, "Meta Retargeting", "Meta", "retargeting", 4000.0, 24000.0, 6.0, 2.0, 0.85, 0.9, "High"),
    (1, "Meta Prospecting", "Meta", "prospecting", 8000.0, 24000.0, 3.0, 2.6, 0.85, 0.9, "High"),
    (1, "Google Search", "Google", "prospecting", 3000.0, 15000.0, 5.0, 3.5, 0.85, 0.9, "High"),
    (1, "Google PMax", "Google", "retargeting", 5000.0, 21000.0, 4.2, 4.8, 0.85, 0.9, "High"),
]

SETTINGS_SCHEMA = (
    "account_id bigint, roas_floor double, max_change_pct double, confidence_threshold double, "
    "min_spend_pct double, max_spend_mult double"
)


def _run(spark, channels, **overrides):
    ch = spark.createDataFrame(channels, CHANNEL_SCHEMA)
    row = (1, overrides.get("roas_floor"), overrides.get("max_change_pct"), overrides.get("confidence_threshold"),
           overrides.get("min_spend_pct"), overrides.get("max_spend_mult"))
    settings_df = spark.createDataFrame([row], SETTINGS_SCHEMA)
    guard = alloc.resolve_guardrails(ch.select("account_id").distinct(), settings_df)
    return alloc.Allocation(ch, guard), guard


@pytest.mark.parametrize(
    "overrides,status,binding,shift,gain,after",
    [
        ({}, "reallocate", "max_change", 800.0, 2240.0, 4.31),
        ({"max_change_pct": 0.50}, "reallocate", "max_change", 2000.0, 5600.0, 4.48),
        ({"min_spend_pct": 0.90}, "reallocate", "donor_min_spend", 400.0, 1120.0, 4.26),
        ({"max_spend_mult": 1.04}, "reallocate", "recipient_max_spend", 200.0, 560.0, 4.23),
        ({"max_spend_mult": 0.90}, "reallocate", "recipient_max_spend", 0.0, 0.0, 4.20),
        ({"roas_floor": 2.0}, "no_change", "no_donor", 0.0, 0.0, 4.20),
        ({"roas_floor": 4.8}, "no_change", "no_recipient", 0.0, 0.0, 4.20),
        ({"confidence_threshold": 0.95}, "no_change", "no_recipient", 0.0, 0.0, 4.20),
    ],
)
def test_golden_allocation(spark, overrides, status, binding, shift, gain, after):
    a, _ = _run(spark, GOLDEN, **overrides)
    rec = a.recommendation().first()
    assert rec["status"] == status
    if status == "reallocate":
        assert rec["binding_constraint"] == binding
        assert (rec["donor"], rec["recipient"]) == ("Meta Retargeting", "Google PMax")
    else:
        assert rec["reason_code"] == binding
    assert rec["budget_shift"] == shift
    assert rec["expected_revenue_gain"] == gain
    assert rec["blended_roas_before"] == 4.20
    assert rec["blended_roas_after"] == after
    deltas = [r["delta"] for r in a.allocation().collect()]
    assert sum(deltas) == pytest.approx(0.0, abs=1e-9)


def test_constraint_report_rows(spark):
    a, _ = _run(spark, GOLDEN)
    rows = a.constraint_report().orderBy("position").collect()
    assert [(r["name"], r["status"]) for r in rows] == [
        ("budget_neutral", "satisfied"),
        ("max_change", "binding"),
        ("roas_floor", "triggered"),
        ("confidence", "satisfied"),
        ("min_max_spend", "satisfied"),
    ]
    a, _ = _run(spark, GOLDEN, roas_floor=2.0)
    assert a.constraint_report().count() == 1


def test_rounded_marginal_at_floor_is_neither_donor_nor_recipient(spark):
    rows = [
        (1, "A x", "A", "x", 100.0, 400.0, 4.0, 4.0, 0.85, 0.9, "High"),
        (1, "B y", "B", "y", 100.0, 300.0, 3.0, 2.0, 0.85, None, "Unknown"),
        (1, "C z", "C", "z", 100.0, 900.0, 9.0, 7.0, 0.85, float("nan"), "Unknown"),
    ]
    a, _ = _run(spark, rows)
    ranked = {r["channel"]: r for r in a.ranking().collect()}
    assert not ranked["A x"]["eligible_donor"] and not ranked["A x"]["eligible_recipient"]
    assert ranked["B y"]["eligible_donor"]
    assert not ranked["C z"]["eligible_recipient"], "NaN or missing confidence never passes the gate"
    assert a.recommendation().first()["reason_code"] == "no_recipient"


def test_reviews_of_golden_move(spark):
    a, guard = _run(spark, GOLDEN)
    rec = a.recommendation()
    ts = datetime.datetime(2025, 9, 1, 10, 0, 0)
    # Reviewer comments below are made up for the test.
    reviews = spark.createDataFrame(
        [
            (1, 1, "ana", "trim it", True, 600.0, ts),
            (2, 1, None, "no", False, None, ts),
            (3, 1, "ana", "too much", True, 900.0, ts),
            (4, 1, "ana", "   ", True, None, ts),
            (5, 2, "ana", "other account", True, None, ts),
        ],
        "log_seq bigint, account_id bigint, approver string, comment string, approve boolean, amount double, "
        "timestamp timestamp_ntz",
    )
    applied = {r["log_seq"]: r for r in decisions.apply_reviews(reviews, rec).collect()}
    assert applied[1]["action"] == "modified_approved"
    assert applied[1]["expected_revenue_gain"] == 1680.0
    assert applied[1]["blended_roas_after"] == 4.28
    assert applied[2]["action"] == "rejected" and applied[2]["approved_shift"] == 800.0
    invalid = {r["log_seq"]: r["reason"] for r in decisions.invalid_reviews(reviews, rec).collect()}
    assert invalid == {3: "amount_out_of_range", 4: "blank_comment", 5: "no_recommendation"}
    records = decisions.decision_records(decisions.apply_reviews(reviews, rec), reviews, rec, guard)
    r1 = records.where("log_seq = 2").first()
    assert r1["approver"] == "demo_user" and r1["timestamp"] == "2025-09-01T10:00:00"
    assert r1["optimizer_shift"] == 800.0 and r1["budget_shift"] == 800.0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.floats(min_value=1.0, max_value=5000.0),
            st.floats(min_value=0.0, max_value=9.0),
            st.floats(min_value=0.0, max_value=9.0),
            st.sampled_from([0.5, 0.65, 0.9, None]),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_allocation_properties(spark, chans):
    rows = [
        (1, f"P{i} c", f"P{i}", "c", round(s, 2), round(s * roas, 2), round(roas, 2), round(m, 2), 0.85, conf, "x")
        for i, (s, roas, m, conf) in enumerate(chans)
    ]
    a, _ = _run(spark, rows)
    rec = a.recommendation().first()
    assert rec["budget_shift"] >= 0
    if rec["status"] == "reallocate":
        assert rec["donor"] != rec["recipient"]
        assert rec["donor_marginal_roas"] < 4.0 < rec["recipient_marginal_roas"]
        assert rec["blended_roas_after"] >= rec["blended_roas_before"]
    else:
        assert rec["budget_shift"] == 0.0
    alloc_rows = a.allocation().collect()
    assert sum(r["delta"] for r in alloc_rows) == pytest.approx(0.0, abs=1e-6)
    assert all(r["recommended_spend"] >= 0 for r in alloc_rows)


def test_other_accounts_do_not_change_a_recommendation(spark):
    alone, _ = _run(spark, GOLDEN)
    others = [
        (2, "Meta Prospecting", "Meta", "prospecting", 50.0, 400.0, 8.0, 7.5, 0.85, 0.95, "High"),
        (2, "Google Prospecting", "Google", "prospecting", 500.0, 600.0, 1.2, 1.0, 0.85, 0.95, "High"),
    ]
    together, _ = _run(spark, GOLDEN + others)
    a = alone.recommendation().where("account_id = 1").first().asDict()
    b = together.recommendation().where("account_id = 1").first().asDict()
    assert a == b
    assert together.recommendation().where("account_id = 2").first()["status"] == "reallocate"
