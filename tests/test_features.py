"""Feature, elasticity, holdout, curve and accuracy edge cases on hand-built rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from spendlens.operators import curves, elasticity, features, summaries

FEAT_SCHEMA = (
    "account_id bigint, platform string, sku string, funnel_stage string, campaign string, "
    "platform_product_id string, date date, spend double, revenue double"
)


def _feats(spark, rows):
    df = spark.createDataFrame(rows, FEAT_SCHEMA)
    return df.select("*", F.weekday("date").alias("dow"), F.lit(0).alias("t_index"), F.lit(0).alias("funnel"))


def _day(i):
    return datetime.date(2025, 6, 2) + datetime.timedelta(days=i)


@pytest.mark.parametrize("b,expected", [(0.3, 0.55), (0.7, 0.70), (1.2, 0.95)])
def test_elasticity_recovers_and_clips(spark, b, expected):
    rows = [(1, "Meta", "s", "prospecting", "c", "p", _day(i), float(s), 3.0 * s**b) for i, s in enumerate(range(1, 6))]
    e = elasticity.spend_elasticity(_feats(spark, rows)).first()
    assert e["elasticity"] == pytest.approx(expected, abs=1e-9)
    assert e["fitted"] and e["n_used"] == 5


def test_elasticity_defaults(spark):
    few = [(1, "Meta", "s", "prospecting", "c", "p", _day(i), float(s), 3.0 * s) for i, s in enumerate(range(1, 5))]
    flat = [(2, "Meta", "s", "prospecting", "c", "p", _day(i), 10.0, 30.0 + i) for i in range(8)]
    got = {r["account_id"]: r for r in elasticity.spend_elasticity(_feats(spark, few + flat)).collect()}
    assert got[1]["elasticity"] == 0.85 and not got[1]["fitted"]
    assert got[2]["elasticity"] == 0.85 and not got[2]["fitted"]


def test_holdout_needs_six_dates(spark):
    five = [(1, "Meta", "s", "prospecting", "c", "p", _day(i), 1.0, 1.0) for i in range(5)]
    six = [(2, "Meta", "s", "prospecting", "c", "p", _day(i), 1.0, 1.0) for i in range(6)]
    split = {r["account_id"]: r for r in features.holdout_split(_feats(spark, five + six)).collect()}
    assert split[1]["cutoff_date"] is None and split[1]["train_rows"] == 0 and split[1]["n_train"] == 5
    assert split[2]["cutoff_date"] == _day(3) and split[2]["train_rows"] == 3 and split[2]["test_rows"] == 3


def test_assumed_spend_falls_back_to_all_rows(spark):
    rows = [
        (1, "Meta", "s", "prospecting", "old", "p", _day(0), 10.0, 1.0),
        (1, "Meta", "s", "prospecting", "old", "p", _day(1), 20.0, 1.0),
        (1, "Meta", "s", "prospecting", "new", "p", _day(20), 7.0, 1.0),
        (1, "Meta", "s", "prospecting", "new", "p", _day(20), 7.0, 1.0),
    ]
    got = {r["campaign"]: r for r in features.assumed_spend(_feats(spark, rows)).collect()}
    assert got["old"]["assumed_spend"] == 15.0 and got["old"]["recent_rows"] == 0
    assert got["new"]["assumed_spend"] == 7.0 and got["new"]["recent_rows"] == 2


def test_curve_roots_and_anchor(spark):
    ch = spark.createDataFrame(
        [
            (1, "A", 100.0, 500.0, 5.0, 1.75),  # b = 0.35
            (1, "B", 100.0, 500.0, 5.0, 2.5),  # b = 0.50
            (1, "C", 100.0, 500.0, 5.0, 4.25),  # b = 0.85
            (1, "D", 100.0, 500.0, 5.0, 4.9),  # b = 0.98, straight line
            (1, "E", 0.0, 500.0, 5.0, 4.9),  # no spend, no curve
        ],
        "account_id bigint, channel string, current_spend double, forecast_revenue double, forecast_roas double, "
        "marginal_roas double",
    )
    b = curves.bend(F.col("forecast_roas"), F.col("marginal_roas"))
    xs = {r["channel"]: r["x"] for r in ch.select("channel", curves.solve_x(b).alias("x")).collect()}
    assert xs["A"] == pytest.approx(1.828424, abs=1e-6)
    assert xs["B"] == pytest.approx(1.256431, abs=1e-6)
    assert xs["C"] == pytest.approx(0.316687, abs=1e-6)
    pts = curves.response_curves(ch).collect()
    assert {r["channel"] for r in pts} == {"A", "B", "C", "D"}
    assert len(pts) == 400
    line = sorted((r for r in pts if r["channel"] == "D"), key=lambda r: r["point_index"])
    assert line[0]["spend"] == pytest.approx(20.0) and line[-1]["spend"] == pytest.approx(180.0)
    assert line[0]["revenue"] == pytest.approx(500.0 + 4.9 * (20.0 - 100.0))


def test_accuracy_weighting(spark):
    q = spark.createDataFrame(
        [(1, "Meta", 0.1, 100), (1, "Google", 0.3, 300), (1, "Other", None, 50)],
        "account_id bigint, platform string, mape double, n_train bigint",
    )
    got = {r["scope"]: r for r in summaries.forecast_accuracy(q).collect()}
    assert got["All"]["mape"] == pytest.approx(0.25)
    assert got["All"]["accuracy_label"] == "Medium"
    assert got["Other"]["accuracy_label"] == "Unknown"
