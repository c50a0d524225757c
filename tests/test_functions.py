"""Scalar expressions: funnel tagging, ISO-day validation, rounding, labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.functions import accuracy_label, confidence_label, funnel_stage, parse_iso_day, r2, strip_ws


def test_funnel_stage(spark):
    rows = spark.createDataFrame(
        [("x_RETARGETING",), ("Remarketing_y",), ("Brand",), (None,), ("  Café ReTarget – été",)], "c string"
    )
    got = [r[0] for r in rows.select(funnel_stage("c")).collect()]
    assert got == ["retargeting", "retargeting", "prospecting", "prospecting", "retargeting"]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2025-06-01", True),
        ("2025-06-01T00:00:00", True),
        ("2024-02-29", True),
        ("2025-02-29", False),
        ("2025-13-01", False),
        ("n/a", False),
        ("2025-6-1", False),
        (" 2025-06-01", False),
        (None, False),
    ],
)
def test_parse_iso_day(spark, text, ok):
    got = spark.createDataFrame([(text,)], "d string").select(parse_iso_day("d")).first()[0]
    assert (got is not None) == ok


def test_r2_rounds_like_python(spark):
    values = [2.675, 1.005, 0.125, 0.375, -0.001, 1234567.125, 3.996, -2.5e-3]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(r2("x")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]
    assert all(str(g) != "-0.0" for g in got)


def test_strip_ws_removes_tabs_and_newlines(spark):
    got = spark.createDataFrame([("\t FB-1001 \n",), ("   ",)], "s string").select(strip_ws("s")).collect()
    assert [r[0] for r in got] == ["FB-1001", ""]


def test_labels(spark):
    df = spark.createDataFrame([(0.85,), (0.70,), (0.69,), (None,)], "s double")
    assert [r[0] for r in df.select(confidence_label("s")).collect()] == ["High", "Medium", "Low", "Unknown"]
    df = spark.createDataFrame([(0.15,), (0.1499,), (0.30,), (None,)], "m double")
    assert [r[0] for r in df.select(accuracy_label("m")).collect()] == ["Medium", "High", "Low", "Unknown"]


def test_exact_sum_ignores_row_order(spark):
    from spendlens.functions import exact_sum

    vals = [0.1, 0.2, 0.3, 1e6 + 0.01, -0.07] * 50
    a = spark.createDataFrame([(v,) for v in vals], "x double").agg(exact_sum("x")).first()[0]
    b = spark.createDataFrame([(v,) for v in reversed(vals)], "x double").repartition(7).agg(exact_sum("x")).first()[0]
    assert a == b
    assert a == pytest.approx(sum(vals))
    assert spark.createDataFrame([(None,)], "x double").agg(F.coalesce(exact_sum("x"), F.lit(-1.0))).first()[0] == -1.0
