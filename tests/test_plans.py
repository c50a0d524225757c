"""Physical-plan checks: Python runs only where the boosted-tree models need it."""

from __future__ import annotations

import pytest

from spendlens import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")

JVM_ONLY = (
    "ingest_ad_exports", "export_duplicate_audit", "reconcile_skus", "unmatched_product_ids",
    "reconciliation_report", "data_quality_issues", "prepare_features", "holdout_split", "future_grid",
    "spend_elasticity", "rolling_channel_roas", "standin_forecast", "channel_summary", "recommend_reallocation",
    "constraint_scenarios", "response_curves", "water_filling_allocation", "recommendation_narrative",
    "decision_status", "suggest_crosswalk_matches",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_relational_jobs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.unmatched_product_ids(spark, data_dir("sf0.001")))
    assert "adset_name" not in plan and "export_ts" not in plan
    assert "purchase_value" in plan


def test_model_jobs_use_grouped_pandas(spark):
    plan = _plan(jobs.fit_revenue_model(spark, data_dir("sf0.001")))
    assert "FlatMapGroupsInPandas" in plan


@pytest.mark.parametrize("name", ("holdout_split", "assumed_spend", "future_grid", "spend_elasticity"))
def test_single_reports_scan_the_exports_without_storing_features(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Scan ExistingRDD" not in plan
    assert "impressions" not in plan and "product_name" not in plan
