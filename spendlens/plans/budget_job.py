"""The whole recommendation job: raw exports and catalog to one move per account.

Every stage's result is written as a table under ``out_dir`` and the next
stage reads it back.  Besides being the reports users need, the written
tables cut the plan's lineage: a lost executor costs at most the stage it was
running, and the costly model fit runs exactly once.  A run writes into its
own ``run=<id>`` folder, so reruns and concurrent runs never touch each
other's files; on the same input they produce the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import allocation as alloc
from spendlens.operators import elasticity, features, forecast, identity, models, normalize, quality, summaries
from spendlens.operators.allocation import RECOMMENDATION_COLUMNS


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a scan of what was written.

    Partitioned tables are rebalanced on the partition column first: adaptive
    execution groups each date's rows into few tasks (splitting a date that
    is too large, merging small ones), so each date folder gets a few
    reasonably sized files instead of one file per task.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def recommend_budget_moves(
    spark: SparkSession,
    meta_raw: DataFrame,
    google_raw: DataFrame,
    catalog: DataFrame,
    settings: DataFrame | None,
    out_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Run the pipeline, writing each table; returns the recommendations table."""
    run = f"{out_dir.rstrip('/')}/run={run_id or uuid.uuid4().hex}"
    models.ship_package(spark, f"{run}/_pyfiles")

    unfilled = normalize.union_exports([normalize.normalize_meta(meta_raw), normalize.normalize_google(google_raw)])
    facts = _write(normalize.impute_missing(unfilled), f"{run}/canonical_facts", "date")
    xwalk = identity.build_crosswalk(catalog)
    reconciled = _write(identity.reconcile_skus(facts, xwalk), f"{run}/reconciled_facts", "date")

    unmatched = _write(identity.unmatched_product_ids(reconciled), f"{run}/unmatched_product_ids")
    missing = _write(normalize.missing_value_report(unfilled), f"{run}/missing_value_report")
    coverage = _write(quality.source_coverage(facts), f"{run}/source_coverage")
    _write(quality.data_quality_issues(facts, unmatched, missing, coverage), f"{run}/data_quality_issues")
    _write(identity.reconciliation_report(reconciled), f"{run}/reconciliation_report")

    feats = _write(features.prepare_features(reconciled), f"{run}/features", "date")
    split = features.holdout_split(feats)
    grid = features.future_grid(feats, features.assumed_spend(feats))
    quality_tbl = _write(models.backtest_mape(feats, split), f"{run}/model_quality")
    fitted = _write(models.fit_models(feats), f"{run}/revenue_models")
    fcst = _write(forecast.order_forecast_band(models.score_grid(grid, fitted)), f"{run}/segment_forecast")

    channels = _write(
        summaries.channel_summary(fcst, elasticity.spend_elasticity(feats), summaries.forecast_confidence(quality_tbl)),
        f"{run}/channel_summary",
    )
    guard = alloc.resolve_guardrails(channels.select("account_id").distinct(), settings)
    rec = alloc.Allocation(channels, guard).recommendation().select("account_id", *RECOMMENDATION_COLUMNS)
    return _write(rec, f"{run}/recommendations")
