"""The boosted-tree forecaster: a hand-checkable fit, learning, coverage and determinism."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from spendlens import jobs
from spendlens.operators import boosting
from tests.conftest import data_dir


def test_single_stump_is_the_best_split():
    X = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([1.0, 1.0, 5.0, 5.0])
    m = boosting.fit(X, y, n_trees=1, learning_rate=1.0)
    assert m.init == pytest.approx(3.0)
    assert m.feature[0, 0] == 0 and m.threshold[0, 0] == pytest.approx(2.5)
    assert np.allclose(m.predict(X), y)


def test_quantile_models_bracket_the_data():
    rng = np.random.default_rng(7)
    X = np.column_stack([rng.uniform(1, 50, 3000), rng.integers(0, 7, 3000), rng.integers(0, 60, 3000),
                         rng.integers(0, 2, 3000)]).astype(float)
    y = 4.0 * X[:, 0] ** 0.8 + rng.normal(0, 6, 3000)
    point = boosting.fit(X, y)
    lo = boosting.fit(X, y, loss="quantile", alpha=0.1)
    hi = boosting.fit(X, y, loss="quantile", alpha=0.9)
    assert point.train_loss[-1] < point.train_loss[0] < np.var(y)
    inside = np.mean((y >= lo.predict(X)) & (y <= hi.predict(X)))
    assert 0.7 <= inside <= 0.9


def test_weighted_cells_equal_repeated_rows():
    X = np.array([[1.0, 0, 0, 0], [2.0, 1, 1, 0], [3.0, 2, 2, 1]])
    y = np.array([2.0, 4.0, 9.0])
    w = np.array([3.0, 1.0, 2.0])
    a = boosting.fit(X, y, w, n_trees=20)
    b = boosting.fit(np.repeat(X, [3, 1, 2], axis=0), np.repeat(y, [3, 1, 2]), n_trees=20)
    assert np.allclose(a.predict(X), b.predict(X))


def test_forecast_band_laws_and_quality(spark):
    base = data_dir("sf0.001")
    fc = jobs.forecast_segments(spark, base).collect()
    grid_rows = jobs.future_grid(spark, base).count()
    assert len(fc) == grid_rows > 0
    for r in fc:
        assert 0 <= r["pred_low"] <= r["pred_revenue"] <= r["pred_high"]
        assert r["pred_revenue_bump"] >= 0
    q = jobs.backtest_mape(spark, base).collect()
    assert all(r["mape"] is None or r["mape"] >= 0 for r in q)
    split = {(r["account_id"], r["platform"]): r for r in jobs.holdout_split(spark, base).collect()}
    for r in q:
        if split[(r["account_id"], r["platform"])]["cutoff_date"] is None:
            assert r["mape"] is None


def test_backtest_scores_every_held_out_row(spark):
    from spendlens.operators import models

    days = [datetime.date(2025, 3, d) for d in range(1, 11)]
    rows = [(1, "Meta", d, 10.0 + i, d.weekday(), i, 0, 50.0 + 3 * i) for i, d in enumerate(days)]
    # Held-out rows that are nearly alike, repeated, or without revenue.
    rows += [(1, "Meta", days[-1], 19.01, days[-1].weekday(), 9, 0, r) for r in (80.0, 80.4, 80.4, 0.0)]
    frame = spark.createDataFrame(rows, "account_id long, platform string, date date, spend double, dow int, t_index int, funnel int, revenue double")
    split = spark.createDataFrame([(1, "Meta", days[7], 14), (1, "Google", None, 2)], "account_id long, platform string, cutoff_date date, n_train long")
    got = {r.platform: r.mape for r in models.backtest_mape(frame, split).collect()}
    train, test = [r for r in rows if r[2] < days[7]], [r for r in rows if r[2] >= days[7] and r[7] > 0]
    x = lambda part: np.array([r[3:7] for r in part], float)
    y = lambda part: np.array([r[7] for r in part])
    p = boosting.fit(x(train), y(train)).predict(x(test))
    assert got["Google"] is None and got["Meta"] == pytest.approx(np.mean(np.abs((y(test) - p) / y(test))), rel=1e-9)


def test_model_fit_beats_the_mean(spark):
    models = jobs.fit_revenue_model(spark, data_dir("sf0.001")).collect()
    assert models
    for m in models:
        assert m["final_loss"] < m["first_loss"]
        assert m["final_loss"] < m["baseline_loss"]
        assert len(m["trees"]) == 150


def test_forecast_ignores_partitioning(spark):
    from spendlens.operators import models

    t = jobs.Tables(spark, data_dir("sf0.001"))
    a = models.raw_forecast(t.features, t.grid)
    b = models.raw_forecast(t.features.repartition(5), t.grid.repartition(3))
    key = ["account_id", "platform", "sku", "funnel_stage", "campaign", "platform_product_id", "date"]
    ra = [tuple(r) for r in a.orderBy(*key).collect()]
    rb = [tuple(r) for r in b.orderBy(*key).collect()]
    assert ra == rb


def test_scoring_in_small_chunks_changes_nothing(spark):
    from spendlens.operators import models

    t = jobs.Tables(spark, data_dir("sf0.001"))
    fitted = models.fit_models(t.stored_features)
    fitted = fitted.checkpoint()
    key = ["account_id", "platform", "sku", "funnel_stage", "campaign", "platform_product_id", "date"]
    whole = [tuple(r) for r in models.score_grid(t.grid, fitted).orderBy(*key).collect()]
    chunked = [tuple(r) for r in models.score_grid(t.grid, fitted, max_chunk_rows=50).orderBy(*key).collect()]
    assert whole == chunked and len(whole) == t.grid.count()


def test_large_accounts_get_wider_cells(spark, monkeypatch):
    from spendlens.operators import models

    monkeypatch.setattr(models, "MAX_CELLS", 300)
    draw = np.random.default_rng(3)
    rows = [(1 if i < 4000 else 2, "Meta", float(s), i % 7, i % 7, 0, float(4 * s + e)) for i, (s, e) in
            enumerate(zip(draw.uniform(1, 50, 4100), draw.uniform(0, 6, 4100)))]
    frame = spark.createDataFrame(rows, "account_id long, platform string, spend double, dow int, t_index int, funnel int, revenue double")
    cells = models.training_rows(frame).toPandas()
    large, small = cells[cells.account_id == 1], cells[cells.account_id == 2]
    assert 50 < len(large) <= 330 and len(small) > 90
    assert large.w.sum() == 4000 and small.w.sum() == 100
    for c, at in (("spend", 2), ("revenue", 6)):
        assert (large[c] * large.w).sum() == pytest.approx(sum(r[at] for r in rows[:4000]), rel=1e-6)


def test_groups_with_few_rows_keep_narrow_cells(spark, monkeypatch):
    from spendlens.operators import models

    monkeypatch.setattr(models, "MAX_CELLS", 200)
    rows = [(account, "Meta", account * 1.0105**i, 0, 0, 0, 5.0) for account in range(1, 21) for i in range(200)]
    frame = spark.createDataFrame(rows, "account_id long, platform string, spend double, dow int, t_index int, funnel int, revenue double")
    cells = models.training_rows(frame).groupBy("account_id").count().collect()
    assert [r["count"] for r in cells] == [200] * 20


def test_tasks_merge_a_bounded_number_of_rows(spark, monkeypatch):
    from pyspark.sql import functions as F

    from spendlens.operators import models

    monkeypatch.setattr(models, "TASK_ROWS", 100)
    rows = spark.range(3000).selectExpr(
        "id % 3 as account_id", "'Meta' as platform", "exp(id / 50) as spend", "0 as dow", "0 as t_index", "0 as funnel", "5D as revenue"
    )
    cells = models.training_rows(rows)
    per_task = [r["count"] for r in cells.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 3000 and max(per_task) < 200
