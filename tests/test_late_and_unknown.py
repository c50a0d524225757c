"""Late deliveries, missing figures and odd text: hand-built cases with made-up values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.functions import parse_iso_day, utc_date
from spendlens.operators import boosting, ingest, models, summaries
from spendlens.plans import increments
from spendlens.sources.schemas import DECISION_LOG
from spendlens.sources.tables import read_csv_table, read_table
from tests.conftest import data_dir

KEY = ["account_id", "platform", "date", "campaign", "platform_product_id", "export_ts", "spend", "revenue"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*KEY).fillna("~").collect())


def test_late_pulls_are_merged(spark, tmp_path):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    days = [r[0] for r in t.meta.select(utc_date("export_ts").alias("d")).where("d is not null").distinct().orderBy("d").limit(6).collect()]
    meta, google = (x.where(utc_date("export_ts").isin(days)) for x in (t.meta, t.google))
    # The first delivery lacks an early day, and half of the last one.
    half = F.pmod(F.xxhash64("account_id", "export_ts", F.monotonically_increasing_id() * 0), F.lit(2)) == 0
    early = lambda x: x.where((utc_date("export_ts") != days[1]) & ((utc_date("export_ts") != days[-1]) | half))
    store = str(tmp_path / "facts")
    increments.merge_export_increments(spark, early(meta), early(google), store)
    done = increments.merge_export_increments(spark, meta, google, store)
    assert _rows(done) == _rows(ingest.ingest_exports(meta, google))


def test_unknown_confidence_stays_unknown(spark):
    quality = spark.createDataFrame([(1, "Meta", None), (1, "Google", 1.5), (2, "Meta", 0.1)], "account_id long, platform string, mape double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.forecast_confidence(quality).collect()}
    assert got == {(1, "Meta"): (None, "Unknown"), (1, "Google"): (0.0, "Low"), (2, "Meta"): (0.9, "High")}


def test_day_followed_by_a_newline_is_no_day(spark):
    texts = spark.createDataFrame([("2025-06-01",), ("2025-06-01\n",), ("2025-06-01T00:00:00",)], "d string")
    assert [r[0] is not None for r in texts.select(parse_iso_day("d")).collect()] == [True, False, True]


def test_decision_log_may_be_absent_or_mixed(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "decision_log").count() == 0
    log = read_table(spark, data_dir("sf0.001"), "decision_log").limit(4)
    path = str(tmp_path / "decision_log.parquet")
    log.drop("modified", "explanation_source").write.parquet(path)
    log.withColumn("modified", F.lit(True)).write.mode("append").parquet(path)
    both = read_table(spark, str(tmp_path), "decision_log")
    assert both.schema.names == DECISION_LOG.names
    assert both.where("modified").count() == both.where("modified is null").count() == log.count()


def test_cells_keep_the_spread_of_revenue(spark):
    draw = np.random.default_rng(4)
    rows = [(1, "Meta", s, float(i % 7), float(i % 30), 0.0, 4 * s * float(draw.lognormal(0, 0.6))) for i, s in enumerate(draw.uniform(10, 90, 3000).round(2).tolist())]
    once = spark.createDataFrame(rows, "account_id long, platform string, spend double, dow double, t_index double, funnel double, revenue double")
    many = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy")
    x, y = np.array([r[2:6] for r in rows]), np.array([r[6] for r in rows])
    for data in (once, many):
        cells = models.training_rows(data).toPandas()
        assert cells["w"].sum() == data.count() and len(cells) <= len(rows)
        fit = [boosting.fit(cells[list(models.FEATURES)].to_numpy(float), cells["revenue"].to_numpy(float), cells["w"].to_numpy(float), loss="quantile", alpha=a) for a in (0.1, 0.9)]
        low, high = (m.predict(x) for m in fit)
        assert 0.7 <= np.mean((low <= y) & (y <= high)) <= 0.9


def test_csv_files_with_other_column_orders(spark, tmp_path):
    columns = {"account_id": "7", "date": "2025-06-01", "spend": "3.5", "purchase_value": "12"}
    for name, order in (("a", list(columns)), ("b c", list(columns)[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(order) + "\n" + ",".join(columns[c] for c in order) + "\n")
    got = read_csv_table(spark, str(tmp_path), "meta_export").select("account_id", "date", "spend", "purchase_value").collect()
    assert [tuple(r) for r in got] == [(7, "2025-06-01", 3.5, 12.0)] * 2


def test_load_writes_facts_and_rejected_rows(spark, tmp_path):
    from spendlens.plans.ingest_job import load_exports

    t = jobs.Tables(spark, data_dir("odd"))
    facts, bad = load_exports(spark, t.meta, t.google, str(tmp_path))
    assert _rows(facts) == _rows(ingest.ingest_exports(t.meta, t.google))
    assert bad.count() == ingest.quarantine_bad_rows(t.meta, t.google).count() > 0
    assert list(tmp_path.glob("load-*/facts/date=*")) and facts.inputFiles()
