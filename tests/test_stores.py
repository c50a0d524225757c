"""Stored tables: daily upserts with restarts, streaming ingest, and the audit log."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.functions import utc_date
from spendlens.operators import ingest
from spendlens.plans import increments, ingest_job, review_job
from spendlens.sources import decision_log as dlog
from spendlens.sources.pulls import committed_folders, quarantined
from spendlens.sources.schemas import DECISION_LOG, GOOGLE_EXPORT, META_EXPORT
from spendlens.sources.tables import read_table
from spendlens.streaming import exports_stream
from tests.conftest import data_dir

KEY = ["account_id", "platform", "date", "campaign", "platform_product_id", "export_ts", "spend", "revenue"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*KEY).fillna("~").collect())


def test_daily_merge_resumes_and_matches_ingest(spark, tmp_path):
    t = jobs.Tables(spark, data_dir("odd"))
    expected = _rows(ingest.ingest_exports(t.meta, t.google))
    store = str(tmp_path / "facts")
    # The first run takes 30 pull days only, as if the job were interrupted.
    partial = increments.merge_export_increments(spark, t.meta, t.google, store, max_days=30)
    assert 0 < partial.count() < len(expected)
    for _ in range(2):
        assert _rows(increments.merge_export_increments(spark, t.meta, t.google, store)) == expected
    assert len(committed_folders(spark, store)) == 2  # the last run had nothing to write
    stored = increments.apply_increments(spark, t.meta, t.google, store)
    bad = ingest.quarantine_bad_rows(t.meta, t.google)
    assert quarantined(stored).exceptAll(bad).count() == bad.exceptAll(quarantined(stored)).count() == 0


def test_first_load_is_stored_as_it_is_read(spark, tmp_path):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    store = str(tmp_path / "facts")
    stored = increments.apply_increments(spark, t.meta, t.google, store)
    assert stored.select("pull_day").distinct().count() > 10
    [folder] = committed_folders(spark, store).values()
    # No shuffle deals the rows out by day: each task that reads exports writes one file.
    tasks = t.meta.rdd.getNumPartitions() + t.google.rdd.getNumPartitions()
    assert len(spark.read.parquet(folder).inputFiles()) <= tasks


def test_days_that_are_delivered_again(spark, tmp_path):
    """Made-up exports: a day changes without growing, loses its bad row, and one row has no pull time."""
    row = lambda day, spend, ts: (1, day, "c", "a", "FB-1", spend, 1, 1, 1.0, 2.0, 0, ts and datetime.datetime(2025, 7, ts, 5))
    google = spark.createDataFrame([], GOOGLE_EXPORT)
    first = [row("2025-07-01", 1.0, 2), row("2025-07-01", 4.0, None), row("n/a", 7.0, 2), row("junk", 8.0, 3), row("2025-07-02", 3.0, 3)]
    second = [row("2025-07-01", 1.5, 2), *first[1:2], row("2025-07-03", 2.0, 2), *first[3:]]
    store = str(tmp_path / "facts")
    for rows in (first, second):
        meta = spark.createDataFrame(rows, META_EXPORT)
        facts = increments.merge_export_increments(spark, meta, google, store)
        assert _rows(facts) == _rows(ingest.ingest_exports(meta, google))
    left = quarantined(increments.apply_increments(spark, meta, google, store))
    assert [r.raw_date for r in left.collect()] == ["junk"]


def test_stream_restart_from_checkpoint(spark, tmp_path):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    expected = _rows(ingest.ingest_exports(t.meta, t.google))
    land_meta, land_google = str(tmp_path / "meta"), str(tmp_path / "google")
    # Split each export by pull day into landing files, as daily deliveries would arrive.
    for raw, folder in ((t.meta, land_meta), (t.google, land_google)):
        days = sorted(r[0] for r in raw.select(utc_date("export_ts")).distinct().collect() if r[0] is not None)
        cut = days[len(days) // 2]
        raw.where(utc_date("export_ts") < F.lit(cut)).write.parquet(folder + "/part1")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    first = exports_stream.stream_ad_exports(spark, land_meta + "/*", land_google + "/*", store, ckpt)
    assert 0 < first.count() < len(expected)
    for raw, folder in ((t.meta, land_meta), (t.google, land_google)):
        days = sorted(r[0] for r in raw.select(utc_date("export_ts")).distinct().collect() if r[0] is not None)
        cut = days[len(days) // 2]
        raw.where((utc_date("export_ts") >= F.lit(cut)) | F.col("export_ts").isNull()).write.parquet(folder + "/part2")
    final = exports_stream.stream_ad_exports(spark, land_meta + "/*", land_google + "/*", store, ckpt)
    assert _rows(final) == expected
    rerun = exports_stream.stream_ad_exports(spark, land_meta + "/*", land_google + "/*", store, ckpt)
    assert _rows(rerun) == expected


def _log_row(seq, account, **kw):
    """An audit-log row made up for the test."""
    base = {f.name: None for f in DECISION_LOG.fields}
    base.update(log_seq=seq, account_id=account, timestamp="2025-09-01T10:00:00", action="approved",
                constraints='{"roas_floor": 4.0}')
    base.update(kw)
    return tuple(base[f.name] for f in DECISION_LOG.fields)


def test_log_reads_older_schema_and_retries(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    empty = dlog.read_log_dir(spark, log_dir)
    assert empty.count() == 0 and empty.schema == DECISION_LOG
    old = spark.createDataFrame([_log_row(1, 7)], DECISION_LOG).drop("modified", "explanation_source")
    dlog.append_to_log(old, log_dir)
    new = spark.createDataFrame([_log_row(2, 7, modified=True), _log_row(2, 7, modified=True)], DECISION_LOG)
    dlog.append_to_log(new, log_dir)
    dlog.append_to_log(new, log_dir)  # a retried append repeats whole rows
    got = {r["log_seq"]: r for r in dlog.read_log_dir(spark, log_dir).collect()}
    assert set(got) == {1, 2}
    assert got[1]["modified"] is None and got[2]["modified"] is True


def test_review_job_appends_once(spark, tmp_path):
    from spendlens.operators import allocation as alloc
    from tests.test_allocation import CHANNEL_SCHEMA, GOLDEN

    t = jobs.Tables(spark, data_dir("sf0.001"))
    channels = spark.createDataFrame(GOLDEN, CHANNEL_SCHEMA)
    guard = alloc.resolve_guardrails(channels.select("account_id"), None)
    recs = alloc.Allocation(channels, guard).recommendation()
    acct = 1
    # A made-up review approving the proposed move.
    reviews = spark.createDataFrame(
        [(99_000_000_001, acct, None, "looks right", True, None, datetime.datetime(2025, 9, 2, 8, 30))],
        "log_seq bigint, account_id bigint, approver string, comment string, approve boolean, amount double, "
        "timestamp timestamp_ntz",
    )
    log_dir = str(tmp_path / "audit")
    existing = t.read("decision_log")
    n0 = dlog.dedupe_log(existing).count()
    log1, bad = review_job.record_review_decisions(spark, reviews, recs, guard, log_dir, existing)
    assert log1.count() == n0 + 1 and bad.count() == 0
    log2, _ = review_job.record_review_decisions(spark, reviews, recs, guard, log_dir, existing)
    assert log2.count() == n0 + 1
    row = log2.where(F.col("log_seq") == 99_000_000_001).first()
    assert row["approver"] == "demo_user" and row["explanation_source"] == "rule-based"
    assert row["budget_shift"] == 800.0 and row["action"] == "approved"


def test_small_exports_share_a_batch(spark, tmp_path):
    base = data_dir("sf0.001")
    for name in ("meta_export", "google_export"):
        read_table(spark, base, name).repartition(5).write.parquet(f"{tmp_path}/{name}")
    paths = [f"{tmp_path}/{name}" for name in ("meta_export", "google_export", "store", "checkpoint")]
    facts = exports_stream.stream_ad_exports(spark, *paths)
    assert len(committed_folders(spark, paths[2])) == 1
    assert facts.count() == jobs.ingest_ad_exports(spark, base).count()


def test_latest_rows_of_a_day_stay_in_few_tasks(spark):
    keyed = spark.range(4000).selectExpr(
        "id % 5 AS account_id", "date_add(DATE'2025-06-01', cast(id % 10 AS int)) AS date", "'Meta' AS platform",
        "'c' || id % 30 AS campaign", "'prospecting' AS funnel_stage", "nullif('p' || id % 7, 'p0') AS platform_product_id",
        *[f"cast(id AS double) AS {m}" for m in ingest.MEASURES], "cast(null AS string) AS adset", "timestamp_seconds(id) AS export_ts",
    )
    found = ingest.latest_by_day(keyed, tasks=6, shares=2)
    assert _rows(found) == _rows(ingest.latest_per_key(keyed))
    tasks = found.select("date", F.spark_partition_id().alias("task")).distinct().groupBy("date").count()
    assert {r["count"] for r in tasks.collect()} <= {1, 2}


def test_empty_exports_can_be_loaded(spark, tmp_path):
    empty = [spark.createDataFrame([], s) for s in (META_EXPORT, GOOGLE_EXPORT)]
    facts, bad = ingest_job.load_exports(spark, *empty, str(tmp_path))
    assert facts.count() == bad.count() == 0
