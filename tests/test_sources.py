"""Readers: CSV exports bind by header name; the catalog reads as text; scope filters."""

from __future__ import annotations

from spendlens.operators import features, identity
from spendlens.plans.ingest_job import load_csv_exports
from spendlens.sources.tables import read_catalog_csv, read_csv_table


def test_csv_export_binds_by_name(spark, tmp_path):
    path = tmp_path / "meta.csv"
    # Made-up export rows: columns out of order, an NA token and a quoted newline in a name.
    path.write_text(
        "spend,account_id,date,campaign_name,adset_name,product_id,impressions,clicks,purchases,purchase_value,"
        "new_customers,export_ts,extra\n"
        '12.5,7,2025-06-01,"Spring ""retarget""\nwave",A,FB-1,100,3,1,NA,0,2025-06-02T01:00:00Z,x\n'
        "NA,7,2025-06-02,Brand,A,FB-2,,2,0,4.5,,2025-06-03T01:00:00Z,y\n"
    )
    df = read_csv_table(spark, str(path), "meta_export").orderBy("date").collect()
    assert [r["spend"] for r in df] == [12.5, None]
    assert df[0]["campaign_name"] == 'Spring "retarget"\nwave'
    assert df[0]["purchase_value"] is None and df[1]["purchase_value"] == 4.5
    assert df[1]["impressions"] is None and df[0]["account_id"] == 7


def test_csv_load_reconciles_files_of_differing_columns(spark, tmp_path):
    # Made-up exports: the second Meta file has another column order, an unknown column and no clicks.
    files = {
        "meta1.csv": "account_id,date,campaign_name,adset_name,product_id,spend,clicks,purchase_value,export_ts\n"
        "7,2025-06-01,Brand,A,0012,10,3,40,2025-06-02T01:00:00.000001Z\n"
        "7,June,Brand,A,0012,10,3,40,2025-06-02T01:00:00Z\n",
        "meta2.csv": "purchase_value,spend,product_id,adset_name,campaign_name,date,account_id,colour,export_ts\n"
        "44,much,0012,A,Brand,2025-06-01,7,red,2025-06-02T01:00:00.000002Z\n",
        "google.csv": 'account_id,day,campaign,ad_group,item_id,cost,export_ts\n7,2025-06-01,"",B,NA,5,2025-06-02T01:00:00Z\n',
        "catalog.csv": "sku,account_id,google_item_id,meta_product_id,product_name\nS-1,7,NA,0012,\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    meta, google, catalog = ([str(p) for p in sorted(tmp_path.glob(f"{k}*.csv"))] for k in ("meta", "google", "catalog"))
    rows = {r["platform"]: r for r in load_csv_exports(spark, meta, google, catalog, str(tmp_path / "store")).collect()}
    assert len(rows) == 2 and {r["sku"] for r in rows.values()} == {"S-1"}
    kept = rows["Meta"]  # the later pull, whose spend is no number
    assert (kept["spend"], kept["clicks"], kept["revenue"], kept["export_ts"].microsecond) == (0.0, 0, 44.0, 2)
    assert (kept["platform_product_id"], kept["product_name"], rows["Google"]["campaign"]) == ("0012", "", None)
    assert spark.read.parquet(str(tmp_path / "store/load-*/quarantine")).count() == 1


def test_catalog_csv_keeps_text(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text(
        "account_id,sku,product_name,meta_product_id,google_item_id\n"
        "7,SKU-1,Tee,\tFB-1 ,NA\n"
        "7,SKU-2,Sock,,   \n"
    )
    cat = read_catalog_csv(spark, str(path))
    rows = {r["sku"]: r for r in cat.collect()}
    assert rows["SKU-1"]["google_item_id"] == "NA"
    assert rows["SKU-2"]["meta_product_id"] == ""
    xwalk = sorted((r["platform"], r["platform_product_id"]) for r in identity.build_crosswalk(cat).collect())
    assert xwalk == [("Google", "NA"), ("Meta", "FB-1")]


def test_filter_scope(spark):
    df = spark.createDataFrame([("Meta", "a"), ("Google", "a"), ("Meta", "b")], "platform string, sku string")
    assert features.filter_scope(df).count() == 3
    assert features.filter_scope(df, "All", "All").count() == 3
    assert features.filter_scope(df, "Meta").count() == 2
    assert features.filter_scope(df, "Meta", "b").count() == 1


def test_reconcile_duplicates_and_strict_mode(spark):
    import pytest

    # Made-up catalog: one Meta ID under two SKUs, one tab-padded ID, one blank ID.
    catalog = spark.createDataFrame(
        [(1, "A", "a", "FB-1", None), (1, "B", "b", "FB-1", "  "), (1, "C", "c", "\tFB-3 ", "G-3")],
        "account_id bigint, sku string, product_name string, meta_product_id string, google_item_id string",
    )
    facts = spark.createDataFrame(
        [(1, "Meta", "FB-1", 10.0), (1, "Meta", "FB-3", 5.0), (1, "Meta", "FB-3 ", 2.0), (1, "Google", None, 1.0)],
        "account_id bigint, platform string, platform_product_id string, spend double",
    )
    xwalk = identity.build_crosswalk(catalog)
    assert xwalk.count() == 4
    rec = identity.reconcile_skus(facts, xwalk).collect()
    by_id = {}
    for r in rec:
        by_id.setdefault(r["platform_product_id"], []).append(r)
    assert sorted(r["sku"] for r in by_id["FB-1"]) == ["A", "B"]
    assert by_id["FB-3"][0]["sku"] == "C"
    assert by_id["FB-3 "][0]["match_status"] == "unmatched_no_crosswalk"
    assert by_id[None][0]["match_status"] == "unmatched_no_crosswalk"
    with pytest.raises(ValueError):
        identity.reconcile_skus(facts, xwalk, strict=True)
