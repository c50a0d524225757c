"""Streams that keep state: sessions and credited orders, in several runs, against plain loops."""

from __future__ import annotations

import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from spendlens.sources.tables import read_table
from spendlens.streaming.conversions import stream_conversion_match
from tests.conftest import data_dir


def test_conversion_match(spark, tmp_path):
    visits, orders = (read_table(spark, data_dir("odd"), n) for n in ("ad_visits", "shop_orders"))
    # Two deliveries in order of arrival; some rows of the second one are weeks older than the last of the first.
    for k in range(2):
        for rows, key, name in ((visits, "visit_id", "visits"), (orders, "version_id", "orders")):
            middle = rows.approxQuantile(key, [0.5], 0.0)[0]
            rows.where((F.col(key) > middle) == bool(k)).coalesce(1).write.parquet(f"{tmp_path}/{name}/{k}")
        found = stream_conversion_match(spark, f"{tmp_path}/visits/*", f"{tmp_path}/orders/*", f"{tmp_path}/store", complete=k == 1)
    of = defaultdict(list)
    for v in visits.collect():
        of[v.account_id, v.visitor_id].append(v)
    week, expected = datetime.timedelta(days=7), {}
    for o in orders.collect():
        led = [v for v in of[o.account_id, o.visitor_id] if o.visitor_id is not None and v.visited_at <= o.ordered_at <= v.visited_at + week]
        v = max(led, key=lambda v: (v.visited_at, v.visit_id), default=None)
        stage = v and ("retargeting" if v.campaign and ("retarget" in v.campaign.lower() or "remarket" in v.campaign.lower()) else "prospecting")
        expected[o.version_id] = (o.order_id, o.account_id, *((v.visit_id, v.visited_at, v.platform, v.campaign, stage) if v else (None,) * 5))
    rows = found.collect()
    assert len(rows) == len(expected) and any(e[2] for e in expected.values())
    assert {r.version_id: tuple(r)[1:] for r in rows} == expected


def test_small_files_share_a_batch(spark, tmp_path):
    for name in ("ad_visits", "shop_orders"):
        read_table(spark, data_dir("sf0.001"), name).repartition(6).write.parquet(f"{tmp_path}/{name}")
    found = stream_conversion_match(spark, f"{tmp_path}/ad_visits", f"{tmp_path}/shop_orders", f"{tmp_path}/store")
    assert found.count() == read_table(spark, data_dir("sf0.001"), "shop_orders").count()
    batches = [p for p in (tmp_path / "store/checkpoint/commits").iterdir() if p.name.isdigit()]
    assert len(batches) <= 4  # the input, the closing rows, and what the watermark lets go after each
