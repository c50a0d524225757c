"""Archives read back, the range coder, and close vectors, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.llm import cover_tree, range_coder
from spendlens.llm.warc import read_ranges, read_records, write_archives


def test_archives_round_trip(spark):
    long = "<p>page</p>\r\n\r\n" * 20
    pages = [(1, "http://a/ b", "short"), (2, None, long), (3, "u", long), (4, "u\r\nX: y", None), (5, "u", "short"), (6, "é", long + "é")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(2)
    folder, index = write_archives(table)
    got = {r.page_id: r for r in read_records(folder, index).collect()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 2}
    for i, _, html in pages:
        assert i == 3 or bytes(got[i].payload) == (html or "").encode()
    assert [r.page_id for r in read_records(folder, index.where("page_id = 6")).collect()] == [6]
    assert write_archives(table.limit(0))[1].count() == 0


def test_ranges_are_joined():
    assert [r[:2] for r in read_ranges([(0, 10), (10, 5), (10**6, 5)])] == [(0, 15), (10**6, 10**6 + 5)]


@pytest.mark.parametrize("count", [1, 4096, 4097, 9000])
@pytest.mark.parametrize("kinds", [1, 3, 50_000])
def test_range_coder_round_trip(count, kinds):
    ids = np.random.default_rng(count).integers(0, kinds, count)
    tables = range_coder.frequencies(ids)
    blocks = range_coder.encode(ids, *tables)
    sizes = np.minimum(range_coder.BLOCK_IDS, count - np.arange(len(blocks)) * range_coder.BLOCK_IDS)
    assert (range_coder.decode(blocks, sizes, *tables) == ids).all()
    assert (range_coder.decode(blocks[-1:], sizes[-1:], *tables) == ids[-sizes[-1] :]).all()


def test_close_vectors(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 40)  # so that blocks are compared with one another
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 8))
    vectors = [centres[i % 12] + draw.standard_normal(8) * 0.12 for i in range(150)]
    data = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)] + [(200 + i, data, 0) for i, data in enumerate([None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8])]
    data += [(300, [float(x) for x in vectors[0]], 0), (301, [float(x) for x in vectors[0]], None)]
    table = spark.createDataFrame([(*r, 1) for r in data], "vec_id long, embedding array<double>, label int, copies int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, k in data if i < 200 or i == 300}
    label = {r[0]: r[2] for r in data}
    near = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98] for i in unit}
    group = {r[0]: r[0] for r in data}
    for _ in range(len(unit)):
        for i, others in near.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cover_tree.near_vectors(table).collect()}
    assert got == {i: (len(near.get(i, ())), group[i], group[i] == i) for i in group}
    assert sum(map(len, near.values())) > 50
