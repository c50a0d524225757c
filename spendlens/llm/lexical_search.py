"""Rank documents for queries by their shared terms, with exact integer scores.

A document is a vector of impacts, one for each term: how much the term's frequency counts in a
text of that length.  A query's score is the product of both vectors, weighted by the terms' rarity.
Each task orders its vectors by length and cuts them into buckets.  For a query:

1. By the Cauchy-Schwarz inequality, no score in a bucket exceeds the product of the query's length
   and the bucket's greatest length.  Once that is below the best scores found so far, the bucket and
   all shorter ones are skipped.
2. In other buckets, only documents with one of the query's heaviest coordinates can reach those scores.
   What they have there and the length of the rest give each one's own bound.
3. The documents left are scored exactly in integers.

Queries are taken in blocks of bounded size, so that a task holds a bounded vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.store import checkpoint
from spendlens.llm.text import portions

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents in a bucket, and coordinates that a task holds at a time.
BUCKET, HELD = 1024, 2_000_000
#: Characters of the queries in a block, about.
BLOCK_CHARS = 4_000_000
#: The best documents of a query are first found in so many groups, then among these.
GROUPS = 64
#: Room for the rounding of bounds, which are computed in doubles.
SLACK = 1 + 1e-9


def terms(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split() if text else []


def lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def count_terms(vocabulary: dict[bytes, int]):
    """Replace each text by its number of terms and the frequencies of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            total, found = [], []
            for text in batch["text"].to_pylist():
                own = terms(text)
                total.append(len(own))
                found.append(Counter(filter(None, map(vocabulary.get, own))))  # numbers start at 1
            sizes = [len(f) for f in found]
            term, count = (np.fromiter((x for f in found for x in part(f)), np.int64, sum(sizes)) for part in (dict.keys, dict.values))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n": pa.array(total, pa.int64()), "terms": lists(term, sizes), "counts": lists(count, sizes)}
            )

    return run


class Best:
    """The highest scores of one query so far, equal ones by ascending id."""

    def __init__(self, top: int) -> None:
        self.top, self.score, self.doc = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must reach to be listed."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.append(self.score, score), np.append(self.doc, doc)
        order = np.lexsort((doc, -score))[: self.top]
        self.score, self.doc = score[order], doc[order]


def search_bucket(doc: np.ndarray, length: np.ndarray, first: np.ndarray, term: np.ndarray, impact: np.ndarray, weight: np.ndarray, queries: list, best: list[Best]) -> None:
    """Offer a bucket's documents to the queries that its longest vector can still serve.

    ``doc`` are ids in order of ``length``, longest first; document i has the coordinates from
    ``first[i]`` up to ``first[i + 1]``.  A query is its terms, heaviest coordinate first, their
    repeats, its coordinates, and the length of what is left from each of them on.
    """
    row = np.repeat(np.arange(len(doc)), np.diff(first))
    order = np.argsort(term, kind="stable")
    column, by_row = term[order], row[order]
    value = np.sqrt(weight[column]) * impact[order]
    factor = np.zeros(len(weight), np.int64)
    for (own, repeats, coordinate, rest), found in zip(queries, best, strict=True):
        least = found.least
        if rest[0] * length[0] * SLACK < least:
            continue
        # The fewest heavy coordinates without which no document here can be listed.
        focus = int(np.argmax(rest * length[0] * SLACK < least))
        spans = zip(np.searchsorted(column, own[:focus]), np.searchsorted(column, own[:focus], side="right"), coordinate[:focus], strict=True)
        known, used = np.zeros(len(doc)), np.zeros(len(doc))
        for a, b, heavy in spans:
            known[by_row[a:b]] += heavy * value[a:b]
            used[by_row[a:b]] += value[a:b] ** 2
        bound = known + rest[focus] * np.sqrt(np.maximum(length**2 * SLACK - used, 0))
        left = np.flatnonzero((known > 0) & (bound * SLACK >= least))
        if not len(left):
            continue
        factor[own] = repeats * weight[own]
        size = first[left + 1] - first[left]
        at = np.arange(size.sum()) + np.repeat(first[left] - np.cumsum(size) + size, size)
        score = np.add.reduceat(factor[term[at]] * impact[at], np.cumsum(size) - size)
        factor[own] = 0
        found.add(score[score >= least], doc[left][score >= least])


def find_best(queries: list[tuple[int | None, np.ndarray, np.ndarray]], weight: np.ndarray, documents: int, all_terms: int, top: int):
    """Each task's best documents for every query: ``item_id``, ``doc_id``, ``score``."""
    # Rarity is split evenly between both vectors, which makes common terms short in either.
    root = np.sqrt(weight)
    vectors = []
    for _, own, repeats in queries:
        order = np.argsort(-repeats * root[own], kind="stable")
        own, repeats = own[order], repeats[order]
        heavy = repeats * root[own]
        rest = np.sqrt(np.append(np.cumsum((heavy**2)[::-1])[::-1], 0))
        vectors.append((own, repeats, heavy, rest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        held: list[pa.RecordBatch] = []

        def search() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            # Documents without an id come last among equals.
            doc = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            n = rows["n"].to_numpy()
            size = rows["terms"].combine_chunks().value_lengths().to_numpy()
            term = rows["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
            count = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            longer = 75 + (25 * n * documents) // all_terms
            impact = (1_000_000_000 * count) // (1000 * count + 12 * np.repeat(longer, size))
            row = np.repeat(np.arange(len(doc)), size)
            length = np.sqrt(np.bincount(row, weight[term] * impact.astype(float) ** 2, len(doc)))
            order = np.argsort(-length, kind="stable")
            order = order[length[order] > 0]
            start = np.cumsum(size) - size
            for a in range(0, len(order), BUCKET):
                part = order[a : a + BUCKET]
                first = np.append(0, np.cumsum(size[part]))
                at = np.arange(first[-1]) + np.repeat(start[part] - first[:-1], size[part])
                search_bucket(doc[part], length[part], first, term[at], impact[at], weight, vectors, best)

        coordinates = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                held.append(batch.slice(at, 4096))
                coordinates += len(held[-1]["terms"].flatten())
                if coordinates >= HELD:
                    search()
                    coordinates = 0
        if held:
            search()
        for (item, _, _), found in zip(queries, best, strict=True):
            doc = pa.array(found.doc, pa.int64(), mask=found.doc == np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(doc), pa.int64()), "doc_id": doc, "score": found.score})

    return run


def search_block(texts: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents of each task for one block of queries."""
    counts = [(row.item_id, Counter(terms(row.text))) for row in items]
    vocabulary = {t: k for k, t in enumerate(sorted({t for _, c in counts for t in c}), 1)}
    vectors = checkpoint(texts.mapInArrow(count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"))
    documents, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(vocabulary) + 1, np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = [
        (item, np.array([vocabulary[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for item, c in counts if c
    ]
    return vectors.mapInArrow(find_best(queries, weight, documents, all_terms or 1, top), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores come by
    ascending ``doc_id``.  Null and blank texts have no terms: such a document is never listed, such an
    item lists nothing.  Repeated documents are each listed, those without an id last among equals.
    Items that share an id are one item, with the first of their texts in alphabetical order.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")).where("text is not null")
    asked = checkpoint(asked)
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        found.append(search_block(texts, part, top))
    rows = reduce(DataFrame.unionByName, found).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item_id", "group"], ["item_id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select("item_id", "rank", "doc_id", "score")
