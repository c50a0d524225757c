"""Find all pairs of close embeddings with cover trees.

Vectors are scaled to length 1, so a cosine bound is a distance bound.  A cover
tree nests them in balls whose radii halve from level to level.  Two trees are
traversed together: a pair of balls whose centres are further apart than both
covering radii and the bound can't hold a close pair and is dropped whole.  What
remains is compared exactly, in double precision.

Vectors are compared within a label only.  Equal vectors are compared once.  A
label with many different vectors is cut into blocks; each pair of blocks is
one task, which returns counts and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.store import checkpoint

#: Different vectors in a block.
BLOCK = 1024
#: Balls with fewer vectors aren't split further.
LEAF = 16
#: Room for rounding in distance bounds; candidates are compared exactly.
SLACK = 1e-6


class Ball:
    """A node of the cover tree: its centre and members (rows of the vectors), radius and parts."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray, level: float) -> None:
        self.centre, self.members = members[0], members
        far = distances(vectors[members], vectors[members[:1]])[:, 0]
        self.radius, self.parts = float(far.max()), []
        if len(members) <= LEAF or self.radius <= SLACK:
            return
        while self.radius <= level / 2:
            level /= 2
        # Centres of the next level: the own one, then any vector that none of them covers.
        left = members
        while len(left):
            near = distances(vectors[left], vectors[left[:1]])[:, 0] <= level / 2
            near[0] = True
            self.parts.append(Ball(vectors, left[near], level / 2))
            left = left[~near]
        self.centres = np.array([p.centre for p in self.parts])
        self.radii = np.array([p.radius for p in self.parts])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between rows of length 1."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def close_pairs(a: Ball, b: Ball, vectors: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all pairs of a member of ``a`` and one of ``b`` with at least this cosine."""
    bound, todo = np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK, [(a, b)]
    while todo:
        a, b = todo.pop()
        if not a.parts and not b.parts:
            i, j = np.nonzero(vectors[a.members] @ vectors[b.members].T >= cosine)
            yield a.members[i], b.members[j]
            continue
        rows, row_radii = (a.centres, a.radii) if a.parts else ([a.centre], np.array([a.radius]))
        columns, column_radii = (b.centres, b.radii) if b.parts else ([b.centre], np.array([b.radius]))
        apart = distances(vectors[rows], vectors[columns])
        near = apart <= row_radii[:, None] + column_radii[None, :] + bound
        todo += [((a.parts or [a])[i], (b.parts or [b])[j]) for i, j in np.argwhere(near)]


def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes, and a digest; null for vectors without a direction."""
    for batch in batches:
        units = []
        for vector in batch["embedding"].to_pylist():
            v = np.array(vector if vector else [np.nan], np.float64)
            top = np.abs(v).max()
            v = v / top if 0 < top < np.inf else np.full(1, np.nan)  # keeps squares of extreme values finite
            units.append((v / np.linalg.norm(v)).tobytes() if np.isfinite(v).all() else None)
        keys = [u and hashlib.blake2b(u, digest_size=16).digest() for u in units]
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], pa.array([u and len(u) for u in units], pa.int64()), pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
            ["vec_id", "label", "width", "key", "unit"],
        )


def compare(cosine: float):
    """Links between two blocks, or within one: for each vector its number of linked rows and a link."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, own = rows["vec_id"].to_numpy(), rows["own"].to_numpy()
        vectors = np.stack([np.frombuffer(u, np.float64) for u in rows["unit"].to_pylist()])
        copies, sides = rows["copies"].to_numpy(), [np.flatnonzero(own == k) for k in np.unique(own)]
        alone = rows["low"][0] == rows["high"][0]
        if not alone and len(sides) < 2:
            return pa.table({"vec_id": ids[:0], "links": copies[:0], "other": ids[:0]})
        trees = [Ball(vectors, side, 2.0) for side in sides]
        count, lowest = np.zeros(len(ids), np.int64), np.arange(len(ids))
        pairs = [np.stack(p) for p in close_pairs(trees[0], trees[-1], vectors, cosine)]
        i, j = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
        if not alone:
            i, j = np.append(i, j), np.append(j, i)
        i, j = i[i != j], j[i != j]
        np.add.at(count, i, copies[j])
        before = None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
        hit = count > 0
        return pa.table({"vec_id": ids[hit], "links": count[hit], "other": ids[lowest[hit]]})

    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """How many vectors of the same label lie within a cosine of each vector, and its group.

    ``embeddings`` needs ``vec_id`` (unique, not null), ``embedding`` (array of
    numbers) and ``label``; other columns are ignored.  Returns ``vec_id``,
    ``n_links``, ``component_id`` (the smallest ``vec_id`` that links lead to) and
    ``kept`` (it is that one).  A null label and a vector that is null, empty, zero, or
    has null or non-finite parts link with nothing; vectors of unequal length don't link.
    """
    spec = "vec_id long, label string, width long, key binary, unit binary"
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    points = checkpoint(rows.mapInArrow(scaled, spec))
    same = ["label", "width", "key"]
    firsts = (
        points.where("label is not null and key is not null")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    firsts = checkpoint(firsts)
    blocks = firsts.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    tasks = (
        firsts.join(blocks, ["label", "width"])
        .join(points.select("vec_id", "unit"), "vec_id")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("label", "width", "low", "high", "own", "vec_id", "copies", "unit")
    )
    found = tasks.groupBy("label", "width", "low", "high").applyInArrow(compare(cosine), "vec_id long, links long, other long")
    found = checkpoint(found)
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    facts = (
        firsts.join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    return points.join(facts, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
