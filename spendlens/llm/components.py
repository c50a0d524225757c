"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.store import stored


#: A vertex's links are dealt to so many tasks when they are joined with its smallest neighbour.
SALTS = 8


def _with_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Add to each link the smallest neighbour ``m`` of its end ``a``."""
    salted = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # Merged, since the stored size doesn't show how large the copies are that a broadcast would send.
    return links.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS))).join(salted.hint("merge"), ["a", "salt"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of ``edges`` (``a``, ``b``: long) can reach.

    Alternates two steps until nothing changes: every vertex links its larger
    neighbours, then its smaller ones, to the smallest neighbour it has.  Each
    step sends at most one row per edge, and a vertex with very many edges is
    first reduced to its smallest neighbour.  Edges are stored after each
    round.  Returns ``vertex`` and ``component``, for vertices with an edge
    to another vertex only; edges with a null end and loops say nothing.
    """
    links = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b"))
        .distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a"), F.least("a", "m").alias("m"))
        up = _with_lowest(both, lowest).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        down = _with_lowest(up, lowest).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(down.unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
