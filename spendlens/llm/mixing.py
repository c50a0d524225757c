"""Mix the sources of a corpus to target weights without sorting it.

Every document has a fixed place in its source: a 30-bit hash of its id.  A
source takes whole copies of everything as often as its target allows, and one
more copy of the documents whose place lies below a cut.  The cut is found in
histograms of words by source and place: the first level splits a source into
1024 buckets, the bucket in which the budget runs out is split again, and so
on.  A hot source is summed before it is shuffled, and a document is kept or
dropped by looking at that document alone, so reruns agree.  All of it is
built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlens.llm.store import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a place, and bits that each histogram level resolves.
PLACE_BITS, LEVEL_BITS = 30, 10
#: Up to so many sources their budgets (about 100 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 50_000


def place(doc_id: str | Column) -> Column:
    """The document's fixed place in its source, a long of ``PLACE_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - PLACE_BITS)


def measured(docs: DataFrame) -> DataFrame:
    """Id, source, place and number of words (null text: 0) of each document, stored once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return checkpoint(docs.select("doc_id", "source", place("doc_id").alias("place"), size.alias("size")))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share all words among the sources by weight, none getting over ``most`` times its own.

    Sources in code-point order, null last, take the weights in turn.  What a
    capped source can't use goes to the others by weight.  With sources in
    order of cap per unit of weight, the capped ones come first; the first
    that stays below its cap gives the share of a unit for all that follow.
    """
    totals = checkpoint(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumns({"unit": left / weights_left, "at": F.row_number().over(by_cap)})
    )
    unit = F.min_by("unit", F.when(F.col("unit") * F.col("weight") <= F.col("cap"), F.col("at"))).over(everyone)
    target = F.least("cap", F.coalesce(unit * F.col("weight"), "cap"))
    return shared.select("source", "source_size", target.alias("target"))


def join_source(docs: DataFrame, facts: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """Add the facts of each row's source, a null source being a source like any other."""
    facts = facts.withColumnRenamed("source", "of_source")
    return docs.join(F.broadcast(facts) if few else facts, docs["source"].eqNullSafe(facts["of_source"]), how).drop("of_source")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Per source: its size and target in words, ``repeats`` (copies of everything) and ``cut``.

    Documents with a place below ``cut`` are taken once more.  The cut is the
    bucket border nearest to the target at the last level, where a bucket
    rarely holds more than one document.
    """
    targets = source_targets(sizes, weights, most)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("repeats", repeats.cast("long")).withColumns(
        {"left": F.col("target") - F.col("repeats") * F.col("source_size"), "cut": F.lit(0).cast("long")}
    )
    plan = checkpoint(plan)
    few = plan.count() <= BROADCAST_SOURCES
    for shift in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # Only the bucket where the budget ran out is looked into; at first that is the whole source.
        inside = F.shiftright("place", shift + LEVEL_BITS) == F.shiftright("cut", shift + LEVEL_BITS)
        start = F.shiftleft(F.shiftright("place", shift), shift)
        buckets = (
            join_source(sizes, plan.select("source", "cut", "left"), few)
            .where(inside)
            .groupBy("source", "left", start.alias("start"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("start"))
        edge = (
            buckets.withColumn("upto", upto)
            .where("upto > left")
            .groupBy("source")
            .agg(F.min_by(F.struct("start", "words", "upto"), "start").alias("edge"))
        )
        before = F.col("edge.upto") - F.col("edge.words")
        # A source without words has no such bucket; its cut stays at 0.
        plan = join_source(plan, edge, few, "left")
        if shift:
            plan = plan.withColumns({"cut": F.coalesce("edge.start", "cut"), "left": F.col("left") - F.coalesce(before, F.lit(0))})
        else:
            nearer = (F.col("edge.upto") - F.col("left") < F.col("left") - before).cast("long")
            plan = plan.withColumn("cut", F.coalesce(F.col("edge.start") + nearer, "cut"))
        plan = checkpoint(plan.drop("edge"))
    return plan.drop("left")


def copies() -> Column:
    """How often the mix takes a document, from its ``place`` and its source's plan."""
    return F.col("repeats") + (F.col("place") < F.col("cut")).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``source``, ``size`` (words; 0 for a null or blank text),
    ``source_size``, ``target`` (words wanted of the source) and ``taken`` (words taken,
    repeats counted, at most ``most`` times the size).  Rows that repeat an
    id are taken together.  An empty table gives an empty result.
    """
    sizes = measured(docs)
    plan = mixing_plan(sizes, weights, most)
    few = plan.count() <= BROADCAST_SOURCES
    return join_source(sizes, plan, few).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, all columns unchanged."""
    plan = mixing_plan(measured(docs), weights, most)
    few = plan.count() <= BROADCAST_SOURCES
    # The document's own columns stay in one struct, where no name of the plan can clash with theirs.
    rows = docs.select(F.struct("*").alias("row")).withColumns({"source": F.col("row.source"), "place": place(F.col("row.doc_id"))})
    taken = join_source(rows, plan, few).select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int"))))
    return taken.select("row.*")
