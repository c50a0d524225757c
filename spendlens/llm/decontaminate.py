"""Find documents that hold benchmark items, also with other numbers, names or units.

Every word becomes a template word: numbers, names (capitalised words) and
units turn into typed placeholders.  A second form of each word is just lower-cased, so that a
copy in another case is found too.  Windows of either form are hash-joined between
benchmark and documents.  Matches on the same diagonal (document position
less item position) form an aligned passage.  Its windows count if they are unchanged or their slots
are filled consistently, that is if each value of the item always became the same value.
Windows of mostly placeholders say nothing by themselves.  Where they leave a gap, one longer
window reaches from the last window before it to the first one after it.

A bitmap of fixed size holds the benchmark's window hashes, so that documents send
only windows that may match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spendlens.llm.store import checkpoint
from spendlens.llm.text import portions, room, span_hashes

WIDTH = 5
#: A document is contaminated if it holds this share of an item's windows, or so many of its words in a row.
OVERLAP, RUN_WORDS = 0.8, 13
#: Least number of ordinary words in a window; placeholders alone say nothing.
SOLID = 3
BITMAP_BITS = 22
#: Up to so many benchmark windows (about 100 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_WINDOWS = 200_000
#: Words whose template form a task remembers.
REMEMBERED = 400_000

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…–—"
NUMERIC = re.compile(r"[0-9][0-9.,:/]*(?:st|nd|rd|th|k|m|km|kg|cm|mm|g|h|s)?", re.IGNORECASE)
#: Units of length, mass, time, speed, volume and money.
UNITS = frozenset(
    "km cm mm kg mg lb lbs oz ft mph kph miles mile meters metres meter metre feet inches inch yards "
    "grams gram kilograms pounds pound ounces tons hours hour minutes minute seconds second days day weeks "
    "week months month years year litres liters litre liter gallons gallon percent degrees dollars dollar "
    "euros euro cents cent".split()
)


class Template(dict):
    """Each word's hash in lower case, its last two bits being the placeholder (0: none); remembers the words it has seen."""

    def __missing__(self, word: str) -> int:
        core = word.strip(MARKS)
        if NUMERIC.fullmatch(core):
            kind = int(NUMBER)
        elif core[:1].isupper() and core[1:].islower():
            kind = int(NAME)
        elif core.lower() in UNITS:
            kind = int(UNIT)
        else:
            kind = 0
        form = xxh3_64_intdigest(core.lower()) & ~3 | 4 | kind
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = form
        return form


WINDOWS = "id long, at long, until long, key long, slots array<string>, counts boolean, n long"


def word_windows(wanted: np.ndarray | None = None):
    """Map (id, text) rows to their windows in both forms, only those whose hash is set in ``wanted`` if given.

    A window holds the words from ``at`` up to ``until``, ``slots`` are the words behind its
    placeholders (none in the lower-cased form).  ``n`` positions count for the overlap: those with
    enough ordinary words or, in a text that has none of these, all.
    A text shorter than ``WIDTH`` words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = Template()
        for batch in portions(batches):
            texts = [(t or "").split() for t in batch["text"].to_pylist()]
            first = np.append(0, np.cumsum([len(w) for w in texts], dtype=np.int64))
            words = [w for t in texts for w in t]
            form = np.fromiter((forms[w] for w in words), np.uint64, len(words))
            kind = form & np.uint64(3)
            lower = form - kind
            ordinary = np.append(0, np.cumsum(kind == 0))
            every = np.flatnonzero(room(first) >= WIDTH)
            owner = np.searchsorted(first, every, "right") - 1
            known = ordinary[every + WIDTH] - ordinary[every]
            solid, filled = known >= SOLID, known < WIDTH
            n = np.bincount(owner[solid], minlength=len(texts))
            bare = n == 0
            n = np.where(bare, np.bincount(owner, minlength=len(texts)), n)
            starts, of = every[solid], owner[solid]
            gap = np.flatnonzero((np.diff(starts) > WIDTH) & (np.diff(of) == 0))
            ends = np.concatenate([starts + WIDTH, starts[gap + 1] + WIDTH, every[filled] + WIDTH])
            counts = np.concatenate([np.ones(len(starts), bool), np.zeros(len(gap), bool), (solid | bare[owner])[filled]])
            templates = len(starts) + len(gap)
            starts, owner = np.concatenate([starts, starts[gap], every[filled]]), np.concatenate([of, of[gap], owner[filled]])
            keys = np.append(
                span_hashes(np.where(kind > 0, kind, lower), starts[:templates], ends[:templates]),
                span_hashes(lower, starts[templates:], ends[templates:]),
            )
            slotted = np.arange(len(starts)) < templates
            if wanted is not None:
                low = (keys & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
                hit = (wanted[low >> 3] >> (low & 7)) & 1 > 0
                starts, ends, owner, keys, counts, slotted = (x[hit] for x in (starts, ends, owner, keys, counts, slotted))
            slots = [
                [words[k].strip(MARKS) for k in range(a, b) if kind[k]] if has else []
                for a, b, has in zip(starts, ends, slotted, strict=True)
            ]
            columns = {
                "id": batch["id"].take(pa.array(owner)),
                "at": pa.array(starts - first[owner]),
                "until": pa.array(ends - first[owner]),
                "key": pa.array(keys.view(np.int64)),
                "slots": pa.array(slots, pa.list_(pa.string())),
                "counts": pa.array(counts),
                "n": pa.array(n[owner]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each value of the keys' low bits: half a megabyte, however many keys there are."""
    low = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    bits = keys.groupBy(F.shiftright(low, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(31).cast("int"))).alias("bits")
    )
    out = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    for row in bits.collect():
        out[row.word] = row.bits
    return out.astype("<u4").view(np.uint8)


def longest_run(spans: Column) -> Column:
    """Most words in a row that an array of (at, until) covers without a gap."""

    def extend(run: Column, span: Column) -> Column:
        begin = F.when(span["at"] <= run["until"], run["begin"]).otherwise(span["at"])
        until = F.greatest(run["until"], span["until"])
        return F.struct(begin.alias("begin"), until.alias("until"), F.greatest(run["most"], until - begin).alias("most"))

    none = F.struct(*(F.lit(0).cast("long").alias(k) for k in ("begin", "until", "most")))
    return F.aggregate(F.array_sort(spans), none, extend, lambda run: run["most"])


def refilled(fills: Column) -> Column:
    """The item's values that became several values, from the different (item_slots, slots) pairs of a passage."""
    values = F.transform(F.array_sort(fills), lambda f: f["item_slots"])
    pairs = F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), lambda a, b: F.when(a == b, a))
    return F.array_compact(pairs)


def void_values(fills: Column) -> Column:
    """The item's values whose windows don't count unless they are unchanged.

    Two quantities may be equal by chance, so a value that became several ones spoils only the
    windows that hold it.  A name stands for the same thing each time: if it became two others,
    the passage tells of something else, and no window with other values counts.
    """
    renamed = F.filter(fills, lambda f: f["item_slots"].rlike(r"^\p{Lu}\P{Lu}") & (f["item_slots"] != f["slots"]))
    return F.when(F.size(refilled(renamed)) > 0, F.transform(fills, lambda f: f["item_slots"])).otherwise(refilled(fills))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, in any case or with other values in its slots.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored.  Returns one row for each document and item found:
    ``doc_id``, ``item_id``, ``overlap`` (share of the item's windows) and ``run_words``
    (words of its longest aligned passage).  Null texts and texts shorter than a
    window match nothing; items of mostly placeholders match only with the same values.
    Items that repeat are each reported.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id is not null")
    items = checkpoint(items.mapInArrow(word_windows(), WINDOWS))
    span = F.struct("at", "until").alias("span")
    known = items.select("key", F.col("id").alias("item_id"), F.col("at").alias("item_at"), span, F.col("slots").alias("item_slots"), "counts", "n")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sent = texts.mapInArrow(word_windows(bitmap(items)), WINDOWS).drop("until", "counts", "n")
    matches = sent.join(F.broadcast(known) if known.count() <= BROADCAST_WINDOWS else known, "key")
    passages = (
        matches.withColumn("fills", F.arrays_zip("item_slots", "slots"))
        .groupBy(F.col("id").alias("doc_id"), "item_id", "n", (F.col("at") - F.col("item_at")).alias("diagonal"))
        .agg(
            F.collect_set(F.struct("span", "counts", "item_slots")).alias("windows"),
            F.array_distinct(F.flatten(F.collect_set("fills"))).alias("fills"),
        )
    )
    void = F.col("void")
    valid = passages.withColumn("void", void_values(F.col("fills"))).withColumn(
        "windows", F.filter("windows", lambda w: (F.size(void) == 0) | ~F.arrays_overlap(w["item_slots"], void))
    )
    counted = F.array_distinct(F.transform(F.filter("windows", lambda w: w["counts"]), lambda w: w["span"]["at"]))
    # A phrase that the document repeats is found on several diagonals, but covers the same part of the item.
    share = F.least(F.lit(1.0), F.size(F.array_distinct(F.flatten(F.collect_set(counted)))) / F.first("n"))
    run = longest_run(F.transform("windows", lambda w: w["span"]))
    return (
        valid.groupBy("doc_id", "item_id")
        .agg(share.alias("overlap"), F.max(run).alias("run_words"))
        .where((F.col("overlap") >= OVERLAP) | (F.col("run_words") >= RUN_WORDS))
    )
