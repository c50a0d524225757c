"""Group documents whose word n-gram sets overlap: an exact Jaccard self-join.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The overlap counts are products of the sparse document
by n-gram incidence matrix with itself, taken block by block, for documents
that can link at all:

1. Sizes bound the overlap.  Two sets that link differ in at most
   ``(|x| + |y|) (1 - t) / (1 + t)`` n-grams.  The n-gram hashes are cut into
   more ranges than that, so linked sets agree on whole ranges.  Each document
   sends one key per range; documents that share a key are joined by a chain, not
   by all pairs.  Documents without a common key cannot link.
2. The connected parts of that graph are small sets of look-alikes.  Equal sets are
   represented by their first document.  A part with many different texts is
   cut into blocks by size, and each pair of blocks whose sizes allow a link is compared.
3. Passages that many texts share can chain very different ones into one part, which grows with
   the data.  So the blocks of a large part first compare sketches, about a thirtieth of a
   set: two sets differ in at least as many n-grams as their sketches in bits.  Only
   documents that may still link stay together.
4. A task multiplies its blocks' incidence matrices, a slice of columns at a
   time, and compares the overlaps with the bound that the two sizes give.  It returns
   a spanning forest of the links, never all pairs.

Nothing is capped: every link between different texts counts towards the groups.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.store import checkpoint
from spendlens.llm.text import mix, plain, portions, window_hashes, word_hashes

#: Documents in a block, about; parts with no more are not cut.
BLOCK = 1024
#: Columns of the incidence matrix that are multiplied at a time.
COLUMNS = 4096
#: Two documents can share keys in several buckets; larger ones find such a link fewer times.
CHARS_PER_BUCKET = 24_000_000
#: Shingles are counted in so many counters, sent in parts.
SLOTS, COUNT_PARTS, SIGMAS = 1 << 20, 16, 5
#: Spare ranges, as a share of the most n-grams in which linked sets can differ.
SPARE = 0.1
#: Ways to cut a set into ranges that are tried before it gets the key of its whole size band.
CUTS = 10
#: Keys that a task gathers before it sends them.
HELD_KEYS = 2_000_000


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.  A-Z count as a-z.
    """
    words, first = word_hashes([plain(t).lower() for t in texts])
    keys = window_hashes(words, width)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            own = keys[a : b - width + 1]
        else:
            own = window_hashes(words[a:b], b - a) ^ np.uint64(b - a) if b > a else np.zeros(0, np.uint64)
        out.append(np.unique(own))
    return out


def ranges(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, number of ranges, fewest on which linked sets agree) for a set of this size.

    Band k holds sizes from ``(1/t)**k`` up to the next power.  A pair is
    compared in the larger set's band, so a set takes part in its own and the next.
    """
    t = percent / 100
    own = math.floor(math.log(size) / -math.log(t) + 1e-9) if t < 1 else size
    out = []
    for band in (own, own + 1):
        largest = math.ceil(t ** -(band + 1)) if t < 1 else size
        differ = int(2 * largest * (1 - t) / (1 + t) + 1e-9)
        count = differ + 1 + math.ceil(SPARE * differ)
        out.append((band, count, count - differ))
    return out


def range_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of which two sets that link, but differ, have at least one in common.

    Leaving the same shingles out of both sets can't make them differ more, so keys are
    built without those in a ``common`` slot: a passage that many documents
    share doesn't bring them together.  Only sets with so many empty ranges that linked ones
    might agree on those alone send more keys: of their whole content, then of other
    ways to cut it.  A set stops at the first way that leaves it few empty ranges; any set
    that it links to has a key in common there, or had one before.
    """
    out = []
    rare = shingles[~common[slots(shingles)]]
    for band, count, agree in ranges(len(shingles), percent):
        for turn in range(CUTS):
            content = rare if turn == 0 else shingles if turn == 1 else np.sort(mix(shingles ^ np.uint64(turn)))
            part = (content >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
            if len(starts):
                salt = mix(part[starts] + (np.uint64(2 * band + turn + 1) << np.uint64(40)))
                out.append(mix(np.add.reduceat(mix(content), starts) ^ salt))
            if count - len(starts) < agree:
                break
        else:
            out.append(mix(np.array([band], np.uint64)))  # the few sets left meet under one key
    return np.concatenate(out)


def slots(shingles: np.ndarray) -> np.ndarray:
    """The counter that each shingle shares with others."""
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def shingle_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // COUNT_PARTS, np.int64)
        for part in rows["digest"]:
            total += np.frombuffer(zlib.decompress(part.as_py()), np.uint32)
        return pa.table({"doc_id": rows["doc_id"][:1], "digest": [total.tobytes()]})

    sums = parts.select("doc_id", "digest").groupBy("doc_id").applyInArrow(add, "doc_id long, digest binary")
    total = np.zeros((COUNT_PARTS, SLOTS // COUNT_PARTS), np.int64)
    for row in sums.collect():
        total[row.doc_id] = np.frombuffer(row.digest, np.int64)
    return total.reshape(-1)


def common_slots(parts: DataFrame) -> np.ndarray:
    """Counters that exceed the mean by more than chance: they hold a common shingle."""
    counts = shingle_counts(parts)
    typical = np.median(counts)
    return counts > typical + max(20, SIGMAS * math.sqrt(typical))


def joined(links: np.ndarray) -> np.ndarray:
    """One link for each id that the links join to a smaller one: (id, smallest of its part)."""
    ids, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(links.shape).T
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
    own = label != np.arange(len(ids))
    return np.stack([ids[own], ids[label[own]]], axis=1)


def chained(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the smallest id of each, and (id, smallest id) links of the others."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    head = ids[new]
    links = np.stack([ids, head[np.cumsum(new) - 1]], axis=1)[~new]
    return keys[new], head, joined(links[links[:, 0] != links[:, 1]])


LINKS = "bucket long, keys binary, ids binary, a long, b long"


def send_keys(width: int, percent: int, buckets: int, common: np.ndarray):
    """Map documents to the range keys, one row for each bucket of keys, and links found on the way."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in chain(portions(batches), [None]):
            if batch is not None:
                sets = shingle_sets(batch["text"].to_pylist(), width)
                own = [range_keys(s, percent, common) if len(s) else s for s in sets]
                held.append((np.concatenate(own), np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in own])))
                if sum(len(k) for k, _ in held) < HELD_KEYS:
                    continue
            if not held:
                break
            # However many documents share a key here, it is sent once.
            keys, head, links = chained(*map(np.concatenate, zip(*held, strict=True)))
            held = []
            bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            keys, head, bucket = keys[order], head[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            if len(keys):
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": bucket[np.append(0, cuts)],
                        "keys": [k.tobytes() for k in np.split(keys, cuts)],
                        "ids": [i.tobytes() for i in np.split(head, cuts)],
                        "a": pa.nulls(len(cuts) + 1, pa.int64()),
                        "b": pa.nulls(len(cuts) + 1, pa.int64()),
                    }
                )
            yield link_rows(links)

    return run


def link_rows(links: np.ndarray) -> pa.RecordBatch:
    """Rows that carry links alone; their own bucket spreads them."""
    none = pa.nulls(len(links), pa.binary())
    return pa.RecordBatch.from_pydict({"bucket": links[:, 0], "keys": none, "ids": none, "a": links[:, 0], "b": links[:, 1]})


def meet(rows: pa.Table) -> pa.Table:
    """Link the documents of one bucket that share a key; pass on the links found before."""
    sent = rows.filter(rows["keys"].is_valid())
    keys = np.frombuffer(b"".join(sent["keys"].to_pylist()), np.uint64)
    ids = np.frombuffer(b"".join(sent["ids"].to_pylist()), np.int64)
    links = chained(keys, ids)[2]
    known = rows.filter(rows["a"].is_valid())
    links = joined(np.concatenate([links, np.stack([known["a"].to_numpy(), known["b"].to_numpy()], axis=1)]))
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def sketch(shingles: np.ndarray) -> bytes:
    """For each of at least twice as many slots as there are shingles, whether an odd number falls into it.

    A shingle that only one of two sets holds changes one bit, so sketches never differ in
    more bits than the sets in shingles.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits(np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def describe(width: int):
    """Size, 128-bit digest and sketch of each document's shingle set; last, without a size, the task's counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in portions(batches):
            sets = shingle_sets(batch["text"].to_pylist(), width)
            counts += np.bincount(slots(np.concatenate(sets)), minlength=SLOTS)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "sketch": [sketch(s) for s in sets],
                }
            )
        parts = [zlib.compress(p.astype(np.uint32).tobytes(), 1) for p in np.split(counts, COUNT_PARTS)]
        none = {"n_shingles": pa.nulls(COUNT_PARTS, pa.int64()), "digest": parts, "sketch": pa.nulls(COUNT_PARTS, pa.binary())}
        yield pa.RecordBatch.from_pydict({"doc_id": range(COUNT_PARTS)} | none)

    return run


def incidence(width: int):
    """Replace each text by its shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), width)]
            yield batch.drop_columns("text").append_column("content", pa.array(sets, pa.binary()))

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Pairwise intersection sizes: the incidence matrix times its transpose, by slices of columns."""
    total = np.zeros((len(sets), len(sets)), np.float32)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = count[column] > 1  # a column with one entry adds nothing off the diagonal
    row, column = row[keep], (np.cumsum(count > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        total += part @ part.T
    return total


def differing_bits(sketches: list[np.ndarray]) -> np.ndarray:
    """In how many bits each two sketches differ; longer ones are folded to the length of the shortest."""
    length = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, length), axis=0) for s in sketches])
    both = np.zeros((len(sketches), len(sketches)), np.float32)
    for at in range(0, length, COLUMNS // 8):
        part = np.unpackbits(folded[:, at : at + COLUMNS // 8], axis=1).astype(np.float32)
        both += part @ part.T
    ones = both.diagonal()
    return ones[:, None] + ones[None, :] - 2 * both


def forest(linked: np.ndarray) -> np.ndarray:
    """(row, root) for each row of a symmetric link matrix that is not its part's first row."""
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(linked)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(linked)).min(axis=1)
    own = np.arange(len(linked))
    return np.stack([own, label], axis=1)[label != own]


def linked_sets(shingles: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of shingles link."""
    both = overlaps([np.frombuffer(s, np.uint64) for s in shingles]).astype(np.float64)
    return 100 * both >= percent * (size[:, None] + size[None, :] - both)


def alike_sketches(sketches: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link, by their sketches: all that do, and few others."""
    differ = differing_bits([np.frombuffer(s, np.uint8) for s in sketches])
    return (100 + percent) * differ <= (100 - percent) * (size[:, None] + size[None, :])


def compare(linked, percent: int):
    """Find the links in each pair of blocks of a bin."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("pair", "ascending"), ("doc_id", "ascending")])
        group = rows["pair"].to_numpy()
        cuts = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
        ids, size, start, out = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy().astype(np.float64), 0, []
        for end in cuts:
            content = rows["content"].slice(start, end - start).to_pylist()
            out.append(ids[start:end][forest(linked(content, size[start:end], percent))])
            start = end
        links = np.concatenate(out)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def meetings(members: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs of blocks in which each document is compared with the others of its part.

    Sizes of sets that link differ by a factor of at most ``100 / percent``.  Parts that are too large for one
    block are cut into size bands of that width, so only neighbouring bands can link, and these into blocks
    of about ``size`` documents.
    """
    wide = math.log(100 / percent) * (1 + 1e-6)
    band = F.floor(F.ln("n_shingles") / wide) if percent < 100 else F.col("n_shingles")
    counts = members.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    band = F.when(F.col("n") > size, band).otherwise(0).cast("long").alias("band")
    placed = checkpoint(members.join(counts, "part").select("doc_id", "n_shingles", "part", band))
    blocks = placed.groupBy("part", "band").agg(F.ceil(F.count("*") / size).alias("blocks"))
    near = blocks.select("part", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("to"), F.struct("band", "blocks").alias("near"))
    near = near.withColumnRenamed("to", "band").groupBy("part", "band").agg(F.collect_list("near").alias("near"))
    block = lambda band, k: F.struct(band.alias("band"), k.cast("long").alias("k"))
    own = placed.join(blocks, ["part", "band"]).join(near, ["part", "band"]).withColumn("own", block(F.col("band"), F.pmod(F.xxhash64("doc_id"), "blocks")))
    every = F.flatten(F.transform("near", lambda n: F.transform(F.sequence(F.lit(0).cast("long"), n["blocks"] - 1), lambda k: block(n["band"], k))))
    others = F.filter(every, lambda b: b != F.col("own"))
    met = F.when(F.size(others) > 0, others).otherwise(F.array("own"))
    return checkpoint(own.select("doc_id", "n_shingles", F.transform(met, lambda b: F.xxhash64("part", F.least("own", b), F.greatest("own", b))).alias("pairs")))


def links_between(content: DataFrame, members: DataFrame, size: int, linked, percent: int) -> DataFrame:
    """Groups that ``linked`` finds among the ``content`` of members that meet: ``vertex`` and ``component``."""
    bins = 1 + (members.agg(F.sum(F.size("pairs"))).first()[0] or 0) // size
    pairs = content.select("doc_id", "n_shingles", F.explode("pairs").alias("pair"), "content").withColumn("bin", F.pmod("pair", F.lit(bins)))
    return connected_components(pairs.groupBy("bin").applyInArrow(compare(linked, percent), "a long, b long"))


def narrowed(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Split parts of more than a block into those documents whose sketches allow a link."""
    counts = members.groupBy("part").agg(F.count("*").alias("n"))
    members = checkpoint(members.join(counts, "part"))
    large, small = (members.where(size).drop("n") for size in (F.col("n") > BLOCK, F.col("n") <= BLOCK))
    if large.isEmpty():
        return small
    met = meetings(large, percent, 2 * BLOCK)
    sketches = sizes.select("doc_id", F.col("sketch").alias("content")).join(met, "doc_id")
    closer = links_between(sketches, met, 2 * BLOCK, alike_sketches, percent)
    closer = closer.select(F.col("vertex").alias("doc_id"), F.col("component").alias("part"))
    return small.unionByName(large.drop("part").join(closer, "doc_id"))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Shingles are ``width`` consecutive words, A-Z as a-z.  Returns
    ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest
    ``doc_id`` that links lead to.  Null and blank texts have no shingles and
    stay alone; a text shorter than a shingle counts as one shingle.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = checkpoint(texts.mapInArrow(describe(width), "doc_id long, n_shingles long, digest binary, sketch binary"))
    sizes = described.where("n_shingles is not null")
    common = common_slots(described.where("n_shingles is null"))
    firsts = (
        sizes.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first"))
    )
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    sent = texts.mapInArrow(send_keys(width, percent, 1 + chars // CHARS_PER_BUCKET, common), LINKS)
    alike = connected_components(
        sent.groupBy("bucket").applyInArrow(meet, "a long, b long")
    ).withColumnsRenamed({"vertex": "doc_id", "component": "part"})

    members = narrowed(firsts.select(F.col("first").alias("doc_id"), "n_shingles").join(alike, "doc_id"), sizes, percent)
    members = meetings(members, percent, BLOCK)
    sets = texts.join(members, "doc_id").mapInArrow(incidence(width), "doc_id long, n_shingles long, pairs array<long>, content binary")
    links = links_between(sets, members, BLOCK, linked_sets, percent)
    groups = firsts.join(links.withColumnRenamed("vertex", "first"), "first", "left").select(
        "n_shingles", "digest", F.coalesce("component", "first").alias("component_id")
    )
    return sizes.drop("sketch").join(groups, ["n_shingles", "digest"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

