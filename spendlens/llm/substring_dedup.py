"""Remove long word sequences that occur more than once in a corpus.

A window of ``width`` words is repeated if the same words start anywhere
else, in the same document or another.  Comparing every window of a corpus
would shuffle one key per word.  Instead, anchors (shorter windows) are
hashed only where the position modulo a period lies in a difference cover: a
small set of residues whose differences give every residue.  For any two
equal windows some common shift puts both on cover positions, so they share
an anchor at the same distance from their starts.  Windows around anchors
that occur once are unique; only the rest are hashed whole and compared.

Documents are dealt by their id into chunks of about a million characters.  A chunk
sends each key once however often it holds it, so a passage that a third of
the corpus shares adds one entry per chunk, and no task receives a hot key.
Every step is a function of the text alone, so lost tasks can simply rerun.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import plain, room, window_hashes, word_hashes

#: Difference covers: every residue modulo the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
CHUNK_CHARS = 1_000_000
CHUNKS_PER_BUCKET = 8
KEYS = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary())])


def cover_period(width: int) -> int:
    """The longest period that leaves anchors at least a third of the window."""
    return max(p for p in COVERS if width - p + 1 >= max(1, width // 3))


def seen_twice(keys: np.ndarray) -> np.ndarray:
    """The sorted keys that occur at least twice."""
    distinct, counts = np.unique(keys, return_counts=True)
    return distinct[counts > 1]


def contained(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each key is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


class Chunk:
    """Word hashes of one chunk of documents and its repeated windows."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.ids = table["doc_id"].to_pylist()
        self.docs = [plain(t) for t in table["text"].to_pylist()]
        self.words, self.first = word_hashes(self.docs)
        self.room, self.width, self.period = room(self.first), width, cover_period(width)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and keys of the anchors of every window."""
        size = self.width - self.period + 1
        starts = np.repeat(self.first[:-1], np.diff(self.first))
        at = np.arange(len(self.words))
        whole = self.room + at - starts >= self.width
        on = np.flatnonzero(np.isin((at - starts) % self.period, COVERS[self.period]) & (self.room >= size) & whole)
        return on, window_hashes(self.words, size)[on]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and keys of all whole windows."""
        starts = np.flatnonzero(self.room >= self.width)
        return starts, window_hashes(self.words, self.width)[starts]

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Keys of the windows that hold an anchor seen elsewhere."""
        at, keys = self.anchors()
        hit = at[contained(keys, shared) | contained(keys, seen_twice(keys))]
        edge = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edge, np.maximum(hit - self.period + 1, 0), 1)
        np.add.at(edge, hit + 1, -1)
        starts, keys = self.windows()
        return keys[np.cumsum(edge[:-1])[starts] > 0]

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Which words lie in a window that begins at one of ``starts``."""
        edge = np.zeros(len(self.words) + 1, np.int64)
        edge[starts] += 1
        edge[starts + self.width] -= 1
        return np.cumsum(edge[:-1]) > 0


def received(rows: pa.Table) -> np.ndarray:
    """All keys that a chunk was sent, sorted."""
    return np.sort(np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64))


def dealt(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """The distinct keys of a chunk, one row for each bucket of the key range."""
    keys = np.unique(keys)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    parts = np.split(keys, cuts) if len(keys) else []
    return pa.table(
        [bucket[np.append(0, cuts)] if len(keys) else [], [chunk] * len(parts), [p.tobytes() for p in parts]],
        schema=KEYS,
    )


def common_keys(rows: pa.Table) -> pa.Table:
    """Send back to each chunk those of its keys that another chunk has too."""
    parts = [np.frombuffer(b, np.uint64) for b in rows["keys"].to_pylist()]
    shared = seen_twice(np.concatenate(parts))
    back = [p[contained(p, shared)].tobytes() for p in parts]
    return pa.table([rows["bucket"], rows["chunk"], back], schema=KEYS).filter(pa.array([len(b) > 0 for b in back]))


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Drop each word covered by a window of ``width`` words that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the kept words joined
    by one space) and ``kept_sha256`` of that text's UTF-8 bytes.  Windows are
    judged on the input.  A null or blank text has no words and stays empty, a
    text shorter than a window is kept whole, and of repeated rows none is
    spared.  An empty table gives an empty result.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = 1 + chars // CHUNK_CHARS
    buckets = 1 + chunks // CHUNKS_PER_BUCKET
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    spec = "bucket long, chunk long, keys binary"

    def first_pass(key: tuple, table: pa.Table) -> pa.Table:
        return dealt(key[0].as_py(), Chunk(table, width).anchors()[1], buckets)

    def second_pass(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        return dealt(key[0].as_py(), Chunk(table, width).candidates(received(shared)), buckets)

    anchors = texts.groupBy("chunk").applyInArrow(first_pass, spec)
    shared = anchors.groupBy("bucket").applyInArrow(common_keys, spec)
    windows = texts.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(second_pass, spec)
    repeated = windows.groupBy("bucket").applyInArrow(common_keys, spec)

    def last_pass(table: pa.Table, repeated: pa.Table) -> pa.Table:
        chunk = Chunk(table, width)
        starts, keys = chunk.windows()
        twice = contained(keys, received(repeated)) | contained(keys, seen_twice(keys))
        return pa.Table.from_pylist(list(kept_rows(chunk, chunk.covered(starts[twice]))), RESULT)

    return (
        texts.groupBy("chunk")
        .cogroup(repeated.groupBy("chunk"))
        .applyInArrow(last_pass, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
    )


RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())]
)


def kept_rows(chunk: Chunk, removed: np.ndarray) -> Iterator[dict]:
    """One result row for each document of the chunk."""
    for i, doc in enumerate(chunk.docs):
        gone = removed[chunk.first[i] : chunk.first[i + 1]]
        if gone.any():
            words = doc.split(b" ")
            doc = b" ".join([words[k] for k in np.flatnonzero(~gone)])
        yield {
            "doc_id": chunk.ids[i],
            "n_words": len(gone),
            "n_removed": int(gone.sum()),
            "kept_text": doc.decode("utf-8", "surrogatepass"),
            "kept_sha256": hashlib.sha256(doc).hexdigest(),
        }
