"""Byte-pair encoding of whole texts through an index of pair occurrences, and its inverse.

Texts are cut into words as a byte-level vocabulary does: contractions, runs of letters, of
numbers or of other characters, each with one space before it, and white space.  The
different words of a partition are then merged together: an index maps each pair of
neighbouring tokens to all its positions, the ranks that occur are applied in ascending
order, each at all its positions at once, and the pairs that arise join the index.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import BYTE_BASE, _spans, portions

#: Unicode's white space.
WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
LETTER, NUMBER, BLANK, OTHER = 1, 2, 3, 4
#: What may follow an apostrophe as a word of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters of text whose words are merged together, and different words that a task remembers.
HELD_CHARS, REMEMBERED = 4_000_000, 300_000


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """What each code point is: a letter, a number, white space or something else."""
    by_category = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[list(WHITE_SPACE)] = BLANK
    return out


def word_starts(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin in the code points of texts that begin at ``first``."""
    kind = kinds()[code]
    opens = np.zeros(len(code) + 3, bool)
    opens[first] = opens[len(code) :] = True
    edge = opens[: len(code)].copy()
    edge[1:] |= kind[1:] != kind[:-1]
    after_space = np.append(False, code[:-1] == 32) & ~opens[: len(code)]
    # White space leaves its last character to the word behind it, which takes it in if it is a space.
    leaves = (kind == BLANK) & np.append(kind[1:] != BLANK, False) & ~opens[1 : len(code) + 1]
    starts = np.append(edge & ((kind == BLANK) | ~after_space) | leaves, True)
    padded = np.append(code, [0, 0])
    at = np.flatnonzero((code == 39) & starts[:-1])
    for tail in CONTRACTIONS:
        fits = np.ones(len(at), bool)
        for k, letter in enumerate(tail, 1):
            fits &= (padded[at + k] == ord(letter)) & ~opens[at + k]
            if not fits.any():
                break
        starts[at[fits] + 1] = False
        starts[at[fits] + 1 + len(tail)] = True
    return np.flatnonzero(starts[:-1])


class PairIndexEncoder:
    """Token ids of texts, and texts of token ids, under a byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as source:
            file = json.load(source)
        model, cutter = file["model"], file["pre_tokenizer"] or {}
        if (model["type"], cutter.get("type"), cutter.get("add_prefix_space"), file["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a byte-level vocabulary that takes texts as they are")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError("special tokens that look at their neighbours aren't supported")
        # Printable bytes stand for themselves; the others are written as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 2  # the last one is no token
        self.bytes = [b""] * self.size
        for token, i in (vocabulary | self.special).items():
            known = all(c in byte_of for c in token)
            self.bytes[i] = bytes(byte_of[c] for c in token) if known else token.encode()
        self.single = np.zeros(256, np.int64)
        for char, b in byte_of.items():
            self.single[b] = vocabulary[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        made: dict[int, int] = {}
        for rank, (a, b, c) in enumerate(self.merges):
            if c in made or max(a, b) == c:
                raise ValueError("a token can be made in two ways")
            made[c] = rank
        # A pair can only arise after the merges that make its halves, so one pass over the ranks is enough.
        if any(max(made.get(a, -1), made.get(b, -1)) > rank for rank, (a, b, _) in enumerate(self.merges)):
            raise ValueError("a merge comes before those that make its halves")
        pairs = np.array([a * self.size + b for a, b, _ in self.merges], np.int64)
        self.rank_of = np.append(np.argsort(pairs), -1)
        self.pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self.cut = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.forget()

    def forget(self) -> None:
        """Start with no word but the special tokens; word numbers are positions in ``start``."""
        self.known: dict[str, int] = {}
        self.number = {s: k for k, s in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int64)
        self.start = np.arange(len(self.ids) + 1)
        self.new: list[str] = []

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 where it never merges."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.rank_of[at], -1)

    def merge(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words that begin at ``first`` in these bytes, and how many each has."""
        end, nothing = len(data), self.size - 1
        token = np.append(self.single[data], nothing)
        after, before = np.arange(1, end + 2, dtype=np.int32), np.arange(-1, end, dtype=np.int32)
        after[first[1:] - 1] = after[end] = end
        before[first] = end
        rank = self.ranks(token[:-1], token[after[:-1]])
        occurs = np.flatnonzero(rank >= 0).astype(np.int32)
        order = occurs[np.argsort(rank[occurs], kind="stable")]
        cuts = np.searchsorted(rank[order], np.arange(len(self.merges) + 1)).tolist()
        del rank, occurs
        arisen: dict[int, list[int]] = defaultdict(list)
        for r, (left, right, made) in enumerate(self.merges):
            at = order[cuts[r] : cuts[r + 1]]
            if r in arisen:
                at = np.concatenate((at, arisen.pop(r)))
            elif not len(at):
                continue
            then = after[at]
            live = (token[at] == left) & (token[then] == right)
            at = at[live]
            if not len(at):
                continue
            if left == right:  # of overlapping occurrences, take every second from the left
                at = np.sort(at)
                run = np.append(0, np.where(at[1:] != after[at[:-1]], np.arange(1, len(at)), 0))
                at = at[(np.arange(len(at)) - np.maximum.accumulate(run)) % 2 == 0]
            then = after[at]
            token[at], token[then] = made, -1
            behind = after[then]
            after[at], before[behind] = behind, at
            ahead = before[at]
            ahead = ahead[token[ahead] != made]  # two new tokens side by side are found from the left one
            places = np.concatenate((ahead, at))
            found = self.ranks(token[places], token[after[places]])
            some = found >= 0
            for k, place in zip(found[some].tolist(), places[some].tolist()):
                arisen[k].append(place)
        kept = token[:-1] >= 0
        return token[:-1][kept], np.add.reduceat(kept, first, dtype=np.int64)

    def learn(self) -> None:
        """Merge the words that are new since the last call."""
        if self.new:
            words = [w.encode("utf-8", "surrogatepass") for w in self.new]
            length = np.fromiter(map(len, words), np.int64, len(words))
            ids, count = self.merge(np.frombuffer(b"".join(words), np.uint8), np.cumsum(length) - length)
            self.ids = np.append(self.ids, ids)
            self.start = np.append(self.start, self.start[-1] + np.cumsum(count))
            self.new = []

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of these texts, and how many words each text has."""
        pieces = [t or "" for t in texts]
        ends = np.cumsum([len(t) for t in pieces], dtype=np.int64)
        marks = [
            (end - len(t), m) for t, end in zip(pieces, ends.tolist()) if any(s in t for s in self.special) for m in self.cut.finditer(t)
        ]
        code = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        spans = np.array([(at + m.start(), at + m.end()) for at, m in marks], np.int64).reshape(-1, 2)
        if not len(code):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        bounds = np.unique(np.concatenate(([0], ends, spans.ravel())))
        starts = word_starts(code, bounds[bounds < len(code)])
        if len(spans):  # a special token is one word
            inside = np.searchsorted(spans[:, 0], starts, side="right") - 1
            starts = starts[(inside < 0) | (starts == spans[inside, 0]) | (starts >= spans[inside, 1])]
        stops = np.append(starts[1:], len(code))
        _, sample, which = np.unique(_spans(code + np.uint64(1), BYTE_BASE, starts, stops), return_index=True, return_inverse=True)
        # Words with one hash are compared letter by letter; one that differs stands for itself.
        length = stops - starts
        same = np.arange(len(code)) + np.repeat(starts[sample[which]] - starts, length)
        differs = np.add.reduceat(code[np.minimum(same, len(code) - 1)] != code, starts) > 0
        if differs.any():
            sample, which = np.unique(np.where(differs, np.arange(len(starts)), sample[which]), return_inverse=True)
        text = "".join(pieces)
        numbers = np.empty(len(sample), np.int64)
        for k, (a, b) in enumerate(zip(starts[sample].tolist(), stops[sample].tolist())):
            word = text[a:b]
            number = self.known.get(word)
            if number is None:
                number = self.known[word] = len(self.start) - 1 + len(self.new)
                self.new.append(word)
            numbers[k] = number
        numbers = numbers[which]
        if len(spans):
            numbers[np.searchsorted(starts, spans[:, 0])] = [self.number[m.group()] for _, m in marks]
        return numbers, np.diff(np.searchsorted(starts, np.append(0, ends)))

    def tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, given by their numbers, and how many ids each has."""
        count = self.start[numbers + 1] - self.start[numbers]
        steps = np.arange(count.sum()) + np.repeat(self.start[numbers] - np.cumsum(count) + count, count)
        return self.ids[steps].astype("<u4"), count

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; broken UTF-8 becomes replacement characters."""
        known = self.bytes
        return b"".join([known[i] for i in np.frombuffer(ids, "<u4").tolist() if i < self.size]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> PairIndexEncoder:
    """The encoder of a task's process, loaded once."""
    return PairIndexEncoder(path)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows are taken as
    they are, repeated or without an id.  ``vocabulary`` is the path of a byte-level
    vocabulary file that every executor has.  The name of a special token in a text becomes
    that token.  Returns ``doc_id``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit
    numbers; a null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        chars = 0

        def release() -> Iterator[pa.RecordBatch]:
            known.learn()
            for doc_ids, numbers, in_text in held:
                ids, count = known.tokens(numbers)
                cuts = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(in_text))]
                data = ids.tobytes()
                own = [data[4 * a : 4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "n_tokens": np.diff(cuts), "ids": pa.array(own, pa.binary())})
            held.clear()
            if len(known.known) > REMEMBERED:
                known.forget()

        for batch in portions(batches):
            texts = batch["text"].to_pylist()
            held.append((batch["doc_id"], *known.words(texts)))
            chars += sum(len(t or "") for t in texts)
            if chars >= HELD_CHARS:
                yield from release()
                chars = 0
        yield from release()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to the rows of ``encode_texts``; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [None if i is None else known.decode(i) for i in part["ids"].to_pylist()]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
