"""Tokenize documents into compressed binary files, and read them back.

A file holds the ids of consecutive documents, each closed by an end id, coded by
``range_coder`` in blocks that can be decoded alone.  Its layout:

    magic | block | block | ... | footer | footer length (8 bytes) | magic

The footer is zlib-compressed and holds four little-endian arrays after their lengths:
the table of id frequencies, and per block its bytes, ids and CRC-32, and per
document its id and number of ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendlens.llm import range_coder
from spendlens.llm.store import checkpoint, file_system, new_file, new_folder
from spendlens.llm.text import portions

MAGIC = b"TOKENS01"
#: A file is closed once it has so many ids.
FILE_IDS = 8_000_000
#: Words whose ids a task remembers.
REMEMBERED = 1_000_000
#: How byte-level vocabularies write a space, and each byte.
SPACE = "\u0120"
BYTES = np.arange(256, dtype="<u2")
_hidden = [*range(33), *range(127, 161), 173]
BYTES[_hidden] = 256 + np.arange(len(_hidden))
#: A token of letters, of digits or of other visible characters alone, of white space alone, or with an apostrophe
#: or a byte that no letter up to U+024F has.
ONE_KIND = re.compile(r"\u0120?(?:[A-Za-z\u0080-\u0109\u010b-\u011f\u0121-\uffff]+|[0-9]+|[!-/:-@\[-`{-~]+)|[\u0100-\u0120]+|.*['\u00c0-\u00c2\u00ca-\u00ff].*")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    A byte-level tokenizer never merges across a space that a visible character follows, so a
    text can be cut there.  Most words occur again and again; each is given to the
    tokenizer once and remembered.

    Most tokenizers first cut a text between letters, digits, other characters and white space.
    If no token of the vocabulary reaches across such a cut, the merges alone give the same ids
    in about half the time.  Words of the characters for which that is certain take this way.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a space
        self.opens[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.known: dict[str, bytes] = {}
        self.merges = Tokenizer(self.tokenizer.model)
        self.mergeable = self._mergeable(vocabulary)

    def _mergeable(self, vocabulary: dict[str, int]) -> re.Pattern:
        """Matches words that get the same ids from the merges alone; without certainty, none."""
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import ByteLevel

        model, cuts = self.tokenizer.model, self.tokenizer.pre_tokenizer
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        usual = isinstance(cuts, ByteLevel) and cuts.use_regex and self.tokenizer.normalizer is None
        whole = isinstance(model, BPE) and not (model.ignore_merges or model.continuing_subword_prefix or model.end_of_word_suffix)
        apart = all(t in added or ONE_KIND.fullmatch(t) for t in vocabulary) and all("!" <= t[0] <= "~" for t in added)
        if not (usual and whole and apart):
            return re.compile(r"(?!)")
        # An apostrophe may begin a piece such as 's, and an added token is found by its first character.
        never = {"'", *(t[0] for t in added)}
        letters = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
        visible = f"[{re.escape(''.join(c for c in map(chr, range(33, 127)) if c not in never))}{letters}]+"
        return re.compile(rf"{visible}(?:\n{visible})*")

    def plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def merged(self, text: str) -> bytes:
        """The ids of a text whose words are all ``mergeable``."""
        shown = BYTES[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le")
        return np.array(self.merges.encode_batch_fast([shown], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words that each follow a space; many are tokenized as one text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        fast = list(map(self.mergeable.fullmatch, new))
        self._learn([w for w, f in zip(new, fast, strict=True) if f], self.merged)
        self._learn([w for w, f in zip(new, fast, strict=True) if not f], lambda text: self.plain([text])[0])

    def _learn(self, new: list[str], tokenize: Callable[[str], bytes]) -> None:
        for i in range(0, len(new), 1000):
            part = new[i : i + 1000]
            data = tokenize(" " + " ".join(part))
            cuts = [*(np.flatnonzero(self.opens[np.frombuffer(data, "<u4")]) * 4).tolist(), len(data)]
            self.known.update((w, data[a:b]) for w, a, b in zip(part, cuts[:-1], cuts[1:], strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        pieces = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
        coded = pieces.flatten().dictionary_encode()
        words, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        first = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False)))
        # A space that white space or the end follows may be part of a longer token: such texts stay whole.
        loose = np.array([not w or w[0].isspace() for w in words], bool)[at]
        loose[first[:-1]] = False
        whole = np.add.reduceat(loose, first[:-1]) > 0
        inner = np.repeat(~whole, np.diff(first))
        inner[first[:-1]] = False
        used = np.zeros(len(words), bool)
        used[at[inner]] = True
        self.learn([words[k] for k in np.flatnonzero(used)])
        own = [self.known[w] if u else b"" for w, u in zip(words, used.tolist(), strict=True)]
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        start, ids = np.cumsum(size) - size, np.frombuffer(b"".join(own), "<u4")
        heads = self.plain([texts[i].as_py() if w else words[at[k]] for i, (k, w) in enumerate(zip(first, whole))])
        out = []
        for head, a, b in zip(heads, first[:-1] + 1, first[1:], strict=True):
            n = size[at[a:b]] * inner[a:b]
            steps = np.arange(n.sum()) + np.repeat(start[at[a:b]] - np.cumsum(n) + n, n)
            out.append(head + ids[steps].tobytes())
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The tokenizer of a task's process, loaded once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return WordEncoder(path)


def pack(doc_ids: list[int], counts: list[int], ids: np.ndarray) -> Iterator[bytes]:
    """The parts of a file with these documents."""
    known, share = range_coder.frequencies(ids)
    blocks = range_coder.encode(ids, known, share)
    in_block = np.minimum(range_coder.BLOCK_IDS, len(ids) - np.arange(len(blocks)) * range_coder.BLOCK_IDS)
    tables = [
        np.stack([known, share]),
        np.array([[len(b) for b in blocks], in_block, [zlib.crc32(b) for b in blocks]], np.int64).reshape(3, -1),
        np.array([doc_ids, counts], np.int64),
    ]
    sizes = np.array([t.shape[1] for t in tables], np.int64)
    footer = zlib.compress(b"".join(t.astype("<i8").tobytes() for t in (sizes, *tables)))
    yield from (MAGIC, *blocks, footer, len(footer).to_bytes(8, "little"), MAGIC)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids of a file; damage raises an error."""
    if data[:8] != MAGIC or data[-8:] != MAGIC:
        raise ValueError("not a whole token file")
    end = len(data) - 16
    size = int.from_bytes(data[end : end + 8], "little")
    numbers = np.frombuffer(zlib.decompress(data[end - size : end]), "<i8")
    cuts = 3 + np.cumsum(numbers[:3] * [2, 3, 2])
    (known, share), (length, in_block, check), (doc_ids, counts) = (
        part.reshape(k, -1) for part, k in zip(np.split(numbers, [3, *cuts[:2]])[1:], (2, 3, 2), strict=True)
    )
    at = np.append(8, 8 + np.cumsum(length))
    blocks = [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    for k, (block, crc) in enumerate(zip(blocks, check, strict=True)):
        if zlib.crc32(block) != crc:
            raise ValueError(f"block {k} is damaged")
    return doc_ids, counts, range_coder.decode(blocks, in_block, known, share)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0) -> tuple[str, DataFrame]:
    """Write the ids of all documents in order of ``doc_id``; gives the folder and its index.

    ``docs`` needs ``doc_id`` (not null) and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level tokenizer file that every executor has.
    The name of a special token in a text becomes that token, as the tokenizer does by default.
    A null or empty text is an end id alone; rows that repeat an id follow one another.  The index has a row for
    each file: ``file``, ``first_id``, ``last_id`` and ``tokens``.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts, parts, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            with new_file(folder, ".tokens") as (name, out):
                for part in pack(names, counts, np.frombuffer(b"".join(parts), "<u4")):
                    out.write(part)
            return pa.RecordBatch.from_pydict({"file": [name], "first_id": [names[0]], "last_id": [names[-1]], "tokens": [total]})

        end = np.array([end_id], "<u4").tobytes()
        for batch in portions(batches, 4_000_000):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"]), strict=True):
                names.append(doc_id)
                counts.append(len(ids) // 4 + 1)
                parts += (ids, end)
                total += counts[-1]
                if total >= FILE_IDS:
                    yield close()
                    names, counts, parts, total = [], [], [], 0
        if names:
            yield close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return folder, checkpoint(ordered.mapInArrow(write, "file string, first_id long, last_id long, tokens long"))


def read_token_files(folder: str, index: DataFrame) -> DataFrame:
    """Documents as the files hold them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as source:
                    doc_ids, counts, ids = unpack(source.read())
                start = np.cumsum(counts) - counts
                data = ids.astype("<u4")
                check = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(start, counts, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"file": [name] * len(counts), "doc_id": doc_ids, "at": start, "n_tokens": counts, "ids_crc32": check}
                )

    # One row for each file, so this window is small; equal ids in two files keep the order of their ends.
    order = Window.orderBy("first_id", "last_id", "file")
    before = index.select("file", (F.sum("tokens").over(order) - F.col("tokens")).alias("before"))
    rows = index.select("file").mapInArrow(read, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(before, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
