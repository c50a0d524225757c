"""Identify languages by compression.

Text compresses best after text of its own language.  For each language a
zstandard raw-content dictionary is filled with labelled passages; a text is
compressed with each dictionary, piece by piece over its whole length, and the
smallest total names the language.  Where the runner-up comes close, the
answer is marked as not confident.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.store import checkpoint
from spendlens.llm.text import portions

#: Bounds of the training sample: passages for each language, and characters of each.
PASSAGES, PASSAGE_CHARS = 128, 800
#: A dictionary serves a text again from the start of each piece.
PIECE_BYTES = 32_000
LEVEL = 5
#: Least share by which the runner-up must be larger for a confident answer.
MARGIN = 0.02
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """Lower-case words alone: marks, digits and spacing say little about a language."""
    return NO_LETTERS.sub(" ", text.lower()) if text else ""


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, commonest first, from at most ``PASSAGES`` texts each.

    Every language's texts are dealt to slots by a hash of the text, and the one with
    the smallest hash in each slot is used: a fixed, even sample however many
    there are, without sorting them.
    """
    rows = labelled.where("lang is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    picked = rows.groupBy("lang", F.pmod("hash", F.lit(PASSAGES)).alias("slot")).agg(
        F.min("hash").alias("hash"), F.count("*").alias("n")
    )
    picked = checkpoint(picked)
    counts = {r.lang: r.n for r in picked.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    texts = rows.join(F.broadcast(picked.select("lang", "hash")), ["lang", "hash"])
    # The passage lies anywhere in the text, again by its hash.
    begin = 1 + F.pmod(F.shiftright("hash", 16), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int")
    sample = texts.select("lang", "hash", F.substring("text", begin, F.lit(PASSAGE_CHARS)).alias("text")).distinct().collect()
    out: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda k: (-counts[k], k))}
    for row in sorted(sample, key=lambda r: r.hash):
        out[row.lang].append(letters(row.text))
    return {lang: " ".join(texts).encode() for lang, texts in out.items()}


def classifier(dictionaries: dict[str, bytes]):
    """A function from a text to (language, score, confident)."""
    packers = {}  # commonest language first, so that it wins a tie
    for lang, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        packers[lang] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    def classify(text: str | None) -> tuple[str, float, bool]:
        words = letters(text)
        if not packers or not any(map(str.isalpha, words)):
            return "und", 0.0, False
        data = words.encode("utf-8", "surrogatepass")
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted(((sum(len(p.compress(x)) for x in pieces), lang) for lang, p in packers.items()), key=lambda s: s[0])
        best = sizes[0][0]
        # A byte more makes a language half as likely.
        score = 1 / sum(2.0 ** -min(60, size - best) for size, _ in sizes)
        return sizes[0][1], score, len(sizes) == 1 or sizes[1][0] >= best * (1 + MARGIN)

    return classify


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each whole text of ``docs``, learned from ``labelled``.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` needs ``text`` and ``lang``.
    Other columns are ignored.  Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1)
    and ``confident``, false where the two smallest sizes are within ``MARGIN``.
    A null text, or one without letters, is ``und`` with score 0; so are all
    texts if no row is labelled.  Of languages that tie, the commonest is named.
    """
    dictionaries = learn_dictionaries(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = classifier(dictionaries)
        for batch in portions(batches):
            found = [classify(t) for t in batch["text"].to_pylist()]
            lang, score, sure = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "confident"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, confident boolean")
