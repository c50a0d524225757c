"""Words of a text and 64-bit hashes of word windows, computed in bulk with numpy.

A word is a run of characters other than space and the control characters 9
to 13 -- exactly what ``bytes.split()`` separates, so UTF-8 texts are split
as bytes.  Hashes depend only on the words themselves: the same window has
the same hash in any task, whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the two polynomial hashes (of bytes in a word, of words in a window).
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def portions(batches: Iterator[pa.RecordBatch], size: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches where their ``text`` reaches ``size`` bytes, so that memory doesn't grow with a batch.

    Arrow batches are limited in rows, not bytes.  A longer text stays whole, on its own.
    """
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def plain(text: str | None) -> bytes:
    """The words of a text, unchanged, joined by one space; a null text has none."""
    return b" ".join(text.encode("utf-8", "surrogatepass").split()) if text else b""


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; the longest table is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _spans(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]``, the same wherever the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(sums))[starts])


def word_hashes(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``docs`` (from ``plain``), and each document's first word.

    The second array has one more entry than there are documents: document i
    owns the words from ``first[i]`` up to ``first[i + 1]``.
    """
    first = np.zeros(len(docs) + 1, np.int64)
    np.cumsum([d.count(b" ") + 1 if d else 0 for d in docs], out=first[1:])
    data = np.frombuffer(b" ".join(d for d in docs if d), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), first
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    return _spans(data.astype(np.uint64) + np.uint64(1), BYTE_BASE, starts, ends), first


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position that has as many after it.

    Windows may run over a document's end; ``room`` tells which do.
    """
    starts = np.arange(max(0, len(words) - width + 1))
    return span_hashes(words, starts, starts + width)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its end; a window's is that of ``window_hashes``."""
    return _spans(words, WORD_BASE, starts, ends)


def room(first: np.ndarray) -> np.ndarray:
    """For each word, how many words its document has from there on."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
