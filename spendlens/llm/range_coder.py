"""An adaptive range coder for token ids that works on many blocks at once.

Ids are cut into blocks.  Each has its own coder and its own model, reset at its start,
so any block can be decoded alone.  numpy advances all blocks of a file by
one id at a time: the cost of a step hardly depends on how many take part.

The model mixes three predictions of the next id:

* order 2: the id that last followed the two ids before it;
* order 1: the id that last followed the one id before it;
* order 0: how frequent each id is in the file, stored once for all blocks.

How much of the range each gets adapts to how often it was right, separately for each
pair of confidences (how often in a row the order-2 and order-1 ids came true).
"""

from __future__ import annotations

import numpy as np

#: Shorter blocks let more of them advance with each step, at the cost of models that start anew more often.
BLOCK_IDS = 1024
#: Remembered followers of each order, for each block.
SLOTS = 256
SLOT_SHIFT = np.uint64(64 - 8)
#: Bits of the shares of the three predictions, and of the order-0 frequencies.
MIX_BITS, FREQUENCY_BITS = 12, 20
ALL = np.uint64(1 << FREQUENCY_BITS)
#: The shares of order 2, 1 and 0 lie between these borders at first, and move towards
#: those of the order that was right by 1/32.  Four 16-bit borders are moved as one 64-bit number.
BORDERS = np.array([0, 1200, 2000, 4096], np.int16).view(np.int64)
TARGETS = np.array([0, 4096 - 128, 4096 - 64, 4096, 0, 64, 4096 - 64, 4096, 0, 64, 128, 4096], np.int16).view(np.int64)
ADAPT = 5
#: A coder writes the upper half of its 64 bits once its range fits into the lower half.
HALF, LOWER = np.uint64(32), np.uint64((1 << 32) - 1)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Ids are kept with two bits of confidence in 32 bits.
MOST_ID = (1 << 29) - 1


class Mixer:
    """The predictions of every block."""

    def __init__(self, blocks: int) -> None:
        self.followers = np.full((2, blocks * SLOTS), -4, np.int32)  # id * 4 + confidence; the id -1 is none
        self.borders = np.repeat(BORDERS, blocks * 16)
        self.at, self.cells, self.rows = (np.arange(blocks) * k for k in (SLOTS, 16, 4))
        self.last = np.zeros((2, blocks), np.uint64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 ids (-1: none) of the first ``n`` blocks, and the borders of the shares."""
        one = self.last[0, :n] * A
        two = (one ^ self.last[1, :n]) * B
        self.slots = [(k >> SLOT_SHIFT).view(np.int64) + self.at[:n] for k in (two, one)]
        self.known = [f.take(s) for f, s in zip(self.followers, self.slots, strict=True)]
        self.ids = [k >> 2 for k in self.known]
        self.cell = self.cells[:n] + ((self.known[0] & 3) * 4 + (self.known[1] & 3))
        self.shares = self.borders.take(self.cell).view(np.int16)
        return *self.ids, self.shares.reshape(-1, 4)

    def share(self, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the share of the order that was right (0: order 2, 1: order 1, 2: order 0)."""
        at = self.rows[: len(right)] + right
        start = self.shares.take(at)
        return start.astype(np.uint64), (self.shares.take(at + 1) - start).astype(np.uint64)

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        """Take in the ids that came, and which order was right."""
        new = ids << 2
        for follower, slot, known, own in zip(self.followers, self.slots, self.known, self.ids, strict=True):
            follower[slot] = np.where(own == ids, np.minimum(known + 1, new + 3), new)
        self.borders[self.cell] = (self.shares + ((TARGETS.take(right).view(np.int16) - self.shares) >> ADAPT)).view(np.int64)
        n = len(ids)
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids


class Ranges:
    """The interval of each block's coder, 64 bits wide."""

    def __init__(self, blocks: int) -> None:
        self.low = np.zeros(blocks, np.uint64)
        self.size = np.full(blocks, (1 << 64) - 1, np.uint64)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep a part of the first blocks' intervals, given in 2**32ths; gives the blocks that move on, and their settled halves."""
        n = len(start)
        unit = self.size[:n] >> HALF
        low, size = self.low[:n], self.size[:n]
        low += unit * start
        np.multiply(unit, width, out=size)
        moved = np.flatnonzero(size <= LOWER)
        settled = low[moved]
        # An interval around a border between upper halves is cut off there.
        size[moved] = np.minimum(size[moved], (~settled & LOWER) + np.uint64(1)) << HALF
        low[moved] = settled << HALF
        return moved, settled >> HALF


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of ``2 ** FREQUENCY_BITS``, at least 1 each."""
    if len(ids) and ids.max() > MOST_ID:
        raise ValueError(f"an id is larger than {MOST_ID}")
    count = np.bincount(ids)
    known = np.flatnonzero(count)
    count, total = count[known], 1 << FREQUENCY_BITS
    if len(known) > total // 2:
        raise ValueError(f"more than {total // 2} different ids")
    share = 1 + count * (total - len(known)) // max(1, count.sum())
    if len(share):
        share[np.argmax(share)] += total - share.sum()
    return known, share


def encode(ids: np.ndarray, known: np.ndarray, share: np.ndarray) -> list[bytes]:
    """Code ``ids`` in blocks of ``BLOCK_IDS``, given the order-0 frequencies."""
    if not len(ids):
        return []
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = min(len(ids), BLOCK_IDS)
    grid = np.zeros((blocks, BLOCK_IDS), np.int32)
    grid.reshape(-1)[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.T)
    of_id = np.zeros((2, known[-1] + 1), np.uint64)
    of_id[:, known] = np.cumsum(share) - share, share
    words = np.zeros((blocks, steps + 2), np.uint32)
    used, mixer, ranges = np.zeros(blocks, np.int64), Mixer(blocks), Ranges(blocks)
    for step in range(steps):
        n = blocks if step < len(ids) - (blocks - 1) * BLOCK_IDS else blocks - 1
        now = grid[step, :n]
        two, one, _ = mixer.predict(n)
        right = np.where(two == now, 0, np.where(one == now, 1, 2))
        start, width = mixer.share(right)
        other = right == 2
        moved, done = ranges.narrow(
            start * ALL + width * (of_id[0].take(now) * other), width * np.where(other, of_id[1].take(now), ALL)
        )
        words[moved, used[moved]] = done
        used[moved] += 1
        mixer.learn(now, right)
    for k, half in enumerate((ranges.low >> HALF, ranges.low & LOWER)):
        words[np.arange(blocks), used + k] = half
    return [row[: k + 2].astype("<u4").tobytes() for row, k in zip(words, used, strict=True)]


def decode(blocks: list[bytes], counts: np.ndarray, known: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The ids of consecutive ``blocks``, of which only the last may be shorter than the first."""
    if not blocks:
        return np.zeros(0, np.int32)
    steps, lanes = int(counts[0]), len(blocks)
    words = np.zeros((lanes, max(map(len, blocks)) // 4 + 1), np.uint32)
    for row, block in zip(words, blocks, strict=True):
        row[: len(block) // 4] = np.frombuffer(block, "<u4")
    at_place = np.repeat(known.astype(np.int32), share)
    of_id = np.zeros((2, known[-1] + 1), np.uint64)
    of_id[:, known] = np.cumsum(share) - share, share
    code = words[:, 0].astype(np.uint64) << HALF | words[:, 1]
    used, grid, mixer, ranges = np.full(lanes, 2), np.zeros((steps, lanes), np.int32), Mixer(lanes), Ranges(lanes)
    for step in range(steps):
        n = lanes if step < counts[-1] else lanes - 1
        two, one, borders = mixer.predict(n)
        place = ((code[:n] - ranges.low[:n]) // (ranges.size[:n] >> HALF)).view(np.int64)
        part = place >> FREQUENCY_BITS
        right = (part >= borders[:, 1]).astype(np.int64) + (part >= borders[:, 2])
        start, width = mixer.share(right)
        other = right == 2
        inside = ((place - (start * ALL).view(np.int64)) / width).astype(np.int32)  # exact: both are below 2**53
        now = np.where(other, at_place.take(inside, mode="clip"), np.where(right == 0, two, one))
        moved, _ = ranges.narrow(
            start * ALL + width * (of_id[0].take(now) * other), width * np.where(other, of_id[1].take(now), ALL)
        )
        code[moved] = code[moved] << HALF | words[moved, used[moved]]
        used[moved] += 1
        grid[step, :n] = now
        mixer.learn(now, right)
    return grid.T.reshape(-1)[: int(counts.sum())]
