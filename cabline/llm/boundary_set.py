"""A compressed set of text positions that finds its k-th smallest member.

Positions are grouped by their upper bits into chunks of 65,536.  Each chunk
is kept in its smallest form: a sorted array, a bitmap, or runs of consecutive
positions.  Cumulative cardinalities tell which chunk holds a given rank; the
rest of the search stays inside that chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHUNK_BITS = 16
CHUNK = 1 << CHUNK_BITS


@dataclass(frozen=True)
class ArrayContainer:
    """Sorted low parts, two bytes a position."""
    lows: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.lows[ranks]


@dataclass(frozen=True)
class BitmapContainer:
    """One bit for each place of the chunk, and the members before each 64-bit word."""
    words: np.ndarray
    before: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        inside = np.cumsum(bits, axis=1) > (ranks - self.before[word])[:, None]
        return word * 64 + inside.argmax(axis=1)


@dataclass(frozen=True)
class RunContainer:
    """First places of runs, and the members before each run."""
    firsts: np.ndarray
    before: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.firsts[run] + (ranks - self.before[run])


def smallest_container(lows: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The container that takes the fewest bytes for sorted places in one chunk."""
    opens = np.flatnonzero(np.diff(lows, prepend=-2) != 1)
    if 4 * len(opens) < min(2 * len(lows), CHUNK // 8):
        return RunContainer(lows[opens], opens)
    if 2 * len(lows) <= CHUNK // 8:
        return ArrayContainer(lows.astype(np.uint16))
    bits = np.zeros(CHUNK, np.uint8)
    bits[lows] = 1
    counts = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
    return BitmapContainer(np.packbits(bits, bitorder="little").view(np.uint64), np.cumsum(counts) - counts)


class BoundarySet:
    """A set of positions, built from their sorted array."""

    def __init__(self, positions: np.ndarray):
        chunk = positions >> CHUNK_BITS
        self.chunks, starts = np.unique(chunk, return_index=True)
        # Members before each chunk, and their number at the end.
        self.before = np.append(starts, len(positions))
        self.containers = [smallest_container(positions[a:b] & (CHUNK - 1))
                           for a, b in zip(self.before[:-1], self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members of the given ranks, counted from 0."""
        found = np.empty(len(ranks), np.int64)
        home = np.searchsorted(self.before, ranks, "right") - 1
        for i in np.unique(home):
            here = home == i
            found[here] = self.containers[i].select(ranks[here] - self.before[i]) + (self.chunks[i] << CHUNK_BITS)
        return found
