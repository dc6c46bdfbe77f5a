"""Hashed words and word shingles of Arrow text columns, computed with NumPy.

Texts are read straight from the Arrow buffers: no Python string is made.
Upper-case A-Z is folded to lower case.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    rng = np.random.Generator(np.random.PCG64(seed))
    return rng.integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a string array into (first row, bytes, row offsets) slices."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        a, b = int(offsets[first]), int(offsets[last])
        yield first, data[a:b], offsets[first:last + 1] - a
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per row, where its words begin.

    ``offsets`` delimits rows in bytes; the second result delimits them in words.
    """
    rows = len(offsets) - 1
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    at = np.flatnonzero(inside[data])
    if len(at) == 0:
        return np.empty(0, np.uint64), np.zeros(rows + 1, np.int64)
    new = np.empty(len(at), bool)
    new[0] = True
    np.not_equal(np.diff(at), 1, out=new[1:])
    # A word ends with its row, also when the next row begins with a word.
    edges = np.searchsorted(at, offsets[:-1])
    new[edges[edges < len(at)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(at)))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    weights = odd_numbers(int(lengths.max()), 7)
    sums = np.add.reduceat((_LOWER[data[at]] + np.uint64(1)) * weights[place], starts)
    return mix(sums), np.searchsorted(at[starts], offsets)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``k``-word shingle hashes of each text.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has an empty set.
    """
    factors = odd_numbers(k, 11)
    for _, data, offsets in slices(texts):
        words, begin = word_hashes(data, offsets)
        padded = np.concatenate([words, np.zeros(k, np.uint64)])
        joined = np.zeros(len(words), np.uint64)
        for i in range(k):
            joined += padded[i:i + len(words)] * factors[i]
        joined = mix(joined)
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
            if b - a >= k:
                yield np.unique(joined[a:b - k + 1])
            elif b > a:
                whole = (words[a:b] * factors[:b - a]).sum() + np.uint64(b - a)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)
