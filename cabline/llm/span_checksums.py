"""CRC-32 of many spans of a byte array at once, by tables of byte positions.

A CRC is linear: each byte changes it by an amount that depends only on the
byte and its distance from the end, and the length adds a constant.  So a
short span's checksum is the XOR of table entries.  A longer span is folded
block by block: the register is carried over a block as its first four bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64

# What a byte (column) contributes at a distance from the end (row).
CONTRIBUTIONS = np.array(
    [[zlib.crc32(bytes([byte]) + bytes(after)) ^ zlib.crc32(bytes(after + 1)) for byte in range(256)]
     for after in range(BLOCK)], np.uint32)
FULL = np.uint32(0xFFFFFFFF)
# The register after 0 to BLOCK zero bytes.
STARTS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32) ^ FULL


def over_block(register: np.ndarray) -> np.ndarray:
    """The register after a further block of zero bytes."""
    moved = np.zeros_like(register)
    for i in range(4):
        moved ^= CONTRIBUTIONS[BLOCK - 1 - i][(register >> np.uint32(8 * i)) & np.uint32(255)]
    return moved


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each non-empty span ``data[start:end]``; spans may overlap."""
    if not len(starts):
        return np.empty(0, np.uint32)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    to_end = np.repeat(lengths, lengths) - 1 - place
    parts = CONTRIBUTIONS[to_end % BLOCK, data[np.repeat(starts, lengths) + place]]
    # Blocks are aligned to a span's end, so only its first one may be short.
    opens = np.flatnonzero((place == 0) | (to_end % BLOCK == BLOCK - 1))
    blocks = np.bitwise_xor.reduceat(parts, opens)
    n_blocks = (lengths - 1) // BLOCK + 1
    at = np.cumsum(n_blocks) - n_blocks
    register = STARTS[lengths - (n_blocks - 1) * BLOCK] ^ blocks[at]
    longer, done = np.flatnonzero(n_blocks > 1), 1
    while len(longer):
        register[longer] = over_block(register[longer]) ^ blocks[at[longer] + done]
        done += 1
        longer = longer[n_blocks[longer] > done]
    return register ^ FULL
