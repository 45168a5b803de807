"""A log-frequency Bloom filter: roughly how often each key occurred, in few bits.

A count is stored as its level, by setting bits for the key at every level up to it. Levels are
the counts themselves up to ``EXACT`` and then grow by the factor ``LOG_BASE``. Asking goes up
from level 1 until a bit is missing. A key may thus seem more frequent than it was, rarely, but
never less. Keys are unsigned 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16
BLOCK_BYTES = (1 << BLOCK_BITS) // 8
# Bits of a filter for each key and level, for every hash function: keeps half of them unset.
BITS_PER_HASH = 1.45
EXACT = 25
LOG_BASE = 1.04
MAX_LEVEL = 1100  # of the largest 64-bit count; asking ends there even if the filter is full


def mix(keys: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers from other ones."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def level(counts: np.ndarray) -> np.ndarray:
    """The level that stands for a count of at least 1."""
    above = EXACT + np.floor(np.log(np.maximum(counts, EXACT) / EXACT) / np.log(LOG_BASE) + 1e-9)
    return np.where(counts <= EXACT, counts, above).astype(np.int64)


def count_of(levels: np.ndarray) -> np.ndarray:
    """The count in the middle of a level; 0 for level 0."""
    return np.where(levels <= EXACT, levels, EXACT * LOG_BASE ** (levels - EXACT + 0.5))


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Ascending with the keys, so that sorted keys go through the filter from end to end."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _bit(keys: np.ndarray, level: int, number: int) -> np.ndarray:
    """The place in its block of each key's bit of this number at a level."""
    spread = mix(keys + np.uint64(level))
    step = (spread >> np.uint64(32)) | np.uint64(1)
    return ((spread + np.uint64(number) * step) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


class FrequencyFilter(NamedTuple):
    """``blocks`` has one row of bytes per block; a key's bits are all in one block."""

    blocks: np.ndarray
    hashes: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for keys that weren't put in."""
        found = np.zeros(len(keys), np.int64)
        block = _block(keys, len(self.blocks))
        left, now = np.arange(len(keys)), 1
        while len(left) and now <= MAX_LEVEL:
            for number in range(self.hashes):
                bit = _bit(keys[left], now, number)
                left = left[self.blocks[block[left], bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1]
            found[left] = now
            now += 1
        return found


def fill(keys: np.ndarray, counts: np.ndarray, hashes: int, blocks: int | None = None) -> FrequencyFilter:
    """The filter of these keys, by default as large as they need. Sorted keys are faster."""
    levels = level(counts)
    if blocks is None:
        blocks = 1 + int(levels.sum() * hashes * BITS_PER_HASH) // (1 << BLOCK_BITS)
    bits = np.zeros(blocks << BLOCK_BITS, bool)
    for now in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= now], levels[levels >= now]
        start = _block(keys, blocks) << BLOCK_BITS
        for number in range(hashes):
            bits[start + _bit(keys, now, number)] = True
    return FrequencyFilter(np.packbits(bits, bitorder="little").reshape(blocks, BLOCK_BYTES), hashes)


def build_filter(counts: DataFrame, blocks: int = 2048, hashes: int = 6) -> FrequencyFilter:
    """The filter of rows ``key`` (long, a hash) and ``n``; each block is filled by one task."""

    def fill_block(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        bits = fill(keys, rows["n"].to_numpy(np.int64), hashes, blocks=1).blocks.tobytes()
        return pd.DataFrame({"block": [int(_block(keys[:1], blocks)[0])], "bits": [bits]})

    @F.pandas_udf("int")
    def block_of(keys: pd.Series) -> pd.Series:
        return pd.Series(_block(keys.to_numpy(np.int64).view(np.uint64), blocks).astype(np.int32))

    filled = counts.groupBy(block_of("key").alias("in_block")).applyInPandas(fill_block, "block int, bits binary")
    found = np.zeros((blocks, BLOCK_BYTES), np.uint8)
    for row in filled.toLocalIterator():
        found[row.block] = np.frombuffer(row.bits, np.uint8)
    return FrequencyFilter(found, hashes)
