"""Hashes of all words of many texts at once, without a Python object for each word.

A word is a run of bytes between ASCII white space, with A to Z in lower case. Its hash is a sum
of random numbers for its bytes, weighted by powers of an odd number modulo 2**64. Running sums
over a whole block of texts give the hashes of all its words by one subtraction each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ordersight.llm.frequency_filter import mix

# Texts are taken together up to this many bytes; a longer one is a block by itself.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\v\f\r"
END = mix(np.array([1], np.uint64))[0]


@lru_cache(maxsize=1)
def _byte_numbers() -> np.ndarray:
    """A random number for each byte, the same for both cases of a letter."""
    numbers = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
    numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    return numbers


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _hash_block(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, :data:`END` behind each text, and each text's start."""
    blank = np.zeros(256, bool)
    blank[list(SPACES)] = True
    inside = np.r_[False, ~blank[data], False]
    firsts = inside[1:-1] & ~inside[:-2]
    lasts = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    firsts[cuts] = inside[1:-1][cuts]
    lasts[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(firsts), np.flatnonzero(lasts) + 1
    size = max(BLOCK_BYTES, 1 << (len(data) - 1).bit_length() if len(data) else 0) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_numbers()[data] * _powers(BASE, size)[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 2**64), size)[starts])
    before = np.searchsorted(starts, bounds)
    tokens = np.insert(words, before[1:], END)
    return tokens, before[:-1] + np.arange(len(bounds) - 1)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one block of texts after another: the hashes of their tokens, and each text's start.

    Every text ends with the token :data:`END`. There must be no null.
    """
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(part):
            continue
        part = part.cast(pa.large_string())
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(part))
            block = bounds[first : last + 1]
            yield _hash_block(data[block[0] : block[-1]], block - block[0])
            first = last


def joined(blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several blocks as one."""
    tokens, starts, size = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for block, begins in blocks:
        tokens.append(block)
        starts.append(begins + size)
        size += len(block)
    return np.concatenate(tokens), np.concatenate(starts)
