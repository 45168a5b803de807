"""A wavelet matrix: a sequence of token ids as bit planes that answer questions in place.

Level by level, from the highest bit down, one plane holds that bit of every id; ids with a 0
then move in front of those with a 1, both keeping their order. Counts of ones per block of 512
bits (the rank directory) make it possible to follow one place, or all places of one id, through
the planes without unpacking them. The planes of n ids below 2^b take b * n bits and the counts
another 6 %.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<4sIQ")  # mark, number of planes, number of ids
_MARK = b"WVM1"
_BLOCK = 512  # bits between two counts
_WORDS = _BLOCK // 64


class WaveletMatrix:
    """Built with :meth:`build`, kept as :meth:`to_bytes`, opened with :meth:`from_bytes`."""

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray):
        self.size = size
        self.planes = planes  # uint64, one row of whole blocks per level
        self.ranks = ranks  # ones before each block, and in all; one row per level
        self.zeros = size - ranks[:, -1].astype(np.int64)

    def __len__(self) -> int:
        return self.size

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        blocks = -(-len(ids) // _BLOCK)
        planes = np.zeros((levels, blocks * _WORDS), np.uint64)
        ranks = np.zeros((levels, blocks + 1), np.uint32)
        for level in range(levels):
            ones = (ids >> (levels - 1 - level)) & 1 != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            per_block = np.bitwise_count(planes[level]).reshape(blocks, _WORDS).sum(1, np.uint32)
            np.cumsum(per_block, out=ranks[level, 1:])
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(size=len(ids), planes=planes, ranks=ranks)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(_MARK, len(self.planes), self.size)
        return b"".join([header, self.planes.tobytes(), self.ranks.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        mark, levels, size = _HEADER.unpack_from(data)
        if mark != _MARK:
            raise ValueError("not a wavelet matrix")
        blocks = -(-size // _BLOCK)
        planes = np.frombuffer(data, np.uint64, levels * blocks * _WORDS, _HEADER.size)
        ranks = np.frombuffer(data, np.uint32, levels * (blocks + 1), _HEADER.size + planes.nbytes)
        return cls(size, planes.reshape(levels, -1), ranks.reshape(levels, -1))

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """How many ones a plane has before each place."""
        block, rest = np.divmod(places, _BLOCK)
        ones = self.ranks[level, block].astype(np.int64)
        plane = self.planes[level]
        for word in range(_WORDS):
            used = np.clip(rest - 64 * word, 0, 64)
            some = np.flatnonzero(used)
            bits = plane[block[some] * _WORDS + word] << (64 - used[some]).astype(np.uint64)
            ones[some] += np.bitwise_count(bits)
        return ones

    def _place_of(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Where a plane has its nth (from 0) one or zero."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        block = np.searchsorted(before, nth, "right") - 1
        places = np.empty(len(nth), np.int64)
        for start in range(0, len(nth), 1 << 14):  # unpacks so many blocks at a time
            part = slice(start, start + (1 << 14))
            words = self.planes[level].reshape(-1, _WORDS)[block[part]]
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little") == bit
            left = nth[part] - before[block[part]] + 1
            places[part] = (bits.cumsum(1, np.int32) >= left[:, None]).argmax(1)
        return block * _BLOCK + places

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        places = np.asarray(places, np.int64)
        if len(places) and not 0 <= places.min() <= places.max() < self.size:
            raise IndexError("no such place")
        ids = np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, places)
            bit = self._ones_before(level, places + 1) > ones
            places = np.where(bit, zeros + ones, places - ones)
            ids = ids << 1 | bit
        return ids

    def _range_of(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in [start, end) lie below the last plane."""
        levels = len(self.planes)
        if token < 0 or token >> levels:
            return 0, 0
        at = np.array([start, end], np.int64)
        for level in range(levels):
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if token >> (levels - 1 - level) & 1 else at - ones
        return int(at[0]), int(at[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in [start, end)."""
        first, last = self._range_of(token, start, self.size if end is None else end)
        return last - first

    def places_of(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """All places in [start, end) where a token occurs, in order."""
        first, last = self._range_of(token, start, self.size if end is None else end)
        places = np.arange(first, last)
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            places = self._place_of(level, bit, places - bit * self.zeros[level])
        return places

    def all_ids(self) -> np.ndarray:
        """The whole sequence."""
        levels = len(self.planes)
        ids = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            packed = self.planes[level].view(np.uint8)
            ones = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            above, zeros = np.empty_like(ids), self.zeros[level]
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << (levels - 1 - level))
            ids = above
        return ids
