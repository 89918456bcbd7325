"""Elias-Fano coding of non-decreasing integers, with a select structure.

n values up to u take about 2 + log2(u / n) bits each.  The low bits of each value are stored
as they are; the high bits are a bit vector in which value i sets bit (high part + i).
Finding value i means finding the i-th set bit, which the counts of set bits before each block
of 512 bits narrow down to one block.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BITS = 512
_HEADER = struct.Struct("<QB7xQ")


class EliasFano:
    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        padded = np.zeros(-(-len(high) // (BLOCK_BITS // 8)) * (BLOCK_BITS // 8), np.uint8)
        padded[:len(high)] = high
        ones = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
        self.before = np.concatenate(([0], np.cumsum(ones))).astype(np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode values in non-decreasing order, each at least 0."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        largest = int(values[-1]) if count else 0
        low_bits = max(0, (largest // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8)), np.packbits(high))

    def _low(self, numbers: np.ndarray) -> np.ndarray:
        bits = numbers.astype(np.int64)[:, None] * self.low_bits + np.arange(self.low_bits)
        set_bits = (self.low[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1
        return (set_bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, number: int) -> int:
        """Value ``number``, counted from 0."""
        if not 0 <= number < self.count:
            raise IndexError(number)
        block = int(np.searchsorted(self.before, number, "right")) - 1
        size = BLOCK_BITS // 8
        ones = np.flatnonzero(np.unpackbits(self.high[block * size:(block + 1) * size]))
        place = block * BLOCK_BITS + int(ones[number - int(self.before[block])])
        return ((place - number) << self.low_bits) + int(self._low(np.array([number]))[0])

    def values(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """Values ``first`` to ``last`` (exclusive) in order, decoded together."""
        last = self.count if last is None else last
        if last <= first:
            return np.zeros(0, np.uint64)
        size = BLOCK_BITS // 8
        block = int(np.searchsorted(self.before, first, "right")) - 1
        end = int(np.searchsorted(self.before, last, "left"))
        ones = np.flatnonzero(np.unpackbits(self.high[block * size:end * size])) + block * BLOCK_BITS
        skip = first - int(self.before[block])
        high = ones[skip:skip + last - first] - np.arange(first, last)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) + self._low(np.arange(first, last))

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.count, self.low_bits, len(self.high)) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> EliasFano:
        count, low_bits, high_bytes = _HEADER.unpack_from(content)
        rest = np.frombuffer(content, np.uint8, offset=_HEADER.size)
        return cls(count, low_bits, rest[high_bytes:], rest[:high_bytes])
