"""Splitting and hashing the words of many texts at once with numpy.

Texts travel from Spark as Arrow binary columns (UTF-8 bytes), so a batch is one
byte buffer with offsets.  The functions here work on slices of such a buffer,
bounded in bytes, and never loop over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000

_BYTES = np.arange(256)
#: The ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: A-Z to a-z, all other bytes as they are.
FOLD = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_weights = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _position_weights(longest: int) -> np.ndarray:
    """A fixed pseudo-random odd factor for each byte position of a word."""
    global _weights
    if longest > len(_weights):
        _weights = mix(np.arange(1, 2 * longest + 1, dtype=np.uint64)) | np.uint64(1)
    return _weights


@dataclass
class Words:
    """The words of a slice of texts: byte ranges in ``data`` and the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self, fold: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word; ``fold`` maps bytes first (for example to lower case)."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        letters = self.data[place + np.repeat(self.starts, lengths)]
        if fold is not None:
            letters = fold[letters]
        weighted = (letters.astype(np.uint64) + np.uint64(1)) * _position_weights(int(lengths.max()))[place]
        return mix(np.add.reduceat(weighted, begins))


def split_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE) -> Words:
    """Find the runs of bytes that are no separators; a word never crosses two texts.

    ``offsets`` holds where each text starts in ``data``, and the end of the last one.
    """
    inside = ~separator[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    starts = np.flatnonzero(inside & (opens[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (opens[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, starts, ends, counts)


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of texts of about ``most_bytes`` bytes; NULL counts as empty.

    Yields the first and last row (end exclusive), their bytes and their offsets from 0.
    A text longer than that comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of each text.

    Returns the window hashes, the index of each window's first word and the number
    of windows of each text; texts with fewer words have none.
    """
    total = len(hashes)
    number = np.maximum(counts - size + 1, 0)
    if total < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), number
    ends = np.repeat(np.cumsum(counts), counts)
    firsts = np.flatnonzero(np.arange(total) + size <= ends)
    combined = np.zeros(len(firsts), np.uint64)
    for k in range(size):
        combined = mix(combined + hashes[firsts + k] * np.uint64(2 * k + 3)) if k else hashes[firsts] * np.uint64(3)
    return combined, firsts, number
