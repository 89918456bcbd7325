"""Token ids of texts by a tokenizers file, with words encoded once and remembered."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerline.llm.words import SLICE_BYTES, Words, text_slices

#: Memory for the words that a worker remembers; beyond that it forgets those that it met only once.
REMEMBERED_BYTES = 48_000_000

_GAP = np.isin(np.arange(256), [0x20, 0x0A])
_OTHER_SPACE = np.isin(np.arange(256), [0x09, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F])
_LONG_SPACES = [chr(x).encode() for x in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _mixed_gaps(data: np.ndarray) -> np.ndarray:
    """Where other white space stands before a space or line feed; a cut there could split a run of white space."""
    places = [np.flatnonzero(_OTHER_SPACE[data[:-1]] & _GAP[data[1:]])]
    leads = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    for space in _LONG_SPACES:
        found = leads[leads + len(space) < len(data)]
        for k, byte in enumerate(space):
            found = found[data[found + k] == byte]
        places.append(found[_GAP[data[found + len(space)]]])
    return np.concatenate(places)


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, the same ids as for the whole text.

    Many tokenizers cut a text into words before anything else, so the ids of a text are those
    of its words in a row.  This holds for byte-level tokenizers with the usual split pattern
    (a word takes the white space before it along) and for tokenizers whose split drops white
    space.  Files of any other kind are encoded text by text.

    Words are found, looked up by a 64-bit hash and replaced by their ids with numpy, many texts at a time.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            split = json.load(file).get("pre_tokenizer") or {}
        first = split["pretokenizers"][0] if split.get("type") == "Sequence" else split
        self.with_gaps = first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")
        self.by_word = self.with_gaps or (first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
                                          and " " not in first["pattern"].get("Regex", " "))
        # For each remembered word its hash, the place and number of its ids, and whether it was met again.
        self.hashes, self.places, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _forget(self) -> None:
        """Forget words not met again since the last time, or all if that frees less than half of the memory."""
        kept = self.again
        if 25 * kept.sum() + 4 * self.lengths[kept].sum() > REMEMBERED_BYTES / 2:
            kept = np.zeros(len(kept), bool)
        ids = self._ids_of(np.flatnonzero(kept))
        self.hashes, self.lengths = self.hashes[kept], self.lengths[kept]
        self.places, self.again = np.cumsum(self.lengths) - self.lengths, np.zeros(len(self.hashes), bool)
        self.ids, self.used = np.concatenate((ids, np.zeros(1 << 16, np.uint32))), len(ids)

    def _ids_of(self, entries: np.ndarray) -> np.ndarray:
        """The ids of remembered words, end to end."""
        lengths = self.lengths[entries]
        return self.ids[np.arange(lengths.sum()) + np.repeat(self.places[entries] - (np.cumsum(lengths) - lengths), lengths)]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = ~_GAP[data]
        last = np.zeros(len(data) + 1, bool)
        last[offsets] = True
        closing = inside & (last[1:] | ~np.append(inside[1:], False))
        if self.with_gaps:  # a word starts where the one before ends; white space at a text's end is a word
            closing |= last[1:]
        ends = np.flatnonzero(closing) + 1
        if self.with_gaps:
            starts = np.maximum(np.append(0, ends[:-1]), offsets[np.searchsorted(offsets, ends) - 1]) if len(ends) else ends
        else:
            starts = np.flatnonzero(inside & (last[:-1] | ~np.append(False, inside[:-1])))
        return Words(data, starts, ends, np.diff(np.searchsorted(ends, offsets, "right")))

    def _learn(self, words: Words, hashes: np.ndarray, which: np.ndarray) -> None:
        """Encode and remember words; ``hashes`` are those of ``which``, in ascending order."""
        data = words.data.tobytes()
        encoded = self._encode([data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True)])
        lengths = np.array([len(x) for x in encoded], np.int64)
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(total, len(self.ids)), np.uint32)))
        self.ids[self.used:self.used + total] = np.fromiter((i for x in encoded for i in x), np.uint32, total)
        at = np.searchsorted(self.hashes, hashes)
        self.places = np.insert(self.places, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.again = np.insert(self.again, at, False)
        self.used += total

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start and end."""
        words = self._split(data, offsets)
        hashes, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if 25 * (len(self.hashes) + len(hashes)) + 4 * self.used > REMEMBERED_BYTES:
            self._forget()
        # The remembered hashes are sorted, so finding a few words doesn't cost a pass over all of them.
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        self.again[at[known]] = True
        if not known.all():
            self._learn(words, hashes[~known], first[~known])
        entry = np.searchsorted(self.hashes, hashes)[word]
        return self._ids_of(entry), np.append(0, np.cumsum(self.lengths[entry]))[np.append(0, np.cumsum(words.counts))]

    def encode(self, texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[bytes]:
        """The ids of each text of a string or binary column, in order; NULL counts as empty.

        Larger slices take less time and more memory.
        """
        for _, _, data, offsets in text_slices(texts, slice_bytes):
            whole = np.zeros(len(offsets) - 1, bool)
            if not self.by_word:
                whole[:] = True
            elif self.with_gaps and len(data):
                whole[np.searchsorted(offsets, _mixed_gaps(data), "right") - 1] = True
            ids, places = self._encode_words(data, offsets) if not whole.all() else (np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))
            content = ids.astype("<u4").tobytes()
            for number, alone in enumerate(whole.tolist()):
                if alone:
                    text = data[offsets[number]:offsets[number + 1]].tobytes().decode("utf-8", "replace")
                    yield np.array(self._encode([text])[0], "<u4").tobytes()
                else:
                    yield content[4 * places[number]:4 * places[number + 1]]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encoder(file: str, folder: str | None = None) -> WordEncoder:
    """The encoder of a tokenizers file, kept until this process asks for another one.

    ``folder`` defaults to the folder that TOKENIZER_DIR names in this process.
    """
    return _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
