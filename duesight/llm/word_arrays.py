"""Words of a batch of texts as numpy arrays, without a Python loop over words.

A batch is taken straight from an Arrow string column: its UTF-8 bytes and the
offsets of its rows. Words are maximal runs of bytes that a table marks as
inside a word. Every word gets a 64-bit hash of its bytes, from which callers
build hashes of word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; temporary arrays take about 50 times as much.
SLICE_BYTES = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Finalising mix of 64-bit integers (SplitMix64), so that every bit counts."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit constants; other streams give other constants."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)
    return _mixed(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE = seeds(256, 1)
_PLACE = seeds(4096, 2)

#: Word bytes: all but space and the ASCII controls tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Word bytes: ASCII letters and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: The same, and the digits 0 to 9.
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of some consecutive texts: byte spans, hashes and text boundaries."""

    data: np.ndarray        # the texts' bytes
    start: np.ndarray       # first byte of each word
    end: np.ndarray         # one past its last byte
    first: np.ndarray       # first word of each text, and the word count last

    def hashes(self, lower: bool = False, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash per word, of its first ``prefix`` bytes if that is given."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        length = self.end - self.start
        if prefix is not None:
            length = np.minimum(length, prefix)
        begins = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = np.arange(begins[-1] + length[-1]) - np.repeat(begins, length)
        taken = self.data[place + np.repeat(self.start, length)]
        if lower:
            taken = _LOWER[taken]
        sums = np.add.reduceat(_BYTE[taken] * _PLACE[place & 4095], begins)
        return _mixed(sums + length.astype(np.uint64))

    def sequences(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words of one text, and each text's first run.

        A text with fewer words has no run.
        """
        counts = np.maximum(np.diff(self.first) - n + 1, 0)
        if len(hashes) < n:
            return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
        factors = seeds(n, 3)
        total = hashes[: len(hashes) - n + 1] * factors[0]
        for k in range(1, n):
            total = total + hashes[k : len(hashes) - n + 1 + k] * factors[k]
        offsets = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(offsets[-1]) + np.repeat(self.first[:-1] - offsets[:-1], counts)
        return _mixed(total[at]), offsets


def find_words(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> Words:
    """The words of a null-free Arrow string array."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    within = inside[data]
    # A text's first byte starts a word even when the text before ends in one.
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = within[1:] != within[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    is_word = within[edges[:-1]]
    start, end = edges[:-1][is_word], edges[1:][is_word]
    return Words(data, start, end, np.searchsorted(start, offsets))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text each.

    Yields the rows and their texts with nulls as empty texts. A longer text
    forms a run of its own, so every text stays whole.
    """
    texts = pc.fill_null(batch.column(column), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(begin, end - begin), texts.slice(begin, end - begin)
        begin = end
