"""Text columns of Arrow batches as flat byte arrays.

Words, lines and windows of all documents of a batch are found by NumPy
operations on one array instead of a loop over rows.  Texts are UTF-8; null
counts as the empty text.  Batches are cut into pieces of a few megabytes, so a
worker's memory does not depend on how many or how long the documents are (a
single longer document forms a piece of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class SpanHashes:
    """64-bit hashes of any spans of a byte array, each in constant time.

    A span's hash is a polynomial in an odd base, taken modulo 2**64 from prefix
    sums.  It depends only on the span's bytes, not on where the span lies.
    """

    _table = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64)
    _base, _inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
    _up = _down = np.ones(1, dtype=np.uint64)

    @classmethod
    def _powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._up) < n:
            for name, base in (("_up", cls._base), ("_down", cls._inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls._up[:n], cls._down[:n]

    def __init__(self, data: np.ndarray):
        up, self._back = self._powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._table[data] * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def of_windows(self, length: int) -> np.ndarray:
        """The hashes of all windows of ``length`` bytes, by their start."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._back[:n])


class TextBatch:
    """Some texts, end to end, with the places of their words."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = self.texts.buffers()
        at = self.texts.offset
        ends = np.frombuffer(offsets, np.int64)[at : at + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.bytes = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~SPACE[self.bytes]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; a word never runs from one text into the next."""
        return self.spans(self.in_word)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are ``inside`` and in one text."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        return starts, ends

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text i has the words from ``word_bounds[i]`` up to ``word_bounds[i + 1]``."""
        return np.searchsorted(self.words[0], self.offsets)

    def ids_of(self, keep: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number equal strings alike: the kept bytes are cut into strings of these lengths."""
        return self.encoded(keep, lengths).indices.to_numpy(zero_copy_only=False).astype(np.int64)

    def encoded(self, keep: np.ndarray, lengths: np.ndarray) -> pa.DictionaryArray:
        """The kept bytes, cut into strings of these lengths, each distinct one stored once."""
        ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        strings = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(self.bytes[keep])]
        )
        return strings.dictionary_encode()


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Cut batches so that the texts of each piece take about ``max_bytes``, or are a single text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        turn = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(turn, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            part = batch.slice(start, end - start)
            yield part, TextBatch(part.column(column))
