"""Split a chunk of texts into words, represented as offsets into one buffer and 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    find_true_runs,
    segment_sums,
)
from callweave.llm.corpus import to_utf8_bytes


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = _build_translation_table(rb"[\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(rb"[^a-z0-9\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch:
    """The words in a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, texts: pa.ChunkedArray, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ):
        encoded = to_utf8_bytes(texts)
        self._data = b" ".join(encoded).translate(translation_table)
        self._starts, self._ends = find_true_runs(
            np.frombuffer(self._data, np.uint8) != ord(" ")
        )
        self.bounds = np.searchsorted(
            self._starts, lengths_to_bounds([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_slices(self._data, self._starts, self._ends)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(self.bounds[-1])

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        hashes = self.hashes()
        remaining = self.remaining()
        shingles = hashes.copy()
        for offset in range(1, width):
            shingles *= GOLDEN_RATIO_64
            shingles[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(shingles)

    def passage(self, start: int, end: int) -> str:
        """Return the words in ``[start, end)``, joined by single spaces."""
        span = self._data[self._starts[start] : self._ends[end - 1]]
        return b" ".join(span.split()).decode(errors="replace")


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each slice of ``data``, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_slices), tail_counts)
    tails = (
        blocks[starts[slice_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
    )
    tails = mix64(mix64(tails) + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_slices] += segment_sums(tails, lengths_to_bounds(tail_counts))
    return mix64(hashes)
