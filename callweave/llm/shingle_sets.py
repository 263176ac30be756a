"""Shingle sets and blocking keys for a chunk of texts. Similar sets share at least one key."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from callweave.llm.words import WordBatch

# Split sets into more parts than similar sets can differ in, so the most frequent parts (such as
# boilerplate-only ones) can be skipped. These tuning constants do not affect the result.
_PARTS_PER_DIFFERENCE = 1.25
_EXTRA_PARTS = 8
_MAX_SET_SIZE = 1 << 31


class ShingleSets:
    """The sorted distinct shingle hashes of each text; set ``i`` starts at ``bounds[i]``.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int):
        words = WordBatch(texts)
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        shingles = words.shingles(width)[concat_ranges(words.bounds[:-1], counts)]
        bounds = lengths_to_bounds(counts)
        for start, end in zip(bounds, bounds[1:]):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        self.shingles = shingles[is_first_occurrence]
        self.sizes = segment_sums(is_first_occurrence, bounds)
        self.bounds = lengths_to_bounds(self.sizes)

    def ids(self) -> np.ndarray:
        """Return a 64-bit hash of each set, for use as a partition key."""
        return segment_sums(self.shingles, self.bounds).view(np.int64)

    def digests(self) -> list[str]:
        """Return a 128-bit hash of each set, for use as a unique identifier."""
        second_hash = segment_sums(
            mix64(self.shingles + GOLDEN_RATIO_64), self.bounds
        ).view(np.int64)
        return [
            halves.tobytes().hex()
            for halves in np.stack([self.ids(), second_hash], axis=1)
        ]

    def as_lists(self) -> pa.ListArray:
        """Return the sets as an Arrow list array."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.shingles.view(np.int64)
        )

    def part_keys(self, min_percent: int) -> dict[str, np.ndarray]:
        """Return pigeonhole blocking keys per distinct set (Arasu, Ganti and Kaushik, VLDB 2006).

        All sets in a size class hash-partition their shingles the same way, and each part produces
        one key. Two sets that differ in d shingles differ in at most d keys, so they share one of
        their first d + 1 keys under any global ordering; ``spare`` counts the remaining keys. Each
        set gets keys for its own size class and that of its smallest possible match. Empty parts
        sort last and are pruned here as long as enough keys remain.
        """
        set_ids, unique_rows = np.unique(self.ids(), return_index=True)
        set_ids = set_ids[self.sizes[unique_rows] > 0]
        unique_rows = unique_rows[self.sizes[unique_rows] > 0]
        upper_bounds = _size_class_upper_bounds(min_percent)
        own_class = np.searchsorted(upper_bounds, self.sizes[unique_rows])
        lower_class = np.searchsorted(
            upper_bounds, -(-self.sizes[unique_rows] * min_percent // 100)
        )
        spans_classes = lower_class < own_class
        set_ids = np.append(set_ids, set_ids[spans_classes])
        rows = np.append(unique_rows, unique_rows[spans_classes])
        size_class = np.append(own_class, lower_class[spans_classes])

        sizes = self.sizes[rows]
        max_sizes = upper_bounds[size_class]
        num_required = _max_differences(np.minimum(sizes, max_sizes), min_percent) + 1
        num_parts = (
            _PARTS_PER_DIFFERENCE * _max_differences(max_sizes, min_percent)
        ).astype(np.int64)
        num_parts += 1 + _EXTRA_PARTS
        part_bounds = lengths_to_bounds(num_parts)
        shingles = self.shingles[concat_ranges(self.bounds[rows], sizes)]
        part_idx = (shingles >> 33).astype(np.int64) * np.repeat(num_parts, sizes) >> 31
        part_hashes = np.zeros(part_bounds[-1], np.uint64)
        np.add.at(part_hashes, np.repeat(part_bounds[:-1], sizes) + part_idx, shingles)

        set_idx = segment_ids(part_bounds)
        is_empty = part_hashes == 0
        empty_cumsum = lengths_to_bounds(is_empty)
        num_empty_after = empty_cumsum[part_bounds[1:]][set_idx] - empty_cumsum[1:]
        is_pruned = is_empty & (num_empty_after < (num_parts - num_required)[set_idx])
        num_spare = num_parts - num_required - segment_sums(is_pruned, part_bounds)
        retained_idx = np.flatnonzero(~is_pruned)
        set_idx = set_idx[retained_idx]
        part_salt = size_class[set_idx] << 40 | (retained_idx - part_bounds[set_idx])
        return {
            "key": mix64(part_hashes[retained_idx] + mix64(part_salt + 1)).view(
                np.int64
            ),
            "set_id": set_ids[set_idx],
            "size_class": size_class[set_idx],
            "spare": num_spare[set_idx],
        }


def _max_differences(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    return sizes * (100 - min_percent) // min_percent


def _size_class_upper_bounds(min_percent: int) -> np.ndarray:
    """Return each class's maximum set size. Similar sets fall in the same or adjacent classes."""
    upper_bounds = [8]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append(upper_bounds[-1] * max(2, ceil(100 / min_percent)))
    return np.array(upper_bounds)
