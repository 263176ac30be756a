"""A signature tree over the sets in one tile, with a dual-tree traversal to find similar pairs.

Each set is a leaf with a bitmap of its tokens. A node stores the OR of its children's bitmaps and
their size range, which give an upper bound on the overlap of any two sets under a pair of nodes.
The traversal starts at (root, root) and prunes a node pair as soon as that bound is too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from callweave.llm.arrays import factorize, segment_ids, segment_sums

FANOUT = 4
_BITMAP_WORDS_PER_STEP = 1 << 18


class _TreeLevel(NamedTuple):
    """One tree level. ``hidden`` is the maximum number of tokens a set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self.smallest), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return _TreeLevel(
            *(
                ufunc.reduceat(values, group_starts)
                for ufunc, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """A tree over sets of distinct tokens; set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``.

    The most frequent tokens each get a dedicated bit in the first half of a bitmap, and the rest
    share the second half. A token found in only one set cannot add to an overlap and gets no bit.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        self._tokens, self._bounds = tokens, bounds
        sizes = np.diff(bounds)
        self._half_words = int(2 * sizes.mean()) // 64 + 1
        half_bits = 64 * self._half_words
        codes, _ = factorize(tokens)
        frequencies = np.bincount(codes)
        rank = np.empty_like(frequencies)
        rank[np.argsort(-frequencies)] = np.arange(len(frequencies))
        is_shared = frequencies[codes] > 1
        bits = np.where(rank < half_bits, rank, half_bits + rank % half_bits)[
            codes[is_shared]
        ]
        bitmaps = np.zeros((len(sizes), 2 * self._half_words), np.uint64)
        word_indices = segment_ids(bounds)[is_shared] * bitmaps.shape[1] + bits // 64
        np.bitwise_or.at(
            bitmaps.ravel(), word_indices, np.uint64(1) << (bits % 64).astype(np.uint64)
        )
        collision_counts = segment_sums(is_shared, bounds) - _popcount(bitmaps)
        self._levels = [_TreeLevel(bitmaps, sizes, sizes, collision_counts)]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())

    def similar_pairs(
        self, min_percent: int, left_end: int, right_start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all pairs ``left < right`` with Jaccard similarity >= ``min_percent``.

        Only pairs with ``left < left_end`` and ``right >= right_start`` are considered.
        """
        root = np.zeros(1, np.intp)
        stack = [(len(self._levels) - 1, root, root)]
        batch_size = max(1, _BITMAP_WORDS_PER_STEP // (2 * self._half_words))
        while stack:
            height, left, right = stack.pop()
            if len(left) > batch_size:
                stack.append((height, left[batch_size:], right[batch_size:]))
                left = left[:batch_size]
                right = right[:batch_size]
            level = self._levels[height]
            leaves_per_node = FANOUT**height
            in_range = (left * leaves_per_node < left_end) & (
                (right + 1) * leaves_per_node > right_start
            )
            in_range &= (right < len(level.smallest)) & (
                left <= right if height else left < right
            )
            left, right = _filter_candidate_pairs(
                level, left[in_range], right[in_range], min_percent
            )
            if not height:
                yield self._confirmed(left, right, min_percent)
            elif len(left):
                left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
                left = (left[:, None] * FANOUT + left_child).ravel()
                right = (right[:, None] * FANOUT + right_child).ravel()
                stack.append((height - 1, left, right))

    def _confirmed(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify leaf pairs. Dedicated bits confirm most; the rest need an exact intersection."""
        leaves = self._levels[0]
        dedicated_bits = leaves.bitmaps[:, : self._half_words]
        min_overlap = _min_overlap(
            leaves.smallest[left], leaves.smallest[right], min_percent
        )
        overlap = _popcount(dedicated_bits[left] & dedicated_bits[right])
        for pair_index in np.flatnonzero(overlap < min_overlap):
            token_sets = self._set(left[pair_index]), self._set(right[pair_index])
            overlap[pair_index] = len(np.intersect1d(*token_sets, assume_unique=True))
        return left[overlap >= min_overlap], right[overlap >= min_overlap]

    def _set(self, index: int) -> np.ndarray:
        return self._tokens[self._bounds[index] : self._bounds[index + 1]]


def _filter_candidate_pairs(
    level: _TreeLevel, left: np.ndarray, right: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep node pairs whose overlap upper bound meets the threshold for their smallest sets."""
    min_overlap = _min_overlap(level.smallest[left], level.smallest[right], min_percent)
    size_mask = np.minimum(level.largest[left], level.largest[right]) >= min_overlap
    left = left[size_mask]
    right = right[size_mask]
    min_overlap = min_overlap[size_mask]
    upper_bound = _popcount(level.bitmaps[left] & level.bitmaps[right])
    upper_bound += np.minimum(level.hidden[left], level.hidden[right])
    return left[upper_bound >= min_overlap], right[upper_bound >= min_overlap]


def _min_overlap(
    left_sizes: np.ndarray, right_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    return -(-min_percent * (left_sizes + right_sizes) // (100 + min_percent))


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
