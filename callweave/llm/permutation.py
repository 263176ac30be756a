"""A keyed permutation of ``0 .. size - 1``, computed on demand (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from callweave.llm.arrays import mix64


class FeistelPermutation:
    """A Feistel network over the smallest even number of bits that can represent ``size`` values.

    Uses cycle-walking: out-of-range results are permuted again until they are less than ``size``.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half_bits) - 1
        self._step_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted.")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._step_keys:
            left, right = right, left ^ (mix64(right + key) & self._mask)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._step_keys[::-1]:
            left, right = right ^ (mix64(left + key) & self._mask), left
        return left << self._half_bits | right
