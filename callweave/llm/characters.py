"""Represent a batch of texts as a single array of lowercase code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    factorize,
    segment_sums,
)

SPACE = ord(" ")


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


class CharacterBatch:
    """Concatenated, newline-terminated texts; text ``i`` starts at offset ``bounds[i]``."""

    def __init__(self, code_points: np.ndarray, bounds: np.ndarray):
        self.points, self.bounds = code_points, bounds
        self._alphabet = np.flatnonzero(np.bincount(code_points, minlength=1))

    @classmethod
    def of(cls, texts: Sequence[str]) -> CharacterBatch:
        lowercased = [text.lower() + "\n" for text in texts]
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
        return cls(code_points, lengths_to_bounds([len(text) for text in lowercased]))

    def each(self, func: Callable[[str], object], dtype=bool) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table.take(self.points)

    def rewritten(
        self, code_points: np.ndarray, keep_mask: np.ndarray
    ) -> CharacterBatch:
        """Return a batch with characters replaced by ``code_points``, filtered by ``keep_mask``."""
        return CharacterBatch(
            code_points[keep_mask],
            lengths_to_bounds(segment_sums(keep_mask, self.bounds)),
        )

    def letters_only(self) -> CharacterBatch:
        """Keep only the runs of letters in each text, each followed by a single space."""
        letter_mask = self.each(is_letter)
        return self.rewritten(
            np.where(letter_mask, self.points, SPACE),
            letter_mask | np.roll(letter_mask, 1),
        )

    def texts(self) -> list[str]:
        """Decode the batch into one string per text."""
        joined = self.points.astype("<u4").tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in zip(self.bounds, self.bounds[1:])]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams as rows, and the index of the one ending at each character.

        Each text is left-padded with spaces.
        """
        if not len(self.points):
            return np.zeros((0, order), np.uint32), np.zeros(0, np.intp)
        pad_indices = np.repeat(self.bounds[:-1], order - 1)
        padded = np.insert(self.points, pad_indices, SPACE)
        padded_u64 = padded.astype(np.uint64)
        hashes = padded_u64[: len(padded_u64) - order + 1].copy()
        for offset in range(1, order):
            hashes *= GOLDEN_RATIO_64
            hashes += padded_u64[offset : len(hashes) + offset]
        is_text = np.insert(np.ones(len(self.points), bool), pad_indices, False)
        window_starts = np.flatnonzero(is_text[order - 1 :])
        codes, unique_indices = factorize(hashes[window_starts])
        return sliding_window_view(padded, order)[window_starts[unique_indices]], codes
