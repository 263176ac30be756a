"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or repetition.

Each ambiguous word becomes a lattice in which a character can map to a letter, a space or epsilon
(deletion), at a cost in bits. The Viterbi algorithm finds the path that minimizes the channel cost
plus the surprisal under a character language model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    factorize,
    mix64,
    concat_ranges,
    find_true_runs,
    segment_sums,
)
from callweave.llm.characters import SPACE, CharacterBatch, is_letter
from callweave.llm.kneser_ney import CharacterModel

# Maps each leetspeak digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATOR_CHARS = " .-_*"

# Channel cost of each edit type, in bits.
_SYMBOL_AS_LETTER_COST = 2.0
_SYMBOL_AS_SPACE_WITHIN_WORD_COST = 10.0
_SEPARATOR_AS_SPACE_COST = 5.0
_REPEATED_LETTER_COST = 8.0

# Longer words are split into segments of this many characters, which are decoded independently.
_LATTICE_LENGTH = 48

_EPSILON_SYMBOL = 0
_CANDIDATES_PER_CHAR = 4


def deobfuscate(texts: Sequence[str], model: CharacterModel) -> list[str]:
    """Decode each text into its most likely lowercase words, each followed by a space."""
    characters = CharacterBatch.of(texts)
    code_points = characters.points
    is_alpha = characters.each(is_letter)
    is_symbol = characters.each(LEETSPEAK.__contains__)
    is_separator = _find_separators(
        characters.each(SEPARATOR_CHARS.__contains__), is_alpha | is_symbol
    )
    is_repeat = (is_alpha | is_symbol) & (code_points == np.roll(code_points, 1))
    starts, lengths = _find_ambiguous_spans(
        is_alpha,
        is_alpha | is_symbol | is_separator,
        is_symbol | is_separator | is_repeat,
    )

    positions = concat_ranges(starts, lengths)
    hashes = mix64(
        (positions - np.repeat(starts, lengths)) << 32 | code_points[positions]
    )
    span_codes, unique_idx = factorize(segment_sums(hashes, lengths_to_bounds(lengths)))
    unique_pos = concat_ranges(starts[unique_idx], lengths[unique_idx])
    bounds = lengths_to_bounds(lengths[unique_idx])
    lattices = _build_lattices(
        code_points[unique_pos], is_alpha[unique_pos], is_separator[unique_pos], bounds
    )
    decoded = code_points.copy()
    decoded[positions] = viterbi(*lattices, bounds, model)[
        concat_ranges(bounds[span_codes], lengths)
    ]
    return (
        characters.rewritten(decoded, decoded != _EPSILON_SYMBOL).letters_only().texts()
    )


def _find_separators(is_separator_char: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Return a mask of the separators within runs of three or more isolated characters."""
    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    between_isolated = (
        is_separator_char & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    )
    return between_isolated & (
        np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
    )


def _find_ambiguous_spans(
    is_alpha: np.ndarray, in_word: np.ndarray, is_ambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment starts and lengths for ambiguous words that contain at least one letter."""
    starts, ends = find_true_runs(in_word)
    ambiguous_idx = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_ambiguous), "right") - 1
    )
    starts, lengths = starts[ambiguous_idx], (ends - starts)[ambiguous_idx]
    has_letter = (
        segment_sums(
            is_alpha[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )
        > 0
    )
    starts = starts[has_letter]
    lengths = lengths[has_letter]
    n_segments = -(-lengths // _LATTICE_LENGTH)
    offsets = _LATTICE_LENGTH * concat_ranges(np.zeros_like(starts), n_segments)
    remaining = np.repeat(lengths, n_segments) - offsets
    return np.repeat(starts, n_segments) + offsets, np.minimum(
        remaining, _LATTICE_LENGTH
    )


def _build_lattices(
    code_points: np.ndarray,
    is_alpha: np.ndarray,
    is_separator: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates (two letters, a space and epsilon) and their costs."""
    candidates = np.zeros((len(code_points), _CANDIDATES_PER_CHAR), np.uint32)
    costs = np.full(candidates.shape, np.inf)
    candidates[:, 0], candidates[:, 2], candidates[:, 3] = (
        code_points,
        SPACE,
        _EPSILON_SYMBOL,
    )
    costs[is_alpha, 0] = 0.0
    costs[is_separator, 2:] = _SEPARATOR_AS_SPACE_COST, 0.0

    lengths = np.diff(bounds)
    letter_cumsum = lengths_to_bounds(is_alpha)
    has_letter_before = letter_cumsum[:-1] > np.repeat(
        letter_cumsum[bounds[:-1]], lengths
    )
    has_letter_after = letter_cumsum[1:] < np.repeat(letter_cumsum[bounds[1:]], lengths)
    for symbol, replacements in LEETSPEAK.items():
        pos = np.flatnonzero(code_points == ord(symbol))
        candidates[pos, : len(replacements)] = list(map(ord, replacements))
        costs[pos, : len(replacements)] = _SYMBOL_AS_LETTER_COST
        is_punctuation = ~(has_letter_before[pos] & has_letter_after[pos]) & (
            not symbol.isdigit()
        )
        costs[pos, 2] = np.where(is_punctuation, 0.0, _SYMBOL_AS_SPACE_WITHIN_WORD_COST)

    is_repeat = code_points == np.roll(code_points, 1)
    is_repeat[bounds[:-1]] = False
    is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    costs[is_repeat, 3] = np.where(is_elongated[is_repeat], 0.0, _REPEATED_LETTER_COST)
    return candidates, costs


def viterbi(
    candidates: np.ndarray, costs: np.ndarray, bounds: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the decoded symbol per character; lattice ``i`` spans ``bounds[i]:bounds[i + 1]``.

    All lattices are decoded in lockstep. Within a lattice, only the lowest-cost path for each model
    context is retained. Paths start and end with a space, and consecutive spaces are collapsed.
    """
    lengths = np.diff(bounds)
    lattice_ids = np.arange(len(lengths))
    path_costs = np.zeros(len(lengths))
    contexts = np.zeros((len(lengths), model.order - 1), np.uint32)
    contexts[:, -1] = SPACE
    backpointers = []
    best_paths = np.zeros(len(lengths), np.intp)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[lattice_ids] > step)
        pos = bounds[lattice_ids[active]] + step
        rows, cols = np.nonzero(np.isfinite(costs[pos]))
        parents = active[rows]
        symbols = candidates[pos[rows], cols]
        contexts, surprisal = _extend_contexts(contexts[parents], symbols, model)
        lattice_ids = lattice_ids[parents]
        path_costs = path_costs[parents] + costs[pos[rows], cols] + surprisal
        survivors = _argmin_by_key(_keys(contexts, lattice_ids), path_costs)
        lattice_ids = lattice_ids[survivors]
        path_costs = path_costs[survivors]
        contexts = contexts[survivors]
        backpointers.append((parents[survivors], symbols[survivors]))

        finished = np.flatnonzero(lengths[lattice_ids] == step + 1)
        _, surprisal = _extend_contexts(
            contexts[finished], np.full(len(finished), SPACE, np.uint32), model
        )
        best = finished[
            _argmin_by_key(lattice_ids[finished], path_costs[finished] + surprisal)
        ]
        best_paths[lattice_ids[best]] = best

    decoded = np.empty(len(candidates), np.uint32)
    for step, (parents, symbols) in reversed(list(enumerate(backpointers))):
        active = np.flatnonzero(lengths > step)
        decoded[bounds[active] + step] = symbols[best_paths[active]]
        best_paths[active] = parents[best_paths[active]]
    return decoded


def _extend_contexts(
    contexts: np.ndarray, symbols: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each context by one symbol and return the new contexts and the symbols' surprisal."""
    is_skipped = (symbols == _EPSILON_SYMBOL) | (symbols == SPACE) & (
        contexts[:, -1] == SPACE
    )
    ngrams = np.column_stack([contexts, symbols])
    codes, unique_idx = factorize(_keys(ngrams, np.zeros(len(ngrams), np.uint64)))
    surprisal = model.surprise(ngrams[unique_idx])[codes]
    return np.where(is_skipped[:, None], contexts, ngrams[:, 1:]), np.where(
        is_skipped, 0.0, surprisal
    )


def _keys(rows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    keys = seeds.astype(np.uint64)
    for column in rows.T:
        keys = keys * GOLDEN_RATIO_64 + column
    return keys


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    codes, unique_idx = factorize(keys)
    min_costs = np.full(len(unique_idx), np.inf)
    first_idx = np.full(len(unique_idx), len(keys))
    np.minimum.at(min_costs, codes, costs)
    min_idx = np.flatnonzero(costs == min_costs[codes])
    np.minimum.at(first_idx, codes[min_idx], min_idx)
    return first_idx
