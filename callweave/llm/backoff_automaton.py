"""A word n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

The automaton is built for one block of texts, from the corpus counts of the n-grams in that block.
A block is a stream of token IDs in which each text is terminated by ``END_TOKEN``; that token is
also the initial context of the next text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    lookup_sorted,
    mix64,
)

END_TOKEN = 0
_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


class Smoothing(NamedTuple):
    """Two-stage smoothing (Zhai and Lafferty, 2002).

    Each context gets ``prior`` pseudo-counts from the next lower-order distribution, whose
    interpolation weight is always at least ``mixed_in``.
    """

    prior: float = 1000.0
    mixed_in: float = 0.1


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a block, sorted by ``history`` and then ``word``.

    ``history`` and ``suffix`` index the (n-1)-grams without the last and first word, respectively.
    ``ending_at`` indexes the n-gram ending at each token, or is -1 too near the start of a text.
    """

    hashes: np.ndarray
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    ending_at: np.ndarray


def build_ngrams(
    tokens: np.ndarray, vocabulary: np.ndarray, order: int
) -> list[NGrams]:
    """Build the n-grams of each length up to ``order``. ``vocabulary`` maps token IDs to hashes."""
    zeros = np.zeros(len(vocabulary), np.int32)
    levels = [
        NGrams(
            vocabulary, zeros, np.arange(len(vocabulary), dtype=np.int32), zeros, tokens
        )
    ]
    for length in range(2, order + 1):
        prev_level = levels[-1]
        context_ids = np.roll(prev_level.ending_at, 1).astype(np.int64)
        has_context = (context_ids >= 0) & (
            (length == 2) | (np.roll(tokens, 1) != END_TOKEN)
        )
        pair_keys, ngram_ids = np.unique_inverse(
            context_ids[has_context] * len(vocabulary) + tokens[has_context]
        )
        history, word = (
            part.astype(np.int32) for part in np.divmod(pair_keys, len(vocabulary))
        )
        suffix = np.empty(len(pair_keys), np.int32)
        ending_at = np.full(len(tokens), -1, np.int32)
        suffix[ngram_ids], ending_at[has_context] = (
            prev_level.ending_at[has_context],
            ngram_ids,
        )
        hashes = mix64(prev_level.hashes[history] * GOLDEN_RATIO_64 + vocabulary[word])
        levels.append(NGrams(hashes, history, word, suffix, ending_at))
    return levels


class BackoffAutomaton:
    """Contexts are states, observed n-grams are arcs, and failure arcs back off by one word.

    ``unigram_probs`` holds the unigram probabilities. The root state has an arc for every word.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._order = len(levels)
        self._words = len(unigram_probs)
        state_offsets = lengths_to_bounds(
            [1, *(len(ngrams.word) for ngrams in levels[:-1])]
        )
        self._start = state_offsets[1] + END_TOKEN if self._order > 1 else _ROOT_STATE
        labels, targets, weights = [], [], []
        failure_targets = [[_ROOT_STATE]]
        failure_weights = [[0.0]]
        probs = unigram_probs
        for length, (ngrams, count) in enumerate(zip(levels, counts), start=1):
            if length > 1:
                context_counts = counts[length - 2][ngrams.history]
                discounted_probs = (
                    (1 - smoothing.mixed_in)
                    * count
                    / (context_counts + smoothing.prior)
                )
                probs = (
                    discounted_probs
                    + _backoff_weight(context_counts, smoothing) * probs[ngrams.suffix]
                )
            target = state_offsets[length - 1] + ngrams.suffix
            if length < self._order:
                failure_targets.append(target)
                failure_weights.append(np.log10(_backoff_weight(count, smoothing)))
                target = state_offsets[length] + np.arange(len(count))
            arcs = np.flatnonzero((count > 0) | (length == 1))
            source = state_offsets[length - 1] + ngrams.history[arcs]
            word = ngrams.word[arcs]
            labels.append(source * self._words + word)
            targets.append(
                np.where(word == END_TOKEN, self._start, target[arcs]).astype(np.int32)
            )
            weights.append(np.log10(probs[arcs]))
        self._labels, self._targets, self._weights = map(
            np.concatenate, (labels, targets, weights)
        )
        self._failures, self._failure_weights = map(
            np.concatenate, (failure_targets, failure_weights)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane starts that many tokens early to reach the correct state.
        """
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), self._start, np.int64)
        log_probs = np.empty((len(lane_starts), _TOKENS_PER_LANE))
        for step in range(1 - self._order, _TOKENS_PER_LANE):
            log_probs[:, max(step, 0)] = self._advance(
                states, tokens.take(lane_starts + step, mode="wrap")
            )
        return log_probs.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance states in place, backing off until an arc matches. Return log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            found, arcs = lookup_sorted(
                self._labels, states[pending] * self._words + words[pending]
            )
            matched, pending = pending[found], pending[~found]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return log_probs


def _backoff_weight(context_counts: np.ndarray, smoothing: Smoothing) -> np.ndarray:
    """Return the probability mass that each context reserves for the next lower order."""
    return 1 - (1 - smoothing.mixed_in) * context_counts / (
        context_counts + smoothing.prior
    )
