"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    lookup_sorted,
    mix64,
    segment_ids,
)
from callweave.llm.characters import CharacterBatch
from callweave.llm.corpus import map_text_chunks, to_strings

# Maximum total n-grams across all models in a training run. The most frequent are kept.
MAX_NGRAMS = 1_000_000

# The lowest order is interpolated with a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 12


class _SortedHashMap(NamedTuple):
    """A lookup table of numeric values keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        found, indices = lookup_sorted(self.hashes, keys)
        values = np.full(len(keys), default)
        values[found] = self.values[indices]
        return values


class CharacterModel:
    """A character language model estimated from ``ngrams`` (one per row) and their counts.

    For each context length, stores the discounted probability of each n-gram and the backoff weight
    of each context. Lower orders use continuation counts.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.order = ngrams.shape[1]
        self._levels: list[tuple[_SortedHashMap, _SortedHashMap]] = []
        rows = np.arange(len(ngrams))
        for context_hashes, ngram_hashes in reversed(
            list(_iter_context_hashes(ngrams))
        ):
            hashes, first_idx, ngram_codes = np.unique(ngram_hashes[rows], True, True)
            counts = np.bincount(ngram_codes, counts)
            rows = rows[first_idx]
            contexts, context_codes = np.unique(
                context_hashes[rows], return_inverse=True
            )
            totals = np.bincount(context_codes, counts)
            discount = _estimate_discount(counts)
            discounted_probs = _SortedHashMap(
                hashes, (counts - discount) / totals[context_codes]
            )
            backoffs = _SortedHashMap(
                contexts, discount * np.bincount(context_codes) / totals
            )
            self._levels.insert(0, (discounted_probs, backoffs))
            counts = np.ones(len(rows))

    @classmethod
    def untrained(cls, order: int) -> CharacterModel:
        """Return a model with a uniform distribution over characters."""
        return cls(np.zeros((0, order), np.uint32), np.zeros(0))

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for (discounted_probs, backoffs), (contexts, hashes) in zip(
            self._levels, _iter_context_hashes(ngrams)
        ):
            probs = (
                discounted_probs.get(hashes, 0.0) + backoffs.get(contexts, 1.0) * probs
            )
        return -np.log2(probs)


def _iter_context_hashes(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context hashes and n-gram hashes for each context length, shortest first."""
    contexts = np.zeros(len(ngrams), np.uint64)
    for length in range(ngrams.shape[1]):
        if length:
            contexts = mix64(contexts + ngrams[:, -1 - length])
        yield contexts, mix64(contexts * GOLDEN_RATIO_64 + ngrams[:, -1])


def _estimate_discount(counts: np.ndarray) -> float:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return float(np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9))


def train_character_models(
    examples: DataFrame, order: int, max_ngrams: int = MAX_NGRAMS
) -> dict[str, CharacterModel]:
    """Train one model per ``label`` on the letters in ``text``, skipping labels with no letters."""

    def count_ngrams(chunk: pa.Table) -> dict:
        letters = CharacterBatch.of(to_strings(chunk["text"])).letters_only()
        ngrams, ngram_codes = letters.grams(order)
        labels = chunk["label"].combine_chunks()
        row_ids = segment_ids(letters.bounds)
        label_codes = pc.dictionary_encode(labels).indices.to_numpy().astype(np.int64)
        pair_codes, unique_idx = factorize(
            label_codes[row_ids] * len(ngrams) + ngram_codes
        )
        ngram_strings = (
            ngrams[ngram_codes[unique_idx]].astype("<u4").view(f"<U{order}").ravel()
        )
        return {
            "label": labels.take(row_ids[unique_idx]),
            "gram": ngram_strings,
            "count": np.bincount(pair_codes),
        }

    counts = (
        map_text_chunks(
            examples, count_ngrams, "label STRING, gram STRING, count BIGINT", ["label"]
        )
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "label", "gram")
        .limit(max_ngrams)
        .toArrow()
    )
    models = {}
    for label in sorted(pc.unique(counts["label"]).to_pylist()):
        label_counts = counts.filter(pc.equal(counts["label"], label))
        ngrams = (
            np.array(label_counts["gram"].to_pylist(), f"<U{order}")
            .view("<u4")
            .reshape(-1, order)
        )
        models[label] = CharacterModel(ngrams, label_counts["count"].to_numpy())
    return models
