"""Language identification by lowest cross-entropy across per-language character n-gram models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from callweave.llm.arrays import segment_sums
from callweave.llm.characters import CharacterBatch
from callweave.llm.corpus import (
    broadcast_if_small,
    filter_texts,
    hash_to_unit_interval,
    map_text_chunks,
    to_strings,
)
from callweave.llm.kneser_ney import MAX_NGRAMS, CharacterModel, train_character_models
from callweave.workspace import written

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 4_000

_CALIBRATION_SHARE = 0.25
_MIN_CALIBRATION_TEXTS = 3

# Cross-entropy is noisy for short texts, so shrink it toward the language's median using a prior
# equivalent to this many characters.
_PRIOR_CHARACTERS = 30

# Adjacent characters are correlated, so treat this many as one independent observation.
_CHARACTERS_PER_OBSERVATION = 4


class Calibration(NamedTuple):
    """A language's median cross-entropy (``usual``) and rejection threshold (``limit``)."""

    usual: float
    limit: float


class LanguageIdentifier:
    """One Kneser-Ney character model per language, each with a calibrated rejection threshold."""

    def __init__(
        self,
        models: Mapping[str, CharacterModel],
        calibrations: Mapping[str, Calibration],
    ):
        self.models = dict(models)
        self.calibrations = dict(calibrations)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        false_rejection_rate: float = 0.002,
        max_ngrams: int = MAX_NGRAMS,
    ) -> LanguageIdentifier:
        """Train on a hash-based sample of about ``examples_per_language`` rows per ``lang``.

        Rows with a null ``text`` or ``lang`` are ignored. For calibration, models trained on 75% of
        the sample score the held-out 25%, both as is and reversed to simulate unknown languages.
        Each threshold rejects at most ``false_rejection_rate`` of the held-out texts and is at
        least the midpoint of the forward and reversed median cross-entropies. Languages with too
        few examples to calibrate reject nothing. The final models are trained on the full sample.
        """
        labeled_df = documents.selectExpr(
            "doc_id", "CAST(lang AS STRING) AS label", "text"
        )
        labeled_df = labeled_df.filter("label IS NOT NULL")
        label_counts_df = written(labeled_df.groupBy("label").count())
        sample_df = written(
            labeled_df.join(broadcast_if_small(label_counts_df), "label")
            .filter(
                hash_to_unit_interval("doc_id", "text") * col("count")
                < examples_per_language
            )
            .select("label", "text")
        )
        is_held_out = hash_to_unit_interval("text") < _CALIBRATION_SHARE
        initial_models = train_character_models(
            sample_df.filter(~is_held_out), order, max_ngrams
        )
        calibrations = _calibrate(
            initial_models, sample_df.filter(is_held_out), false_rejection_rate
        )
        return cls(train_character_models(sample_df, order, max_ngrams), calibrations)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per row.

        Predictions use only the text. ``lang_pred`` is the language with the lowest cross-entropy,
        with ties broken by name. ``score`` (0 to 1) is its probability among the known languages
        times the probability that the text is in a known language. Null texts, texts without
        letters, and all texts when there are no trained models are labeled ``und`` and rejected
        with score 0. Duplicate rows and null IDs are preserved, other columns are ignored, and
        empty input returns no rows.
        """
        return map_text_chunks(
            documents,
            lambda chunk: {
                "doc_id": chunk["doc_id"],
                **self._judge(to_strings(chunk["text"])),
            },
            "doc_id BIGINT, lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN",
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows that ``predict`` rejects, preserving all columns."""
        return filter_texts(
            documents, lambda texts: ~self._judge(to_strings(texts))["rejected"]
        )

    def _judge(self, texts: list[str]) -> dict[str, object]:
        letters = CharacterBatch.of(texts).letters_only()
        lengths = np.diff(letters.bounds)
        scorable = (segment_sums(letters.each(str.isalpha), letters.bounds) > 0) & bool(
            self.models
        )
        labels = list(self.models) or [UNDETERMINED]
        entropies = (
            _cross_entropies(self.models, letters)
            if self.models
            else lengths[None] * 0.0
        )
        best_idx = entropies.argmin(axis=0)
        entropy = entropies.min(axis=0)
        odds = np.exp2((entropy - entropies) * lengths / _CHARACTERS_PER_OBSERVATION)
        calibrations = [
            self.calibrations.get(label, Calibration(0.0, np.inf)) for label in labels
        ]
        median, threshold = np.array(calibrations)[best_idx].T
        outlier_score = (
            (entropy - median)
            / (threshold - median)
            * lengths
            / (lengths + _PRIOR_CHARACTERS)
        )
        known_lang_prob = 0.5 - 0.5 * np.tanh(4 * (outlier_score - 1))
        return {
            "lang_pred": np.where(
                scorable, np.array(labels, object)[best_idx], UNDETERMINED
            ),
            "score": np.where(scorable, known_lang_prob / odds.sum(axis=0), 0.0),
            "cross_entropy": pa.array(entropy, mask=~scorable),
            "rejected": ~scorable | (outlier_score > 1),
        }


def _cross_entropies(
    models: Mapping[str, CharacterModel], letters: CharacterBatch
) -> np.ndarray:
    """Return bits per character by model and text, looking up each distinct n-gram once."""
    ngrams, codes = letters.grams(next(iter(models.values())).order)
    bits = [
        segment_sums(model.surprise(ngrams)[codes], letters.bounds)
        for model in models.values()
    ]
    return np.array(bits) / np.maximum(np.diff(letters.bounds), 1)


def _calibrate(
    models: Mapping[str, CharacterModel],
    held_out_df: DataFrame,
    false_rejection_rate: float,
) -> dict[str, Calibration]:
    if not models:
        return {}

    def score_chunk(chunk: pa.Table) -> dict:
        texts = to_strings(chunk["text"])
        forward_entropies = _cross_entropies(
            models, CharacterBatch.of(texts).letters_only()
        )
        reversed_letters = CharacterBatch.of(
            [text[::-1] for text in texts]
        ).letters_only()
        return {
            "label": np.array(list(models), object)[forward_entropies.argmin(axis=0)],
            "forwards": forward_entropies.min(axis=0),
            "backwards": _cross_entropies(models, reversed_letters).min(axis=0),
        }

    stats_df = (
        map_text_chunks(
            held_out_df,
            score_chunk,
            "label STRING, forwards DOUBLE, backwards DOUBLE",
            carry=(),
        )
        .filter("forwards > 0")
        .groupBy("label")
        .agg(
            F.median("forwards"),
            percentile("forwards", 1 - false_rejection_rate),
            F.median("backwards"),
            F.count("*"),
        )
    )
    return {
        label: Calibration(median, max(upper_quantile, (median + reversed_median) / 2))
        for label, median, upper_quantile, reversed_median, count in stats_df.collect()
        if count >= _MIN_CALIBRATION_TEXTS and reversed_median > median
    }
