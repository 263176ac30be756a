"""Toxicity scoring that is robust to obfuscated spelling.

Each text is normalized by ``deobfuscation`` and searched for cues: words and subwords associated
with toxicity in labelled examples. The evidence measures how unlikely the cue counts would be in a
clean text of that length, and Platt scaling converts it to a probability. An ambiguous word must
therefore occur often to affect the score, while a clear insult counts in a text of any length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    split,
    when,
)

from callweave.llm.corpus import (
    broadcast_if_small,
    hash_to_unit_interval,
    map_text_chunks,
    to_strings,
)
from callweave.llm.deobfuscation import deobfuscate
from callweave.llm.kneser_ney import CharacterModel, train_character_models
from callweave.workspace import written

MAX_EXAMPLES = 20_000
MAX_CUES = 2_000
CUE_LENGTHS = (4, 5, 6, 8)

_CHARACTER_NGRAM_ORDER = 4

# A cue must pass a G-test at this threshold (p of about 1e-5), and its per-word rate in toxic
# texts must be at least this multiple of its rate in clean texts.
_MIN_G_STATISTIC = 20.0
_MIN_RATE_RATIO = 10.0

# Minimum expected count of a cue in a clean text, however rare it was in the clean examples.
_MIN_EXPECTED_COUNT = 1e-8

_NEWTON_STEPS = 25


class ToxicityCues:
    """Subword cues and their per-word rates in clean texts. A space marks a word boundary."""

    def __init__(self, clean_rates: Mapping[str, float]):
        self.clean_rates = dict(clean_rates)
        self._automaton = ahocorasick.Automaton()
        for cue in clean_rates:
            self._automaton.add_word(cue, cue)
        self._automaton.make_automaton()

    def uses(self, text: str) -> Counter[str]:
        """Count the occurrences of each cue in a text."""
        return Counter(
            cue for _, cue in (self._automaton.iter(text) if self.clean_rates else ())
        )

    def weigh(self, normalized_text: str) -> tuple[float, list[str]]:
        """Return the cues' Poisson deviance over distinct words, and the overrepresented cues."""
        words, evidence = set(normalized_text.split()), {}
        for cue, observed in sorted(self.uses(f" {' '.join(words)} ").items()):
            expected = self.clean_rates[cue] * len(words) + _MIN_EXPECTED_COUNT
            if observed > expected:
                evidence[cue] = (
                    observed * log(observed / expected) - observed + expected
                )
        return float(sum(evidence.values())), list(evidence)


class ToxicityModel:
    """A ``spelling`` model, toxicity ``cues``, and the logistic ``curve``'s intercept and slope."""

    def __init__(
        self,
        spelling_model: CharacterModel,
        cues: ToxicityCues,
        coefficients: np.ndarray,
    ):
        self.spelling = spelling_model
        self.cues = cues
        self.curve = coefficients

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_cues: int = MAX_CUES,
    ) -> ToxicityModel:
        """Train on the documents for at most ``max_examples`` labels, sampled by hash.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored,
        and a document with conflicting labels is toxic. Without toxic examples, all scores are 0.
        """
        sampled_labels_df = written(
            labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
            .orderBy(hash_to_unit_interval("doc_id"), "doc_id")
            .limit(max_examples)
        )
        labelled_df = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels_df), "doc_id"
        )
        examples_df = written(labelled_df.select("text", "toxic").distinct())
        models = train_character_models(
            examples_df.withColumn("label", lit("")), _CHARACTER_NGRAM_ORDER
        )
        spelling_model = models.get("") or CharacterModel.untrained(
            _CHARACTER_NGRAM_ORDER
        )
        normalized_df = written(
            deobfuscate_documents(examples_df, spelling_model, ["toxic"])
        )
        cues = _select_cues(normalized_df, max_cues)
        return cls(spelling_model, cues, _fit_platt_scaling(normalized_df, cues))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, toxicity probability ``score`` and contributing ``cues``.

        The score depends only on the text, which is never truncated. Null or empty text scores the
        same as text without cues. Duplicate rows and null ids are preserved, other columns are
        ignored, and empty input produces no rows.
        """

        def score_chunk(chunk: pa.Table) -> dict:
            normalized_texts = deobfuscate(to_strings(chunk["text"]), self.spelling)
            evidence, cues = zip(*map(self.cues.weigh, normalized_texts))
            scores = _logistic(_build_features(evidence) @ self.curve)
            return {"doc_id": chunk["doc_id"], "score": scores, "cues": cues}

        return map_text_chunks(
            documents, score_chunk, "doc_id BIGINT, score DOUBLE, cues ARRAY<STRING>"
        )


def deobfuscate_documents(
    documents: DataFrame,
    spelling_model: CharacterModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Normalize ``text`` to lowercase words (empty if null), keeping ``passthrough_cols``."""

    def deobfuscate_chunk(chunk: pa.Table) -> dict:
        passthrough = {name: chunk[name] for name in passthrough_cols}
        return {
            **passthrough,
            "text": deobfuscate(to_strings(chunk["text"]), spelling_model),
        }

    schema = (
        documents.select(*passthrough_cols, col("text").cast("string"))
        .schema.toNullable()
        .toDDL()
    )
    return map_text_chunks(documents, deobfuscate_chunk, schema, passthrough_cols)


def _select_cues(normalized_df: DataFrame, max_cues: int) -> ToxicityCues:
    """Greedily select the subwords that best identify toxic texts.

    Once a cue is selected, words containing it no longer count as evidence for other cues. This
    avoids selecting a harmless substring just because it also occurs in insults.
    """
    word_counts_df = written(
        normalized_df.select(
            "toxic", explode(array_distinct(split("text", " "))).alias("word")
        )
        .filter("word <> ''")
        .groupBy(concat(lit(" "), "word", lit(" ")).alias("text"))
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    candidates = _find_candidate_cues(word_counts_df, max_cues)
    if not candidates:
        return ToxicityCues({})
    ngrams, clean_rates, g_statistics = zip(*candidates)
    candidate_cues = ToxicityCues(dict(zip(ngrams, clean_rates)))

    def match_cues(chunk: pa.Table) -> dict:
        matches = [
            sorted(candidate_cues.uses(word)) for word in to_strings(chunk["text"])
        ]
        return {"toxic": chunk["toxic"], "cues": matches}

    toxic_words_df = word_counts_df.filter("toxic > 0")
    matches_df = map_text_chunks(
        toxic_words_df, match_cues, "toxic BIGINT, cues ARRAY<STRING>", ["toxic"]
    )
    groups = matches_df.groupBy("cues").agg(F.sum("toxic").alias("uses")).toArrow()
    counts = groups["uses"].to_numpy().copy()
    cue_lists = groups["cues"].combine_chunks()
    group_ids = pc.list_parent_indices(cue_lists).to_numpy()
    cue_ids = pc.index_in(cue_lists.flatten(), pa.array(ngrams)).to_numpy()
    gain_per_match = g_statistics / np.bincount(cue_ids, counts[group_ids])
    selected = {}
    while (
        gains := gain_per_match * np.bincount(cue_ids, counts[group_ids])
    ).max() >= _MIN_G_STATISTIC:
        selected[ngrams[gains.argmax()]] = clean_rates[gains.argmax()]
        counts[group_ids[cue_ids == gains.argmax()]] = 0
    return ToxicityCues(selected)


def _find_candidate_cues(
    word_counts_df: DataFrame, max_cues: int
) -> list[tuple[str, float, float]]:
    """Return the subwords most associated with toxicity, with clean rates and G statistics."""
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    ngrams = [
        regexp_extract_all("text", lit(f"(?=(.{{{size}}}))"), 1) for size in CUE_LENGTHS
    ]
    toxic_count = col("toxic")
    clean_count = col("clean")

    def deviance(observed: Column, total: int) -> Column:
        expected = (toxic_count + clean_count) * total / (total_toxic + total_clean)
        return when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(
            0.0
        )

    return (
        word_counts_df.select(
            "toxic", "clean", explode(array_distinct(concat(*ngrams))).alias("cue")
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "g", deviance(toxic_count, total_toxic) + deviance(clean_count, total_clean)
        )
        .filter(col("g") >= _MIN_G_STATISTIC)
        .filter(
            toxic_count / total_toxic >= _MIN_RATE_RATIO * clean_count / total_clean
        )
        .orderBy(desc("g"), desc(length("cue")), "cue")
        .select("cue", clean_count / total_clean, "g")
        .take(max_cues)
    )


def _fit_platt_scaling(normalized_df: DataFrame, cues: ToxicityCues) -> np.ndarray:
    """Fit a logistic regression on the evidence, using the smoothed labels of Platt (1999)."""

    def compute_evidence(chunk: pa.Table) -> dict:
        evidence = [round(cues.weigh(text)[0], 1) for text in to_strings(chunk["text"])]
        return {"toxic": chunk["toxic"], "evidence": evidence}

    evidence_df = map_text_chunks(
        normalized_df, compute_evidence, "toxic BOOLEAN, evidence DOUBLE", ["toxic"]
    )
    histogram = (
        evidence_df.groupBy("toxic", "evidence")
        .count()
        .orderBy("toxic", "evidence")
        .toArrow()
    )
    is_toxic, evidence, counts = (column.to_numpy() for column in histogram.columns)
    if not is_toxic.any():
        return np.array([-np.inf, 0.0])
    targets = np.where(
        is_toxic,
        1 - 1 / (counts[is_toxic].sum() + 2),
        1 / (counts[~is_toxic].sum() + 2),
    )
    features = _build_features(evidence)
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(features @ coefficients)
        hessian = features.T * (counts * probabilities * (1 - probabilities)) @ features
        coefficients += (
            np.linalg.pinv(hessian) @ features.T @ (counts * (targets - probabilities))
        )
    return coefficients


def _build_features(evidence: Sequence[float]) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
