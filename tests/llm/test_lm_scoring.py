import random
import zlib
from collections import Counter
from math import log10

import pytest

from callweave.llm.backoff_automaton import Smoothing
from callweave.llm.corpus import in_fold
from callweave.llm.jobs import score_language_model
from callweave.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import split_words, prose, table, with_edge_case_rows

START, END = object(), object()
SMOOTHING = Smoothing(prior=3.0, mixed_in=0.2)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def iter_token_contexts(text, order):
    """Yield each token with its n-gram contexts, ordered from empty to longest."""
    tokens = [START, *split_words(text), END]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - size : pos]) for size in range(min(order, pos + 1))
        ]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.pairs, self.contexts = Counter(), Counter()
        for token, contexts in (
            event for text in texts for event in iter_token_contexts(text, order)
        ):
            self.contexts.update(contexts)
            self.pairs.update((context, token) for context in contexts)
        self.tokens = {token for _, token in self.pairs}

    def chance(self, token, contexts):
        prob = (self.pairs[(), token] + 1) / (self.contexts[()] + len(self.tokens) + 1)
        prior, interpolation_weight = SMOOTHING
        for context in contexts[1:]:
            context_prob = (self.pairs[context, token] + prior * prob) / (
                self.contexts[context] + prior
            )
            prob = (
                1 - interpolation_weight
            ) * context_prob + interpolation_weight * prob
        return prob


def brute_force_scores(rows, order):
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    for doc_id, text in rows:
        token_contexts = list(iter_token_contexts(text, order))
        yield {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(token_contexts),
            "n_known": sum(token in model.tokens for token, _ in token_contexts),
            "train_tokens": model.contexts[()],
            "base_score": sum(
                log10(model.chance(token, [()])) for token, _ in token_contexts
            ),
            "score": sum(log10(model.chance(*event)) for event in token_contexts),
        }


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_brute_force(spark, order):
    rng = random.Random(order)
    texts = [prose(rng, rng.randint(1, 40)) for _ in range(150)] + [prose(rng, 20_000)]
    rows = with_edge_case_rows(texts + texts[:30] + ["la " * 300])
    scores_df = score_documents(
        table(spark, rows), in_fold(2, 7), order, SMOOTHING, block_bytes=4_000
    )
    assert_same_rows(collect_rows(scores_df), list(brute_force_scores(rows, order)))


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a c", "a b", "", "c"], 3)
    for _, contexts in iter_token_contexts("a b new a", 3):
        total = sum(
            model.chance(token, contexts) for token in [*model.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = score_language_model(spark, sample_dir).filter("held_out")
    assert held_out_df.selectExpr("avg(int(score > base_score))").first()[0] > 0.8


def test_empty_training_and_scoring_inputs(spark):
    hold_out_all = in_fold(0, 1)
    scores_df = score_documents(table(spark, [(1, "a b")]), hold_out_all)
    assert scores_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(table(spark, [])).collect() == []
