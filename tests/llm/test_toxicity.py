"""Tests for toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from callweave.llm.deobfuscation import deobfuscate, viterbi
from callweave.llm.jobs import read_table, score_toxicity
from callweave.llm.toxicity import ToxicityModel
from tests.llm.made_up import prose, table, with_edge_case_rows

INSULTS = ["idiot", "loser", "worthless"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot!!": "idiot",
    "I.D.I.O.T": "idiot",
    "i d 1 o t": "idiot",
    "looooserrr": "loser",
    "l0$3r": "loser",
    "1oser": "loser",
    "worthle$$": "worthless",
    "w-o-r-t-h-l-e-s-s": "worthless",
    "worrthlessssss": "worthless",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [rng.choice(INSULTS) if doc_id % 4 == 0 else "" for doc_id in range(300)]
    rows = with_edge_case_rows(
        f"{prose(rng, 15)} {insult} {prose(rng, 15)}" for insult in insults
    )
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    labels += [(300, 0), (301, None), (None, 1), (9_999, 1), labels[0]]
    return ToxicityModel.fit(
        table(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in sorted(model.score(table(spark, enumerate(texts))).collect())
    ]


def test_deobfuscate_restores_obfuscated_words(model):
    restored = deobfuscate(
        [f"Kari, {variant} velthu." for variant in OBFUSCATIONS], model.spelling
    )
    assert restored == [f"kari {word} velthu " for word in OBFUSCATIONS.values()]


def test_deobfuscate_preserves_plain_words(model):
    text = prose(random.Random(1), 500) + " mikka"
    assert deobfuscate([text, "", "2024 +1"], model.spelling) == [text + " ", "", ""]


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 4, 9, 15])
    candidates = rng.choice([0, *map(ord, " karil")], (15, 3)).astype(np.uint32)
    costs = rng.uniform(0, 6, candidates.shape)

    def compute_path_cost(start, path):
        words = "".join(map(chr, filter(None, path))).split()
        codes = [0, 0, *map(ord, " " + "".join(word + " " for word in words))]
        ngrams = np.array([codes[i : i + 4] for i in range(len(codes) - 3)], np.uint32)
        emission_cost = sum(
            costs[i][candidates[i] == c].min() for i, c in enumerate(path, start)
        )
        return emission_cost + model.spelling.surprise(ngrams.reshape(-1, 4)).sum()

    best_path = viterbi(candidates, costs, bounds, model.spelling)
    for start, end in zip(bounds, bounds[1:]):
        min_cost = min(
            compute_path_cost(start, path) for path in product(*candidates[start:end])
        )
        assert compute_path_cost(start, best_path[start:end]) == pytest.approx(min_cost)


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    rng = random.Random(2)
    obfuscated = [
        f"{prose(rng, 20)} {variant} {prose(rng, 20)}" for variant in OBFUSCATIONS
    ]
    long_text = f"{prose(rng, 300_000)} {'a1' * 50_000}"
    assert min(collect_scores(spark, model, [*obfuscated, f"{long_text} l0ser"])) > 0.5
    assert (
        max(
            collect_scores(
                spark, model, [prose(rng, 40) for _ in range(30)] + [long_text]
            )
        )
        < 0.1
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = with_edge_case_rows(["ka", "ri", "sko"])
    scored = model.score(table(spark, rows)).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= row.score == scored[0].score < 0.1 and not row.cues for row in scored
    )
    assert model.score(table(spark, [])).collect() == []


def test_ambiguous_word_is_toxic_only_when_frequent(spark):
    rng = random.Random(3)

    def make_text(count):
        return " ".join(
            [prose(rng, 100), *(f"muck{prose(rng, 1)}" for _ in range(count))]
        )

    rows = list(enumerate(make_text(count) for count in [4, 1, 0, 0, 0, 0] * 40))
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    single_score, repeated_score = collect_scores(
        spark, ToxicityModel.fit(table(spark, rows), labels), map(make_text, [1, 4])
    )
    assert single_score < 0.5 < repeated_score


def test_empty_training_set_yields_zero_scores(spark):
    empty_model = ToxicityModel.fit(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_scores(spark, empty_model, ["l0ser", None]) == [0.0, 0.0]


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = score_toxicity(spark, sample_dir).join(labels_df, "doc_id")
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.03
