import random

import pytest
import regex

from callweave.llm.fingerprints import (
    ANCHORS,
    MIN_SIMILARITY,
    compare_texts,
    find_matches,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    prose,
    table,
    with_edge_case_rows,
)

PAIRS_SCHEMA = "doc_id BIGINT, text STRING, other STRING"


def compute_signatures(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    starts = [pos for pos, word in enumerate(words) if word in ANCHORS] or range(
        len(words)
    )
    signatures = set()
    for pos in starts:
        content = (words[next_pos] for next_pos in range(pos + 1, len(words)))
        content = (word for word in content if word not in ANCHORS)
        signatures.add((words[pos], next(content, None), next(content, None)))
    return signatures or {text or ""}


def brute_force_similarity(text, other):
    left = compute_signatures(text)
    right = compute_signatures(other)
    similarity = len(left & right) / len(left | right)
    return similarity if similarity >= MIN_SIMILARITY else 0.0


def make_prose_with_stopwords(rng, n_words):
    return " ".join(
        rng.choice([word, word, "the", "Of,"]) for word in prose(rng, n_words).split()
    )


def test_similarity_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        make_prose_with_stopwords(rng, n_words) for n_words in [*range(1, 80), 100_000]
    ] + [prose(rng, 30)]
    pairs = [(text, apply_random_edits(rng, text, rng.randint(0, 9))) for text in texts]
    pairs += [
        (text, text[: len(text) // divisor])
        for text in texts[60:70]
        for divisor in (2, 9, 12)
    ]
    pairs += [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    results = sorted(
        compare_texts(table(spark, rows, PAIRS_SCHEMA), ["other"]).collect()
    )
    for row, (text, other) in zip(results, pairs, strict=True):
        assert row.near_other == pytest.approx(brute_force_similarity(text, other))
        assert len(row.fingerprint.split(",")) == len(compute_signatures(text))
        assert (row.fingerprint == row.other_fingerprint) == (
            compute_signatures(text) == compute_signatures(other)
        )


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    originals = [make_prose_with_stopwords(rng, n_words) for n_words in range(4, 90, 3)]
    rows = with_edge_case_rows(
        apply_random_edits(rng, text, n_edits)
        for text in originals
        for n_edits in range(4)
    )
    queries = with_edge_case_rows(
        text[: len(text) * quarters // 4] for text in originals for quarters in (3, 4)
    )
    expected = []
    for query_id, query in queries:
        scored = [
            (brute_force_similarity(query, text), doc_id) for doc_id, text in rows
        ]
        matches = [
            (-score, doc_id is None, doc_id) for score, doc_id in scored if score >= 0.5
        ]
        neg_best_score, _, match_id = min(matches, default=(0.0, None, None))
        expected.append((query_id, len(matches), match_id, abs(neg_best_score)))
    assert to_multiset(
        find_matches(table(spark, queries), table(spark, rows)).collect()
    ) == to_multiset(expected)


def test_fingerprint_ignores_boilerplate_without_stopwords(spark):
    article = "The council voted to close the old bridge for repairs today."
    rows = [(1, article, f"Home | News | Sport\n{article}\nContact | Imprint")]
    assert (
        compare_texts(table(spark, rows, PAIRS_SCHEMA), ["other"]).first().near_other
        == 1.0
    )


def test_preserves_duplicates_and_null_ids_and_handles_empty_table(spark):
    docs_df = table(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    assert [row.doc_id for row in compare_texts(docs_df).collect()] == [1, 1, None]
    assert compare_texts(docs_df.limit(0)).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, capsys):
    compare_texts(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), ["source"]
    ).explain()
    assert not regex.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
