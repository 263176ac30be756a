import hashlib
import random
import re

import pytest

from callweave.llm.decontamination import drop_contaminated, find_contamination
from callweave.llm.jobs import find_benchmark_leaks, read_table
from tests.llm.made_up import (
    ascii_lower,
    to_multiset,
    apply_random_edits,
    prose,
    table,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.fixture(scope="module")
def leaks():
    rng = random.Random(0)
    items = list(
        enumerate(prose(rng, n_words) for n_words in [2, 3, 4, 9, 10, 11, 25, 40, 40])
    )
    texts = [
        f"{prose(rng, rng.randint(0, 12))} {apply_random_edits(rng, item, n_edits)} {prose(rng, n_edits)}"
        for _, item in items
        for n_edits in (0, 0, 1, 2)
    ]
    texts += [items[6][1].upper().replace(" ", ",\n"), "la " * 30]
    texts.append(f"{prose(rng, 80_000)} {texts[30]}")
    edge_cases = [
        (20, None),
        (21, "?"),
        (22, "Two!"),
        (23, "la " * 12),
        (None, "12 34"),
    ]
    return with_edge_case_rows(texts), [
        *items,
        *edge_cases,
        items[6],
        (24, items[7][1]),
    ]


def test_contamination_matches_brute_force(spark, leaks):
    rows, items = leaks
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert to_multiset(result_df.drop("spans").collect()) == to_multiset(
        brute_force_contamination(rows, items)
    )


def test_drop_contaminated_keeps_only_clean_rows(spark, leaks):
    rows, items = leaks
    docs_df = table(spark, rows)
    clean_df = drop_contaminated(docs_df, table(spark, items, ITEMS_SCHEMA))
    expected = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[2]
    ]
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        expected
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir).select("doc_id", "text").collect()
    items = read_table(spark, sample_dir, "benchmark").collect()
    expected = []
    for doc_id, n_words, n_matched, item_ids in brute_force_contamination(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, n_matched, len(item_ids), digest, n_matched > 0)
        )
    assert to_multiset(
        find_benchmark_leaks(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_lower_threshold_allows_one_word_mismatch(spark):
    rows = [
        (1, "x a b c d X f g h i j"),
        (2, "a b X d e f g X i j"),
        (3, "b c d e f g h i j"),
    ]
    benchmark_df = table(spark, [(7, "a b c d e f g h i j")], ITEMS_SCHEMA)
    results = sorted(
        find_contamination(table(spark, rows), benchmark_df, min_percent=60).collect()
    )
    assert [row.spans for row in results] == [[(1, 11)], [], []]


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "a b")])
    benchmark_df = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, 2, 0, [], [])
    ]
