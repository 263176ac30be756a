import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from callweave.llm.arrays import lengths_to_bounds
from callweave.llm.jaccard_join import drop_near_duplicates, jaccard_components
from callweave.llm.jobs import join_similar_documents, read_table
from callweave.llm.shingle_sets import ShingleSets
from callweave.llm.signature_tree import SignatureTree
from tests.llm.made_up import (
    to_multiset,
    apply_random_edits,
    split_words,
    prose,
    table,
    with_edge_case_rows,
)


def shingle_set(text, width):
    words = split_words(text)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def similar(left, right, min_percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def brute_force_clusters(rows, width, min_percent):
    sets = [shingle_set(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if similar(sets[left], sets[right], min_percent):
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return list(
        zip([doc_id for doc_id, _ in rows], map(len, sets), cluster_ids, degrees)
    )


def make_near_duplicates(seed):
    """Generate edited copies of short to very long texts, an edit chain and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies in [
        (4, 4),
        (12, 6),
        (19, 8),
        (35, 8),
        (68, 12),
        (130, 50),
        (30_000, 2),
    ]:
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3))
            for _ in range(n_copies)
        ]
    revision, boilerplate = prose(rng, 120), prose(rng, 80)
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(25)]
    texts += [
        f"{boilerplate} {prose(rng, suffix_length)}"
        for suffix_length in range(0, 60, 2)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(3, 90, 500_000), (5, 80, 900)]
)
def test_components_and_degrees_match_brute_force(
    spark, width, percent, block_shingles
):
    rows = with_edge_case_rows(make_near_duplicates(width))
    components_df = jaccard_components(
        table(spark, rows), width, percent, block_shingles
    )
    assert to_multiset(components_df.collect()) == to_multiset(
        brute_force_clusters(rows, width, percent)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = brute_force_clusters(rows, 3, 90)
    assert to_multiset(
        join_similar_documents(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11]).upper()),
        (3, " ".join(words[:10])),
    ]
    components_df = jaccard_components(table(spark, rows), 3, 90)
    assert sorted(components_df.collect()) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(random.Random(0), 200)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, text + " end"),
        (8, None),
        (9, None),
        (3, "x"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 5, 8, 9]


def test_empty_table(spark):
    assert jaccard_components(table(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
def test_prefix_filter_has_no_false_negatives(percent):
    rng = random.Random(percent)
    originals = [prose(rng, n_words) for n_words in range(1, 70)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in originals
        for _ in range(5)
    ]
    sets = ShingleSets(pa.chunked_array([texts]), 1)
    keys_by_set, skip_counts = {}, {}
    for key, set_id, size_class, skip_count in zip(*sets.part_keys(percent).values()):
        keys_by_set.setdefault(set_id, {}).setdefault(size_class, []).append(key)
        skip_counts[set_id, size_class] = skip_count
    prefixes = {
        set_id: {
            key
            for c, keys in keys_by_class.items()
            for key in sorted(keys)[skip_counts[set_id, c] :]
        }
        for set_id, keys_by_class in keys_by_set.items()
    }
    sets_with_ids = list(zip(sets.ids(), (shingle_set(text, 1) for text in texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(sets_with_ids, 2):
        assert (
            not similar(left_set, right_set, percent)
            or prefixes[left_id] & prefixes[right_id]
        )


@pytest.mark.parametrize("left_end, right_start", [(400, 0), (150, 150)])
def test_tree_traversal_finds_exactly_the_similar_pairs(left_end, right_start):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(low, low + 24), rng.randint(16, 24))) for low in range(400)
    ]
    rng.shuffle(sets)
    tree = SignatureTree(
        np.concatenate(list(map(list, sets))), lengths_to_bounds(list(map(len, sets)))
    )
    batches = tree.similar_pairs(70, left_end, right_start)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert actual and sorted(actual) == [
        (i, j)
        for i, j in combinations(range(400), 2)
        if i < left_end and j >= right_start and similar(sets[i], sets[j], 70)
    ]
