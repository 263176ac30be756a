import random
from collections import Counter

import pytest

from callweave.llm.corpus import with_running_total
from callweave.llm.jobs import standard_mix
from callweave.llm.mixing import DataMixture, named_weights
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, split_words, prose, table

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = {"B": 3, "a": 1, "hot": 2, "é": 3, None: 1}
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [1, 6, 12, 6, 3], k=1_500)
    base_rows = [
        (n, prose(rng, rng.randint(1, MAX_DOC_LENGTH)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [(-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    return [*base_rows, *edge_cases, base_rows[0], (None, "no id", None)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return standard_mix(table(spark, rows, SOURCE_DOCS_SCHEMA))


def compute_expected_targets(sizes):
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        uncapped_weight = sum(
            WEIGHTS[source] for source in sizes if source not in capped
        )
        budget_per_weight = (budget - sum(capped.values())) / uncapped_weight
        targets = {
            source: capped.get(source, budget_per_weight * WEIGHTS[source])
            for source in sizes
        }
        newly_capped = {
            source: 2 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sampled_sizes_are_within_tolerance_of_source_targets(rows, mix):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    report = mix.report().collect()
    assert to_multiset(row[:2] for row in report) == to_multiset(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=2 * MAX_DOC_LENGTH)
    assert 0 <= sampled_sizes.total() - 1.5 * sizes.total() < 2 * MAX_DOC_LENGTH


def test_source_proportions_hold_throughout_schedule(mix):
    targets = {row.source: row.target for row in mix.targets.collect()}
    sampled_sizes = Counter()
    for entry in mix.schedule.orderBy("offset").collect():
        assert entry.offset == sampled_sizes.total()
        sampled_sizes[entry.source] += entry.size
        expected_size = (
            sampled_sizes.total() * targets[entry.source] / sum(targets.values())
        )
        assert abs(sampled_sizes[entry.source] - expected_size) < 3 * MAX_DOC_LENGTH


def test_mix_is_independent_of_partitioning(spark, rows, mix, many_partitions):
    repartitioned_mix = standard_mix(
        table(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5)
    )
    assert to_multiset(repartitioned_mix.report().collect()) == to_multiset(
        mix.report().collect()
    )


def test_document_repeat_counts_match_report(spark, mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == table(spark, [], SOURCE_DOCS_SCHEMA).columns
    expected = Counter()
    for row in mix.report().filter("taken > 0").collect():
        expected[row.doc_id] += row.taken // row.size
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_excludes_unweighted_source_and_does_not_truncate_long_text(spark):
    docs_df = table(
        spark, [(1, "w " * 500_000, "x"), (2, "a b", "y")], SOURCE_DOCS_SCHEMA
    )
    report_df = DataMixture(docs_df, named_weights({"x": 1}), budget_share=0.5).report()
    assert sorted(report_df.select("doc_id", "taken").collect()) == [
        (1, 500_000),
        (2, 0),
    ]


def test_empty_table(spark):
    assert standard_mix(table(spark, [], SOURCE_DOCS_SCHEMA)).report().collect() == []


def test_running_totals_span_range_partitions(spark, many_partitions):
    df = spark.range(1_000).selectExpr("id", "nullif(id % 2, 0) AS side", "2 AS worth")
    totals = with_running_total(df, "total", "worth", ["id"], ["side"]).collect()
    assert len(totals) == 1_000 and all(
        row.total == row.id // 2 * 2 + 2 for row in totals
    )
