import random

import pytest

import corpus_pipeline
from callweave.llm.token_shards import read_sequences
from callweave.workspace import written
from tests.llm.made_up import apply_random_edits, prose, table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
BENCHMARK_ITEM = prose(random.Random(1), 20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = random.Random(0)
    clean_rows = [
        (n, prose(rng, 150), "north", rng.choice(["a", "b", None])) for n in range(60)
    ]
    clean_rows += [
        (60, prose(rng, 50_000), None, "c"),
        (None, prose(rng, 50), "north", "a"),
    ]
    unknown_lang_text = "Which of these words would a reader of the northern tongue have expected to see?"
    bad_rows_by_stage = {
        "language_id": [(100, None), (101, ""), (102, unknown_lang_text)],
        "near_duplicates": [
            (103, clean_rows[0][1]),
            (104, apply_random_edits(rng, clean_rows[1][1], 1)),
        ],
        "decontamination": [(105, f"{prose(rng, 90)} {BENCHMARK_ITEM}")],
    }
    bad_rows = [
        (*row, None, "a")
        for stage_rows in bad_rows_by_stage.values()
        for row in stage_rows
    ]
    docs_df = table(spark, clean_rows + bad_rows + bad_rows, DOCUMENTS_SCHEMA)
    columns = docs_df.columns
    expected_ids = {row[0] for row in clean_rows + bad_rows}
    *filter_stages, (_, mix_stage), (_, shard_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = written(stage(spark, docs_df, folder))
        expected_ids -= {doc_id for doc_id, _ in bad_rows_by_stage[name]}
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    mixed_df = written(mix_stage(spark, docs_df, folder))
    repeat_counts = dict(mixed_df.groupBy("doc_id").count().collect())
    assert mixed_df.columns == columns and max(repeat_counts.values()) == 2
    sequences = shard_stage(spark, mixed_df, folder).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(repeat_counts)
    assert len(list(read_sequences(sequences[0].folder))) == len(sequences)


def test_empty_corpus_produces_no_sequences(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
