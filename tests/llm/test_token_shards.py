import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callweave.llm.permutation import FeistelPermutation
from callweave.llm.token_shards import read_sequences, write_token_shards
from callweave.llm.tokenizer import BulkEncoder, Vocabulary
from tests.llm.made_up import prose, table, with_edge_case_rows

SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 50}
FRAGMENTS = [*" " * 6, *"\n\t\r\x85\xa0 　 \x1c'sa1.é—日😀", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return BulkEncoder(vocabulary), vocabulary.encoding()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return with_edge_case_rows(
        prose(rng, n_words, "south") for n_words in [*range(1, 60), 5_000]
    )


@pytest.fixture(scope="module")
def shards(spark, rows, vocabulary, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("shards"))
    index_df = write_token_shards(
        table(spark, rows), shard_dir, vocabulary, **SMALL_SHARD_OPTIONS
    )
    return shard_dir, sorted(index_df.collect())


def read_shard_files(shard_dir):
    return {file.name: file.read_bytes() for file in Path(shard_dir).glob("*.bin")}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_bulk_encoding_matches_per_text_encoding(encoders, texts):
    bulk_encoder, reference_encoder = encoders
    packed = bulk_encoder.encode(pa.chunked_array([texts], pa.string()))
    token_ids = [np.frombuffer(buffer, "<u2")[:-1].tolist() for buffer in packed]
    assert token_ids == [reference_encoder.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    indices = np.arange(size)
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.backward(slots), indices)


def test_different_keys_produce_uncorrelated_permutations():
    slots_a, slots_b = (
        FeistelPermutation(5_000, key).forward(np.arange(5_000)) for key in "ab"
    )
    assert (
        np.abs(np.corrcoef([slots_a, slots_b, np.arange(5_000)]) - np.eye(3)).max()
        < 0.05
    )


def test_shards_round_trip_all_texts(rows, shards, vocabulary):
    shard_dir, index = shards
    sequences = np.array(list(read_sequences(shard_dir)))
    slots = FeistelPermutation(len(sequences), "0").forward(np.arange(len(sequences)))
    stream = sequences[slots].ravel()[: sum(row.n_tokens for row in index)]
    encoded_docs = np.split(
        stream, np.flatnonzero(stream == vocabulary.end_of_text)[:-1] + 1
    )
    decoded = vocabulary.encoding().decode_batch(
        [token_ids[:-1].tolist() for token_ids in encoded_docs]
    )
    assert sorted(decoded) == sorted(text or "" for _, text in rows)


def test_index_offsets_and_checksums_match_shard_contents(rows, shards):
    shard_dir, index = shards
    files = read_shard_files(shard_dir)
    assert [row.slot for row in index] == list(range(len(index))) and len(files) > 3
    for row in index:
        content = files[row.shard_file][row.byte_offset : row.byte_offset + 128]
        assert hashlib.sha256(content).hexdigest() == row.tokens_sha256
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in rows
    }


@pytest.mark.parametrize("slot", [1, 49, 50, 123, 10**6])
def test_reading_resumes_at_any_slot(shards, slot):
    all_sequences = [sequence.tolist() for sequence in read_sequences(shards[0])]
    assert [
        sequence.tolist() for sequence in read_sequences(shards[0], slot)
    ] == all_sequences[slot:]


def test_shard_contents_are_independent_of_partitioning(
    spark, rows, shards, vocabulary, tmp_path
):
    docs_df = table(spark, rows[::-1]).repartition(5)
    write_token_shards(
        docs_df, str(tmp_path), vocabulary, waves=1, **SMALL_SHARD_OPTIONS
    )
    assert read_shard_files(tmp_path) == read_shard_files(shards[0])
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(tmp_path), vocabulary)


def test_empty_table(spark, vocabulary, tmp_path):
    assert (
        write_token_shards(table(spark, []), str(tmp_path), vocabulary).collect() == []
    )
    assert list(read_sequences(str(tmp_path))) == []
