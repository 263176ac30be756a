"""Write token ids in training order as fixed-stride binary shards.

The documents' token ids are concatenated into one stream and split into fixed-length sequences. A
keyed permutation assigns each sequence a slot, and each range of slots is written to one file. A
trainer reads the files sequentially and can resume at any slot with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, xxhash64

from callweave.llm.corpus import broadcast_if_small, map_text_chunks, with_running_total
from callweave.llm.permutation import FeistelPermutation
from callweave.llm.tokenizer import BulkEncoder, Vocabulary
from callweave.sources.filesystem import HadoopPath
from callweave.workspace import written

MANIFEST_FILENAME = "manifest.json"

_INDEX_SCHEMA = (
    "slot BIGINT, sequence_no BIGINT, shard_file STRING, byte_offset BIGINT, n_tokens BIGINT, "
    "doc_ids ARRAY<BIGINT>, tokens_sha256 STRING"
)


class ShardLayout(NamedTuple):
    """The metadata needed to read a set of shards, stored as their manifest."""

    vocabulary: str
    dtype: str
    end_of_text: int
    key: str
    sequence_length: int
    sequences_per_shard: int
    total_tokens: int

    @property
    def sequences(self) -> int:
        return -(-self.total_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:08d}.bin"


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    key: str = "0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    waves: int = 3,
) -> DataFrame:
    """Write the shards, then their manifest, to ``output_dir``. Return one row per sequence.

    Each row has the sequence's ``slot``, its ``sequence_no`` in the stream, its ``shard_file`` and
    ``byte_offset``, ``n_tokens`` excluding padding, the ordered ``doc_ids`` and the SHA-256 of its
    bytes. The output depends only on the input rows and ``key``, not on partitioning or retries.
    Shards are written in ``waves`` batches to limit how many tokens are shuffled at once.

    Every document ends with the end-of-text id, which also pads the last sequence; a null or empty
    text produces only that id. Long texts span sequences. Duplicate rows are all written, at
    independent positions, and a null id is listed as null. Other columns are ignored. Empty input
    produces no shards.
    """
    output_path = HadoopPath(documents.sparkSession, output_dir)
    if output_path.has(MANIFEST_FILENAME):
        raise FileExistsError(f"{output_dir} already holds token shards.")
    tokens_df = _tokenize_documents(documents, vocabulary)
    total_tokens = tokens_df.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        vocabulary.name,
        vocabulary.dtype.str,
        vocabulary.end_of_text,
        key,
        sequence_length,
        sequences_per_shard,
        total_tokens,
    )
    segments_df = _pieces(
        tokens_df.join(
            broadcast_if_small(_compute_stream_offsets(tokens_df, key)), "row"
        ),
        layout,
    )
    num_shards = -(-layout.sequences // sequences_per_shard)
    shards_per_wave = max(1, -(-num_shards // waves))
    index_dfs = []
    for first_shard in range(0, max(1, num_shards), shards_per_wave):
        wave_df = segments_df.filter(
            col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        index_dfs.append(
            written(_write_shards(wave_df, layout, output_path.arrow_uri()))
        )
    output_path.publish_text(MANIFEST_FILENAME, json.dumps(layout._asdict(), indent=2))
    return reduce(lambda acc, df: acc.unionByName(df), index_dfs)


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require Spark."""
    fs, path = FileSystem.from_uri(shard_dir)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILENAME}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slot = first_slot
    while slot < layout.sequences:
        shard_id, slot_offset = divmod(slot, layout.sequences_per_shard)
        end_slot = min(layout.sequences, (shard_id + 1) * layout.sequences_per_shard)
        with fs.open_input_file(f"{path}/{shard_name(shard_id)}") as file:
            file.seek(slot_offset * layout.stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot = end_slot


def _tokenize_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, assign it a unique ``row`` id and materialize the result."""
    encoder = None

    def tokenize_chunk(chunk: pa.Table) -> dict:
        nonlocal encoder
        encoder = encoder or BulkEncoder(vocabulary)
        return {"doc_id": chunk["doc_id"], "tokens": encoder.encode(chunk["text"])}

    tokens_df = map_text_chunks(
        documents, tokenize_chunk, "doc_id BIGINT, tokens BINARY"
    )
    annotated_df = tokens_df.selectExpr(
        "*",
        f"octet_length(tokens) div {vocabulary.dtype.itemsize} AS n_tokens",
        "xxhash64(doc_id, tokens) AS content",
        "monotonically_increasing_id() AS row",
    )
    return written(annotated_df, compression="zstd")


def _compute_stream_offsets(tokens_df: DataFrame, key: str) -> DataFrame:
    """Return each ``row``'s start offset in the stream, with the document order seeded by ``key``.

    Ordering by a hash of the content rank scatters duplicates and is independent of storage layout.
    """
    metadata_df = tokens_df.selectExpr("row", "content", "n_tokens", "1 AS one")
    ranked_df = with_running_total(metadata_df, "rank", "one", ["content", "row"])
    shuffled_df = written(ranked_df.withColumn("place", xxhash64(lit(key), "rank")))
    end_offsets_df = with_running_total(
        shuffled_df, "end", "n_tokens", ["place", "rank"]
    )
    return written(
        end_offsets_df.select("row", (col("end") - col("n_tokens")).alias("start"))
    )


def _pieces(tokens_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries and assign each segment its slot and shard."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    permutation = FeistelPermutation(layout.sequences, layout.key)

    @arrow_udf("bigint")
    def assign_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_numbers.to_numpy()))

    sequence_range_sql = (
        f"sequence(start div {seq_len}, (start + n_tokens - 1) div {seq_len})"
    )
    offset_sql = f"greatest(sequence_no * {seq_len} - start, 0)"
    return (
        tokens_df.withColumn("sequence_no", explode(expr(sequence_range_sql)))
        .withColumn("position", expr(f"greatest(start - sequence_no * {seq_len}, 0)"))
        .selectExpr(
            "doc_id",
            "sequence_no",
            "position",
            f"substr(tokens, {offset_sql} * {itemsize} + 1, ({seq_len} - position) * {itemsize}) AS tokens",
        )
        .withColumn("slot", assign_slots.asNondeterministic()("sequence_no"))
        .withColumn("shard", expr(f"slot div {layout.sequences_per_shard}"))
    )


def _write_shards(
    segments_df: DataFrame, layout: ShardLayout, output_uri: str
) -> DataFrame:
    def write_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("slot", "ascending"), ("position", "ascending")])
        slots, first_indices, sequence_rows = np.unique(
            shard["slot"].to_numpy(), True, True
        )
        sequences = np.full(
            (len(slots), layout.sequence_length), layout.end_of_text, layout.dtype
        )
        token_counts = np.zeros(len(slots), np.int64)
        positions = shard["position"].to_pylist()
        packed_segments = shard["tokens"].to_pylist()
        for row, position, packed in zip(sequence_rows, positions, packed_segments):
            segment = np.frombuffer(packed, layout.dtype)
            token_counts[row] = position + len(segment)
            sequences[row, position : token_counts[row]] = segment
        filename = shard_name(shard["shard"][0].as_py())
        _publish(output_uri, filename, sequences.tobytes())
        segment_bounds = np.append(first_indices, len(shard)).astype(np.int32)
        return pa.table(
            {
                "slot": slots,
                "sequence_no": shard["sequence_no"].take(first_indices),
                "shard_file": [filename] * len(slots),
                "byte_offset": np.arange(len(slots)) * layout.stride,
                "n_tokens": token_counts,
                "doc_ids": pa.ListArray.from_arrays(
                    segment_bounds, shard["doc_id"].combine_chunks()
                ),
                "tokens_sha256": [
                    hashlib.sha256(sequence).hexdigest() for sequence in sequences
                ],
            }
        )

    return segments_df.groupBy("shard").applyInArrow(write_shard, _INDEX_SCHEMA)


def _publish(output_uri: str, filename: str, content: bytes) -> None:
    """Write to a temporary file and then rename it, so task failures and retries are safe."""
    fs, path = FileSystem.from_uri(output_uri)
    fs.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, f"{path}/{filename}")
