"""Document scoring with a word n-gram language model trained on the corpus itself.

The model is unpruned and stays distributed. Texts are packed into blocks. Each block sends its
distinct n-grams and their training counts to shards partitioned by hash range, and each shard
returns the totals across all blocks. The block then builds and traverses the part of the backoff
automaton reachable from its texts. Each block requests an n-gram only once, limiting hot-key skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from callweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    factorize,
    pack,
    segment_sums,
    unpack,
)
from callweave.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    build_ngrams,
)
from callweave.llm.corpus import map_text_chunks
from callweave.llm.words import WordBatch
from callweave.operators.skew import compute_num_partitions
from callweave.workspace import written

BLOCK_BYTES = 4 << 20
TOKENS_PER_SHARD = 1_000_000

_BLOCK_SCHEMA = """doc_ids ARRAY<BIGINT>, held_out ARRAY<BOOLEAN>, vocabulary BINARY, tokens BINARY,
    all_tokens BIGINT, train_tokens BIGINT"""
_COUNT_REQUEST_SCHEMA = (
    "block BIGINT, shard BIGINT, first_hash BIGINT, hash_gaps BINARY, counts BINARY"
)
_COUNT_RESPONSE_SCHEMA = "block BIGINT, shard BIGINT, counts BINARY, shard_grams BIGINT"
_SCORE_SCHEMA = """doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
    base_score DOUBLE, score DOUBLE"""


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row.

    Tokens are whitespace-delimited, ASCII-lowercased words followed by one end token, and are
    compared by 64-bit hash. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` and two log10 probabilities: ``base_score`` from a
    unigram model with add-one smoothing, and ``score`` from the n-gram model, which backs off to
    that unigram model.

    Null or blank texts contain only the end token, and long texts are not truncated. Duplicate rows
    are preserved and each is counted; null IDs are also preserved. With no training data, both
    scores are 0. Other columns are ignored, and empty input returns no rows.
    """
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    passthrough_cols = ["doc_id", held_out.alias("held_out")]
    blocks_df = map_text_chunks(
        documents, _encode_block, _BLOCK_SCHEMA, passthrough_cols, block_bytes
    )
    blocks_df = written(blocks_df.withColumn("block", monotonically_increasing_id()))
    totals_df = blocks_df.selectExpr(
        "coalesce(sum(all_tokens), 0)", "coalesce(sum(train_tokens), 0)"
    )
    total_tokens, train_tokens = totals_df.first()
    num_shards = compute_num_partitions(
        documents.sparkSession, total_tokens, TOKENS_PER_SHARD
    )
    response_dfs = [
        written(_aggregate_ngram_counts(blocks_df, n, num_shards))
        for n in range(1, order + 1)
    ]
    shard_vocab_sizes_df = response_dfs[0].select("shard", "shard_grams").distinct()
    vocab_size = shard_vocab_sizes_df.agg(F.sum("shard_grams")).first()[0] or 0

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = _build_block_ngrams(block, order)
        counts = [
            _decode_count_responses(ngrams, n, responses)
            for n, ngrams in enumerate(levels, 1)
        ]
        tokens = levels[0].ending_at
        unigram_probs = (counts[0] + 1) / (train_tokens + vocab_size + 1)
        automaton = BackoffAutomaton(levels, counts, unigram_probs, smoothing)
        bounds = _text_bounds(tokens)
        return pa.table(
            {
                "doc_id": pc.list_flatten(block["doc_ids"]),
                "held_out": pc.list_flatten(block["held_out"]),
                "n_tokens": np.diff(bounds),
                "n_known": segment_sums((counts[0] > 0)[tokens], bounds),
                "train_tokens": np.full(len(bounds) - 1, train_tokens),
                "base_score": segment_sums(np.log10(unigram_probs)[tokens], bounds),
                "score": segment_sums(automaton.traverse(tokens), bounds),
            }
        )

    all_responses_df = reduce(lambda acc, df: acc.unionByName(df), response_dfs)
    cogrouped = blocks_df.groupBy("block").cogroup(all_responses_df.groupBy("block"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)


def _encode_block(chunk: pa.Table) -> dict:
    """Dictionary-encode texts as one token stream, giving frequent words the shortest codes."""
    words = WordBatch(chunk["text"])
    hashes = words.hashes()
    codes, unique_indices = factorize(hashes)
    frequency_order = np.argsort(-np.bincount(codes))
    ranks = np.argsort(frequency_order) + 1
    tokens = np.insert(ranks[codes], words.bounds[1:], END_TOKEN)
    held_out = chunk["held_out"].to_numpy()
    return {
        "doc_ids": [chunk["doc_id"].to_pylist()],
        "held_out": [held_out],
        "vocabulary": [
            np.insert(
                hashes[unique_indices[frequency_order]], END_TOKEN, GOLDEN_RATIO_64
            ).tobytes()
        ],
        "tokens": [pack(tokens)],
        "all_tokens": [len(tokens)],
        "train_tokens": [(words.counts + 1)[~held_out].sum()],
    }


def _build_block_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> list[NGrams]:
    tokens = unpack(block["tokens"][0].as_py()).astype(np.int32)
    return build_ngrams(
        tokens, np.frombuffer(block["vocabulary"][0].as_py(), np.uint64), order
    )


def _text_bounds(tokens: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(tokens == END_TOKEN) + 1)


def _aggregate_ngram_counts(blocks_df: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Return global training counts of order-``n`` n-grams per block and shard, in hash order."""
    shard_starts = np.arange(num_shards, dtype=np.uint64) * np.uint64(
        ((1 << 64) - 1) // num_shards
    )

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _build_count_requests(batch.slice(row, 1), n, shard_starts)

    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        iter_requests, _COUNT_REQUEST_SCHEMA
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        _answers, _COUNT_RESPONSE_SCHEMA
    )
    return responses_df.withColumn("length", lit(n))


def _build_count_requests(
    block: pa.RecordBatch, n: int, shard_starts: np.ndarray
) -> pa.RecordBatch:
    levels = _build_block_ngrams(block, n)
    ngrams = levels[-1]
    held_out = pc.list_flatten(block["held_out"]).to_numpy(zero_copy_only=False)
    train_mask = np.repeat(~held_out, np.diff(_text_bounds(levels[0].ending_at)))
    counts = np.bincount(
        ngrams.ending_at[train_mask & (ngrams.ending_at >= 0)], None, len(ngrams.hashes)
    )
    hash_order = np.argsort(ngrams.hashes)
    hashes, counts = ngrams.hashes[hash_order], counts[hash_order]
    bounds = np.append(np.searchsorted(hashes, shard_starts), len(hashes))
    target_shards = np.flatnonzero(np.diff(bounds))
    shard_slices = [slice(bounds[shard], bounds[shard + 1]) for shard in target_shards]
    return pa.record_batch(
        {
            "block": pa.repeat(block["block"][0], len(target_shards)),
            "shard": target_shards,
            "first_hash": hashes[bounds[target_shards]].view(np.int64),
            "hash_gaps": [
                pack(np.diff(hashes[shard_slice])) for shard_slice in shard_slices
            ],
            "counts": [pack(counts[shard_slice]) for shard_slice in shard_slices],
        }
    )


def _answers(requests: pa.Table) -> pa.Table:
    first_hashes = requests["first_hash"].to_numpy().view(np.uint64)
    hash_deltas = map(unpack, requests["hash_gaps"].to_pylist())
    hashes = [
        np.cumsum(np.append(first, deltas))
        for first, deltas in zip(first_hashes, hash_deltas)
    ]
    _, ngram_ids = np.unique_inverse(np.concatenate(hashes))
    totals = np.bincount(
        ngram_ids, np.concatenate(list(map(unpack, requests["counts"].to_pylist())))
    )
    totals_by_request = np.split(
        totals[ngram_ids], lengths_to_bounds(list(map(len, hashes)))[1:-1]
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": list(map(pack, totals_by_request)),
            "shard_grams": np.full(len(requests), np.count_nonzero(totals)),
        }
    )


def _decode_count_responses(ngrams: NGrams, n: int, responses: pa.Table) -> np.ndarray:
    packed_counts = responses.filter(pc.equal(responses["length"], n)).sort_by("shard")[
        "counts"
    ]
    counts = np.empty(len(ngrams.hashes))
    counts[np.argsort(ngrams.hashes)] = np.concatenate(
        list(map(unpack, packed_counts.to_pylist()))
    )
    return counts
