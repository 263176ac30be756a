"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each sliding window of a benchmark item is represented as a set of positional shingles. With the
shingles sorted by ascending corpus frequency, any document span that meets the match threshold must
contain one of the first few. Only those prefix shingles are joined with the documents. Candidates
are then aligned by length and position and verified against the document's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    posexplode,
    size,
    sort_array,
    split,
    struct,
)

from callweave.llm.corpus import (
    ROW_KEY_DDL,
    broadcast_if_small,
    row_key,
    map_text_chunks,
)
from callweave.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from callweave.workspace import written

SHINGLE_WIDTH = 3

_MAX_FILTER_BITS = 1 << 27
_MIN_FILTER_BITS = 1 << 16
_FILTER_BITS_PER_SHINGLE = 1 << 13


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    min_percent: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each document row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items are
    split into sliding windows of ``window_size`` words; a shorter item is a single window. A window
    matches where a document has at least ``min_percent`` of its three-word shingles at the same
    offsets; 100 requires an exact match. ``n_hit`` counts the words covered by any match. ``spans``
    lists the matches as word positions and ``item_ids`` lists the matched items, both sorted.

    Null or blank documents have no words or hits, and null or blank items have no windows. An item
    with a null id produces hits but is omitted from ``item_ids``. Duplicate documents are
    preserved, duplicate items count once, and other columns are ignored. Empty ``documents``
    produce no rows, and an empty ``benchmark`` produces no hits.
    """
    scanned, hits = _scan(documents, benchmark, window_size, min_percent)
    return scanned.join(hits, "row_key", "left").selectExpr(
        "row_key.id AS doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    min_percent: int = 100,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns."""
    _, hits = _scan(documents, benchmark, window_size, min_percent)
    rows = documents.select(struct("*").alias("row"), row_key())
    contaminated_keys = broadcast_if_small(hits.select("row_key"))
    return rows.join(contaminated_keys, "row_key", "left_anti").select("row.*")


class _ShingleBloomFilter:
    """A single-hash Bloom filter over shingles, capped at 16 MB.

    Filters out nearly all of the corpus before any shuffle. Beyond the cap, a larger benchmark only
    raises the false positive rate.
    """

    def __init__(self, shingles: DataFrame):
        count, self._widths = shingles.agg(F.count("*"), collect_set("width")).first()
        target_bits = 1 << (count * _FILTER_BITS_PER_SHINGLE).bit_length()
        self._mask = min(_MAX_FILTER_BITS, max(_MIN_FILTER_BITS, target_bits)) - 1
        nonzero_blocks = (
            shingles.groupBy(expr(f"(shingle & {self._mask}) div 64 AS place"))
            .agg(expr("bit_or(shiftleft(1L, CAST(shingle & 63 AS INT))) AS bits"))
            .toArrow()
        )
        bits = np.zeros((self._mask + 1) // 64, "<i8")
        bits[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        self._bytes = bits.view(np.uint8)

    def sift(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and hashes of the shingles that pass the filter, for each width."""
        for width in self._widths:
            shingles = words.shingles(width).view(np.int64)
            bit_index = shingles & self._mask
            positions = np.flatnonzero(
                self._bytes[bit_index >> 3] >> (bit_index & 7) & 1
            )
            yield positions, shingles[positions]


def _scan(
    documents: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return all scanned rows with ``n_words``, and the hits aggregated by ``row_key``."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    item_windows = written(_build_benchmark_windows(benchmark, window_size))
    shingles = written(
        item_windows.select("passage", "width", "shingles")
        .distinct()
        .select("passage", "width", posexplode("shingles").alias("offset", "shingle"))
    )
    prefixes = written(
        _select_prefix_shingles(
            shingles, _count_shingle_frequencies(documents, shingles), min_percent
        )
    )
    scanned = written(
        _scan_candidates(documents, _ShingleBloomFilter(prefixes), window_size)
    )
    matches = written(_verify_matches(scanned, prefixes, min_percent))
    hit_positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    hits = (
        matches.join(item_windows.select("passage", "item_id"), "passage")
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
        )
        .withColumn("n_hit", expr(f"size(array_distinct({hit_positions_expr}))"))
    )
    return scanned, written(hits)


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per item window, with its ``passage`` and ordered shingle hashes."""

    def extract_windows(chunk: pa.Table) -> dict:
        words = WordBatch(chunk["text"], PUNCTUATION_SPLIT_TABLE)
        hashes = [
            words.shingles(width + 1).view(np.int64) for width in range(SHINGLE_WIDTH)
        ]
        item_indices = []
        windows = {"passage": [], "width": [], "shingles": []}
        for item_idx in np.flatnonzero(words.counts):
            length = min(window_size, words.counts[item_idx])
            width = min(SHINGLE_WIDTH, length)
            for start in range(
                words.bounds[item_idx], words.bounds[item_idx + 1] - length + 1
            ):
                item_indices.append(item_idx)
                windows["passage"].append(words.passage(start, start + length))
                windows["width"].append(width)
                windows["shingles"].append(
                    hashes[width - 1][start : start + length - width + 1]
                )
        return {
            "item_id": chunk["item_id"].take(pa.array(item_indices, pa.int64())),
            **windows,
        }

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, passage STRING, width INT, shingles ARRAY<BIGINT>"
    items = benchmark.select("item_id", "text").distinct()
    return map_text_chunks(
        items, extract_windows, schema, ["item_id"], chunk_bytes=1 << 18
    )


def _count_shingle_frequencies(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the corpus frequency of each benchmark shingle, omitting those that never occur."""
    bloom_filter = _ShingleBloomFilter(shingles)

    def count_shingles(chunk: pa.Table) -> dict:
        candidates = [
            hashes
            for _, hashes in bloom_filter.sift(
                WordBatch(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            )
        ]
        hashes, counts = np.unique_counts(
            np.concatenate([np.zeros(0, np.int64), *candidates])
        )
        return {"shingle": hashes, "frequency": counts}

    partial_counts = map_text_chunks(
        documents, count_shingles, "shingle BIGINT, frequency BIGINT", carry=()
    )
    return written(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_percent: int
) -> DataFrame:
    """Select the k + 1 rarest shingles of each window, where k is the allowed mismatch count.

    Shingles absent from the corpus sort first and are then dropped, since they cannot match.
    """
    rarest_first = sort_array(collect_list(struct("frequency", "offset", "shingle")))
    prefix_expr = f"slice(ranked, 1, size(ranked) * {100 - min_percent} div 100 + 1)"
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("passage", "width")
        .agg(rarest_first.alias("ranked"))
        .select("passage", "width", inline(expr(prefix_expr)))
        .filter("frequency IS NOT NULL")
    )


def _scan_candidates(
    documents: DataFrame, bloom_filter: _ShingleBloomFilter, window_size: int
) -> DataFrame:
    """Return each row with its candidate prefix shingles and their surrounding words."""

    def build_probes(chunk: pa.Table) -> dict:
        words = WordBatch(chunk["text"], PUNCTUATION_SPLIT_TABLE)
        bounds = words.bounds.tolist()
        probes = [[] for _ in range(len(chunk))]
        for positions, hashes in bloom_filter.sift(words):
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            for row, pos, shingle in zip(
                rows.tolist(), positions.tolist(), hashes.tolist()
            ):
                start = max(bounds[row], pos - window_size + 1)
                end = min(bounds[row + 1], pos + window_size)
                context = words.passage(start, end)
                probes[row].append((shingle, pos - bounds[row], pos - start, context))
        return {"row_key": chunk["row_key"], "n_words": words.counts, "probes": probes}

    probe_type = (
        "STRUCT<shingle: BIGINT, position: BIGINT, preceding: INT, context: STRING>"
    )
    schema = f"{ROW_KEY_DDL}, n_words BIGINT, probes ARRAY<{probe_type}>"
    return map_text_chunks(documents, build_probes, schema, [row_key()])


def _verify_matches(
    scanned: DataFrame, prefixes: DataFrame, min_percent: int
) -> DataFrame:
    """Return the verified ``[start, end)`` word spans of each ``passage`` in each row."""
    aligned_expr = (
        "slice(split(context, ' '), greatest(preceding - offset, 0) + 1, size(wanted))"
    )
    overlap_expr = """size(filter(
        sequence(1, size(wanted) - width + 1),
        i -> slice(found, i, width) = slice(wanted, i, width)))"""
    return (
        scanned.select("row_key", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .withColumn("wanted", split("passage", " "))
        .withColumn("start", col("position") - col("offset"))
        .withColumn("end", col("start") + size("wanted"))
        .filter("start >= 0 AND end <= n_words")
        .withColumn("found", expr(aligned_expr))
        .filter(f"100 * {overlap_expr} >= {min_percent} * (size(wanted) - width + 1)")
        .select("row_key", "passage", "start", "end")
    )
