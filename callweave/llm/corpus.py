"""Shared helpers for the corpus operators: text scans, sampling, joins and running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    expr,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave.workspace import ARROW_BATCH_SETTING, SMALL_ARROW_BATCH, written

# Character-level processing uses about 60 times the chunk size in memory.
CHUNK_BYTES = 512 << 10

# Row limit for broadcasting a table with a few fixed-width columns (about 50 MB in memory).
MAX_BROADCAST_ROWS = 500_000

ROW_KEY_DDL = "row_key STRUCT<id: BIGINT, hash: BIGINT>"

_BYTES_PER_ROW = 64


def map_text_chunks(
    documents: DataFrame,
    func: Callable[[pa.Table], Mapping[str, object]],
    schema: str,
    carry: Sequence[str | Column] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ``text`` and ``carry`` columns in chunks of about ``chunk_bytes``.

    ``func`` returns the columns of ``schema``, keyed by name. Texts are never split, so task memory
    depends on ``chunk_bytes`` and the longest single text.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            yield from pa.table(dict(func(chunk)), schema=arrow_schema).to_batches()
        # The Python worker is reused and would otherwise retain this task's buffers indefinitely.
        pa.default_memory_pool().release_unused()

    return documents.select(*carry, col("text").cast("string")).mapInArrow(
        process_partition, schema
    )


def filter_texts(
    documents: DataFrame, predicate: Callable[[pa.ChunkedArray], np.ndarray]
) -> DataFrame:
    """Filter rows by applying a vectorized predicate to chunks of the ``text`` column.

    Sets a small Arrow batch size on the session unless one is already configured. Spark's default
    would hold hundreds of megabytes of text off-heap on each executor.
    """
    conf = documents.sparkSession.conf
    conf.set(ARROW_BATCH_SETTING, conf.get(ARROW_BATCH_SETTING, SMALL_ARROW_BATCH))

    @arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        chunks = _iter_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.array(np.concatenate([predicate(chunk["text"]) for chunk in chunks]))

    return documents.where(evaluate_predicate(col("text").cast("string")))


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], chunk_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        while len(batch):
            num_rows = int(np.searchsorted(np.cumsum(row_sizes), remaining_bytes)) + 1
            buffer.append(batch.slice(0, num_rows))
            remaining_bytes -= int(row_sizes[:num_rows].sum())
            batch = batch.slice(len(buffer[-1]))
            row_sizes = row_sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], chunk_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_utf8_bytes(texts: pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.ChunkedArray) -> list[str]:
    """Decode each text, replacing invalid UTF-8. Nulls become empty strings."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def row_key() -> Column:
    """Build a key from ``doc_id`` and the text hash to identify rows with null or duplicate IDs."""
    return expr(
        "struct(CAST(doc_id AS BIGINT) AS id, xxhash64(text) AS hash) AS row_key"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. Null IDs never match."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def hash_to_unit_interval(*columns: str | Column) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width columns and add a broadcast hint if it is small."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    key_aliases = {key: f"{key} of lookup" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop(*key_aliases.values())


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value_col``, grouped by ``keys`` and ordered by ``order_by``.

    Rows are range-partitioned evenly, regardless of key skew. Each partition sums its own rows and
    adds an offset computed from the subtotals of preceding partitions. ``df`` is read twice.
    """
    partitioned_df = written(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *partition_keys,
            (F.sum("_sum").over(offset_window) - col("_sum")).alias("_before"),
        )
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = null_safe_join(
        partitioned_df.withColumn(output_col, F.sum(value_col).over(local_window)),
        offsets_df,
        partition_keys,
    )
    return totals_df.withColumn(output_col, col(output_col) + col("_before")).drop(
        "_range", "_before"
    )
