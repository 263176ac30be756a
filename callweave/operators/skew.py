"""Skew-resistant joins, row numbering and row replication."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from callweave.functions.sql_text import quoted_name
from callweave.functions.values import digest
from callweave.workspace import checkpoint

ROWS_PER_SLICE = 100_000

# Salt at most this many keys, largest first, to cap the broadcast key list at about 0.5 MB.
# Any remaining key accounts for under 0.01% of the rows and is left unsalted.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 10_000

MAX_BROADCAST_BYTES = 64 << 20
_SAMPLES_PER_SLICE = 200
_MIN_ROWS_PER_TASK = 1_000


class HotKeys:
    """Detect and salt keys with too many rows for one task. Detection scans only the key columns.

    Unless ``exact`` is set, row counts are estimated from a sample to keep the shuffle small.
    The estimate only affects the number of salt buckets per key, never the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
        exact: bool = False,
    ):
        self._key = digest(*keys)
        sample_weight = 1 if exact else max(1, rows_per_slice // _SAMPLES_PER_SLICE)
        sampled = (
            rows.select(*keys).sample(1 / sample_weight, seed=0)
            if sample_weight > 1
            else rows
        )
        hot_key_counts = (
            sampled.groupBy(self._key.alias("hot_key"))
            .agg(expr(f"count(*) * {sample_weight} AS hot_rows"))
            .filter(f"hot_rows > {rows_per_slice}")
            .orderBy(desc("hot_rows"))
            .take(MAX_HOT_KEYS)
        )
        self.found = bool(hot_key_counts)
        self._largest = hot_key_counts
        self._slices = expr(f"least(ceil(hot_rows / {rows_per_slice}), {MAX_SLICES})")

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add the salt bucket as ``slice_no`` and, for hot keys, the row count as ``hot_rows``.

        The salt hashes both the row values, to spread rows from the same input partition, and the
        partition ID, to spread identical rows. Both are stable across task retries.
        """
        hashable_cols = [
            rows[quoted_name(name)]
            for name, dtype in rows.dtypes
            if _is_hashable(dtype)
        ]
        salt = xxhash64(spark_partition_id(), *hashable_cols) if self.found else lit(0)
        salt_bucket = when(isnull("hot_rows"), 0).otherwise(pmod(salt, self._slices))
        return self._with_sizes(rows).withColumn("slice_no", salt_bucket)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each ``lookup`` row once per salt bucket of its key."""
        max_bucket = when(isnull("hot_rows"), 0).otherwise(self._slices - 1)
        salt_bucket = explode(sequence(lit(0), max_bucket))
        return (
            self._with_sizes(lookup)
            .withColumn("slice_no", salt_bucket)
            .drop("hot_rows")
        )

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        if not self.found:
            return rows.withColumn("hot_rows", lit(None).cast("bigint"))
        key_counts = rows.sparkSession.createDataFrame(
            self._largest, "hot_key BINARY, hot_rows BIGINT"
        )
        return rows.join(
            broadcast(key_counts), self._key == col("hot_key"), "left"
        ).drop("hot_key")


def _is_hashable(column_type: str) -> bool:
    return "map<" not in column_type and "variant" not in column_type


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Adaptive query execution does not split a skewed join whose other side comes directly from an
    aggregation, as lookups usually do, so hot keys (including null) are salted here. The keys of
    ``rows`` are scanned twice; checkpoint it first if they are expensive to compute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}.")
    hot_keys = HotKeys(rows, keys, rows_per_slice)
    if not hot_keys.found:
        return rows.join(lookup, list(keys), how)
    salted = hot_keys.slice(rows).drop("hot_rows")
    return salted.join(hot_keys.replicate(lookup), [*keys, "slice_no"], how).drop(
        "slice_no"
    )


class KeySet:
    """Distinct values of a string or binary column, used for membership tests on large tables.

    The set's size is measured rather than estimated. Small sets are broadcast to avoid a shuffle;
    larger ones use ``lookup_join``. ``keys`` is read repeatedly and should be checkpointed.
    """

    def __init__(self, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        self._keys = keys.toDF("key")
        self.count, size_bytes = self._keys.selectExpr(
            "count(*)", "sum(32 + octet_length(key))"
        ).first()
        self.is_small = (size_bytes or 0) <= max_broadcast_bytes

    def mark(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a ``matched`` flag indicating whether the value of ``column`` is in the key set."""
        lookup = self._keys.selectExpr(f"key AS `{column}`", "true AS matched")
        if self.is_small:
            joined = rows.join(broadcast(lookup), column, "left")
        else:
            joined = lookup_join(rows, lookup, [column])
        return joined.withColumn("matched", isnotnull("matched"))

    def matching(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in the key set."""
        return self.mark(rows, column).filter("matched").drop("matched")


def compute_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_SLICE
) -> int:
    """Return a partition count that respects ``rows_per_task``, using all cores if data allows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, ceil(row_count / rows_per_task))


def max_partition_rows() -> Column:
    """Return an ``observe`` aggregate for the largest partition's row count (null if no rows)."""
    return F.max(_row_index_in_partition() + 1)


def repartition_if_skewed(
    rows: DataFrame, row_count: int | None = None, fullest_file: int | None = None
) -> DataFrame:
    """Repartition file-backed rows if any partition is much larger than the per-core average.

    Use this before expensive per-row work. Counting rows per partition reads no columns but opens
    every file. That scan is skipped if ``row_count`` and ``fullest_file`` (the maximum rows in any
    file) are both provided and rule out skew.
    """
    spark = rows.sparkSession
    if row_count is not None and fullest_file is not None:
        max_task_rows = min(row_count, fullest_file * _max_files_per_task(spark))
        if _is_balanced(spark, max_task_rows, row_count):
            return rows
    row_indexes = rows.select(_row_index_in_partition().alias("place"))
    row_count, max_row_index = row_indexes.selectExpr(
        "count(*)", "coalesce(max(place), 0)"
    ).first()
    if _is_balanced(spark, max_row_index, row_count):
        return rows
    return rows.repartition(compute_num_partitions(spark, row_count))


def _row_index_in_partition() -> Column:
    # The lower 33 bits of this ID hold the row index within the partition.
    return monotonically_increasing_id() % (1 << 33)


def _is_balanced(spark: SparkSession, task_rows: int, row_count: int) -> bool:
    rows_per_core = row_count / spark.sparkContext.defaultParallelism
    return task_rows < 1.5 * max(rows_per_core, _MIN_ROWS_PER_TASK)


def _max_files_per_task(spark: SparkSession) -> int:
    """Return the maximum files per task, given Spark's partition size limit and file open cost."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return ceil(
        sql_conf.filesMaxPartitionBytes() / max(1, sql_conf.filesOpenCostInBytes())
    )


def repeat_rows(
    rows: DataFrame,
    count_col: str,
    total_copies: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Repeat each row by the count in ``count_col``, spreading large counts across partitions.

    The partition count is derived from ``total_copies``, because the small shuffle size does not
    reflect the output size.
    """
    num_partitions = compute_num_partitions(
        rows.sparkSession, total_copies, rows_per_slice
    )
    chunk_size = max(1, rows_per_slice // 10)
    return (
        rows.filter(f"{count_col} > 0")
        .withColumn(
            count_col, expr(f"explode(sequence({count_col}, 1, -{chunk_size}))")
        )
        .repartition(num_partitions)
        .withColumn(
            count_col, expr(f"explode(sequence(1, least({count_col}, {chunk_size})))")
        )
        .drop(count_col)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows in ascending ``order`` without moving the group to one partition.

    Adds ``row_no``, ``group_rows``, and the structs ``first_row`` and ``previous_row``, which hold
    the ``order`` and ``carry`` columns of the group's first row and of the previous row. If
    ``keys`` is empty, the whole table is treated as one group.

    Rows are range-partitioned evenly and numbered locally. One summary row per group and partition
    supplies the row offset and last row to the group's next partition.
    """
    partitioned = checkpoint(
        checkpoint(rows)
        .repartitionByRange(*keys, *order)
        .withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_range": spark_partition_id(),
                "_row": struct(*order, *carry),
            }
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    partition_offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(
            count("*").alias("size"),
            F.min("_row").alias("head"),
            F.max("_row").alias("tail"),
        )
        .select(
            "_group",
            "_range",
            (F.sum("size").over(group_window) - col("size")).alias("row_no"),
            F.sum("size").over(Window.partitionBy("_group")).alias("group_rows"),
            first("head").over(group_window).alias("first_row"),
            lag("tail").over(group_window).alias("previous_row"),
        )
    )
    local_window = Window.partitionBy("_group", "_range").orderBy("_row")
    return (
        partitioned.join(partition_offsets, ["_group", "_range"])
        .withColumns(
            {
                "row_no": col("row_no") + row_number().over(local_window),
                "previous_row": coalesce(
                    lag("_row").over(local_window), "previous_row"
                ),
            }
        )
        .drop("_group", "_range", "_row")
    )
