"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from callweave.schemas import INPUT_SCHEMAS
from callweave.sources.filesystem import HadoopPath

_SMALL_TABLE_BYTES = 1 << 30
_MIN_TASK_BYTES = 128 << 10

# Spark's default minimum split size, regardless of how many row groups a file has.
_MIN_SPLIT_BYTES = 4 << 20


def read_input(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` before expensive per-row work. It repartitions a small table that has too few
    row groups to use half of the cores. Other tables are not shuffled.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    df = spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, if its row groups would leave most cores idle."""
    num_partitions = _get_target_partitions(df.sparkSession, path)
    return df.repartition(num_partitions) if num_partitions else df


def _get_target_partitions(spark: SparkSession, path: str) -> int | None:
    cores = spark.sparkContext.defaultParallelism
    table_bytes = scan_tasks = 0
    for file_bytes, row_groups in HadoopPath(spark, path).parquet_files():
        table_bytes += file_bytes
        scan_tasks += min(row_groups, ceil(file_bytes / _MIN_SPLIT_BYTES))
        if table_bytes > _SMALL_TABLE_BYTES or 2 * scan_tasks > cores:
            return None
    target_partitions = min(cores, table_bytes // _MIN_TASK_BYTES)
    return target_partitions if target_partitions >= 2 * scan_tasks else None
