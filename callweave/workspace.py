"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_ARROW_BATCH = "2m"

# Materialized steps clean up their shuffle files and send small Arrow batches to Python workers.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    ARROW_BATCH_SETTING: SMALL_ARROW_BATCH,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode this falls back to a temporary directory. On a cluster it must be configured,
    because other nodes cannot access a temporary directory on the driver.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="callweave-"))
        checkpoint_dir = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, so Spark estimates its size from the files.

    Use this instead of ``checkpoint`` for iterative joins. A checkpoint inherits its plan's size
    estimate and each join multiplies estimates, so after about twenty iterations the number is
    large enough to stall the planner.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with changed_settings(spark, STEP_SETTINGS):
        df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override session config values for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
