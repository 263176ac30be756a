"""Streaming ingestion of landing files and change records into the call tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, unix_millis
from pyspark.sql.streaming import StreamingQuery

from callweave.loading.changes import merge_changes
from callweave.loading.deliveries import FileBatch
from callweave.loading.enrichers import Enricher
from callweave.loading.loader import load
from callweave.loading.store import CallStore
from callweave.schemas import CALL_COLUMNS
from callweave.sources.call_files import CSV_SUFFIX
from callweave.sources.landing import LandedFiles, LandingFolder
from callweave.streaming.runtime import Run, deduplicate_stream
from callweave.workspace import checkpoint

MAX_FILES_PER_BATCH = 50_000
_FILE_COLUMNS = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def load_landing_files(
    folder: LandingFolder, store: CallStore, enricher: Enricher, config: Run
) -> StreamingQuery:
    """Run each CSV file that lands in ``folder`` through the three load stages exactly once.

    The stream only discovers files. They are read as in a batch load, so large files are split
    across tasks. Spark's file source skips names starting with ``_`` or ``.``, so those are listed
    separately at startup and on each micro-batch. Per-file load records make replays idempotent.
    """

    def list_hidden_files() -> DataFrame:
        return folder.files(CSV_SUFFIX).listing.filter(
            col("file_name").rlike(r"\A[_.]")
        )

    def load_files(listing: DataFrame) -> None:
        listing = checkpoint(listing.dropDuplicates(["file_name"]))
        if not listing.isEmpty():
            load(store, FileBatch(LandedFiles(folder, listing)), enricher)

    load_files(list_hidden_files())
    new_files = (
        folder.spark.readStream.format("binaryFile")
        .schema(_FILE_COLUMNS)
        .options(
            pathGlobFilter=f"*{CSV_SUFFIX}", maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        .load(folder.location.literal_pattern())
        .select(
            substring_index("path", "/", -1), "length", unix_millis("modificationTime")
        )
    )
    return config.for_each_batch(
        new_files, lambda batch_df, _: load_files(list_hidden_files().union(batch_df))
    )


def apply_changes(
    changes: DataFrame, store: CallStore, config: Run, enricher: Enricher | None = None
) -> StreamingQuery:
    """Merge each micro-batch of change records into the store, ignoring stale changes."""
    return config.for_each_batch(
        changes, lambda batch_df, _: merge_changes(store, batch_df, enricher)
    )


def drop_duplicate_calls(calls: DataFrame, path: str, config: Run) -> StreamingQuery:
    """Append deduplicated calls to ``path`` to avoid redundant model requests."""
    return config.to_parquet(
        deduplicate_stream(calls.select(*CALL_COLUMNS), *CALL_COLUMNS), path
    )
