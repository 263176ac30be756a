"""Shared helpers for reading input streams, starting queries and deduplicating rows.

No job sets a watermark, because calls and changes can arrive months late and must not be dropped.
State is therefore never evicted. It contains no transcripts and is stored off-heap in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callweave.functions.values import digest
from callweave.schemas import INPUT_SCHEMAS
from callweave.sources.table import Progress
from callweave.workspace import changed_settings

# Cap the input size of each micro-batch so that a backlog is processed incrementally.
MAX_BYTES_PER_BATCH = 256 << 30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream the Parquet files in ``path`` using the schema of the input table ``table``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


@dataclass(frozen=True)
class Run:
    """A query's checkpoint location, and whether it stops after processing all available data.

    Restarting a job with the same ``checkpoint`` resumes it. ``state_partitions`` is fixed on the
    first run and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    stop_when_done: bool = False
    state_partitions: int | None = None

    def to_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to ``path`` as Parquet with exactly-once semantics."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", path)
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Progress], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, progress)`` per micro-batch. Replays get the same progress."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, {f"stream {query_id}": batch_id})

        return self._start(
            stream,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.stop_when_done:
            writer = writer.trigger(availableNow=True)
        conf = stream.sparkSession.conf
        overrides = {
            name: conf.get(name, None) or value
            for name, value in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config on start, so it is safe to restore it immediately.
        with changed_settings(stream.sparkSession, overrides):
            return writer.option("checkpointLocation", self.checkpoint).start()


def deduplicate_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Keep the first row for each combination of ``columns``, however late duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each task first
    deduplicates its own Arrow batches. The state store holds only a hash of ``columns``.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["_seen"].unique(), batch["_seen"]))

    hashed = stream.withColumn("_seen", digest(*columns))
    return (
        hashed.mapInArrow(deduplicate_batches, hashed.schema)
        .dropDuplicates(["_seen"])
        .drop("_seen")
    )
