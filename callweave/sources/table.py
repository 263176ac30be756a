"""Versioned Parquet tables with atomic writes.

Spark writes each batch to its own directory (a "part"). A small version file, committed last,
lists the parts that make up the table. As a result, failed writes are never visible, replayed
batches can be detected, and readers are isolated from writes. Files are never deleted: overwritten
parts are just omitted from the next version. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from callweave.operators.projection import conform_to_schema
from callweave.operators.skew import max_partition_rows
from callweave.sources.filesystem import HadoopPath

Progress = Mapping[str, int]

SMALL_PART_ROWS = 100_000


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its parts, their row counts, and the committed offset of each source.

    ``fullest_files`` maps each part to an upper bound on its rows per file.
    """

    number: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    fullest_files: dict[str, int] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return sum(self.parts.values())

    @property
    def small_parts(self) -> dict[str, int]:
        return {
            part: count for part, count in self.parts.items() if count < SMALL_PART_ROWS
        }

    @property
    def fullest_file(self) -> int:
        """No file has more rows than this. A part without a figure counts as one file."""
        return max({**self.parts, **self.fullest_files}.values(), default=0)


class Table:
    """A versioned table with a declared schema. It has no primary key and allows duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._columns = schema_ddl
        self._latest_seen = TableVersion()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._columns)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. A missing table is at version 0."""
        if number is None:
            number = self._latest_number()
            if number != self._latest_seen.number:
                self._latest_seen = self.version(number)
            return self._latest_seen
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def create(self, replace: bool = False) -> None:
        """Create the table if it does not exist. With ``replace``, reset an existing table."""
        current = self.version()
        if current.number == 0 or replace:
            self._publish(TableVersion(current.number + 1))

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table as of ``version``, or the latest version by default."""
        return self._scan((version or self.version()).parts)

    def read_since(self, version: TableVersion) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if its data has been rewritten."""
        parts = self.version().parts
        if not version.parts.keys() <= parts.keys():
            return None
        return self._scan(part for part in parts if part not in version.parts)

    def has_reached(self, progress: Progress) -> bool:
        """Return whether the offsets in ``progress``, or later ones, are already committed."""
        committed = self.version().progress
        return bool(progress) and all(
            committed.get(source, -1) >= offset for source, offset in progress.items()
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append ``df`` by column name, null-filling missing columns. Return its row count."""
        current = self.version()
        return self._write(current, current.parts, df, progress)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        return self._write(self.version(), {}, df, progress)

    def compact(self, progress: Progress | None = None) -> None:
        """Compact small parts into fewer, larger files."""
        current = self.version()
        small_parts = current.small_parts
        large_parts = {
            part: count
            for part, count in current.parts.items()
            if part not in small_parts
        }
        num_files = max(1, sum(small_parts.values()) // SMALL_PART_ROWS)
        self._write(
            current, large_parts, self._scan(small_parts).coalesce(num_files), progress
        )

    @cached_property
    def _versions(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_versions")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""
        number, step = self._latest_seen.number, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    @cached_property
    def _file_columns(self) -> str:
        """The file schema DDL, with VARCHAR as STRING. Length limits are enforced on write."""
        return re.sub(r"(?i)\bVARCHAR\(\d+\)", "STRING", self._columns)

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts]
        df = self.spark.read.schema(self._file_columns).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(
        self,
        current: TableVersion,
        retained_parts: Mapping[str, int],
        df: DataFrame,
        progress: Progress | None,
    ) -> int:
        number = current.number + 1
        new_part = f"data-{number:08}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        metrics = F.count("*").alias("rows"), max_partition_rows().alias("fullest_file")
        conform_to_schema(df, self.schema).observe(observation, *metrics).write.parquet(
            f"{self.path}/{new_part}"
        )
        row_count = observation.get["rows"]
        parts = (
            {**retained_parts, new_part: row_count}
            if row_count
            else dict(retained_parts)
        )
        file_stats = {
            **current.fullest_files,
            new_part: observation.get["fullest_file"],
        }
        max_file_rows = {part: file_stats[part] for part in parts if part in file_stats}
        self._publish(
            TableVersion(
                number, parts, {**current.progress, **(progress or {})}, max_file_rows
            )
        )
        return row_count

    def _publish(self, version: TableVersion) -> None:
        self._versions.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._latest_seen = version


class KeyedTable:
    """A merge-on-read table with one current row per key. Upserts write only the changed rows.

    The ``revision`` column holds the table version that wrote each row. Reads return the latest
    row per key, and compaction removes superseded rows after every ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        keys: Sequence[str],
        compact_after: int = 24,
    ):
        self.keys = list(keys)
        self.history = Table(spark, path, f"{schema_ddl}, revision INT")
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.history.read()
        if len(self.history.version().parts) <= 1:
            return df
        value_cols = [name for name in df.columns if name not in self.keys]
        latest = df.groupBy(*self.keys).agg(
            max_by(struct(*value_cols), "revision").alias("row")
        )
        return latest.select(*self.keys, "row.*").select(*df.columns)

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Upsert ``df``, which must have one row per key, and return the new revision."""
        if len(self.history.version().parts) >= self._compact_after:
            self.history.overwrite(self.read())
        revision = self.history.version().number + 1
        self.history.append(df.withColumn("revision", lit(revision)), progress)
        return revision

    def add(self, increments: DataFrame, progress: Progress) -> None:
        """Add ``increments`` (one row per key) to the totals. Idempotent per ``progress``."""
        if self.history.has_reached(progress):
            return
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        totals = (
            increments.unionByName(self.read(), allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(*sums, bool_or(isnull("revision")).alias("touched"))
        )
        self.upsert(totals.filter("touched"), progress)


def _version_file_name(number: int) -> str:
    return f"{number:010}.json"
