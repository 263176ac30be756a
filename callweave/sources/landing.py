"""Landing folder operations: writing files, listing them and reading CSV files.

Most files are read with Spark's ``binaryFile`` source. It skips empty files and some valid file
names, and cannot split a file, so listing and reading the remaining files fall back to
``pyarrow.fs`` on executors.
"""

from __future__ import annotations

import hashlib
import uuid
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    timestamp_millis,
    when,
)

from callweave.functions.csv_text import RECORD_PATTERN
from callweave.operators.skew import KeySet
from callweave.sources.csv_ranges import Batches, iter_open_files, read_ranges
from callweave.sources.filesystem import HadoopPath
from callweave.workspace import written

LISTING_COLUMNS = "file_name STRING, size_bytes BIGINT, modified_ms BIGINT"

# Larger files are split across tasks in blocks of this size.
BLOCK_BYTES = 8 << 20

_TASK_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]*+(?<!\._COPYING_)\z"


class LandingFolder:
    """A flat folder that receives files from the call recorder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self.uri = self.location.arrow_uri()

    def place(self, uploads: DataFrame) -> int:
        """Write each ``file_text`` as plain UTF-8 to its ``file_name`` and return the file count.

        Existing files are overwritten. Each file is written to a sibling staging directory and
        then moved into place, so streaming readers never see a partial file and task retries are
        idempotent.
        """
        uri = self.uri
        fs, folder = FileSystem.from_uri(uri)
        staging_dir = f"{folder}.uploads"
        fs.create_dir(folder)
        fs.create_dir(staging_dir)

        def write_files(batches: Batches) -> Batches:
            fs, folder = FileSystem.from_uri(uri)
            for batch in batches:
                for name, text in zip(
                    batch["file_name"].to_pylist(), batch["file_text"]
                ):
                    if not name or "/" in name or name in (".", ".."):
                        raise ValueError(
                            f"{name!r} cannot name a file in the landing folder."
                        )
                    temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path, compression=None) as file:
                        file.write(text.as_buffer())
                    fs.move(temp_path, f"{folder}/{name}")
                yield batch.select(["file_name"])

        contents = uploads.select("file_name", "file_text")
        return contents.mapInArrow(write_files, "file_name STRING").count()

    def files(self, suffix: str = "") -> LandedFiles:
        """Snapshot the files whose names end in ``suffix``. A missing folder counts as empty."""
        uri = self.uri

        def list_folder(_: Batches) -> Batches:
            fs, folder = FileSystem.from_uri(uri)
            entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith(suffix)
            ]
            listing = {
                "file_name": [file.base_name for file in files],
                "size_bytes": [file.size for file in files],
                "modified_ms": [file.mtime_ns // 1_000_000 for file in files],
            }
            yield from pa.table(listing).to_batches(max_chunksize=1 << 16)

        listing = self.spark.range(0, 1, 1, 1).mapInArrow(list_folder, LISTING_COLUMNS)
        return LandedFiles(self, written(listing))


class LandedFiles:
    """A snapshot of landed files, backed by a materialized ``listing`` with ``LISTING_COLUMNS``."""

    def __init__(self, folder: LandingFolder, listing: DataFrame):
        self.folder = folder
        self.listing = listing

    def without(self, known_files: DataFrame) -> LandedFiles:
        """Return files that are not in ``known_files`` or differ in size or modification time."""
        changed_files = self.listing.join(
            known_files, self.listing.columns, "left_anti"
        )
        return LandedFiles(self.folder, written(changed_files))

    def names(self) -> KeySet:
        """Return the file names as a key set for filtering other tables."""
        return KeySet(self.listing.select("file_name"))

    def with_checksums(self) -> DataFrame:
        """Return ``file_name``, ``size_bytes`` and the MD5 ``checksum`` of every file."""
        uri = self.folder.uri

        def compute_checksum(file: pa.NativeFile) -> str:
            md5 = hashlib.md5(usedforsecurity=False)
            while chunk := file.read(1 << 20):
                md5.update(chunk)
            return md5.hexdigest()

        def add_checksums(batches: Batches) -> Batches:
            for batch in batches:
                digests = [
                    compute_checksum(file) for _, file in iter_open_files(uri, batch)
                ]
                yield batch.append_column("checksum", pa.array(digests, pa.string()))

        contents, fallback_files, num_tasks = self._parted(self.listing, BLOCK_BYTES)
        checksums = contents.selectExpr(
            "file_name", "size_bytes", "md5(content) AS checksum"
        )
        if not num_tasks:
            return checksums
        repartitioned = fallback_files.repartition(num_tasks, "file_name")
        return checksums.unionByName(
            repartitioned.mapInArrow(add_checksums, checksums.schema)
        )

    def csv_blocks(self, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``file_name``, ``header`` and a ``body`` of complete records for each block."""
        contents, fallback_files, num_tasks = self._parted(
            self.listing.filter("size_bytes > 0"), block_bytes
        )
        without_bom = (
            "IF(startswith(content, X'EFBBBF'), substring(content, 4), content)"
        )
        blocks = (
            contents.selectExpr(
                "file_name", f"make_valid_utf8(string({without_bom})) AS text"
            )
            .withColumn(
                "header",
                regexp_extract("text", rf"\A(?:\r?\n)*+(?:{RECORD_PATTERN})?", 0),
            )
            .selectExpr(
                "file_name", "header", "substring(text, length(header) + 1) AS body"
            )
        )
        if not num_tasks:
            return blocks
        return blocks.unionByName(
            read_ranges(fallback_files, self.folder.uri, block_bytes, num_tasks)
        )

    def _parted(
        self, listing: DataFrame, max_bytes: int
    ) -> tuple[DataFrame, DataFrame, int]:
        """Split ``listing`` between the ``binaryFile`` source and the PyArrow fallback.

        Return the ``content`` of the files Spark reads, a listing of the fallback files, and the
        number of tasks needed for the fallback files.
        """
        spark = self.folder.spark
        location = self.folder.location
        is_supported_size = col("size_bytes").between(1, max_bytes)
        is_spark_readable = (
            col("file_name").rlike(_SAFE_NAME_PATTERN) & is_supported_size
        )
        oldest_ms, fallback_bytes = listing.agg(
            F.min(when(is_spark_readable, col("modified_ms"))),
            F.sum(when(~is_spark_readable, col("size_bytes") + 1)),
        ).first()
        paths = [] if oldest_ms is None else [location.literal_pattern()]
        file_name = col("_metadata.file_name")
        # Spark applies the name, size and modification time filters before opening a file.
        contents = (
            spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
            .filter(
                file_name.rlike(_SAFE_NAME_PATTERN)
                & col("length").between(1, max_bytes)
            )
            .filter(
                col("modificationTime") > timestamp_millis(lit((oldest_ms or 0) - 1000))
            )
            .filter(col("path").endswith(concat(lit(f"{location.name()}/"), file_name)))
            .select(
                file_name.alias("file_name"),
                col("length").alias("size_bytes"),
                "content",
            )
        )
        readable_names = KeySet(listing.filter(is_spark_readable).select("file_name"))
        cores = spark.sparkContext.defaultParallelism
        fallback_bytes = fallback_bytes or 0
        num_tasks = max(
            ceil(fallback_bytes / _TASK_BYTES),
            min(cores, fallback_bytes // _MIN_TASK_BYTES),
        )
        fallback_files = listing.filter(~is_spark_readable).select(
            "file_name", "size_bytes"
        )
        return readable_names.matching(contents, "file_name"), fallback_files, num_tasks
