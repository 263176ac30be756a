"""Merge-on-read tables that support small updates without rewriting data files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from callweave.operators.projection import conform_to_schema
from callweave.operators.skew import KeySet
from callweave.sources.table import Progress, Table, TableVersion
from callweave.workspace import checkpoint

# Retracted digests are broadcast on every read, so cap them at about 30 MB.
MAX_RETRACTIONS = 500_000

_RETRACTIONS_VERSION = "retractions_version"
_RETRACTED_ROWS = "retracted_rows"


class CorrectableTable(Table):
    """A table with a small side table of retractions (tombstones), matched on ``row_digest``.

    Each row stores the ``revision`` that wrote it, and a retraction hides earlier rows with the
    same digest. When retractions would exceed ``max_retractions``, the table is rewritten without
    the retracted rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        max_retractions: int = MAX_RETRACTIONS,
    ):
        super().__init__(spark, path, f"{schema_ddl}, revision INT")
        self._list = Table(
            spark, f"{self.path}/retractions", "digest BINARY, before INT"
        )
        self._max_retractions = max_retractions

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Return the rows that have not been retracted."""
        version = version or self.version()
        retractions_version, rows = self._list_version(version), super().read(version)
        if not retractions_version.row_count:
            return rows
        is_retracted = expr("row_digest = digest AND revision < before")
        return rows.join(
            broadcast(self._list.read(retractions_version)), is_retracted, "left_anti"
        )

    def read_since(self, base_version: TableVersion) -> DataFrame | None:
        """Return the rows appended after ``base_version``, or None if rows were replaced since."""
        retractions_unchanged = self._list_version(base_version) == self._list_version(
            self.version()
        )
        return super().read_since(base_version) if retractions_unchanged else None

    def row_count(self, version: TableVersion | None = None) -> int:
        """Return the row count, excluding retracted rows."""
        version = version or self.version()
        return version.row_count - version.progress.get(_RETRACTED_ROWS, 0)

    def append(self, rows: DataFrame, progress: Progress | None = None) -> int:
        """Append ``rows`` with the next revision and return the number of rows written."""
        return super().append(self._revised(rows), progress)

    def merge(
        self,
        key_column: str,
        keys: KeySet,
        rows: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Atomically delete every row whose ``key_column`` is in ``keys`` and insert ``rows``.

        Rows with the same digest must have the same ``key_column`` value.
        """
        current_version = self.version()
        progress = progress or {}
        retractions_version = self._list_version(current_version)
        deletes_by_digest = checkpoint(
            keys.matching(self.read(), key_column).groupBy("row_digest").count()
        )
        digest_count, deleted_row_count = deletes_by_digest.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        if retractions_version.row_count + digest_count > self._max_retractions:
            unmatched_rows = (
                keys.mark(self.read(), key_column).filter("NOT matched").drop("matched")
            )
            merged_rows = unmatched_rows.unionByName(
                conform_to_schema(self._revised(rows), self.schema)
            )
            self._rewrite(merged_rows, progress)
            return
        retractions = deletes_by_digest.select(
            "row_digest", lit(current_version.number + 1)
        )
        self._list.overwrite(self._list.read(retractions_version).union(retractions))
        retraction_progress = {
            _RETRACTIONS_VERSION: self._list.version().number,
            _RETRACTED_ROWS: current_version.progress.get(_RETRACTED_ROWS, 0)
            + deleted_row_count,
        }
        self.append(rows, {**progress, **retraction_progress})

    def update(
        self,
        digests: KeySet,
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Atomically replace the rows matching ``digests`` with the output of ``transform``.

        If ``digests`` is too large to broadcast, the lookup is skipped, as it would shuffle the
        table once for the matched rows and again for the rest. ``transform`` then receives the
        whole table, so it must return unmatched rows unchanged. Its result is computed once.
        """
        existing_rows = self.read()
        if digests.is_small:
            updated_rows = transform(digests.matching(existing_rows, "row_digest"))
            self.merge("row_digest", digests, updated_rows, progress)
        else:
            self._rewrite(self._revised(transform(existing_rows)), progress or {})

    def _rewrite(self, rows: DataFrame, progress: Progress) -> None:
        self.overwrite(rows, {**progress, _RETRACTIONS_VERSION: 0, _RETRACTED_ROWS: 0})

    def _list_version(self, version: TableVersion) -> TableVersion:
        """Return the retractions version referenced by ``version``.

        Retractions take effect only once a version of this table references them.
        """
        return self._list.version(version.progress.get(_RETRACTIONS_VERSION, 0))

    def _revised(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("revision", lit(self.version().number + 1))
