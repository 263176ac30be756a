"""The first load stage: ingesting batches of calls into the raw table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from callweave.functions.values import digest, name_too_long
from callweave.loading.store import (
    RUN,
    CallStore,
    to_quarantine_records,
    with_row_digest,
)
from callweave.schemas import CALL_COLUMNS
from callweave.sources.call_files import (
    ACCEPTED,
    CSV_SUFFIX,
    NAME_TOO_LONG,
    call_records,
)
from callweave.sources.landing import LandedFiles, LandingFolder
from callweave.workspace import written


class Delivery(ABC):
    """A batch of calls to ingest."""

    @staticmethod
    def of_folder(folder: LandingFolder) -> FileBatch:
        """Create a batch from all CSV files in a landing folder, including those already loaded."""
        return FileBatch(folder.files(CSV_SUFFIX))

    @staticmethod
    def of_rows(calls: DataFrame) -> RowBatch:
        """Create a batch from typed calls, rejecting only those whose file name is too long."""
        calls = calls.select(*CALL_COLUMNS)
        is_name_too_long = name_too_long(col("audiofile"))
        rejects = calls.filter(is_name_too_long).withColumn(
            "reason", lit(NAME_TOO_LONG)
        )
        return RowBatch(
            calls.filter(~is_name_too_long),
            to_quarantine_records(rejects, "calls", "reason"),
            calls,
        )

    @abstractmethod
    def ingest(
        self, store: CallStore, run_id: int, only_missing: bool = False
    ) -> tuple[int, int]:
        """Ingest the batch and return the row counts added to the raw and quarantine tables."""


@dataclass(frozen=True)
class RowBatch(Delivery):
    """A batch of input rows (``offered``), split into valid ``calls`` and ``rejects``.

    An incremental load checks valid and rejected rows against the store in one scan of the input,
    then fetches the new rows in a second scan. Set ``all_new`` to skip this deduplication.
    """

    calls: DataFrame
    rejects: DataFrame
    offered: DataFrame
    all_new: bool = False

    def ingest(
        self, store: CallStore, run_id: int, only_missing: bool = False
    ) -> tuple[int, int]:
        skip_existing = only_missing and not self.all_new
        if skip_existing and store.has_held_calls():
            new_rows = store.unseen(self._fingerprinted_offer()).drop("row_digest")
            return Delivery.of_rows(written(new_rows)).ingest(store, run_id)
        quarantined_count = store.reject(self.rejects, once=skip_existing)
        return (
            append_raw_calls(store, with_row_digest(self.calls), run_id),
            quarantined_count,
        )

    def _fingerprinted_offer(self) -> DataFrame:
        """Return each input row with the ``row_digest`` it gets in the raw or quarantine table."""
        is_name_too_long = name_too_long(col("audiofile"))
        rows_with_reason = self.offered.withColumn("reason", lit(NAME_TOO_LONG))
        quarantine_digest = digest("source", "reason", "record")
        return (
            to_quarantine_records(rows_with_reason, "calls", "reason", *CALL_COLUMNS)
            .withColumn("record", when(is_name_too_long, col("record")))
            .withColumn(
                "row_digest",
                when(is_name_too_long, quarantine_digest).otherwise(
                    digest(*CALL_COLUMNS)
                ),
            )
            .select(*CALL_COLUMNS, "row_digest")
        )


@dataclass(frozen=True)
class FileBatch(Delivery):
    """A batch of landed CSV files, each parsed once and logged in ``receipts`` when fully stored.

    An incremental load skips files whose name, size and timestamp are already logged. Records are
    deduplicated against those stored from files of the same name, so neither a modified file nor
    a load interrupted before updating ``receipts`` ingests a record twice.
    """

    files: LandedFiles

    def ingest(
        self, store: CallStore, run_id: int, only_missing: bool = False
    ) -> tuple[int, int]:
        files = self.files
        if only_missing and store.receipts.version().row_count:
            files = files.without(store.receipts.read())
            if files.listing.isEmpty():
                return 0, 0
        is_accepted = col("outcome") == ACCEPTED
        typed_columns = {name: when(is_accepted, col(name)) for name in CALL_COLUMNS}
        raw_text_columns = {
            name: when(~is_accepted, col(name)) for name in ("header", "record")
        }
        records = written(
            call_records(files.csv_blocks()).withColumns(
                {**typed_columns, **raw_text_columns}
            )
        )
        rejects = records.filter(~is_accepted).selectExpr(
            "file_name AS source", "outcome AS reason", "record", "header"
        )
        quarantined_count = store.reject(rejects, once=only_missing)
        calls = with_row_digest(records.filter(is_accepted), "file_name")
        if only_missing and store.has_held_calls():
            calls = store.unseen_in_files(calls, files.names())
        added_count = append_raw_calls(store, calls, run_id)
        store.receipts.append(files.listing)
        return added_count, quarantined_count


def append_raw_calls(store: CallStore, calls: DataFrame, run_id: int) -> int:
    """Append calls that already have a ``row_digest`` to the raw table, tagged with ``run_id``."""
    return store.raw.append(calls.withColumn("load_run", lit(run_id)), {RUN: run_id})
