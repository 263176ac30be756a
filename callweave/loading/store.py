"""The tables populated by the load pipeline, stored under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json

from callweave.functions.values import digest
from callweave.loading.retractions import CorrectableTable
from callweave.operators.skew import KeySet
from callweave.operators.versions import find_missing_rows
from callweave.schemas import (
    CALL_COLUMNS,
    DIALOGUE_SCHEMA,
    ENRICHED_SCHEMA,
    MODEL_TASKS,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
)
from callweave.sources.landing import LISTING_COLUMNS
from callweave.sources.table import KeyedTable, Table

# Stored alongside the declared columns: a hash of the five call columns, the run that added the
# row, its source file or change, and the error from any failed model request.
METADATA_COLUMNS = {
    "row_digest": "BINARY",
    "load_run": "INT",
    "file_name": "STRING",
    "change_id": "BIGINT",
    "origin": "STRING",
    "model_error": "STRING",
}

# Additional columns in the enriched table: the model used for each task, whether the details
# predate the dialogue, and which tasks have been backfilled.
PROVENANCE_COLUMNS = {
    **{f"{task}_model": "STRING" for task in MODEL_TASKS},
    "details_outdated": "BOOLEAN",
    "backfilled": "ARRAY<STRING>",
}
RUN = "run"


class CallStore:
    """The raw, dialogue, enriched and quarantine tables, along with their ingestion state."""

    def __init__(self, spark: SparkSession, path: str):
        def make_stage_table(
            name: str, schema_ddl: str, **extra_columns: str
        ) -> CorrectableTable:
            metadata_fields = [
                f"{column} {data_type}"
                for column, data_type in {**METADATA_COLUMNS, **extra_columns}.items()
            ]
            return CorrectableTable(
                spark, f"{path}/{name}", ", ".join([schema_ddl, *metadata_fields])
            )

        self.raw = make_stage_table("raw", RAW_SCHEMA)
        self.dialogues = make_stage_table(
            "dialogues", DIALOGUE_SCHEMA, dialogue_model="STRING"
        )
        self.enriched = make_stage_table(
            "enriched", ENRICHED_SCHEMA, **PROVENANCE_COLUMNS
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", f"{QUARANTINE_SCHEMA}, row_digest BINARY"
        )
        self.receipts = Table(spark, f"{path}/receipts", LISTING_COLUMNS)
        self.applied_changes = KeyedTable(
            spark,
            f"{path}/applied_changes",
            "audiofile STRING, changed_at TIMESTAMP_NTZ, change_id BIGINT",
            keys=["audiofile"],
        )
        self.superseded = Table(
            spark,
            f"{path}/superseded",
            "row_digest BINARY, file_name STRING, origin STRING",
        )
        self._has_views = False

    @property
    def stages(self) -> tuple[CorrectableTable, ...]:
        return self.raw, self.dialogues, self.enriched

    def read_stages(self) -> list[DataFrame]:
        """Return the current rows of the raw, dialogue and enriched tables."""
        return [table.read() for table in self.stages]

    def create(self, replace: bool = False) -> None:
        """Create any missing tables. With ``replace``, recreate all tables empty.

        State tables and downstream stages are reset first, so an interruption leaves no orphans.
        """
        state_tables = (
            (self.receipts, self.applied_changes.history, self.superseded)
            if replace
            else ()
        )
        for table in (*state_tables, *reversed(self.stages), self.quarantine):
            table.create(replace)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` missing from both the raw and quarantine tables, by ``row_digest``.

        Superseded rows count as already ingested; otherwise the next load would reinsert them.
        """
        ingested_digests = self._ever_held().select("row_digest")
        return find_missing_rows(
            rows, ingested_digests.union(self.quarantine.read().select("row_digest"))
        )

    def unseen_in_files(
        self, calls: DataFrame, file_names: KeySet, origin: str | None = None
    ) -> DataFrame:
        """Return the ``calls`` not yet ingested from the same file with the given ``origin``."""
        ingested_rows = file_names.matching(self._ever_held(), "file_name")
        ingested_rows = ingested_rows.filter(col("origin").eqNullSafe(origin))

        def with_file_scoped_digest(rows: DataFrame) -> DataFrame:
            composite_digest = concat("row_digest", digest("file_name"))
            return rows.withColumns(
                {"call_digest": col("row_digest"), "row_digest": composite_digest}
            )

        missing_rows = find_missing_rows(
            with_file_scoped_digest(calls), with_file_scoped_digest(ingested_rows)
        )
        return missing_rows.withColumn("row_digest", col("call_digest")).drop(
            "call_digest"
        )

    def has_held_calls(self) -> bool:
        """Return whether there are any raw or superseded calls to deduplicate against."""
        return any(table.version().row_count for table in (self.raw, self.superseded))

    def _ever_held(self) -> DataFrame:
        superseded = self.superseded.read()
        return self.raw.read().select(*superseded.columns).union(superseded)

    def next_run(self) -> int:
        """Return a run ID greater than that of any run that has written to the stage tables."""
        return 1 + max(table.version().progress.get(RUN, 0) for table in self.stages)

    def reject(self, rejects: DataFrame, once: bool) -> int:
        """Quarantine rows of ``source``, ``reason`` and ``record`` and return the number added.

        With ``once``, rows that are already quarantined are skipped.
        """
        rejects = rejects.withColumn("row_digest", digest(*rejects.columns))
        if once and self.quarantine.version().row_count:
            rejects = find_missing_rows(rejects, self.quarantine.read())
        return self.quarantine.append(rejects)

    def register_views(self) -> None:
        """Register temp views of the tables' declared columns, refreshed after each load."""
        self._has_views = True
        self.refresh_views()

    def refresh_views(self) -> None:
        """Point the temp views, if registered, at the latest table versions."""
        views = {
            "loaded_calls": self.raw,
            "call_dialogues": self.dialogues,
            "enriched_calls": self.enriched,
            "quarantined_records": self.quarantine,
        }
        for name, table in views.items() if self._has_views else ():
            drop_metadata_columns(table.read()).createOrReplaceTempView(name)


def drop_metadata_columns(rows: DataFrame) -> DataFrame:
    """Drop the metadata, provenance and ``revision`` columns."""
    return rows.drop(*METADATA_COLUMNS, *PROVENANCE_COLUMNS, "revision")


def with_row_digest(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the five call columns, their hash as ``row_digest``, and any ``extra_columns``."""
    return calls.select(
        *CALL_COLUMNS, digest(*CALL_COLUMNS).alias("row_digest"), *extra_columns
    )


def to_quarantine_records(
    rows: DataFrame, source: str, reason_column: str, *extra_columns: str
) -> DataFrame:
    """Serialize rows as JSON quarantine records, taking the reason from ``reason_column``.

    Any ``extra_columns`` are passed through unchanged.
    """
    payload_columns = [name for name in rows.columns if name != reason_column]
    return rows.select(
        lit(source).alias("source"),
        col(reason_column).alias("reason"),
        to_json(struct(*payload_columns)).alias("record"),
        *extra_columns,
    )
