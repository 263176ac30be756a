"""Change data capture (CDC) for loaded calls, and retries of failed model requests.

A change upserts or deletes all rows of one ``audiofile``. Changes may be duplicated or arrive out
of order, so the store tracks the latest change applied to each key, including deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from callweave.functions.values import name_too_long
from callweave.loading.enrichers import Enricher
from callweave.loading.loader import (
    SOURCE_VERSION,
    get_downstream_stages,
    run_downstream_stages,
)
from callweave.loading.store import (
    RUN,
    CallStore,
    to_quarantine_records,
    with_row_digest,
)
from callweave.operators.skew import KeySet
from callweave.operators.versions import get_latest_by_key
from callweave.sources.call_files import NAME_TOO_LONG
from callweave.sources.table import Table
from callweave.workspace import checkpoint

_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def merge_changes(
    store: CallStore, changes: DataFrame, enricher: Enricher | None = None
) -> int:
    """Apply the latest unapplied change per ``audiofile`` and return the number of affected keys.

    Only upserted calls are enriched. A store with only the raw table needs no ``enricher``.
    Changes are marked as applied last, so an interrupted merge can be recovered by rerunning it.
    """
    if enricher is None and store.dialogues.version().row_count:
        raise ValueError(
            "This store has derived tables, so merging into it needs an enricher."
        )
    latest_changes = checkpoint(
        _get_latest_unapplied_changes(
            store, _validate_and_quarantine_changes(store, changes)
        )
    )
    changed_keys = KeySet(latest_changes.select("audiofile"))
    if not changed_keys.count:
        return 0
    if enricher is not None:
        run_downstream_stages(store, enricher, store.next_run())

    run_id = store.next_run()
    superseded_rows = checkpoint(
        changed_keys.matching(store.raw.read(), "audiofile").select(
            "audiofile", "row_digest", "file_name", "change_id", "origin"
        )
    )
    store.superseded.append(superseded_rows)
    upserts = latest_changes.filter("change_kind = 'upsert'").withColumn(
        "load_run", lit(run_id)
    )
    new_rows = with_row_digest(
        _with_origin(upserts, superseded_rows), "load_run", "change_id", "origin"
    )
    store.raw.merge("audiofile", changed_keys, new_rows, {RUN: run_id})
    if enricher is not None:
        for source, target, transform in get_downstream_stages(store):
            changed_rows = source.read().filter(col("load_run") == run_id)
            progress = {RUN: run_id, SOURCE_VERSION: source.version().number}
            target.merge(
                _get_filename_column(target),
                changed_keys,
                transform(changed_rows, enricher),
                progress,
            )
    store.applied_changes.upsert(latest_changes)
    store.refresh_views()
    return changed_keys.count


def retry_failed_requests(store: CallStore, enricher: Enricher) -> int:
    """Re-enrich calls with a ``model_error`` and return the number of distinct calls retried.

    Useful after a model outage. Dialogues that were generated successfully are reused.
    """
    run_downstream_stages(store, enricher, store.next_run())
    for source, target, transform in get_downstream_stages(store):
        failed_rows = (
            target.read().filter("model_error IS NOT NULL").select("row_digest")
        )
        failed_digests = KeySet(checkpoint(failed_rows.distinct()))
        if failed_digests.count:
            retried_rows = transform(
                failed_digests.matching(source.read(), "row_digest"), enricher
            )
            target.merge(
                "row_digest",
                failed_digests,
                retried_rows,
                {SOURCE_VERSION: source.version().number},
            )
    store.refresh_views()
    return failed_digests.count


def _validate_and_quarantine_changes(store: CallStore, changes: DataFrame) -> DataFrame:
    """Return the valid changes and quarantine the invalid ones, skipping duplicates."""
    audiofile = col("audiofile")
    rejection_reason = (
        when(
            expr("(change_kind IN ('upsert', 'delete')) IS NOT TRUE"),
            "unknown_change_kind",
        )
        .when(audiofile.isNull(), "no_name")
        .when(name_too_long(audiofile), NAME_TOO_LONG)
    )
    flagged_changes = changes.withColumn("fault", rejection_reason)
    invalid_changes = flagged_changes.filter("fault IS NOT NULL").dropDuplicates(
        ["change_id"]
    )
    store.reject(to_quarantine_records(invalid_changes, "changes", "fault"), once=True)
    return flagged_changes.filter("fault IS NULL").drop("fault")


def _get_latest_unapplied_changes(store: CallStore, changes: DataFrame) -> DataFrame:
    ordering_key = struct(*_CHANGE_ORDER_COLUMNS)
    applied_changes = store.applied_changes.read().select(
        "audiofile", ordering_key.alias("applied")
    )
    return (
        get_latest_by_key(changes, ["audiofile"], _CHANGE_ORDER_COLUMNS)
        .join(applied_changes, "audiofile", "left")
        .filter(isnull("applied") | (ordering_key > col("applied")))
        .drop("applied")
    )


def _with_origin(upserts: DataFrame, superseded_rows: DataFrame) -> DataFrame:
    """Set ``origin`` to ``updated`` or ``inserted``. A reapplied change keeps its earlier value."""
    last_change = F.max(struct("change_id", "origin"))
    previous_changes = superseded_rows.groupBy("audiofile").agg(
        last_change.alias("known")
    )
    origin = (
        when(isnull("known"), "inserted")
        .when(col("known.change_id") == col("change_id"), col("known.origin"))
        .otherwise("updated")
    )
    return upserts.join(previous_changes, "audiofile", "left").withColumn(
        "origin", origin
    )


def _get_filename_column(table: Table) -> str:
    return (
        "audiofile" if "audiofile" in table.schema.fieldNames() else "audio_file_name"
    )
