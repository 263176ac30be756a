"""The three-stage load pipeline that populates the raw, dialogue and enriched tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from callweave.loading.deliveries import Delivery
from callweave.loading.enrichers import Enricher, dialogue_rows, enriched_rows
from callweave.loading.retractions import CorrectableTable
from callweave.loading.store import RUN, CallStore
from callweave.operators.skew import repartition_if_skewed
from callweave.operators.versions import find_missing_rows

LoadMode = Literal["incremental", "append", "replace"]

# Progress key under which a derived table records the last source table version it processed.
SOURCE_VERSION = "source_version"

COMPACT_AT_SMALL_PARTS = 100


@dataclass(frozen=True)
class LoadStatus:
    """The number of rows that one run added to each table."""

    run: int
    raw_rows: int
    dialogue_rows: int
    enriched_rows: int
    quarantined_rows: int


def load(
    store: CallStore,
    batch: Delivery,
    enricher: Enricher,
    mode: LoadMode = "incremental",
) -> LoadStatus:
    """Run a batch through all three stages. Each stage reads the previous stage's stored output.

    - ``incremental`` adds only the rows missing from each table. It is idempotent, and a run
      interrupted at any point can be resumed by rerunning it.
    - ``append`` skips deduplication: each stage appends a row for every row in its source table.
    - ``replace`` truncates the tables first.
    """
    if mode not in get_args(LoadMode):
        raise ValueError(f"Unknown load mode {mode!r}.")
    store.create(replace=mode == "replace")
    run_id = store.next_run()
    only_missing = mode != "append"
    raw_count, quarantined_count = batch.ingest(store, run_id, only_missing)
    dialogue_count, enriched_count = run_downstream_stages(
        store, enricher, run_id, only_missing
    )
    if len(store.raw.version().small_parts) >= COMPACT_AT_SMALL_PARTS:
        _compact_tables(store)
    store.refresh_views()
    status = LoadStatus(
        run_id, raw_count, dialogue_count, enriched_count, quarantined_count
    )
    logging.getLogger(__name__).info("%s", status)
    return status


def run_downstream_stages(
    store: CallStore, enricher: Enricher, run_id: int, only_missing: bool = True
) -> tuple[int, int]:
    """Run the dialogue and enrichment stages and return the number of rows each one added."""
    added_counts = []
    for source, target, transform in get_downstream_stages(store):
        progress = {RUN: run_id, SOURCE_VERSION: source.version().number}
        pending_rows = (
            _get_pending_rows(source, target) if only_missing else source.read()
        )
        if pending_rows is None:
            added_counts.append(0)
            continue
        # Only raw input needs a skew check; the enriched table inherits the dialogue file layout.
        if source is store.raw:
            row_count = source.row_count() - (target.row_count() if only_missing else 0)
            pending_rows = repartition_if_skewed(
                pending_rows, max(0, row_count), source.version().fullest_file
            )
        new_rows = transform(pending_rows.withColumn("load_run", lit(run_id)), enricher)
        added_counts.append(target.append(new_rows, progress))
    return tuple(added_counts)


def get_downstream_stages(
    store: CallStore,
) -> list[tuple[CorrectableTable, CorrectableTable, Callable[..., DataFrame]]]:
    """Return a ``(source, target, transform)`` tuple for each derived table."""
    return [
        (store.raw, store.dialogues, dialogue_rows),
        (store.dialogues, store.enriched, enriched_rows),
    ]


def _compact_tables(store: CallStore) -> None:
    """Compact the small files produced by frequent loads. All stages must be up to date."""
    for table in (store.receipts, store.quarantine, store.raw):
        table.compact()
    for source, target, _ in get_downstream_stages(store):
        target.compact({SOURCE_VERSION: source.version().number})


def _get_pending_rows(
    source: CorrectableTable, target: CorrectableTable
) -> DataFrame | None:
    """Return the ``source`` rows missing from ``target``, or None if it is known to be up to date.

    Normally this reads only the files appended since the last processed version, so the cost
    scales with the new rows. Full contents are compared only if the tables are out of sync.
    """
    processed_version = source.version(target.version().progress.get(SOURCE_VERSION, 0))
    appended_rows = source.read_since(processed_version)
    if (
        appended_rows is None
        or source.row_count(processed_version) != target.row_count()
    ):
        return find_missing_rows(source.read(), target.read())
    return None if processed_version.parts == source.version().parts else appended_rows
