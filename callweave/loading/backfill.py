"""Backfill stored model answers after a model upgrade, requesting only the stale ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from callweave.loading.enrichers import ModelEnricher
from callweave.loading.loader import SOURCE_VERSION
from callweave.loading.store import CallStore
from callweave.operators.skew import KeySet, lookup_join
from callweave.schemas import ANSWER_COLUMNS, ENRICHED_COLUMN_RENAMES, MODEL_TASKS
from callweave.workspace import STEP_SETTINGS, changed_settings, checkpoint, written

_ENRICHED_TO_DIALOGUE_COLUMNS = {
    enriched_name: name for name, enriched_name in ENRICHED_COLUMN_RENAMES.items()
}


def backfill(store: CallStore, enricher: ModelEnricher) -> int:
    """Refresh stale answers in the enriched table and return the number of affected calls.

    For a call with a transcript, an answer is stale unless it came from the enricher's model for
    that task. Details are also stale if they predate the dialogue. ``backfilled`` lists the
    refreshed tasks. New dialogues are stored before their details are requested. A failed request
    keeps the old answer, which remains stale, and records the reason in ``model_error``.
    """
    stale_by_task = {
        task: isnotnull("conversation")
        & ~col(f"{task}_model").eqNullSafe(enricher.model(task))
        for task in MODEL_TASKS
    }
    details_outdated = col("details_outdated").eqNullSafe(True)
    enriched_df = _rename_to_dialogue_columns(store.enriched.read())
    stale_count = enriched_df.filter(
        reduce(or_, stale_by_task.values()) | details_outdated
    ).count()
    if stale_count:
        is_dialogue_stale = stale_by_task.pop("dialogue")
        stale_by_task["details"] = (
            stale_by_task["details"] | details_outdated
        ) & ~is_dialogue_stale
        _backfill_rows(store, enricher, {"dialogue": is_dialogue_stale})
        _backfill_rows(store, enricher, stale_by_task, keeps_error=is_dialogue_stale)
        store.refresh_views()
    return stale_count


def _rename_to_dialogue_columns(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.withColumnsRenamed(_ENRICHED_TO_DIALOGUE_COLUMNS)


def _backfill_rows(
    store: CallStore,
    enricher: ModelEnricher,
    stale_by_task: Mapping[str, Column],
    keeps_error: Column | None = None,
) -> None:
    is_stale = reduce(or_, stale_by_task.values())
    stale_df = _rename_to_dialogue_columns(store.enriched.read()).filter(is_stale)
    digests = KeySet(checkpoint(stale_df.select("row_digest").distinct()))
    if not digests.count:
        return
    answers_df = enricher.with_answers(stale_df, stale_by_task)
    refreshed = {
        task: stale_by_task[task] & isnull(f"answers.{task}.error_text")
        for task in stale_by_task
    }
    updates = {}
    for task, is_refreshed in refreshed.items():
        answer_col = ANSWER_COLUMNS[task]
        model_col = f"{task}_model"
        updates[answer_col] = when(
            is_refreshed, col(f"answers.{task}.value")
        ).otherwise(col(answer_col))
        updates[model_col] = when(is_refreshed, enricher.model(task)).otherwise(
            col(model_col)
        )
    false_lit = lit(False)
    still_outdated = col("details_outdated") & ~refreshed.get("details", false_lit)
    updates["details_outdated"] = refreshed.get("dialogue", false_lit) | still_outdated
    tasks = array_compact(
        array(*[when(is_refreshed, task) for task, is_refreshed in refreshed.items()])
    )
    updates["backfilled"] = array_union(coalesce("backfilled", array()), tasks)
    previous_error = when(
        false_lit if keeps_error is None else keeps_error, col("model_error")
    )
    updates["model_error"] = coalesce(
        previous_error, *[f"answers.{t}.error_text" for t in stale_by_task]
    )
    updated_df, progress = answers_df.withColumns(updates).drop("answers"), {}
    if "dialogue" in stale_by_task and store.dialogues.version().row_count:
        # Both tables use these answers, so materialize them to avoid calling the model twice.
        updated_df = written(updated_df)
        progress = _backfill_dialogue_table(
            store, digests, updated_df, stale_by_task["dialogue"]
        )

    def replace_stale_rows(enriched_df: DataFrame) -> DataFrame:
        unchanged_df = _rename_to_dialogue_columns(enriched_df).filter(~is_stale)
        return unchanged_df.unionByName(updated_df).withColumnsRenamed(
            ENRICHED_COLUMN_RENAMES
        )

    with changed_settings(updated_df.sparkSession, STEP_SETTINGS):
        store.enriched.update(digests, replace_stale_rows, progress)


def _backfill_dialogue_table(
    store: CallStore, digests: KeySet, updated_df: DataFrame, is_stale: Column
) -> dict[str, int]:
    """Apply the refreshed dialogues to the dialogue table and return the progress to record."""
    previous_version = store.dialogues.version()
    columns = ["extracted_info", "dialogue_model", "model_error"]
    answer = struct(*columns)
    lookup_df = updated_df.select("row_digest", answer.alias("fresh")).dropDuplicates(
        ["row_digest"]
    )
    # A failed request for one copy of a call must not overwrite a duplicate's up-to-date dialogue.
    should_update = isnotnull("fresh") & (is_stale | isnull("fresh.model_error"))
    merged_answer = when(should_update, col("fresh")).otherwise(answer)

    def apply_dialogue_updates(dialogues_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(dialogues_df, lookup_df, ["row_digest"])
        return joined_df.withColumns({name: merged_answer[name] for name in columns})

    store.dialogues.update(digests, apply_dialogue_updates)
    was_caught_up = (
        store.enriched.version().progress.get(SOURCE_VERSION) == previous_version.number
    )
    return {SOURCE_VERSION: store.dialogues.version().number} if was_caught_up else {}
