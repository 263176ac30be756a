"""Jobs that load the call tables, end to end or by stage, and return the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json

from callweave.functions.json_values import json_kind, json_text
from callweave.loading.audit import feed_profile, count_rows_by_stage
from callweave.loading.changes import merge_changes
from callweave.loading.deliveries import Delivery
from callweave.loading.enrichers import (
    ReplayEnricher,
    RuleEnricher,
    dialogue_rows,
    enriched_rows,
)
from callweave.loading.loader import load
from callweave.loading.replay import RECOVERED, RepairRules, replay_quarantine
from callweave.loading.store import CallStore, drop_metadata_columns, with_row_digest
from callweave.operators.sentiment import Lexicon
from callweave.operators.versions import count_deliveries, get_latest_versions
from callweave.plans.landing import land_uploads
from callweave.sources.inputs import read_input
from callweave.workspace import new_scratch_path

# Call identification and transcript columns of the enriched table.
ENRICHED_CALL_COLUMNS = (
    "datetime",
    "audio_file_name",
    "audio_full_file_path",
    "raw_conversation",
    "prompted_conversation",
    "duration",
)

# Some recorders use alternative names for two columns, and European date and decimal formats.
KNOWN_DRIFT_REPAIRS = RepairRules(
    {"call_date": "datetime", "transcript": "conversation"}, ["dd.MM.yyyy"], ","
)


def create_store(spark: SparkSession) -> CallStore:
    """Create empty call tables in the shared folder."""
    store = CallStore(spark, new_scratch_path(spark, "calls"))
    store.create()
    return store


def build_offline_enricher(spark: SparkSession, data_dir: str) -> RuleEnricher:
    """Build a rule-based enricher using the input sentiment lexicon."""
    return RuleEnricher(Lexicon(read_input(spark, data_dir, "sentiment_words")))


def load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files with rule-based enrichment and return the enriched table."""
    store = create_store(spark)
    batch = Delivery.of_folder(land_uploads(spark, data_dir))
    load(store, batch, build_offline_enricher(spark, data_dir))
    enriched = drop_metadata_columns(store.enriched.read())
    return enriched.withColumn("call_details", to_json("call_details"))


def replay_quarantined_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, then reprocess records quarantined for header or format drift."""
    store = create_store(spark)
    enricher = build_offline_enricher(spark, data_dir)
    load(store, Delivery.of_folder(land_uploads(spark, data_dir)), enricher)
    replay_quarantine(store, KNOWN_DRIFT_REPAIRS, enricher)
    is_recovered = col("origin").eqNullSafe(RECOVERED).alias("recovered")
    return store.enriched.read().select(
        *ENRICHED_CALL_COLUMNS, "call_sentiment", is_recovered
    )


def ingest_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid landed records to a raw table seeded with previous loads."""
    store = create_store(spark)
    store.raw.append(with_row_digest(read_input(spark, data_dir, "raw_calls")))
    Delivery.of_folder(land_uploads(spark, data_dir)).ingest(store, store.next_run())
    return drop_metadata_columns(store.raw.read())


def build_dialogue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw call with its prompt and its dialogue from the request log."""
    store = create_store(spark)
    calls = with_row_digest(read_input(spark, data_dir, "raw_calls", spread=True))
    enricher = ReplayEnricher(read_input(spark, data_dir, "model_replies"))
    store.dialogues.append(dialogue_rows(calls, enricher))
    return drop_metadata_columns(store.dialogues.read())


def build_store_from_log(spark: SparkSession, data_dir: str) -> CallStore:
    """Create a store and populate its enriched table from raw calls and logged model replies."""
    store = create_store(spark)
    batch = Delivery.of_rows(read_input(spark, data_dir, "raw_calls", spread=True))
    enricher = ReplayEnricher(read_input(spark, data_dir, "model_replies"))
    store.reject(batch.rejects, once=False)
    store.enriched.append(enriched_rows(with_row_digest(batch.calls), enricher))
    return store


def build_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table from the raw calls and the model's logged replies."""
    details = col("call_details")
    return drop_metadata_columns(
        build_store_from_log(spark, data_dir).enriched.read()
    ).withColumns(
        {"call_details": json_text(details), "details_kind": json_kind(details)}
    )


def reload_calls_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same folder twice and count rows per recording and stage to show duplication."""
    store = create_store(spark)
    enricher = build_offline_enricher(spark, data_dir)
    batch = Delivery.of_folder(land_uploads(spark, data_dir))
    load(store, batch, enricher, mode="append")
    load(store, batch, enricher, mode="append")
    return count_rows_by_stage(*store.read_stages(), by=["audiofile"]).drop(
        "scored_rows"
    )


def merge_call_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw calls, merge their corrections, and return the enriched rows with ``origin``.

    The merge runs twice to verify idempotency: the second run must apply no changes.
    """
    store = create_store(spark)
    enricher = build_offline_enricher(spark, data_dir)
    load(
        store,
        Delivery.of_rows(read_input(spark, data_dir, "raw_calls", spread=True)),
        enricher,
    )
    changes = read_input(spark, data_dir, "call_changes")
    merge_changes(store, changes, enricher)
    if merge_changes(store, changes, enricher):
        raise RuntimeError(
            "Corrections arrived while they were being merged; run the job again."
        )
    origin = coalesce("origin", lit("kept")).alias("origin")
    return store.enriched.read().select(
        *ENRICHED_CALL_COLUMNS, "call_sentiment", origin
    )


def profile_raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the raw feed by landing date."""
    return feed_profile(read_input(spark, data_dir, "raw_calls"))


def latest_call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per recording with its delivery and distinct transcript counts."""
    raw_calls = read_input(spark, data_dir, "raw_calls")
    latest = get_latest_versions(raw_calls).join(
        count_deliveries(raw_calls), "audiofile"
    )
    return latest.select(*raw_calls.columns, "deliveries", "transcripts")
