"""Jobs that parse replies in the model request log and validate them against the calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.functions.details import bad_keys
from callweave.functions.json_values import json_text
from callweave.operators import model_audits, replies
from callweave.operators.completions import ask_until_valid
from callweave.schemas import QUARANTINE_SCHEMA
from callweave.sources.inputs import read_input
from callweave.sources.table import Table
from callweave.workspace import new_scratch_path

MAX_ATTEMPTS = 3


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_replies")


def _read_calls_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_calls"), _read_log(spark, data_dir)


def parse_model_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each details reply as strict JSON, returning null for malformed replies."""
    parsed = replies.parse_details_replies(_read_log(spark, data_dir))
    return parsed.drop("call_details").withColumnRenamed("json_text", "call_details")


def salvage_model_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON records embedded in free-text replies to avoid retrying the requests."""
    extracted = replies.extract_embedded_details(_read_log(spark, data_dir))
    return extracted.withColumn("call_details", json_text(col("call_details")))


def typed_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's latest model record as 15 validated columns, plus any invalid keys."""
    typed = replies.get_typed_details(_read_log(spark, data_dir))
    return typed.drop("model_name").withColumn("bad_keys", bad_keys())


def detail_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types returned by each model version to detect drift."""
    return replies.profile_json_keys(_read_log(spark, data_dir))


def parse_model_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's free-form dialogues into one row per speaker turn."""
    return replies.explode_dialogue_turns(_read_log(spark, data_dir))


def retry_until_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged details requests and report each call's outcome after up to three attempts."""
    replay = replies.LogReplay(_read_log(spark, data_dir), "details", MAX_ATTEMPTS)
    quarantine = Table(
        spark, new_scratch_path(spark, "unusable-details"), QUARANTINE_SCHEMA
    )
    results = ask_until_valid(
        replay.calls(), replay.ask, quarantine, max_attempts=MAX_ATTEMPTS
    )
    return results.select("audiofile", "outcome", "rounds", "reply_id")


def ungrounded_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check model-reported claim and policy numbers against those in the transcript."""
    return model_audits.check_identifier_grounding(
        *_read_calls_and_log(spark, data_dir)
    )


def summary_identifier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model summary for omitted or hallucinated claim and policy numbers."""
    return model_audits.check_summary_faithfulness(
        *_read_calls_and_log(spark, data_dir)
    )


def dialogue_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure word overlap between each transcript and the dialogue used to extract its details."""
    return model_audits.compute_dialogue_word_overlap(
        *_read_calls_and_log(spark, data_dir)
    )


def complete_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's main fields, using valid model values with a rule-based fallback."""
    return model_audits.get_details_with_fallback(*_read_calls_and_log(spark, data_dir))


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outstanding model tasks and when each became pending."""
    return model_audits.find_backlog(*_read_calls_and_log(spark, data_dir))


def model_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, failures, tokens and latency per day, task and model."""
    return model_audits.compute_usage_metrics(_read_log(spark, data_dir))


def model_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement between each model version and human ratings."""
    reviews = read_input(spark, data_dir, "call_reviews")
    return model_audits.compute_review_agreement(_read_log(spark, data_dir), reviews)
