"""Jobs that apply the offline rules to every raw transcript. Duplicate rows are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, to_json

from callweave.functions.details import DETAIL_COLUMNS
from callweave.operators.rules import explode_turns, with_call_fields
from callweave.operators.sentiment import Lexicon, compute_sentiment_shift
from callweave.sources.inputs import read_input


def _read_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_calls", spread=True).select(
        "audiofile", "conversation"
    )


def extract_raw_call_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Return ``audiofile`` and the requested ``with_call_fields`` fields for each raw call."""
    return with_call_fields(_read_transcripts(spark, data_dir), *fields).drop(
        "conversation"
    )


def call_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's participants, claim and policy numbers, intent, sentiment and summary."""
    calls = read_input(spark, data_dir, "raw_calls", spread=True)
    scored = Lexicon(read_input(spark, data_dir, "sentiment_words")).score(calls)
    fields = (
        "representative",
        "customer_name",
        "claim_number",
        "policy_number",
        "call_intent",
    )
    return with_call_fields(scored, *fields, "call_summary").select(
        "datetime", "audiofile", *fields, "call_sentiment", "call_summary"
    )


def split_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per turn, using speaker labels if present and alternating speakers if not."""
    return explode_turns(_read_transcripts(spark, data_dir))


def label_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each transcript as a dialogue with a name header and a speaker name on every turn."""
    return extract_raw_call_fields(spark, data_dir, "dialogue")


def extract_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each call's 15 detail fields, both as a JSON document and as typed columns."""
    details = extract_raw_call_fields(spark, data_dir, "call_details", *DETAIL_COLUMNS)
    return details.withColumn("call_details", to_json("call_details"))


def summarize_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a three-sentence extractive summary per call, keeping all claim and policy numbers."""
    fields = ("sentence_count", "identifiers", "call_summary")
    summarized = with_call_fields(_read_transcripts(spark, data_dir), *fields)
    return summarized.withColumn("identifiers", array_join("identifiers", " "))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one lexicon-based sentiment score per call, across both speakers."""
    lexicon = Lexicon(read_input(spark, data_dir, "sentiment_words"))
    return lexicon.score(_read_transcripts(spark, data_dir)).drop("conversation")


def sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's sentiment change and talk ratio for each call."""
    lexicon = Lexicon(read_input(spark, data_dir, "sentiment_words"))
    return compute_sentiment_shift(_read_transcripts(spark, data_dir), lexicon)


def call_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the representative and customer names from the header or the introductions."""
    return extract_raw_call_fields(spark, data_dir, "representative", "customer_name")


def call_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first claim and policy numbers mentioned, each defaulting to ``NotFound``."""
    return extract_raw_call_fields(spark, data_dir, "claim_number", "policy_number")


def call_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each call a two-word intent. An animal collision is a claim reason, not an intent."""
    return extract_raw_call_fields(spark, data_dir, "call_intent")


def call_key_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sentences that state the call to action, issue, resolution and next steps."""
    fields = ("call_to_action", "issue", "resolution", "next_steps")
    return extract_raw_call_fields(spark, data_dir, *fields)


def purpose_of_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer's reason for calling, verbatim."""
    return extract_raw_call_fields(spark, data_dir, "purpose_of_call")


def contact_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the promised update channel and the customer's preferred response channel."""
    return extract_raw_call_fields(spark, data_dir, "mode_of_update", "response_mode")


def first_call_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the likelihood of first-call resolution. Promised follow-ups lower it."""
    return extract_raw_call_fields(
        spark, data_dir, "resolved", "promises", "first_call_resolution"
    )


def call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four protocol checks on the representative and derive a quality rating from them."""
    checks = ("gave_name", "asked_number", "showed_care", "closed_well")
    return extract_raw_call_fields(spark, data_dir, *checks, "call_quality")


def promoter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each call from 10 to 100 based on protocol checks, resolution and response time."""
    fields = ("checks_passed", "resolved", "timely", "promoter_score")
    return extract_raw_call_fields(spark, data_dir, *fields)
