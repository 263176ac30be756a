"""Jobs that report on calls, claims, policies and representatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callweave.operators import cases, claims, reports, supervision, vocabulary
from callweave.operators.replies import get_typed_details
from callweave.operators.sentiment import Lexicon
from callweave.operators.versions import get_latest_transcripts, get_latest_values
from callweave.sources.inputs import read_input
from callweave.workspace import new_scratch_path


def _read_all_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_calls", spread=True)


def _read_latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_transcripts(read_input(spark, data_dir, "raw_calls"))


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "call_reviews")


def _lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_input(spark, data_dir, "sentiment_words"))


def representative_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank representatives by promoter score, with call volume and other average metrics."""
    return reports.build_scorecard(
        _read_latest_calls(spark, data_dir), _lexicon(spark, data_dir)
    )


def intent_quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model records into dashboard totals and subtotals by month, intent and quality."""
    detail_fields = (
        "call_intent",
        "call_quality",
        "first_call_resolution",
        "promoter_score",
        "claim_number",
    )
    details = get_typed_details(
        read_input(spark, data_dir, "model_replies"), detail_fields
    )
    calls = get_latest_values(read_input(spark, data_dir, "raw_calls"), "datetime")
    return reports.compute_dashboard_totals(calls, details)


def intent_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an intent's volume spikes above its recent baseline, e.g. after a storm."""
    return reports.detect_surges(_read_all_calls(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of handling time per intent."""
    return reports.compute_duration_quantiles(_read_all_calls(spark, data_dir))


def claim_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each claim's calls chronologically, with time gaps and intent changes between calls."""
    return claims.build_claim_timeline(_read_latest_calls(spark, data_dir))


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate first-call resolution by checking for a call on the same policy within a week."""
    return claims.flag_follow_up_calls(_read_latest_calls(spark, data_dir))


def fill_missing_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a claim number for each call that mentions only a policy number."""
    return claims.infer_claim_numbers(_read_latest_calls(spark, data_dir))


def overdue_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promised claim update's due date and whether the customer had to follow up."""
    return claims.compute_promise_deadlines(_read_latest_calls(spark, data_dir))


def link_call_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claim and policy numbers into cases based on their co-occurrence in calls."""
    return cases.link_cases(read_input(spark, data_dir, "raw_calls"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each representative's five most negative unrated calls for supervisor review."""
    return supervision.find_most_negative_unrated(
        _read_latest_calls(spark, data_dir),
        _read_reviews(spark, data_dir),
        _lexicon(spark, data_dir),
    )


def sample_calls_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 2% sample of each representative's calls for manual review."""
    return supervision.stratified_sample(_read_latest_calls(spark, data_dir))


def adjusted_representative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute representatives' promoter scores, adjusted for reviewer strictness."""
    return supervision.compute_adjusted_scores(
        _read_latest_calls(spark, data_dir), _read_reviews(spark, data_dir)
    )


def intent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty most discriminative terms per intent label, for tuning the keyword lists."""
    return vocabulary.find_discriminative_terms(
        _read_latest_calls(spark, data_dir), _read_reviews(spark, data_dir)
    )


def frequent_customer_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trigrams in customer utterances."""
    return vocabulary.find_frequent_customer_phrases(_read_all_calls(spark, data_dir))


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct claims and policies mentioned, per month and overall."""
    sketches = vocabulary.IdentifierSketches(
        spark, new_scratch_path(spark, "identifier-sketches")
    )
    sketches.add(read_input(spark, data_dir, "raw_calls"))
    return sketches.by_month()
