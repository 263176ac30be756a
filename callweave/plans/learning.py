"""Jobs that train and save a model, then apply it to the latest version of every call."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callweave.learning import ratings, speakers, topics
from callweave.operators.versions import get_latest_transcripts
from callweave.sources.inputs import read_input
from callweave.workspace import new_scratch_path


def _read_latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_transcripts(read_input(spark, data_dir, "raw_calls"))


def _train_and_predict(
    spark: SparkSession, data_dir: str, fit_predict: Callable[..., DataFrame]
) -> DataFrame:
    reviews = read_input(spark, data_dir, "call_reviews")
    return fit_predict(
        _read_latest_calls(spark, data_dir),
        reviews,
        new_scratch_path(spark, f"{fit_predict.__name__}-model"),
    )


def learn_call_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed calls and predict a two-word intent for every call."""
    return _train_and_predict(spark, data_dir, ratings.intents)


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed calls and predict a sentiment score for every call."""
    return _train_and_predict(spark, data_dir, ratings.sentiments)


def learn_call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed calls and classify every call as Good, Average or Poor."""
    return _train_and_predict(spark, data_dir, ratings.quality_ratings)


def learn_first_call_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed calls and predict every call's probability of first-call resolution."""
    return _train_and_predict(spark, data_dir, ratings.resolution_chances)


def learn_promoter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed calls and predict a promoter score for every call."""
    return _train_and_predict(spark, data_dir, ratings.promoter_scores)


def learn_speaker_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sentence's speaker in transcripts without line breaks and held-out samples."""
    samples = read_input(spark, data_dir, "speaker_samples")
    return speakers.predict_sentence_roles(
        _read_latest_calls(spark, data_dir),
        samples,
        new_scratch_path(spark, "role-model"),
    )


def label_run_on_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert transcripts without line breaks into dialogues with named speakers.

    The rule-based parser treats these transcripts as a single turn.
    """
    calls = _read_latest_calls(spark, data_dir)
    samples = read_input(spark, data_dir, "speaker_samples")
    roles = speakers.predict_roles_with_context(
        calls, samples, new_scratch_path(spark, "role-model")
    )
    return speakers.dialogues_from_roles(roles)


def discover_call_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster calls into at most twelve topics to find call reasons that the rules miss."""
    return topics.cluster_call_topics(_read_latest_calls(spark, data_dir))
