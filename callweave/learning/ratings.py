"""Train models on human-reviewed calls and predict ratings for the remaining calls.

Each call uses its latest valid label. One in five labels, selected by ``review_id``, is held out
as the ``test`` split so that each model can be evaluated on unseen calls. The input has one row
per recording; rows without a transcript are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    isnull,
    lit,
    nullif,
    when,
)

from callweave.functions.details import (
    PROMOTER_RANGE,
    QUALITY_RATINGS,
    RESOLUTION_RANGE,
)
from callweave.learning.text_model import TextModel, extract_terms, train_and_predict
from callweave.operators.rules import with_call_fields
from callweave.operators.versions import get_latest_label
from callweave.workspace import checkpoint

HOLDOUT_MODULUS = 5

# Fields from the offline rules that describe how a call was handled, used as extra model terms.
_CALL_HANDLING_FEATURES = (
    "gave_name",
    "asked_number",
    "showed_care",
    "closed_well",
    "checks_passed",
    "resolved",
)


def intents(calls: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Return ``predicted_intent``, one of the training labels, and its ``confidence``."""
    scored_df = _train_and_score_calls(
        calls, reviews, col("intent_label"), TextModel(path, penalty=8)
    )
    return _select_results(
        scored_df, predicted_intent=col("prediction"), confidence=col("confidence")
    )


def sentiments(calls: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Return ``predicted_sentiment`` from -1 to 1, learned without a sentiment lexicon."""
    scored_df = _train_and_score_calls(
        calls,
        reviews,
        _label_in_range_or_null("sentiment_label", -1, 1),
        TextModel(path, penalty=40),
    )
    return _select_results(
        scored_df, predicted_sentiment=_clamp(col("prediction"), -1, 1)
    )


def quality_ratings(calls: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Return ``predicted_quality``. The three ratings are ordinal, so this uses regression."""
    rating_scale = lit(list(QUALITY_RATINGS))
    ordinal_label = nullif(
        array_position(rating_scale, col("quality_label")), lit(0)
    ).cast("double")
    scored_df = _train_and_score_calls(
        calls,
        reviews,
        ordinal_label,
        TextModel(path, penalty=40),
        _CALL_HANDLING_FEATURES,
    )
    rating_index = F.round(_clamp(col("prediction"), 1, len(QUALITY_RATINGS))).cast(
        "int"
    )
    return _select_results(
        scored_df, predicted_quality=element_at(rating_scale, rating_index)
    )


def resolution_chances(calls: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Return the ``first_call_resolution`` probability, clamped to [0.01, 0.99]."""
    label = col("resolved_label").cast("string")
    scored_df = _train_and_score_calls(
        calls, reviews, label, TextModel(path, penalty=15), _CALL_HANDLING_FEATURES
    )
    probability = expr("IF(prediction = 'true', confidence, 1 - confidence)")
    return _select_results(
        scored_df, first_call_resolution=_clamp(probability, *RESOLUTION_RANGE)
    )


def promoter_scores(calls: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Return ``predicted_promoter``, an integer from 10 to 100."""
    label = _label_in_range_or_null("promoter_label", *PROMOTER_RANGE)
    scored_df = _train_and_score_calls(
        calls, reviews, label, TextModel(path, penalty=60), _CALL_HANDLING_FEATURES
    )
    score = F.round(_clamp(col("prediction"), *PROMOTER_RANGE)).cast("int")
    return _select_results(scored_df, predicted_promoter=score)


def _train_and_score_calls(
    calls: DataFrame,
    reviews: DataFrame,
    label: Column,
    model: TextModel,
    extra_features: tuple[str, ...] = (),
) -> DataFrame:
    labels_df = get_latest_label(reviews.withColumn("label", label), "label")
    data_split = (
        when(isnull("review_id"), "unlabelled")
        .when(col("review_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labeled_df = checkpoint(
        calls.filter("conversation IS NOT NULL")
        .join(labels_df, "audiofile", "left")
        .select("audiofile", "conversation", "label", data_split.alias("data_split"))
    )
    extra_terms = array(*[concat_ws("=", lit(name), name) for name in extra_features])
    features_df = with_call_fields(labeled_df, *extra_features).withColumn(
        "terms", concat(extract_terms(col("conversation")), extra_terms)
    )
    return train_and_predict(
        model, features_df.filter("data_split = 'train'"), features_df.drop("label")
    )


def _label_in_range_or_null(label_col: str, lower: float, upper: float) -> Column:
    return when(col(label_col).between(lower, upper), col(label_col).cast("double"))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _select_results(scored_df: DataFrame, **columns: Column) -> DataFrame:
    return scored_df.select(
        "audiofile",
        "data_split",
        *[value.alias(name) for name, value in columns.items()],
    )
