"""Select calls for manual review and adjust the resulting ratings for reviewer bias.

The input must contain one row per recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, row_number, sha2, unhex

from callweave.functions.details import PROMOTER_RANGE
from callweave.operators.effects import fit_row_effects
from callweave.operators.projection import with_pushdown_barrier
from callweave.operators.rules import with_call_fields
from callweave.operators.sentiment import Lexicon
from callweave.operators.skew import number_rows
from callweave.workspace import checkpoint


def find_most_negative_unrated(
    calls: DataFrame,
    reviews: DataFrame,
    lexicon: Lexicon,
    max_per_representative: int = 5,
) -> DataFrame:
    """Return the unrated calls with the most negative sentiment for each representative."""
    unrated = calls.join(
        reviews.select("audiofile").distinct(), "audiofile", "left_anti"
    )
    scored = lexicon.score(unrated).select(
        "audiofile", "datetime", "conversation", "call_sentiment"
    )
    negative = with_pushdown_barrier(scored).filter("call_sentiment < 0")
    enriched = with_call_fields(negative, "representative", "call_quality").drop(
        "conversation"
    )
    sentiment_window = Window.partitionBy("representative").orderBy(
        "call_sentiment", "audiofile"
    )
    # Spark applies the window group limit in each task before the shuffle, which limits skew.
    return (
        with_pushdown_barrier(enriched)
        .filter("representative IS NOT NULL")
        .withColumn("queue_no", row_number().over(sentiment_window))
        .filter(col("queue_no") <= max_per_representative)
        .select(
            "audiofile",
            "representative",
            "queue_no",
            "datetime",
            "call_sentiment",
            "call_quality",
        )
    )


def stratified_sample(calls: DataFrame, downsample_factor: int = 50) -> DataFrame:
    """Sample ``1 / downsample_factor`` of each representative's calls and add sample weights.

    Sample sizes are rounded up. The calls with the smallest ``audiofile`` hashes are selected,
    so the sample is deterministic.
    """
    hashed = with_call_fields(calls, "representative").select(
        "audiofile", "representative", unhex(sha2("audiofile", 256)).alias("lot")
    )
    return (
        number_rows(hashed, keys=["representative"], order=["lot"])
        .selectExpr(
            "*",
            f"(group_rows + {downsample_factor - 1}) DIV {downsample_factor} AS drawn",
        )
        .filter("row_no <= drawn")
        .selectExpr(
            "audiofile",
            "representative",
            "group_rows AS group_calls",
            "group_rows / drawn AS sample_weight",
        )
    )


def compute_adjusted_scores(
    calls: DataFrame, reviews: DataFrame, shrinkage: float = 5.0
) -> DataFrame:
    """Compute each representative's mean promoter rating, raw and adjusted for reviewer bias.

    ``shrinkage`` pulls the effects of representatives and reviewers with few ratings towards zero.
    """
    ratings = (
        reviews.filter(
            isnotnull("reviewer_id") & col("promoter_label").between(*PROMOTER_RANGE)
        )
        .groupBy("audiofile", "reviewer_id")
        .agg(count("*").alias("count"), F.sum("promoter_label").alias("total"))
    )
    rated_calls = with_call_fields(ratings.join(calls, "audiofile"), "representative")
    rating_matrix = checkpoint(
        with_pushdown_barrier(
            rated_calls.select("representative", "reviewer_id", "count", "total")
        )
        .filter("representative IS NOT NULL")
        .groupBy(col("representative").alias("row"), col("reviewer_id").alias("column"))
        .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    )
    return fit_row_effects(rating_matrix, shrinkage).selectExpr(
        "row AS representative",
        "count AS reviews",
        "total / count AS raw_score",
        "adjusted_mean AS adjusted_score",
    )
