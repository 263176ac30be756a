"""Transcript statistics: discriminative terms, frequent phrases and distinct identifier counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
)

from callweave.functions.identifiers import identifier_kind, identifiers
from callweave.functions.text import word_ngrams, words
from callweave.functions.turns import customer_utterances, turns
from callweave.functions.values import bind
from callweave.operators.reports import ALL
from callweave.operators.versions import get_latest_label
from callweave.sources.table import Table
from callweave.workspace import checkpoint

# An HLL sketch with 2 ** 14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def find_discriminative_terms(
    calls: DataFrame, reviews: DataFrame, terms_per_intent: int = 20, min_calls: int = 5
) -> DataFrame:
    """Return the terms that predict each intent label with the highest precision."""
    labelled = calls.join(get_latest_label(reviews, "intent_label"), "audiofile")
    term = explode(array_distinct(words(col("conversation")))).alias("term")
    rank_window = Window.partitionBy("intent_label").orderBy(
        desc("term_precision"), desc("intent_calls"), "term"
    )
    return (
        labelled.select("intent_label", term)
        .groupBy("intent_label", "term")
        .agg(count("*").alias("intent_calls"))
        .withColumn("all_calls", F.sum("intent_calls").over(Window.partitionBy("term")))
        .filter(col("intent_calls") >= min_calls)
        .withColumn("term_precision", col("intent_calls") / col("all_calls"))
        .withColumn("term_rank", row_number().over(rank_window))
        .filter(col("term_rank") <= terms_per_intent)
        .select(
            "intent_label",
            "term",
            "term_rank",
            "intent_calls",
            "all_calls",
            "term_precision",
        )
    )


def find_frequent_customer_phrases(
    calls: DataFrame, ngram_size: int = 3, inverse_support: int = 500
) -> DataFrame:
    """Return the customer n-grams with a relative frequency of at least ``1 / inverse_support``.

    The first pass finds at most ``2 * inverse_support`` candidates using a mergeable summary with
    no false negatives. The second counts only those, exactly, so no other phrase is shuffled.
    """
    utterances = calls.select(
        explode(customer_utterances(turns(col("conversation")))).alias("text")
    )
    phrase = explode(
        bind(words(col("text")), lambda tokens: word_ngrams(tokens, ngram_size))
    )
    phrases = utterances.select(phrase.alias("phrase"))
    candidates = phrases.freqItems(["phrase"], support=0.5 / inverse_support).first()[0]
    candidate = when(col("phrase").isin(candidates), col("phrase")).alias("phrase")
    counts = checkpoint(
        phrases.groupBy(candidate).agg(count("*").alias("count_estimate"))
    )
    total = counts.select(F.sum("count_estimate")).scalar()
    return counts.withColumn("total_phrases", total).filter(
        f"phrase IS NOT NULL AND count_estimate * {inverse_support} >= total_phrases"
    )


class IdentifierSketches:
    """Persisted HyperLogLog sketches of claim and policy numbers, one per day and identifier kind.

    Sketches are mergeable, so monthly and overall counts need no rescan of the calls, and
    late-arriving calls can be added incrementally.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._days = Table(
            spark,
            path,
            "datetime DATE, identifier_kind STRING, mentions BIGINT, sketch BINARY",
        )

    def add(self, calls: DataFrame) -> None:
        """Merge the identifier mentions in ``calls`` into the daily sketches."""
        mention = explode(identifiers(col("conversation"))).alias("identifier")
        daily_sketches = (
            calls.filter("datetime IS NOT NULL")
            .select("datetime", mention)
            .groupBy(
                "datetime", identifier_kind(col("identifier")).alias("identifier_kind")
            )
            .agg(
                count("*").alias("mentions"),
                hll_sketch_agg("identifier", _SKETCH_BITS).alias("sketch"),
            )
        )
        if self._days.version().row_count:
            daily_sketches = (
                daily_sketches.unionByName(self._days.read())
                .groupBy("datetime", "identifier_kind")
                .agg(
                    F.sum("mentions").alias("mentions"),
                    hll_union_agg("sketch").alias("sketch"),
                )
            )
        self._days.overwrite(daily_sketches)

    def by_month(self) -> DataFrame:
        """Return exact mention and approximate distinct counts per kind and month, plus ``ALL``."""
        month = explode(array(date_format("datetime", "yyyy-MM"), lit(ALL)))
        return (
            self._days.read()
            .withColumn("call_month", month)
            .groupBy("identifier_kind", "call_month")
            .agg(
                F.sum("mentions").alias("mentions"),
                hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
            )
        )
