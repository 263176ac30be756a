"""Lexicon-based sentiment scoring."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    expr,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    regexp_count,
    sha2,
    struct,
    transform,
    try_divide,
    when,
)

from callweave.functions.scores import sentiment_score
from callweave.functions.text import LETTERS_PATTERN, words
from callweave.functions.turns import customer_utterances, turns
from callweave.functions.values import bind
from callweave.operators.projection import with_pushdown_barrier
from callweave.operators.skew import lookup_join
from callweave.workspace import checkpoint

NEGATORS = ("not", "no", "never")
MAX_INLINE_TERMS = 50_000


class Lexicon:
    """Score text using a table of ``term`` and ``valence``. A negator flips the next word's sign.

    By default the lexicon is inlined in the query plan, and scoring is a projection. For more than
    ``MAX_INLINE_TERMS`` terms, pass ``joined=True`` to join it to the tokens as a lookup table.
    """

    def __init__(
        self, terms: DataFrame, negators: Sequence[str] = NEGATORS, joined: bool = False
    ):
        self._terms = terms.select("term", "valence").filter("term <> ''")
        self._negators = list(negators)
        self._inline = None if joined else dict(self._terms.take(MAX_INLINE_TERMS + 1))
        if len(self._inline or ()) > MAX_INLINE_TERMS:
            raise ValueError(
                f"A list of over {MAX_INLINE_TERMS} terms needs joined=True."
            )

    def sentiment(self, text: Column) -> Column:
        """Return the sentiment score as a column expression. Unsupported when ``joined=True``."""
        if self._inline is None:
            raise ValueError("A joined word list can only score whole tables.")
        return bind(bind(words(text), self._inline_valence), sentiment_score)

    def score(self, calls: DataFrame, column: str = "conversation") -> DataFrame:
        """Add ``valence_sum`` and ``call_sentiment`` for the full text. Null text yields nulls."""
        scored = self.with_valence(calls, "valence_sum", words(col(column)))
        return scored.withColumn("call_sentiment", sentiment_score(col("valence_sum")))

    def with_valence(self, df: DataFrame, output_col: str, tokens: Column) -> DataFrame:
        """Add the total valence of an array of lower-case tokens as ``output_col``."""
        if self._inline is None:
            return self._with_joined_valence(df, output_col, tokens)
        return df.withColumn(output_col, bind(tokens, self._inline_valence))

    @cached_property
    def _inline_terms(self) -> list[Column]:
        return [lit(term) for term in self._inline]

    def _sign(self, tokens: Column, index: Column) -> Column:
        return when(get(tokens, index - 1).isin(self._negators), -1).otherwise(1)

    def _inline_valence(self, tokens: Column) -> Column:
        valences = from_json(lit(json.dumps(self._inline)), lit("map<string,bigint>"))
        # Map lookups are linear scans, so first rule out unknown tokens with a hash set check.
        scores = transform(
            tokens,
            lambda token, index: when(
                token.isin(self._inline_terms),
                valences[token] * self._sign(tokens, index),
            ).otherwise(0),
        )
        return aggregate(scores, lit(0).cast("bigint"), lambda acc, score: acc + score)

    def _with_joined_valence(
        self, df: DataFrame, output_col: str, tokens: Column
    ) -> DataFrame:
        hashed = checkpoint(
            df.withColumn("_words", tokens).withColumn(
                "_text", sha2(array_join("_words", " "), 256)
            )
        )
        signed_tokens = transform(
            "_words",
            lambda token, index: struct(
                token.alias("term"), self._sign(col("_words"), index).alias("sign")
            ),
        )
        exploded = hashed.dropDuplicates(["_text"]).select(
            "_text", inline(signed_tokens)
        )
        totals = (
            lookup_join(exploded, self._terms, ["term"], "inner")
            .groupBy("_text")
            .agg(expr("sum(bigint(valence) * sign)").alias("_valence"))
        )
        valence = when(isnotnull("_text"), coalesce("_valence", lit(0)))
        scored = lookup_join(hashed.drop("_words"), totals, ["_text"])
        return scored.select(*df.columns, valence.alias(output_col))


def compute_sentiment_shift(calls: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the customer's talk share and sentiment trend between the two halves of their turns.

    Calls with fewer than two customer turns cannot be split and are excluded.
    """
    utterances = with_pushdown_barrier(
        calls.select("audiofile", turns(col("conversation")).alias("turns")).select(
            "audiofile",
            customer_utterances(col("turns")).alias("customer"),
            col("turns.utterance").alias("everyone"),
        )
    )
    eligible_calls = utterances.selectExpr(
        "*", "size(customer) AS customer_turns"
    ).filter("customer_turns >= 2")
    half_exprs = {
        "opening_valence": "slice(customer, 1, customer_turns DIV 2)",
        "closing_valence": "slice(customer, customer_turns DIV 2 + 1, customer_turns)",
    }
    for name, half_expr in half_exprs.items():
        eligible_calls = lexicon.with_valence(
            eligible_calls, name, _tokenize_turns(expr(half_expr))
        )
    delta = col("closing_valence") - col("opening_valence")
    return eligible_calls.select(
        "audiofile",
        "customer_turns",
        *half_exprs,
        when(delta > 0, "better")
        .when(delta < 0, "worse")
        .otherwise("level")
        .alias("trend"),
        try_divide(_count_words("customer"), _count_words("everyone")).alias(
            "customer_talk_share"
        ),
    )


def _tokenize_turns(utterances: Column) -> Column:
    """Tokenize all turns, appending an empty token to each so that negation cannot cross turns."""
    return flatten(
        transform(utterances, lambda utterance: array_append(words(utterance), ""))
    )


def _count_words(utterances_col: str) -> Column:
    return regexp_count(array_join(utterances_col, " "), lit(LETTERS_PATTERN))
