"""Extractive summarization: select the sentences that state a call's reason and outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    concat,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from callweave.functions.cues import DEFAULT_CUES, CueConfig
from callweave.functions.identifiers import identifiers
from callweave.functions.text import has_cue
from callweave.functions.values import bind

MAX_SUMMARY_SENTENCES = 3

# Length breaks ties between equal cue scores; the bonus caps at one point at this many characters.
_LENGTH_SATURATION_CHARS = 120
_COURTESY_PHRASES = ("my name is", "this is", "welcome", "thank you", "thanks")


def summary(
    call_sentences: Column,
    call_identifiers: Column,
    cues: CueConfig = DEFAULT_CUES,
    max_sentences: int = MAX_SUMMARY_SENTENCES,
) -> Column:
    """Join the most salient sentences in their original order and append missing identifiers."""

    def rank_sentence(sentence: Column, position: Column) -> Column:
        indexed_sentence = struct(
            position.alias("position"), sentence.alias("sentence")
        )
        return struct(
            (-_salience_score(sentence, cues)).alias("rank"),
            indexed_sentence.alias("place"),
        )

    def append_missing_identifiers(selected: Column) -> Column:
        missing = array_except(call_identifiers, identifiers(array_join(selected, " ")))
        return array_join(concat(selected, missing), " ")

    # Deduplicate sentences unless that leaves too few to fill the summary.
    candidates = bind(
        array_distinct(call_sentences),
        lambda distinct: when(
            array_size(distinct) >= max_sentences, distinct
        ).otherwise(call_sentences),
    )
    top_ranked = F.slice(
        sort_array(transform(candidates, rank_sentence)), 1, max_sentences
    )
    return bind(sort_array(top_ranked["place"])["sentence"], append_missing_identifiers)


def _salience_score(sentence: Column, cues: CueConfig) -> Column:
    intent_phrases = [phrase for _, phrases in cues.intents for phrase in phrases]
    has_reason = has_cue(sentence, [*cues.purpose_verb, *cues.issue, *intent_phrases])
    has_outcome = has_cue(sentence, [*cues.resolution, *cues.settled, *cues.promise])
    has_courtesy = has_cue(sentence, [*_COURTESY_PHRASES, *cues.care, *cues.closing])
    content_score = (
        when(sentence.endswith("?"), -1)
        .when(has_reason | has_outcome, 2)
        .when(has_courtesy, -1)
        .otherwise(0)
    )
    return content_score + least(length(sentence) / _LENGTH_SATURATION_CHARS, lit(1.0))
