"""Predict speaker roles in transcripts without line breaks, using hand-labeled sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from callweave.functions import turns
from callweave.functions.text import split_into_sentence_lines, sentences, unpadded
from callweave.functions.values import bind
from callweave.learning.ratings import HOLDOUT_MODULUS
from callweave.learning.text_model import TextModel, extract_terms, train_and_predict
from callweave.workspace import checkpoint

MAX_TRAINING_CALLS = 2_000


def predict_sentence_roles(
    calls: DataFrame, samples: DataFrame, path: str
) -> DataFrame:
    """Return a ``predicted_role`` for each holdout sample and each sentence of one-line calls."""
    labeled_df = _filter_labeled_samples(samples)
    is_holdout = col("sample_id") % HOLDOUT_MODULUS == 0
    terms = extract_terms(col("sentence")).alias("terms")
    train_df = labeled_df.filter(~is_holdout).select(
        terms, col("role_label").alias("label")
    )

    conversation = col("conversation")
    sentences_df = (
        calls.filter(~conversation.contains("\n"))
        .select("audiofile", posexplode(sentences(array(unpadded(conversation)))))
        .selectExpr("audiofile", "pos + 1 AS sentence_no", "col AS sentence")
    )
    inference_df = labeled_df.filter(is_holdout).select("sample_id", "sentence")
    inference_df = inference_df.unionByName(
        sentences_df, allowMissingColumns=True
    ).select("*", terms)

    model = TextModel(path, penalty=0.5)
    return train_and_predict(model, train_df, inference_df).selectExpr(
        "sample_id",
        "audiofile",
        "sentence_no",
        "sentence",
        "prediction AS predicted_role",
    )


def predict_roles_with_context(
    calls: DataFrame,
    samples: DataFrame,
    path: str,
    max_training_calls: int = MAX_TRAINING_CALLS,
) -> DataFrame:
    """Return a ``predicted_role`` for each sentence of one-line calls, using its two neighbors.

    The model trains on the labeled sentences plus up to ``max_training_calls`` multiline
    transcripts, sampled by hash, whose lines identify the speaker.
    """
    conversation = col("conversation")
    call_turns = col("turns")
    calls = checkpoint(calls.select("audiofile", "conversation"))
    multiline_df = (
        calls.filter(conversation.contains("\n"))
        .orderBy(xxhash64("audiofile"), "audiofile")
        .limit(max_training_calls)
        .select(turns.turns(conversation).alias("turns"))
    )

    def get_sentence_roles(turn: Column) -> Column:
        role = when(turn["by_representative"], turns.REPRESENTATIVE).otherwise(
            turns.CUSTOMER
        )
        return array_repeat(role, size(sentences(array(turn["utterance"]))))

    labeled_df = multiline_df.select(
        _build_context_features(sentences(call_turns["utterance"]))["terms"].alias(
            "terms"
        ),
        flatten(transform(call_turns, get_sentence_roles)).alias("label"),
    )
    train_df = _filter_labeled_samples(samples).select(
        extract_terms(col("sentence")).alias("terms"), col("role_label").alias("label")
    )
    train_df = train_df.union(
        labeled_df.select(inline(arrays_zip("terms", "label"))).dropna()
    )
    sentences_df = (
        calls.filter(~conversation.contains("\n"))
        .select(
            "audiofile",
            posexplode(
                _build_context_features(sentences(array(unpadded(conversation))))
            ),
        )
        .selectExpr("audiofile", "pos + 1 AS sentence_no", "col.*")
    )
    model = TextModel(path, penalty=10, tolerance=2e-3)
    return train_and_predict(model, train_df, sentences_df).selectExpr(
        "audiofile", "sentence_no", "sentence", "prediction AS predicted_role"
    )


def _filter_labeled_samples(samples: DataFrame) -> DataFrame:
    has_role = col("role_label").isin(turns.REPRESENTATIVE, turns.CUSTOMER)
    return samples.filter(isnotnull("sentence") & has_role)


def _build_context_features(call_sentences: Column) -> Column:
    """Pair each ``sentence`` with its ``terms``, plus its neighbors' terms prefixed with < or >."""

    def featurize_sentences(sentence_array: Column) -> Column:
        def get_prefixed_terms(prefix: str, index: Column) -> Column:
            neighbor_terms = extract_terms(
                coalesce(get(sentence_array, index), lit(""))
            )
            return transform(neighbor_terms, lambda term: concat(lit(prefix), term))

        def build_entry(sentence: Column, index: Column) -> Column:
            terms = concat(
                extract_terms(sentence),
                get_prefixed_terms("<", index - 1),
                get_prefixed_terms(">", index + 1),
            )
            return struct(sentence.alias("sentence"), terms.alias("terms"))

        return transform(sentence_array, build_entry)

    return bind(call_sentences, featurize_sentences)


def dialogues_from_roles(roles: DataFrame) -> DataFrame:
    """Build dialogues from sentences with predicted roles, starting a turn at each role change.

    Each group collects the sentences of one transcript, so it is no larger than one input row.
    """
    sentence_struct = struct(
        "sentence_no",
        (col("predicted_role") == turns.REPRESENTATIVE).alias("by_representative"),
        "sentence",
    )
    calls = (
        roles.filter("audiofile IS NOT NULL AND predicted_role IS NOT NULL")
        .groupBy("audiofile")
        .agg(sort_array(collect_list(sentence_struct)).alias("said"))
        .select("audiofile", _merge_into_turns(col("said")).alias("turns"))
    )
    call_turns = col("turns")
    empty_header = lit("")
    representative = turns.extract_representative_name(
        empty_header,
        split_into_sentence_lines(turns.representative_utterances(call_turns)),
    )
    customer = turns.customer_name(
        empty_header,
        split_into_sentence_lines(turns.customer_utterances(call_turns)),
        call_turns,
    )
    return calls.select(
        "audiofile",
        array_size(call_turns).alias("turn_count"),
        turns.dialogue(call_turns, representative, customer).alias("dialogue"),
    )


def _merge_into_turns(call_sentences: Column) -> Column:
    """Merge consecutive sentences from the same speaker into alternating turns."""

    def append_separator(entry: Column, index: Column) -> Column:
        same_speaker = (
            entry["by_representative"]
            == get(call_sentences, index + 1)["by_representative"]
        )
        separator = when(same_speaker, " ").when(~same_speaker, "\n").otherwise("")
        return concat(entry["sentence"], separator)

    utterances = split(
        array_join(transform(call_sentences, append_separator), ""), "\n"
    )
    return bind(
        call_sentences[0]["by_representative"],
        lambda representative_first: transform(
            utterances,
            lambda utterance, index: struct(
                ((index % 2 == 0) == representative_first).alias("by_representative"),
                utterance.alias("utterance"),
            ),
        ),
    )
