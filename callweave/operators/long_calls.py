"""Chunked inference for texts that may exceed the model's input limit.

Each distinct text is split into chunks, each chunk is sent to the model, and the replies are
combined. If any chunk fails, the text gets a null value and the error, never a partial result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
    zip_with,
)

from callweave.functions.identifiers import NOT_FOUND, extract_distinct_identifiers
from callweave.functions.json_values import variant_to_map, parse_json
from callweave.functions.prompts import (
    DIALOGUE_PROMPT,
    EXTRACTION_PROMPT,
    SENTIMENT_PROMPT,
    SUMMARY_PROMPT,
    PromptTemplate,
)
from callweave.functions.text import matches
from callweave.functions.values import bind, digest
from callweave.operators.inference import ModelClient
from callweave.operators.replies import sentiment_value
from callweave.operators.skew import lookup_join
from callweave.workspace import checkpoint

INPUT_LIMIT = 8_000

# Characters of the input limit reserved for the prompt template around each chunk.
PROMPT_OVERHEAD = 2_000
CHUNK_LENGTH = INPUT_LIMIT - PROMPT_OVERHEAD

NOT_SHRINKING_ERROR = (
    "The summaries are not shorter than the text, so they cannot be reduced to one."
)
_MIN_REDUCTION_RATIO = 0.1


def split_into_chunks(text: Column, length: int) -> Column:
    """Split ``text`` losslessly into chunks of at most ``length`` characters.

    Splits at line or word boundaries where possible.
    """
    max_prefix, min_prefix = length - 1, length // 2
    pattern = rf"(?s)\A\z|.{{1,{length}}}+\z|.{{{min_prefix},{max_prefix}}}\n|.{{{min_prefix},{max_prefix}}} |.{{{length}}}"
    return matches(text, pattern)


@dataclass(frozen=True)
class ChunkedModel:
    """Client wrapper that runs inference on chunks of at most ``piece_length`` characters.

    Each task takes ``text_id`` and ``text``, and returns ``text_id``, ``value`` and ``error_text``.
    """

    client: ModelClient
    piece_length: int = CHUNK_LENGTH
    sentiment_prompt: PromptTemplate | None = SENTIMENT_PROMPT

    def __post_init__(self) -> None:
        if self.piece_length < 2:
            raise ValueError(
                f"An input limit must leave room beside {PROMPT_OVERHEAD} of wording."
            )

    def with_answers(
        self, rows: DataFrame, **requests: tuple[str, Column]
    ) -> DataFrame:
        """Add ``answers``, with a struct for each task's ``(model, text)``. Null text is skipped."""
        handlers = {
            "dialogue": self.dialogues,
            "details": self.details,
            "summary": self.summaries,
            "sentiment": self.sentiments,
        }
        inputs = {f"{task}_text": text for task, (_, text) in requests.items()}
        keyed_df = rows.withColumns(inputs).withColumn("text_id", digest(*inputs))
        deduped_df = checkpoint(
            keyed_df.select("text_id", *inputs).dropDuplicates(["text_id"])
        )
        results = deduped_df.select("text_id")
        for task, (model, _) in requests.items():
            texts = deduped_df.selectExpr("text_id", f"{task}_text AS text").filter(
                "text IS NOT NULL"
            )
            responses = handlers[task](texts, model)
            task_results = responses.select(
                "text_id", struct(*responses.columns[1:]).alias(task)
            )
            results = results.join(task_results, "text_id", "left")
        results = results.select("text_id", struct(*requests).alias("answers"))
        return lookup_join(keyed_df, results, ["text_id"]).select(
            *rows.columns, "answers"
        )

    def dialogues(self, texts: DataFrame, model: str) -> DataFrame:
        """Convert each chunk to a dialogue and concatenate the results with newlines."""
        replies = self._replies(texts, model, DIALOGUE_PROMPT)
        return _answers(replies, array_join("parts.reply", "\n"))

    def details(self, texts: DataFrame, model: str) -> DataFrame:
        """Extract details from each chunk and merge them by key.

        Keeps the first value that is neither null nor "NotFound", falling back to the value from
        the first chunk.
        """
        replies = self._replies(texts, model, EXTRACTION_PROMPT)
        records = transform(
            "parts.reply", lambda text: map_entries(variant_to_map(parse_json(text)))
        )
        return _answers(replies, bind(records, _merge_records))

    def summaries(self, texts: DataFrame, model: str) -> DataFrame:
        """Recursively reduce the chunks to a single summary, then append any missing identifiers.

        Summaries that do not shorten the text enough are reported as an error, since the
        reduction might otherwise never terminate.
        """
        summary = array_join("parts.reply", "\n")
        too_long = F.length(summary) > (1 - _MIN_REDUCTION_RATIO) * _array_sum(
            col("parts.length")
        )
        reduction_error = when((size("parts") > 1) & too_long, NOT_SHRINKING_ERROR)
        is_finished = (size("parts") == 1) | isnotnull("error_text")
        levels, pending_texts = [], texts
        while not levels or not pending_texts.isEmpty():
            level = checkpoint(self._replies(pending_texts, model, SUMMARY_PROMPT))
            level = level.withColumn(
                "error_text", coalesce("error_text", reduction_error)
            )
            levels.append(level.filter(is_finished))
            pending_texts = level.filter(~is_finished).select(
                "text_id", summary.alias("text")
            )
        source_ids = texts.select(
            "text_id", extract_distinct_identifiers(col("text")).alias("spoken")
        )
        missing_ids = array_except("spoken", extract_distinct_identifiers(summary))
        replies = reduce(DataFrame.unionByName, levels).join(source_ids, "text_id")
        return _answers(replies, concat_ws(" ", summary, missing_ids))

    def sentiments(self, texts: DataFrame, model: str) -> DataFrame:
        """Return the length-weighted mean of the chunk scores and the chunk count as ``pieces``."""
        replies = self._replies(texts, model, self.sentiment_prompt)
        weights = transform("parts.length", lambda length: greatest(length, lit(1)))
        weighted_scores = zip_with(
            "parts.reply", weights, lambda text, w: sentiment_value(text) * w
        )
        weighted_mean = _array_sum(weighted_scores) / _array_sum(weights)
        return _answers(replies, weighted_mean, size("parts").alias("pieces"))

    def _replies(
        self, texts: DataFrame, model: str, template: PromptTemplate | None
    ) -> DataFrame:
        """Run inference on each chunk and group the replies by text.

        Returns the ordered ``parts``, each with ``length`` and ``reply``, and any ``error_text``.
        """
        chunks = posexplode(self._pieces(template)).alias("piece_no", "piece")
        prompt = template.around(col("piece")) if template else col("piece")
        chunk_replies = checkpoint(
            self.client.spread(texts.select("text_id", chunks))
            .withColumn("answer", self.client.complete(model, prompt))
            .select(
                "text_id", "piece_no", F.length("piece").alias("length"), "answer.*"
            )
        )
        return chunk_replies.groupBy("text_id").agg(
            sort_array(collect_list(struct("piece_no", "length", "reply"))).alias(
                "parts"
            ),
            F.max("error_text").alias("error_text"),
        )

    def _pieces(self, template: PromptTemplate | None) -> Column:
        """Split ``text`` into chunks whose rendered prompts fit the input limit.

        Escaping tags can double a chunk's length, so oversized chunks are split again at half size.
        """
        chunks = split_into_chunks(col("text"), self.piece_length)
        if template is None:
            return chunks

        def split_if_oversized(chunk: Column) -> Column:
            within_limit = (
                F.length(template.around(chunk)) <= self.piece_length + PROMPT_OVERHEAD
            )
            subchunks = split_into_chunks(chunk, self.piece_length // 2)
            return when(within_limit, array(chunk)).otherwise(subchunks)

        return flatten(transform(chunks, split_if_oversized))


def summarize_and_score(
    calls: DataFrame,
    client: ModelClient,
    summary_model: str,
    sentiment_model: str,
    piece_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Add ``pieces``, ``call_summary``, ``call_sentiment`` and ``model_error`` to every call."""
    transcript = col("conversation")
    results = ChunkedModel(client, piece_length).with_answers(
        calls,
        summary=(summary_model, transcript),
        sentiment=(sentiment_model, transcript),
    )
    error_cols = "answers.summary.error_text", "answers.sentiment.error_text"
    return results.select(
        *calls.columns,
        "answers.sentiment.pieces",
        col("answers.summary.value").alias("call_summary"),
        col("answers.sentiment.value").alias("call_sentiment"),
        coalesce(*error_cols).alias("model_error"),
    )


def _answers(replies: DataFrame, value: Column, *extra_cols: Column) -> DataFrame:
    value_or_null = when(isnull("error_text"), value)
    return replies.select(
        "text_id", value_or_null.alias("value"), "error_text", *extra_cols
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _merge_records(records: Column) -> Column:
    """Merge per-chunk entries into one variant object, or null if no chunk returned an object."""

    def has_value(entry: Column) -> Column:
        return ~to_json(entry["value"]).isin("null", f'"{NOT_FOUND}"')

    def to_deduplicated_object(entries: Column) -> Column:
        keys = entries["key"]
        deduped = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return to_variant_object(map_from_entries(deduped))

    objects = array_compact(records)
    candidates = concat(
        F.filter(flatten(objects), has_value), coalesce(records[0], array())
    )
    return when(size(objects) > 0, bind(candidates, to_deduplicated_object))
