"""The three ways to derive a call's dialogue, details, summary and sentiment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from callweave.functions.cues import DEFAULT_CUES, CueConfig
from callweave.functions.json_values import parse_json
from callweave.functions.prompts import (
    DIALOGUE_PROMPT,
    EXTRACTION_PROMPT,
    SUMMARY_PROMPT,
    PromptTemplate,
)
from callweave.operators.inference import ModelClient, ModelNames
from callweave.operators.long_calls import PROMPT_OVERHEAD, ChunkedModel
from callweave.operators.replies import pivot_latest_replies, sentiment_value
from callweave.operators.rules import with_call_fields
from callweave.operators.sentiment import Lexicon
from callweave.operators.skew import lookup_join
from callweave.schemas import ANSWER_COLUMNS, ENRICHED_COLUMN_RENAMES, MODEL_TASKS


class Enricher(Protocol):
    """Adds derived columns and preserves every row. A null ``conversation`` yields nulls."""

    def add_dialogue(self, calls: DataFrame) -> DataFrame:
        """Add ``extracted_info`` to calls that already have a ``oneshot_prompt`` column."""

    def add_findings(self, dialogues: DataFrame) -> DataFrame:
        """Add ``call_details``, ``call_summary`` and ``call_sentiment``."""


def dialogue_rows(calls: DataFrame, enricher: Enricher) -> DataFrame:
    """Transform raw table rows into dialogue table rows."""
    prompt = DIALOGUE_PROMPT.around(col("conversation"))
    return enricher.add_dialogue(calls.withColumn("oneshot_prompt", prompt))


def enriched_rows(dialogues: DataFrame, enricher: Enricher) -> DataFrame:
    """Transform dialogue table rows into enriched table rows, without ``response_given``."""
    enriched = enricher.add_findings(dialogues.drop("oneshot_prompt"))
    return enriched.withColumnsRenamed(ENRICHED_COLUMN_RENAMES)


@dataclass(frozen=True)
class RuleEnricher:
    """Enriches calls offline using cue phrases and a sentiment lexicon."""

    lexicon: Lexicon
    cues: CueConfig = DEFAULT_CUES

    def add_dialogue(self, calls: DataFrame) -> DataFrame:
        labelled = with_call_fields(calls, "dialogue", cues=self.cues)
        return labelled.withColumnRenamed("dialogue", "extracted_info")

    def add_findings(self, dialogues: DataFrame) -> DataFrame:
        scored = self.lexicon.score(dialogues).drop("valence_sum")
        return with_call_fields(scored, "call_details", "call_summary", cues=self.cues)


@dataclass(frozen=True)
class ModelEnricher:
    """Enriches calls with four LLM requests per transcript and records which model responded.

    Details are extracted from the generated dialogue; summary and sentiment use the transcript.
    The sentiment model receives the raw transcript; set ``sentiment_prompt`` to use a chat model.
    ``input_limit`` caps the prompt length in characters, and longer texts are split into chunks.
    A failed request yields null in its output column and records the error in ``model_error``.
    """

    client: ModelClient
    models: ModelNames = ModelNames()
    sentiment_prompt: PromptTemplate | None = None
    input_limit: int | None = None

    def add_dialogue(self, calls: DataFrame) -> DataFrame:
        return self._add(calls, ["dialogue"])

    def add_findings(self, dialogues: DataFrame) -> DataFrame:
        return self._add(dialogues, ["details", "summary", "sentiment"])

    def model(self, task: str) -> str:
        """Return the model name configured for ``task``."""
        return getattr(self.models, task)

    def with_answers(
        self, rows: DataFrame, task_conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Run each task on the rows that match its condition.

        Adds an ``answers`` struct with a ``value`` and ``error_text`` per task.
        """
        task_inputs = {
            task: (self.model(task), when(task_conditions[task], _get_task_input(task)))
            for task in task_conditions
        }
        if self.input_limit is None:
            return self._with_whole_answers(rows, task_inputs)
        chunk_size = self.input_limit - PROMPT_OVERHEAD
        chunked_model = ChunkedModel(self.client, chunk_size, self.sentiment_prompt)
        return chunked_model.with_answers(rows, **task_inputs)

    def _add(self, rows: DataFrame, tasks: Sequence[str]) -> DataFrame:
        error_columns = ["model_error"] if "model_error" in rows.columns else []
        output_columns = {}
        for task in tasks:
            error_columns.append(f"answers.{task}.error_text")
            succeeded = isnotnull(_get_task_input(task)) & isnull(error_columns[-1])
            output_columns[ANSWER_COLUMNS[task]] = col(f"answers.{task}.value")
            output_columns[f"{task}_model"] = when(succeeded, self.model(task))
        responses_df = self.with_answers(rows, dict.fromkeys(tasks, lit(True)))
        return responses_df.withColumns(
            {**output_columns, "model_error": coalesce(*error_columns)}
        ).drop("answers")

    def _with_whole_answers(
        self, rows: DataFrame, task_inputs: Mapping[str, tuple[str, Column]]
    ) -> DataFrame:
        templates = {
            "dialogue": DIALOGUE_PROMPT,
            "details": EXTRACTION_PROMPT,
            "summary": SUMMARY_PROMPT,
            "sentiment": self.sentiment_prompt,
        }
        requests, answer_structs = {}, []
        for task, (model, text) in task_inputs.items():
            requests[task] = model, (
                templates[task].around(text) if templates[task] else text
            )
            value = _parse_response(task).alias("value")
            answer_structs.append(
                struct(value, f"answers.{task}.error_text").alias(task)
            )
        responses = self.client.complete_each(**requests)
        responses_df = self.client.spread(rows).withColumn("answers", responses)
        return responses_df.withColumn("answers", struct(*answer_structs))


def _parse_response(task: str) -> Column:
    parsers = {"details": parse_json, "sentiment": sentiment_value}
    response_column = f"answers.{task}.reply"
    return (
        parsers[task](col(response_column)) if task in parsers else col(response_column)
    )


def _get_task_input(task: str) -> Column:
    return col("extracted_info" if task == "details" else "conversation")


@dataclass(frozen=True)
class ReplayEnricher:
    """Rebuilds the tables from the model request log, avoiding the cost of new requests.

    Uses each call's latest non-null response, with no fallback to an older one if parsing fails.
    ``add_findings`` also reads the dialogue from the log, so it works on raw calls too.
    """

    log: DataFrame

    def add_dialogue(self, calls: DataFrame) -> DataFrame:
        return self._add(calls, ["dialogue"]).drop("answers")

    def add_findings(self, dialogues: DataFrame) -> DataFrame:
        is_outdated = expr("answers.dialogue.reply_id > answers.details.reply_id")
        responses_df = self._add(dialogues, MODEL_TASKS).withColumn(
            "details_outdated", is_outdated
        )
        return responses_df.drop("answers")

    def _add(self, calls: DataFrame, tasks: Sequence[str]) -> DataFrame:
        joined = lookup_join(
            calls, pivot_latest_replies(self.log, tasks), ["audiofile"]
        )
        answers = when(isnotnull("conversation"), struct(*tasks)).alias("answers")
        answer_columns = {ANSWER_COLUMNS[task]: _parse_response(task) for task in tasks}
        model_columns = {
            f"{task}_model": col(f"answers.{task}.model_name") for task in tasks
        }
        return joined.select(*calls.columns, answers).withColumns(
            {**answer_columns, **model_columns}
        )
