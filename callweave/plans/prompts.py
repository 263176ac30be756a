"""Jobs that build model prompts and apply SQL table functions to calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callweave.functions.prompts import (
    DIALOGUE_PROMPT,
    EXTRACTION_PROMPT,
    SUMMARY_PROMPT,
    PromptTemplate,
)
from callweave.operators.replies import get_task_replies
from callweave.operators.table_functions import (
    join_table_function,
    register_mentions_function,
    register_prompt_function,
)
from callweave.schemas import CALL_COLUMNS
from callweave.sources.inputs import read_input


def _build_prompts(
    df: DataFrame, key_column: str, text_column: str, prompt: PromptTemplate
) -> DataFrame:
    return df.select(
        key_column,
        prompt.tagged(col(text_column)).alias("tagged_text"),
        prompt.around(col(text_column)).alias("prompt"),
    )


def dialogue_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-shot prompt to convert each transcript into a dialogue with named speakers."""
    calls = read_input(spark, data_dir, "raw_calls")
    return _build_prompts(calls, "audiofile", "conversation", DIALOGUE_PROMPT)


def extraction_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt to extract the 15 detail fields from each model-generated dialogue."""
    dialogues = get_task_replies(
        read_input(spark, data_dir, "model_replies"), "dialogue"
    )
    return _build_prompts(dialogues, "reply_id", "reply", EXTRACTION_PROMPT)


def summary_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt to summarise each transcript while preserving its identifiers."""
    calls = read_input(spark, data_dir, "raw_calls")
    return _build_prompts(calls, "audiofile", "conversation", SUMMARY_PROMPT)


def lateral_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract claim and policy numbers with positions via a lateral join to a table function."""
    calls = read_input(spark, data_dir, "raw_calls", spread=True)
    aliases = ("mention_no", "identifier", "start_at")
    mentions = join_table_function(
        calls, register_mentions_function(spark), "conversation", aliases
    )
    return mentions.select("datetime", "audiofile", *aliases)


def partition_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each call's dialogue prompt with a UDTF partitioned to group duplicate calls."""
    calls = read_input(spark, data_dir, "raw_calls").select(*CALL_COLUMNS)
    return register_prompt_function(spark, calls.schema).apply(
        calls, partition_by=CALL_COLUMNS
    )
