"""Jobs that send every raw call to a hosted language model.

``spark.callweave.model.url`` must point to a chat-completions endpoint.
``spark.callweave.model.<task>`` selects the model for a task, and
``spark.callweave.model.inputLimit`` sets the maximum prompt length in characters. Replies are
cached across runs in ``spark.callweave.model.cache``, by default a subfolder of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from callweave.functions.details import bad_keys, extract_typed_fields
from callweave.functions.json_values import extract_json_object
from callweave.functions.prompts import (
    DIALOGUE_PROMPT,
    EXTRACTION_PROMPT,
    SENTIMENT_PROMPT,
)
from callweave.loading.enrichers import ModelEnricher
from callweave.operators.completions import ReplyCache
from callweave.operators.inference import ModelClient, ModelNames
from callweave.operators.long_calls import (
    INPUT_LIMIT,
    PROMPT_OVERHEAD,
    summarize_and_score,
)
from callweave.schemas import MODEL_TASKS
from callweave.sources.inputs import read_input
from callweave.sources.model_service import ChatService
from callweave.workspace import get_shared_folder

CACHE_SETTING = "spark.callweave.model.cache"
INPUT_LIMIT_SETTING = "spark.callweave.model.inputLimit"

# Chat services have no dedicated summary or sentiment models, so use the small details model.
_CHAT_MODELS = ModelNames(summary=ModelNames.details, sentiment=ModelNames.details)


def hosted_enricher(spark: SparkSession) -> ModelEnricher:
    """Build an enricher using the endpoint and models in the session config."""
    model_names = {
        task: spark.conf.get(
            f"spark.callweave.model.{task}", getattr(_CHAT_MODELS, task)
        )
        for task in MODEL_TASKS
    }
    client = ModelClient(ChatService.of_session(spark))
    limit = spark.conf.get(INPUT_LIMIT_SETTING, None)
    return ModelEnricher(
        client, ModelNames(**model_names), SENTIMENT_PROMPT, limit and int(limit)
    )


def _ask(prompts: DataFrame, client: ModelClient, model: str) -> DataFrame:
    spark = prompts.sparkSession
    cache_dir = (
        spark.conf.get(CACHE_SETTING, None)
        or f"{get_shared_folder(spark)}/model-replies"
    )
    return ReplyCache(spark, cache_dir).complete(prompts, "prompt", client, model)


def model_written_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dialogue with named speakers for every transcript, including run-on text."""
    enricher = hosted_enricher(spark)
    prompts = read_input(spark, data_dir, "raw_calls").select(
        "audiofile", DIALOGUE_PROMPT.around(col("conversation")).alias("prompt")
    )
    replies = _ask(prompts, enricher.client, enricher.models.dialogue)
    return replies.selectExpr(
        "audiofile", "reply AS dialogue", "error_text AS model_error"
    )


def model_judged_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the model to extract 15 typed, validated detail fields from each generated dialogue."""
    enricher = hosted_enricher(spark)
    prompts = model_written_dialogues(spark, data_dir).select(
        "audiofile",
        "model_error",
        EXTRACTION_PROMPT.around(col("dialogue")).alias("prompt"),
    )
    return (
        _ask(prompts, enricher.client, enricher.models.details)
        .withColumn("document", extract_json_object(col("reply")))
        .select(
            "audiofile",
            *extract_typed_fields(col("document")),
            coalesce("model_error", "error_text").alias("model_error"),
        )
        .withColumn("bad_keys", bad_keys())
    )


def model_summaries_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a summary and sentiment score for every transcript, chunking long ones."""
    enricher = hosted_enricher(spark)
    calls = read_input(spark, data_dir, "raw_calls").select("audiofile", "conversation")
    models = enricher.models.summary, enricher.models.sentiment
    chunk_size = (enricher.input_limit or INPUT_LIMIT) - PROMPT_OVERHEAD
    return summarize_and_score(calls, enricher.client, *models, chunk_size).drop(
        "conversation"
    )
