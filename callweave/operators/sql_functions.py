"""Expose all enrichment steps as Spark SQL functions that work on any table.

The offline functions are SQL UDFs, which Spark inlines in the query plan. They are generated from
the same expressions as the DataFrame operators.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from callweave.functions.cues import DEFAULT_CUES, CueConfig
from callweave.functions.identifiers import extract_distinct_identifiers
from callweave.functions.json_values import parse_json
from callweave.functions.prompts import (
    DIALOGUE_PROMPT,
    EXTRACTION_PROMPT,
    SUMMARY_PROMPT,
)
from callweave.functions.sql_text import column_to_sql, quoted_text
from callweave.operators.inference import ModelClient, ModelNames
from callweave.operators.replies import sentiment_value
from callweave.operators.rules import PARSED_FIELDS, field_as_sql, parsed_call_as_sql
from callweave.operators.sentiment import Lexicon
from callweave.operators.table_functions import register_mentions_function


def register_sql_functions(
    spark: SparkSession,
    lexicon: Lexicon | None = None,
    client: ModelClient | None = None,
    models: ModelNames = ModelNames(),
    cues: CueConfig = DEFAULT_CUES,
) -> None:
    """Register session-scoped SQL functions. Null text returns null without a model request.

    - Offline rules: ``dialogue_of(text)``, ``details_of(text)``, which returns a variant,
      ``summary_of(text)``, ``intent_of(text)`` and, given a ``lexicon``, ``sentiment_of(text)``.
      The first three each parse turns, sentences and names independently. To parse only once,
      select ``parse_call(text)`` in a subquery and pass the result as their second argument.
    - Claim and policy numbers: ``count_identifiers(prefix, text)`` and the table function
      ``identifier_mentions(text)``.
    - Inference helpers: ``dialogue_prompt(text)``, ``extraction_prompt(dialogue)``,
      ``summary_prompt(text)`` and ``parse_model_json(reply)``, which returns null for invalid JSON.
    - Given a ``client``: ``model_complete(model, prompt)``, ``model_summarize(prompt)`` and
      ``model_sentiment(text)``. Failed requests return null. Requests are sent again each time
      a statement is executed.
    """
    definitions = dict(_build_offline_definitions(cues))
    if lexicon is not None:
        score_sql = column_to_sql(lexicon.sentiment(col("text")))
        definitions["sentiment_of(text STRING) RETURNS DOUBLE"] = score_sql
    if client is not None:
        spark.udf.register("model_complete", client.reply_function())
        summary_model, sentiment_model = map(
            quoted_text, (models.summary, models.sentiment)
        )
        definitions |= {
            "model_summarize(text STRING) RETURNS STRING": f"model_complete({summary_model}, text)",
            "parse_model_score(text STRING) RETURNS DOUBLE": column_to_sql(
                sentiment_value(col("text"))
            ),
            "model_sentiment(text STRING) RETURNS DOUBLE": (
                f"parse_model_score(model_complete({sentiment_model}, text))"
            ),
        }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    register_mentions_function(spark)


@lru_cache(maxsize=8)
def _build_offline_definitions(cues: CueConfig) -> dict[str, str]:
    text = col("text")
    matching_ids = F.filter(
        extract_distinct_identifiers(text),
        lambda identifier: identifier.startswith(col("prefix")),
    )
    parsed_type = f"STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in PARSED_FIELDS.items())}>"
    params = f"text STRING, parsed {parsed_type} DEFAULT NULL"
    return {
        f"parse_call(text STRING) RETURNS {parsed_type}": parsed_call_as_sql(
            "text", cues
        ),
        f"dialogue_of({params}) RETURNS STRING": field_as_sql(
            "dialogue", "text", cues, "parsed"
        ),
        f"details_of({params}) RETURNS VARIANT": field_as_sql(
            "call_details", "text", cues, "parsed"
        ),
        f"summary_of({params}) RETURNS STRING": field_as_sql(
            "call_summary", "text", cues, "parsed"
        ),
        "intent_of(text STRING) RETURNS STRING": field_as_sql(
            "call_intent", "text", cues
        ),
        "count_identifiers(prefix STRING, text STRING) RETURNS INT": column_to_sql(
            array_size(matching_ids)
        ),
        "dialogue_prompt(text STRING) RETURNS STRING": column_to_sql(
            DIALOGUE_PROMPT.around(text)
        ),
        "extraction_prompt(text STRING) RETURNS STRING": column_to_sql(
            EXTRACTION_PROMPT.around(text)
        ),
        "summary_prompt(text STRING) RETURNS STRING": column_to_sql(
            SUMMARY_PROMPT.around(text)
        ),
        "parse_model_json(text STRING) RETURNS VARIANT": column_to_sql(
            parse_json(text)
        ),
    }
