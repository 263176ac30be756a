"""Jobs that process calls with Spark SQL: catalog tables, inserts and registered functions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, lit, to_json

from callweave.loading.enrichers import ReplayEnricher
from callweave.operators.inference import ModelClient, ModelNames
from callweave.operators.rules import with_call_fields
from callweave.operators.sentiment import Lexicon
from callweave.operators.sql_functions import register_sql_functions
from callweave.plans.loads import ENRICHED_CALL_COLUMNS
from callweave.schemas import ENRICHED_COLUMN_RENAMES
from callweave.sources.catalog import CallDatabase
from callweave.sources.inputs import read_input
from callweave.workspace import new_scratch_path

# Run inference first, because any column computed earlier is buffered until the model responds.
_ENRICH_CALLS_SQL = """
WITH rewritten AS (
    SELECT datetime, audiofile, conversation,
        model_complete(:dialogue_model, dialogue_prompt(conversation)) AS model_dialogue
    FROM {calls}),
answered AS (
    SELECT *,
        variant_get(
            parse_model_json(model_complete(:details_model, extraction_prompt(model_dialogue))),
            '$.Issue', 'string') AS model_issue,
        model_summarize(summary_prompt(conversation)) AS model_summary,
        model_sentiment(conversation) AS model_sentiment
    FROM rewritten),
parsed_calls AS (SELECT *, parse_call(conversation) AS parsed FROM answered),
detailed AS (SELECT *, details_of(conversation, parsed) AS details FROM parsed_calls)
SELECT datetime, audiofile,
    dialogue_of(conversation, parsed) AS dialogue,
    to_json(details) AS call_details,
    variant_get(details, '$.ClaimNumber', 'string') AS claim_number,
    variant_get(details, '$["Net Promoter Score"]', 'int') AS promoter_score,
    summary_of(conversation, parsed) AS call_summary,
    sentiment_of(conversation) AS call_sentiment,
    model_dialogue, model_issue, model_summary, model_sentiment
FROM detailed
"""


def create_call_database(spark: SparkSession) -> CallDatabase:
    """Create a catalog database of empty call tables in the shared scratch directory."""
    return CallDatabase(
        spark, f"calls_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append corrected calls to the raw table without deduplicating, keeping both versions."""
    database = create_call_database(spark)
    corrected = read_input(spark, data_dir, "call_changes").filter(
        "change_kind = 'upsert'"
    )
    for calls in (read_input(spark, data_dir, "raw_calls"), corrected):
        database.append("raw_calls", calls)
    return database.read("raw_calls")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw calls to a catalog table and read it back with a full SQL scan."""
    database = create_call_database(spark)
    database.append("raw_calls", read_input(spark, data_dir, "raw_calls"))
    return spark.sql(f"SELECT * FROM {database.name_of('raw_calls')}")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a nine-column query into the ten-column enriched table; the tenth stays null.

    Rows whose file name exceeds the length limit go to the quarantine table instead.
    """
    database = create_call_database(spark)
    database.insert_enriched(_project_enriched_calls(spark, data_dir))
    return database.read("enriched_calls").withColumn(
        "call_details", to_json("call_details")
    )


def project_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the enriched row for each call without writing it.

    The dialogue comes from the logged model response, falling back to the rule-based dialogue.
    Details are extracted from that dialogue; summary and sentiment come from the transcript.
    """
    return _project_enriched_calls(spark, data_dir).withColumn(
        "call_details", to_json("call_details")
    )


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive columns from the raw calls using this library's registered SQL functions."""
    register_sql_functions(spark)
    conversation = col("conversation")
    derived_columns = {
        "call_intent": call_function("intent_of", conversation),
        "claims_spoken": call_function("count_identifiers", lit("CLM"), conversation),
        "policies_spoken": call_function("count_identifiers", lit("POL"), conversation),
    }
    calls = read_input(spark, data_dir, "raw_calls", spread=True)
    return calls.withColumns(derived_columns).select("audiofile", *derived_columns)


def enrich_in_sql(
    calls: DataFrame,
    lexicon: Lexicon,
    client: ModelClient,
    models: ModelNames = ModelNames(),
) -> DataFrame:
    """Enrich each call with both rule-based and model-generated columns in one SQL statement."""
    register_sql_functions(calls.sparkSession, lexicon, client, models)
    sql_params = {"dialogue_model": models.dialogue, "details_model": models.details}
    return calls.sparkSession.sql(
        _ENRICH_CALLS_SQL, sql_params, calls=client.spread(calls)
    )


def _project_enriched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    enricher = ReplayEnricher(read_input(spark, data_dir, "model_replies"))
    calls = enricher.add_dialogue(read_input(spark, data_dir, "raw_calls", spread=True))
    calls = Lexicon(read_input(spark, data_dir, "sentiment_words")).score(calls)
    calls = with_call_fields(calls, "dialogue", "call_summary")
    calls = calls.withColumn("extracted_info", coalesce("extracted_info", "dialogue"))
    return (
        with_call_fields(calls, "call_details", column="extracted_info")
        .withColumnsRenamed(ENRICHED_COLUMN_RENAMES)
        .select(
            *ENRICHED_CALL_COLUMNS, "call_details", "call_summary", "call_sentiment"
        )
    )
