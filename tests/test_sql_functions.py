"""Tests for the enrichment functions registered in Spark SQL."""

from pyspark.sql.functions import col, lit, to_json

from callweave.functions.prompts import DIALOGUE_PROMPT, EXTRACTION_PROMPT
from callweave.functions.sql_text import column_to_sql
from callweave.operators.inference import ModelNames
from callweave.operators.rules import with_call_fields
from callweave.operators.sql_functions import register_sql_functions
from callweave.plans.tables import enrich_in_sql
from callweave.sources.inputs import read_input
from tests.compare import assert_same_rows, collect_rows
from tests.fakes import RecordingModel


def test_sql_functions_match_dataframe_operators(spark, awkward_dir, lexicon):
    register_sql_functions(spark, lexicon)
    calls = read_input(spark, awkward_dir, "raw_calls").select("conversation")
    query = """
        SELECT conversation, dialogue_of(conversation) AS dialogue,
            to_json(details_of(conversation)) AS call_details,
            summary_of(conversation) AS call_summary, sentiment_of(conversation) AS call_sentiment,
            dialogue_prompt(conversation) AS first_prompt,
            extraction_prompt(dialogue_of(conversation)) AS second_prompt
        FROM {calls}
    """
    enriched = with_call_fields(
        lexicon.score(calls), "dialogue", "call_details", "call_summary"
    )
    expected = enriched.drop("valence_sum").withColumns(
        {
            "call_details": to_json("call_details"),
            "first_prompt": DIALOGUE_PROMPT.around(col("conversation")),
            "second_prompt": EXTRACTION_PROMPT.around(col("dialogue")),
        }
    )
    assert_same_rows(
        collect_rows(spark.sql(query, calls=calls)), collect_rows(expected)
    )


def test_reusing_parsed_call_does_not_change_results(
    spark, tmp_path, awkward_dir, lexicon
):
    calls = read_input(spark, awkward_dir, "raw_calls")
    model = RecordingModel(tmp_path, lambda model_name, prompt: "1")
    enriched = enrich_in_sql(calls, lexicon, model.client())
    expected = calls.selectExpr(
        "audiofile",
        "dialogue_of(conversation) AS dialogue",
        "to_json(details_of(conversation)) AS call_details",
        "summary_of(conversation) AS call_summary",
    )
    assert_same_rows(
        collect_rows(enriched.select(*expected.columns)), collect_rows(expected)
    )


def test_parsed_call_is_not_reparsed(spark):
    register_sql_functions(spark)
    # The two synthetic transcripts differ so that the result shows which one was parsed.
    result_df = spark.sql("""
        SELECT dialogue_of(text, parsed), details_of(text, parsed):Representative::STRING,
            summary_of(text, parsed), summary_of(text, NULL)
        FROM (SELECT 'Other words.' AS text, parse_call('This is Ada.') AS parsed)
    """)
    dialogue = "Representative: Ada\nCustomer: Customer\n\nAda: This is Ada."
    assert result_df.collect() == [(dialogue, "Ada", "This is Ada.", "Other words.")]


def test_model_functions_send_one_request_per_row_and_skip_nulls(spark, tmp_path):
    def fake_reply(model_name, prompt):
        return {
            "tone": " 0.5 ",
            "digest": prompt.upper(),
            "x": "[1]",
            "y": "[2] calls",
        }[model_name]

    model = RecordingModel(tmp_path, fake_reply)
    models = ModelNames(summary="digest", sentiment="tone")
    register_sql_functions(spark, client=model.client(), models=models)
    result_df = spark.sql("""
        SELECT to_json(parse_model_json(model_complete(name, text))), model_summarize(text),
            model_sentiment(text)
        FROM VALUES ('x', 'a'), ('y', 'b'), ('x', NULL) AS asked(name, text)
    """)
    assert result_df.collect() == [
        ("[1]", "A", 0.5),
        (None, "B", 0.5),
        (None, None, None),
    ]
    assert model.prompts() == ["a"] * 3 + ["b"] * 3


def test_column_to_sql_round_trips_special_characters(spark):
    text = "it's \\d ${not.a.setting} `x` \n é 💥"
    assert spark.sql(f"SELECT {column_to_sql(lit(text))}").first()[0] == text
