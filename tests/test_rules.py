"""Tests for the offline rules, using hand-written synthetic transcripts."""

import json

import pytest
from pyspark.sql.functions import lit, to_json

from callweave.functions.cues import CueConfig
from callweave.functions.details import DETAIL_COLUMNS, DETAIL_KEYS
from callweave.functions.prompts import DIALOGUE_PROMPT, EXTRACTION_PROMPT
from callweave.functions.text import words
from callweave.operators.rules import explode_turns, with_call_fields
from callweave.operators.sentiment import Lexicon, compute_sentiment_shift
from callweave.sources.inputs import read_input
from tests.compare import assert_same_rows, collect_rows
from tests.fakes import make_df

STATUS_CALL = """Hello Mira, this is Anselm at Harbour Mutual.
My name is Mira Okoye-Hart. I am calling about the status of CLM0042!
Can you give me the policy number? I am sorry for the wait.
POL77. The problem is the hire car. Send an email.
I’ll review it. You will get a text message within 2 days.
Thanks.
Feel free to ring again."""


def collect_fields(spark, texts, *fields, **options):
    calls = make_df(spark, "conversation STRING", [(text,) for text in texts])
    return [
        tuple(row)[1:] for row in with_call_fields(calls, *fields, **options).collect()
    ]


def test_extracts_all_details_from_status_call(spark):
    calls = with_call_fields(
        make_df(spark, "conversation STRING", [(STATUS_CALL,)]), "call_details"
    )
    assert json.loads(calls.select(to_json("call_details")).first()[0]) == {
        "Representative": "Anselm",
        "Customer": "Mira Okoye-Hart",
        "ClaimNumber": "CLM0042",
        "PolicyNumber": "POL77",
        "CallIntent": "Claim Status",
        "CallToAction": "Can you give me the policy number?",
        "Issue": "The problem is the hire car.",
        "Resolution": "I’ll review it.",
        "NextSteps": "I’ll review it. You will get a text message within 2 days.",
        "ModeofUpdate": "SMS",
        "PurposeOfCall": "about the status of CLM0042",
        "ResponseMode": "Email",
        "FirstCallResolution": 0.1,
        "CallQuality": "Good",
        "Net Promoter Score": 70,
    }


def test_null_text_returns_nulls_and_blank_text_returns_defaults(spark):
    null_row, blank_row = collect_fields(
        spark, [None, " \r\n"], *DETAIL_COLUMNS, "dialogue"
    )
    assert set(null_row) == {None}
    defaults = [value for value in blank_row if value is not None]
    assert defaults == [
        "NotFound",
        "NotFound",
        "General Inquiry",
        "Phone",
        0.5,
        "Poor",
        10,
    ]


def test_speaker_labels_override_alternating_roles(spark):
    header = "Representative: Ana Berg\r\nCustomer: Bo\r\n\r\n"
    text = header + "Ana: One.\nAna:Two.\n\nBo:\n  four: x \nfive"
    turns = explode_turns(make_df(spark, "conversation STRING", [(text,)])).collect()
    assert [tuple(turn) for turn in turns] == [
        (1, "Ana", "representative", "One."),
        (2, "Ana", "representative", "Two."),
        (3, "Bo", "customer", ""),
        (4, "four", "customer", "x"),
        (5, None, "representative", "five"),
    ]


def test_dialogue_labelling_is_idempotent(spark):
    [(dialogue,)] = collect_fields(spark, [STATUS_CALL], "dialogue")
    assert dialogue.startswith(
        "Representative: Anselm\nCustomer: Mira Okoye-Hart\n\nAnselm: Hello"
    )
    assert collect_fields(spark, [dialogue], "dialogue") == [(dialogue,)]


def test_cues_match_only_at_word_boundaries(spark):
    intents = {
        "my STATUS, and a dispute": "Claim Dispute",
        "a collision with a deer": "File Claim",
        "_status_": "Claim Status",
        "💥status": "Claim Status",
        "İ status": "Claim Status",
        "İstatus statusİ": "General Inquiry",
        "disputed éstatus 𝐀status status2 file  a claim": "General Inquiry",
    }
    assert collect_fields(spark, intents, "call_intent") == [
        (label,) for label in intents.values()
    ]


def test_cue_lists_are_configurable(spark):
    cues = CueConfig(
        intents=(("Glass Repair", ("wind-screen (front)",)),),
        default_intent="No Idea",
        care=(),
    )
    texts = ["Sorry, my Wind-Screen (front) broke", "a dispute"]
    assert collect_fields(spark, texts, "call_intent", "showed_care", cues=cues) == [
        ("Glass Repair", False),
        ("No Idea", False),
    ]


def test_unknown_field_raises_value_error(spark):
    with pytest.raises(ValueError, match="mood"):
        collect_fields(spark, ["x"], "mood")


@pytest.mark.parametrize("separator", ["\n", " "])
def test_long_transcript_is_not_truncated(spark, lexicon, separator):
    text = separator.join(
        ["Ana: It is not good."] * 40_000 + ["Ana: I will email about CLM9."]
    )
    calls = lexicon.score(make_df(spark, "conversation STRING", [(text,)]))
    row = with_call_fields(calls, "mode_of_update", "call_summary", "dialogue").first()
    assert (row.valence_sum, row.mode_of_update) == (-80_000, "Email")
    assert row.call_summary.endswith("CLM9.") and row.dialogue.endswith("CLM9.")


def test_text_is_tokenized_before_lowercasing(spark):
    tokens = spark.range(1).select(words(lit("İyi ΟΔΟΣ.Α don't 2B"))).first()[0]
    assert tokens == [word.lower() for word in ["İyi", "ΟΔΟΣ", "Α", "don", "t", "B"]]


def test_negation_flips_only_the_next_word(spark, lexicon):
    expected = {
        "Good, GOOD": 4,
        "not...\ngood": -2,
        "not very good": 2,
        "no problem": 0,
        "": 0,
        None: None,
    }
    scored = lexicon.score(
        make_df(spark, "conversation STRING", [(text,) for text in expected])
    )
    assert {row.conversation: row.valence_sum for row in scored.collect()} == expected


def test_joined_lexicon_matches_inlined_lexicon(spark, awkward_dir, word_list, lexicon):
    calls = read_input(spark, awkward_dir, "raw_calls")
    joined = Lexicon(word_list, joined=True)
    assert_same_rows(
        collect_rows(joined.score(calls)), collect_rows(lexicon.score(calls))
    )
    assert_same_rows(
        collect_rows(compute_sentiment_shift(calls, joined)),
        collect_rows(compute_sentiment_shift(calls, lexicon)),
    )


def test_oversized_lexicon_requires_explicit_join(spark):
    def make_terms(count):
        return spark.range(count).selectExpr(
            "translate(id, '0123456789', 'abcdefghij')", "1"
        )

    calls = make_df(spark, "conversation STRING", [("baaaa",)])
    assert (
        Lexicon(make_terms(10_001).toDF("term", "valence"))
        .score(calls)
        .first()
        .valence_sum
        == 1
    )
    with pytest.raises(ValueError, match="joined=True"):
        Lexicon(make_terms(50_001).toDF("term", "valence"))


def test_empty_lexicon_scores_zero(spark, word_list):
    calls = make_df(spark, "conversation STRING", [("good",)])
    assert Lexicon(word_list.limit(0)).score(calls).first().call_sentiment == 0


def test_extraction_prompt_lists_keys_in_order():
    positions = [EXTRACTION_PROMPT.head.index(f'"{key}"') for key in DETAIL_KEYS]
    assert positions == sorted(positions)


def test_dialogue_prompt_example_matches_dialogue_format(spark):
    example = DIALOGUE_PROMPT.head[
        DIALOGUE_PROMPT.head.index("Representative: ") :
    ].strip()
    assert collect_fields(spark, [example], "dialogue") == [(example,)]
