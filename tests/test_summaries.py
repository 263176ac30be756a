"""Tests for offline extractive summaries. The inline transcripts are synthetic."""

import re

from callweave.operators.rules import with_call_fields
from callweave.plans.sql import statement
from callweave.plans.transcripts import summarize_calls
from tests.compare import collect_rows, run_sql, read_table_rows
from tests.fakes import make_df

IDENTIFIER = re.compile(r"\b(?:CLM|POL)[0-9]+\b", re.ASCII)


def sentences_by_transcript(data_dir):
    sql = f"""
        WITH calls AS (FROM raw_calls)
        SELECT conversation, list(utterance ORDER BY turn_no) AS utterances
        FROM ({statement("transcript_turns")})
        WHERE utterance <> ''
        GROUP BY conversation
    """
    return {
        row["conversation"]: [
            sentence
            for utterance in row["utterances"]
            for sentence in re.split(r"(?<=[.!?]) +", utterance)
        ]
        for row in run_sql(sql, data_dir).to_pylist()
    }


def is_extractive_summary(summary, sentences, num_sentences, identifiers, selected=()):
    """Return whether the summary is ``num_sentences`` sentences in order, plus identifiers they omit."""
    if len(selected) == num_sentences:
        included_ids = IDENTIFIER.findall(" ".join(selected))
        return summary == " ".join(
            [*selected, *[id_ for id_ in identifiers if id_ not in included_ids]]
        )
    return any(
        is_extractive_summary(
            summary,
            sentences[sentences.index(sentence) + 1 :],
            num_sentences,
            identifiers,
            (*selected, sentence),
        )
        for sentence in set(sentences)
        if summary.startswith(" ".join([*selected, sentence]))
    )


def test_summaries_extract_up_to_three_sentences_and_keep_all_identifiers(
    spark, data_dir
):
    sentences_by_text = sentences_by_transcript(data_dir)
    summary_by_text = {}
    rows = collect_rows(summarize_calls(spark, data_dir))
    assert len(rows) == len(read_table_rows(data_dir, "raw_calls"))
    for row in rows:
        text = row["conversation"]
        summary = row["call_summary"]
        if text is None:
            assert (row["sentence_count"], row["identifiers"], summary) == (
                None,
                None,
                None,
            )
            continue
        sentences = sentences_by_text.get(text, [])
        identifiers = list(dict.fromkeys(IDENTIFIER.findall(text)))
        assert row["sentence_count"] == len(sentences)
        assert row["identifiers"] == " ".join(identifiers)
        assert is_extractive_summary(
            summary, sentences, min(3, len(sentences)), identifiers
        ), row
        assert summary_by_text.setdefault(text, summary) == summary


def test_summary_prefers_reason_and_outcome_over_small_talk_and_duplicates(spark):
    text = """Good morning, this is Anselm at Harbour Mutual, how are you today?
Fine. I am calling about a dented door. I am calling about a dented door.
What is your number?
POL7. The problem is the garage.
Nice weather. The repair has been approved. Anything else?"""
    calls = with_call_fields(
        make_df(spark, "conversation STRING", [(text,)]), "call_summary"
    )
    assert calls.first().call_summary == (
        "I am calling about a dented door. The problem is the garage."
        " The repair has been approved. POL7"
    )
