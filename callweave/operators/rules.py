"""Offline, rule-based extraction of turns, names, the 15 detail fields, dialogue and summary.

Every rule is a projection that needs no model, shuffle or Python worker. Spark prunes the rules
whose columns are not selected.
"""

from __future__ import annotations

from collections import ChainMap
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    rtrim,
    struct,
    try_element_at,
    when,
)

from callweave.functions import scores, text, turns
from callweave.functions.cues import DEFAULT_CUES, CueConfig
from callweave.functions.details import build_details_variant
from callweave.functions.identifiers import (
    CLAIM_PREFIX,
    POLICY_PREFIX,
    extract_distinct_identifiers,
    extract_identifier_or_not_found,
)
from callweave.functions.sql_text import column_to_sql
from callweave.functions.summary import summary

# Intermediate fields shared by at least two of dialogue, details and summary, with their SQL types.
PARSED_FIELDS = {
    "turns": "ARRAY<STRUCT<label: STRING, by_representative: BOOLEAN, utterance: STRING>>",
    "representative_lines": "STRING",
    "customer_lines": "STRING",
    "representative": "STRING",
    "customer_name": "STRING",
}

_PROTOCOL_CHECKS = ("gave_name", "asked_number", "showed_care", "closed_well")


def intent(conversation: Column, cues: CueConfig = DEFAULT_CUES) -> Column:
    """Return the call's two-word intent label, based on cues anywhere in the transcript."""
    return text.first_matching_label(conversation, cues.intents, cues.default_intent)


def explode_turns(calls: DataFrame, column: str = "conversation") -> DataFrame:
    """Return one row per turn, with ``turn_no``, ``label``, ``speaker_role`` and ``utterance``.

    The transcript column is dropped; the other columns are repeated for each turn.
    """
    passthrough_cols = [name for name in calls.columns if name != column]
    exploded = calls.select(
        *passthrough_cols, posexplode(turns.turns(col(column))).alias("_no", "_turn")
    )
    role = when(col("_turn.by_representative"), turns.REPRESENTATIVE).otherwise(
        turns.CUSTOMER
    )
    return exploded.select(
        *passthrough_cols,
        (col("_no") + 1).alias("turn_no"),
        "_turn.label",
        role.alias("speaker_role"),
        "_turn.utterance",
    )


def with_call_fields(
    calls: DataFrame,
    *fields: str,
    column: str = "conversation",
    cues: CueConfig = DEFAULT_CUES,
) -> DataFrame:
    """Add the requested fields, derived from the transcript in ``column``. Null text yields nulls.

    Available fields:

    - the 15 detail columns, and ``call_details``, which holds them as one variant document;
    - the scoring signals: ``resolved``, ``promises``, ``promised_hours``, ``timely``,
      ``gave_name``, ``asked_number``, ``showed_care``, ``closed_well`` and ``checks_passed``;
    - ``dialogue``, the transcript with a name header and a named speaker on every turn;
    - ``call_summary``, with ``sentence_count`` and the ``identifiers`` mentioned in the call;
    - ``turns``, ``representative_lines`` and ``customer_lines``, as inputs for additional rules.
    """
    steps = _build_rule_steps(cues, calls.sparkSession.sparkContext)
    unknown_fields = set(fields).difference(*steps)
    if unknown_fields:
        raise ValueError(f"No rule gives {sorted(unknown_fields)}.")
    enriched = calls.selectExpr("struct(*) AS call", f"`{column}` AS transcript")
    pending_fields = set(fields)
    for step in steps:
        if pending_fields:
            enriched = enriched.withColumns(step)
            pending_fields -= step.keys()
    passthrough_cols = [
        f"call.`{name}`" for name in calls.columns if name not in fields
    ]
    return enriched.selectExpr(*passthrough_cols, *fields)


def field_as_sql(
    field: str,
    transcript_sql: str,
    cues: CueConfig = DEFAULT_CUES,
    parsed_sql: str | None = None,
) -> str:
    """Compile a ``with_call_fields`` field to a single SQL expression over ``transcript_sql``.

    Dependencies are bound to lambda variables step by step, so each is evaluated only once.
    When ``parsed_sql`` evaluates to non-null, the ``PARSED_FIELDS`` are read from it instead.
    """
    rules = ChainMap(*_build_rule_steps(cues, SparkContext.getOrCreate()))
    return _expression_as_sql(rules[field], transcript_sql, cues, parsed_sql)


def parsed_call_as_sql(transcript_sql: str, cues: CueConfig = DEFAULT_CUES) -> str:
    """Return a SQL expression that parses ``transcript_sql`` into a struct of ``PARSED_FIELDS``."""
    fields = struct(*[col(name).alias(name) for name in PARSED_FIELDS])
    return _expression_as_sql(fields, transcript_sql, cues)


def _expression_as_sql(
    expr: Column, transcript_sql: str, cues: CueConfig, parsed_sql: str | None = None
) -> str:
    steps = _build_rule_steps(cues, SparkContext.getOrCreate())
    step_by_field = {name: index for index, step in enumerate(steps) for name in step}
    referenced_fields = set()

    def resolve_reference(name: str) -> str:
        referenced_fields.add(name)
        return (
            f"step_{step_by_field[name]}.{name}"
            if name in step_by_field
            else transcript_sql
        )

    def compile_field(name: str) -> str:
        rule_sql = column_to_sql(steps[step_by_field[name]][name], resolve_reference)
        is_precomputed = parsed_sql is not None and name in PARSED_FIELDS
        return (
            f"IF({parsed_sql} IS NULL, {rule_sql}, {parsed_sql}.{name})"
            if is_precomputed
            else rule_sql
        )

    sql = column_to_sql(expr, resolve_reference)
    for index, step in reversed(list(enumerate(steps))):
        if bindings := [
            f"'{name}', {compile_field(name)}"
            for name in step
            if name in referenced_fields
        ]:
            sql = f"transform(array(named_struct({', '.join(bindings)})), step_{index} -> {sql})[0]"
    return sql


@lru_cache(maxsize=8)
def _build_rule_steps(
    cues: CueConfig, spark_context: SparkContext
) -> tuple[dict[str, Column], ...]:
    """Build the rule columns in dependency order, so that none is computed twice.

    Building them takes thousands of JVM calls, so the result is cached per ``spark_context``.
    """
    transcript = col("transcript")
    call_turns = col("turns")
    return (
        {
            "turns": turns.turns(transcript),
            "claim_number": extract_identifier_or_not_found(transcript, CLAIM_PREFIX),
            "policy_number": extract_identifier_or_not_found(transcript, POLICY_PREFIX),
            "identifiers": extract_distinct_identifiers(transcript),
            "call_intent": intent(transcript, cues),
        },
        {
            "representative_lines": text.split_into_sentence_lines(
                turns.representative_utterances(call_turns)
            ),
            "customer_lines": text.split_into_sentence_lines(
                turns.customer_utterances(call_turns)
            ),
            "sentences": text.sentences(call_turns["utterance"]),
        },
        {**_build_representative_columns(cues), **_build_customer_columns(cues)},
        {
            **_build_promise_columns(cues),
            "gave_name": when(transcript.isNotNull(), isnotnull("representative")),
            "dialogue": turns.dialogue(
                call_turns, col("representative"), col("customer_name")
            ),
        },
        {"checks_passed": sum(col(check).cast("int") for check in _PROTOCOL_CHECKS)},
        _build_score_columns(),
        {
            "call_details": when(transcript.isNotNull(), build_details_variant()),
            "sentence_count": array_size("sentences"),
            "call_summary": summary(col("sentences"), col("identifiers"), cues),
        },
    )


def _build_representative_columns(cues: CueConfig) -> dict[str, Column]:
    lines = col("representative_lines")
    last_turn = try_element_at(turns.representative_utterances(col("turns")), lit(-1))
    return {
        "representative": turns.extract_representative_name(col("transcript"), lines),
        "call_to_action": text.first_match(
            lines, text.build_cue_line_pattern(cues.call_to_action)
        ),
        "resolution": text.first_match(
            lines, text.build_cue_line_pattern(cues.resolution)
        ),
        "promise_sentences": text.matches(
            lines, text.build_cue_line_pattern(cues.promise)
        ),
        "resolved": text.has_cue(lines, cues.settled),
        "asked_number": text.has_cue(lines, cues.number_request),
        "showed_care": text.has_cue(lines, cues.care),
        "closed_well": text.has_cue(coalesce(last_turn, lines), cues.closing),
    }


def _build_customer_columns(cues: CueConfig) -> dict[str, Column]:
    lines = col("customer_lines")
    purpose_pattern = rf"{text.build_phrase_start_pattern(cues.purpose_verb)} ({text.cue(cues.purpose_link)}[^\n]*+)"
    return {
        "customer_name": turns.customer_name(col("transcript"), lines, col("turns")),
        "issue": text.first_match(lines, text.build_cue_line_pattern(cues.issue)),
        "purpose_of_call": rtrim(
            text.first_match(lines, purpose_pattern, 1), lit(text.SENTENCE_TERMINATORS)
        ),
        "response_mode": text.first_matching_label(
            lines, cues.channels, cues.default_channel
        ),
    }


def _build_promise_columns(cues: CueConfig) -> dict[str, Column]:
    lines = array_join("promise_sentences", "\n")
    deadline_pattern = rf"{text.build_phrase_start_pattern(cues.deadline)} ([0-9]{{1,3}}) (?i:hours?|(days?)){text.WORD_END_PATTERN}"
    is_in_days = regexp_extract(lines, deadline_pattern, 2) != ""
    amount = regexp_extract(lines, deadline_pattern, 1).try_cast("int")
    return {
        "promises": array_size("promise_sentences"),
        "next_steps": nullif(array_join("promise_sentences", " "), lit("")),
        "mode_of_update": text.first_matching_label(lines, cues.channels),
        "timely": col("resolved") | text.has_cue(lines, cues.deadline),
        "promised_hours": amount * when(is_in_days, 24).otherwise(1),
    }


def _build_score_columns() -> dict[str, Column]:
    checks_passed = col("checks_passed")
    resolved = col("resolved")
    return {
        "first_call_resolution": scores.resolution_score(resolved, col("promises")),
        "call_quality": scores.quality_rating(checks_passed),
        "promoter_score": scores.promoter_score(checks_passed, resolved, col("timely")),
    }
