"""Parse transcripts into speaker turns, extract speaker names and format dialogues.

The dialogue format is a ``Representative:`` line and a ``Customer:`` line with the full names, an
empty line, and then one ``FirstName: utterance`` line per turn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from callweave.functions.text import (
    first_match,
    matches,
    build_phrase_start_pattern,
    unpadded,
)
from callweave.functions.values import bind

REPRESENTATIVE = "representative"
CUSTOMER = "customer"

_PADDING_PATTERN = r"[ \t\r]*+"
_REST_OF_LINE_PATTERN = r"((?:[^\n]*[^ \t\r\n])?+)"
_HEADER_LINES_PATTERN = (
    rf"{_PADDING_PATTERN}Representative:{_PADDING_PATTERN}{_REST_OF_LINE_PATTERN}{_PADDING_PATTERN}\n"
    rf"{_PADDING_PATTERN}Customer:{_PADDING_PATTERN}{_REST_OF_LINE_PATTERN}{_PADDING_PATTERN}\n"
    rf"{_PADDING_PATTERN}(?:\n|\z)"
)
_LEADING_HEADER_PATTERN = rf"\A{_HEADER_LINES_PATTERN}"
_HEADER_SEARCH_PATTERN = rf"(?dm)^{_HEADER_LINES_PATTERN}"
_SPEAKER_LABEL_PATTERN = r"\A\p{L}++:"
_FIRST_SPEAKER_LABEL_PATTERN = rf"(?dm)^{_PADDING_PATTERN}(\p{{L}}++):"
_GENERATED_TURN_PATTERN = rf"(?dm)^{_PADDING_PATTERN}\*?+ *+(\p{{L}}++) *+:([^\n]*+)"
_NAME_WORD_PATTERN = r"\p{Lu}[\p{L}'-]*+"


def turns(conversation: Column) -> Column:
    """Parse each non-empty line after any header into ``(label, by_representative, utterance)``.

    The first ``Name:`` label identifies the representative. Unlabelled lines alternate speakers,
    starting with the representative, and have a null ``label``.
    """

    def assign_speakers(body: Column) -> Column:
        lines = array_remove(transform(split(body, "\n"), unpadded), "")
        return bind(
            when(
                body.contains(":"),
                regexp_extract(body, _FIRST_SPEAKER_LABEL_PATTERN, 1),
            ),
            lambda first_label: transform(
                lines, lambda line, index: _turn(line, index, first_label)
            ),
        )

    has_header = conversation.rlike(_LEADING_HEADER_PATTERN)
    without_header = regexp_replace(conversation, _LEADING_HEADER_PATTERN, "")
    return bind(
        when(has_header, without_header).otherwise(conversation), assign_speakers
    )


def _turn(line: Column, index: Column, first_label: Column) -> Column:
    def build_turn(
        label: Column, by_representative: Column, utterance: Column
    ) -> Column:
        return struct(
            label.alias("label"),
            by_representative.alias("by_representative"),
            utterance.alias("utterance"),
        )

    label = substring_index(line, ":", 1)
    labelled = build_turn(
        label, label == first_label, unpadded(substr(line, length(label) + 2))
    )
    unlabelled = build_turn(lit(None), index % 2 == 0, line)
    return when(
        (first_label != "") & line.rlike(_SPEAKER_LABEL_PATTERN), labelled
    ).otherwise(unlabelled)


def representative_utterances(call_turns: Column) -> Column:
    """Return the representative's utterances in turn order."""
    return F.filter(call_turns, lambda turn: turn["by_representative"])["utterance"]


def customer_utterances(call_turns: Column) -> Column:
    """Return the customer's utterances in turn order."""
    return F.filter(call_turns, lambda turn: ~turn["by_representative"])["utterance"]


def extract_representative_name(
    conversation: Column, representative_text: Column
) -> Column:
    """Extract the representative's name from the header, falling back to their introduction."""
    intro_pattern = (
        build_phrase_start_pattern(["my name is", "this is"])
        + f" ({_NAME_WORD_PATTERN})"
    )
    return coalesce(
        first_match(conversation, _LEADING_HEADER_PATTERN, 1),
        first_match(representative_text, intro_pattern, 1),
    )


def customer_name(
    conversation: Column, customer_text: Column, call_turns: Column
) -> Column:
    """Extract the customer's name, trying the header, their introduction, then the greeting."""
    intro_pattern = (
        build_phrase_start_pattern(["my name is"])
        + f" ({_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?)"
    )
    return coalesce(
        first_match(conversation, _LEADING_HEADER_PATTERN, 2),
        first_match(customer_text, intro_pattern, 1),
        first_match(
            get(call_turns, 0)["utterance"],
            rf"\A(?i:hi|hello) ({_NAME_WORD_PATTERN})",
            1,
        ),
    )


def dialogue(call_turns: Column, representative: Column, customer: Column) -> Column:
    """Format turns as a dialogue, using the role for a missing name. Empty input returns null."""

    def format_dialogue(names: Column) -> Column:
        lines = transform(
            call_turns,
            lambda turn: concat_ws(
                ": ",
                _first_name(
                    when(turn["by_representative"], names[0]).otherwise(names[1])
                ),
                turn["utterance"],
            ),
        )
        return concat(
            lit("Representative: "),
            names[0],
            lit("\nCustomer: "),
            names[1],
            lit("\n\n"),
            array_join(lines, "\n"),
        )

    names = array(
        coalesce(representative, lit("Representative")),
        coalesce(customer, lit("Customer")),
    )
    return when(array_size(call_turns) > 0, bind(names, format_dialogue))


def parse_generated_turns(response: Column) -> Column:
    """Parse a model-generated dialogue into one ``(speaker, speaker_role, utterance)`` per turn.

    Models add preambles and bullets, so the header may appear anywhere, ``* Name : text`` counts
    as a turn and all other lines are skipped. Speakers missing from the header get a null role.
    """

    def build_turn(speaker: Column, utterance: Column, names: Column) -> Column:
        role = when(
            (speaker == "Representative") | (speaker == names[0]), REPRESENTATIVE
        ).when((speaker == "Customer") | (speaker == names[1]), CUSTOMER)
        return struct(
            speaker.alias("speaker"),
            role.alias("speaker_role"),
            unpadded(utterance).alias("utterance"),
        )

    body = array_join(split(response, _HEADER_SEARCH_PATTERN, 2), "")
    header_names = [
        _first_name(regexp_extract(response, _HEADER_SEARCH_PATTERN, group))
        for group in (1, 2)
    ]
    return bind(
        array(*header_names),
        lambda names: zip_with(
            matches(body, _GENERATED_TURN_PATTERN, 1),
            matches(body, _GENERATED_TURN_PATTERN, 2),
            lambda speaker, utterance: build_turn(speaker, utterance, names),
        ),
    )


def _first_name(name: Column) -> Column:
    return substring_index(name, " ", 1)
