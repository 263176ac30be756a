"""Tokenization, sentence splitting and cue phrase matching.

Sentences are stored as a single newline-delimited string, because one regex pass over that string
is much cheaper than a pass per array element. All patterns run in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    split,
    transform,
    when,
    zip_with,
)

from callweave.functions.values import bind

PADDING_CHARS = " \t\r"
SENTENCE_TERMINATORS = ".!?"
LETTERS_PATTERN = r"\p{L}+"
ALPHANUMERIC_PATTERN = r"[\p{L}0-9]+"

# JVM lookbehind steps by whole code points only if the pattern itself contains a supplementary
# (non-BMP) character. The one included here is a letter, so it does not widen the class.
_ALPHANUMERIC_CHAR_CLASS = "[\\p{L}\\p{Nd}\N{DESERET CAPITAL LETTER LONG I}]"
WORD_END_PATTERN = f"(?!{_ALPHANUMERIC_CHAR_CLASS})"

_APOSTROPHES = {"'", "\N{RIGHT SINGLE QUOTATION MARK}"}

# Lowercasing these two characters depends on, or changes, word boundaries.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_SIGMA = "\N{GREEK CAPITAL LETTER SIGMA}"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the first match of ``pattern``, or null if there is none or it is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def unpadded(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns from ``text``."""
    return btrim(text, lit(PADDING_CHARS))


def words(text: Column, pattern: str = LETTERS_PATTERN) -> Column:
    """Tokenize ``text`` into lowercase words, preserving order."""
    lowercased_per_token = transform(matches(text, pattern), lambda word: lower(word))
    lowercased_once = matches(lower(text), pattern)
    has_special_casing = text.contains(_DOTTED_I) | text.contains(_SIGMA)
    return when(has_special_casing, lowercased_per_token).otherwise(lowercased_once)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return space-joined word n-grams. Pass a plain column or one bound with ``bind``."""
    ngrams = tokens
    for start in range(2, n + 1):
        shifted_tokens = F.slice(tokens, start, array_size(tokens))
        ngrams = zip_with(
            ngrams, shifted_tokens, lambda prefix, word: concat(prefix, lit(" "), word)
        )
    return F.slice(ngrams, 1, greatest(array_size(tokens) - n + 1, lit(0)))


def split_into_sentence_lines(utterances: Column) -> Column:
    """Join single-line utterances into a string with one sentence per line.

    Sentences are split on the spaces that follow ``.``, ``!`` or ``?``.
    """

    def insert_line_breaks(text: Column) -> Column:
        split_on_single_spaces = text
        for terminator in SENTENCE_TERMINATORS:
            split_on_single_spaces = replace(
                split_on_single_spaces, lit(f"{terminator} "), lit(f"{terminator}\n")
            )
        split_on_space_runs = regexp_replace(
            text, f" (?<=[{SENTENCE_TERMINATORS}] ) *+", "\n"
        )
        return when(text.contains("  "), split_on_space_runs).otherwise(
            split_on_single_spaces
        )

    return bind(array_join(utterances, "\n"), insert_line_breaks)


def sentences(utterances: Column) -> Column:
    """Split an array of single-line utterances into sentences, skipping empty utterances."""
    return array_remove(split(split_into_sentence_lines(utterances), "\n"), "")


def build_phrase_start_pattern(cue_phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the phrases when not preceded by a letter or digit.

    Matching is case-insensitive and accepts straight or curly apostrophes. The pattern starts with
    a character class for each of the first three characters, which rejects most positions early
    and halves the search cost. The word boundary and full phrases are checked only after that.
    """
    cue_phrases = tuple(cue_phrases)
    if not cue_phrases:
        return "(?!)"
    prefix_len = min(3, *map(len, cue_phrases))
    prefilter = "".join(
        _build_char_class(phrase[i] for phrase in cue_phrases)
        for i in range(prefix_len)
    )
    alternatives = "|".join(
        f"(?<={_build_literal_pattern(phrase[:prefix_len])}){_build_literal_pattern(phrase[prefix_len:])}"
        for phrase in cue_phrases
    )
    return f"{prefilter}(?<!{_ALPHANUMERIC_CHAR_CLASS}{'.' * prefix_len})(?i:{alternatives})"


def _build_char_class(chars: Iterable[str]) -> str:
    """Build a character class that matches ``chars`` in either case."""
    variants = {
        variant for char in chars for variant in (char, char.lower(), char.upper())
    }
    if variants & _APOSTROPHES:
        variants |= _APOSTROPHES
    return f"[{re.escape(''.join(sorted(variant for variant in variants if len(variant) == 1)))}]"


def _build_literal_pattern(literal: str) -> str:
    """Build a regex for ``literal``, assuming ASCII case-insensitive matching is already on."""
    return "".join(
        (
            re.escape(char)
            if char.isascii() and char not in _APOSTROPHES
            else _build_char_class(char)
        )
        for char in literal
    )


def cue(cue_phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the phrases with no adjacent letter or digit."""
    return build_phrase_start_pattern(cue_phrases) + WORD_END_PATTERN


def has_cue(text: Column, cue_phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the phrases."""
    # Inside higher-order functions, rlike decodes its pattern per element; regexp_instr does not.
    return regexp_instr(text, lit(cue(cue_phrases))) > 0


def build_cue_line_pattern(cue_phrases: Iterable[str]) -> str:
    """Build a regex that matches a whole line containing any of the phrases."""
    return rf"(?dm)^[^\n]*?{cue(cue_phrases)}[^\n]*"


def first_matching_label(
    text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str | None = None
) -> Column:
    """Return the label of the first matching ``(label, phrases)`` rule. Null input returns null."""
    label_expr = when(text.isNull(), lit(None).cast("string"))
    for label, cue_phrases in rules:
        label_expr = label_expr.when(has_cue(text, cue_phrases), label)
    return label_expr.otherwise(default)
