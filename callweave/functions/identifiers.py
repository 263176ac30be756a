"""Extract claim and policy numbers: ``CLM`` or ``POL`` followed by digits, as a whole word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, coalesce, when

from callweave.functions.text import first_match, matches

CLAIM_PREFIX = "CLM"
POLICY_PREFIX = "POL"
NOT_FOUND = "NotFound"


def build_identifier_pattern(*prefixes: str) -> str:
    """Build a regex that matches identifiers with any of the three-letter prefixes.

    The pattern starts with a character class, which is much faster than checking the left word
    boundary at every position. ``\\w`` is ASCII only in the JVM.
    """
    initials = "".join(prefix[0] for prefix in prefixes)
    return rf"[{initials}](?<!\w.)..(?<={'|'.join(prefixes)})[0-9]++(?!\w)"


IDENTIFIER_PATTERN = build_identifier_pattern(CLAIM_PREFIX, POLICY_PREFIX)


def identifiers(text: Column) -> Column:
    """Extract all claim and policy numbers in order, including duplicates."""
    return matches(text, IDENTIFIER_PATTERN)


def extract_distinct_identifiers(text: Column) -> Column:
    """Extract distinct claim and policy numbers in order of first occurrence."""
    return array_distinct(identifiers(text))


def extract_first_identifier(text: Column, prefix: str) -> Column:
    """Return the first identifier with ``prefix``, or null if there is none."""
    return first_match(text, build_identifier_pattern(prefix))


def extract_identifier_or_not_found(text: Column, prefix: str) -> Column:
    """Return the first identifier with ``prefix``, or ``NotFound``. Null input returns null."""
    return coalesce(
        extract_first_identifier(text, prefix), when(text.isNotNull(), NOT_FOUND)
    )


def identifier_kind(identifier: Column) -> Column:
    """Classify an identifier as ``claim`` or ``policy``."""
    return when(identifier.startswith(CLAIM_PREFIX), "claim").otherwise("policy")
