"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is a trigram, an ``AllOf`` or an ``AnyOf``. Trigrams are ASCII with A-Z lowercased, so the
query must be evaluated against text lowercased the same way. It may produce false positives but
never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# Track a subpattern as a set of exact strings as long as it has at most this many matches.
_MAX_EXACT_STRINGS = 64


class AllOf(NamedTuple):
    parts: tuple[Query, ...]


class AnyOf(NamedTuple):
    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())


class _MatchInfo(NamedTuple):
    """The exact ``strings`` a subpattern can match if known, otherwise a trigram ``query``."""

    strings: set[str] | None = None
    query: Query = MATCH_ALL

    def as_query(self) -> Query:
        if self.strings is None:
            return self.query
        return _any_of(
            _all_of(string[start : start + 3] for start in range(len(string) - 2))
            for string in sorted(self.strings)
        )


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    return _analyze_sequence(
        _parser.parse(pattern.pattern, pattern.flags), pattern.flags
    ).as_query()


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    required = tuple(subquery for subquery in subqueries if subquery != MATCH_ALL)
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(subqueries: Iterable[Query]) -> Query:
    alternatives = tuple(subqueries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _MatchInfo:
    subqueries, strings = [], {""}
    for opcode, argument in nodes:
        info = _analyze_node(opcode, argument, flags)
        if (
            info.strings is not None
            and len(strings) * len(info.strings) <= _MAX_EXACT_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in info.strings}
        else:
            subqueries += [_MatchInfo(strings).as_query(), info.query]
            strings = info.strings or {""}
    if not subqueries:
        return _MatchInfo(strings)
    return _MatchInfo(query=_all_of([*subqueries, _MatchInfo(strings).as_query()]))


def _analyze_node(opcode: object, argument, flags: int) -> _MatchInfo:
    if opcode is syntax.LITERAL:
        return _analyze_char_class([(opcode, argument)], flags)
    if opcode is syntax.IN:
        return _analyze_char_class(argument, flags)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return _MatchInfo({""})
    if opcode is syntax.SUBPATTERN:
        _, added_flags, removed_flags, nodes = argument
        inherited_flags = (
            flags & ~removed_flags & ~(re.ASCII if added_flags & re.UNICODE else 0)
        )
        return _analyze_sequence(nodes, inherited_flags | added_flags)
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(nodes, flags) for nodes in argument[1]]
        if all(branch.strings is not None for branch in branches):
            return _MatchInfo(set().union(*(branch.strings for branch in branches)))
        return _MatchInfo(query=_any_of(branch.as_query() for branch in branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, nodes = argument
        body_info = _analyze_sequence(nodes, flags)
        if max_repeats == 1 and body_info.strings is not None:
            return _MatchInfo(
                body_info.strings if min_repeats else body_info.strings | {""}
            )
        return _MatchInfo(query=body_info.as_query() if min_repeats else MATCH_ALL)
    return _MatchInfo()


def _analyze_char_class(members: Iterable[tuple], flags: int) -> _MatchInfo:
    code_points = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _MatchInfo()
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        if high > 0x7F:
            return _MatchInfo()
        code_points.update(range(low, high + 1))
    strings = {chr(code_point).lower() for code_point in code_points}
    # With Unicode case-insensitive matching, these letters also match non-ASCII characters.
    if flags & re.IGNORECASE and not flags & re.ASCII and strings & set("iks"):
        return _MatchInfo()
    return _MatchInfo(strings)
