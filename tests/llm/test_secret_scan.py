"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from callweave.llm.jobs import find_secrets, read_table
from callweave.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    TrigramIndex,
    scan_secrets,
)
from callweave.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.made_up import to_multiset, table, with_edge_case_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FORMATTED_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "0" * 12,
    "stripe": "sk_live_" + "X" * 20,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Bearer " + "X" * 24,
    "url_password": "://user:madeup@",
}


def find_generic_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in GENERIC_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_generic_rules_match_full_scan(spark):
    rows = with_edge_case_rows(
        [
            "😀é PassWord = 'abcd1234' and apikey:1234567 and API_KEY\":\"" + "ab" * 16,
            "token=secret =abcdefghij, toKen=abcdefghij, ſecret=abcdefghij",
            "AKIA" + "X" * 11 + " AKIA" + "X" * 12 + " akia" + "X" * 12,
            "f" * 31 + " " + "f" * 32 + " " + "F" * 32,
            "padding " * 400_000 + "passwd:12345678",
            "pass",
            "word=12345678",
        ]
    )
    results = scan_secrets(table(spark, rows)).collect()
    actual = [(row.doc_id, list(map(tuple, row.secrets))) for row in results]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_generic_spans(text)) for doc_id, text in rows
    )


def test_detects_each_known_secret_format(spark):
    rows = [
        (doc_id, f"é {text} .")
        for doc_id, text in enumerate(FORMATTED_SECRETS.values())
    ]
    actual = [row.secrets for row in sorted(scan_secrets(table(spark, rows)).collect())]
    assert actual == [
        [(rule.kind, 2, 2 + len(FORMATTED_SECRETS[rule.kind]))] for rule in FORMAT_RULES
    ]


def test_job_matches_full_scan(spark, sample_dir):
    expected = []
    for doc_id, text in (
        read_table(spark, sample_dir).select("doc_id", "text").collect()
    ):
        spans = find_generic_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in GENERIC_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert to_multiset(find_secrets(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert scan_secrets(table(spark, [])).collect() == []


def test_only_rules_without_required_trigrams_need_full_scan():
    rules = GENERIC_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if build_trigram_query(rule.compiled()) == MATCH_ALL
    ] == ["hex"]
    query = build_trigram_query(re.compile("AKIA[A-Z0-9]+"))
    assert isinstance(query, AllOf) and query.parts == ("aki", "kia")
    index = TrigramIndex(
        [b"aki", b"a kia", b"an AKIA", b"", b"ak", b"ia kia"], trigrams_in(query)
    )
    assert index.candidates(query).tolist() == [2]


@pytest.mark.parametrize("seed", range(4))
def test_trigram_query_has_no_false_negatives(seed):
    rng = random.Random(seed)

    def generate_pattern(depth):
        if not depth:
            return rng.choice(
                ["a", "b", "K", "ab", "bka", "[ab]", "[^a]", ".", "é", r"\b"]
            )
        templates = ["{}{}"] * 4 + [
            "({}|{})",
            "({})?{}",
            "({}){{1,2}}{}",
            "(?i:{}){}",
            "(?!{}){}",
        ]
        return rng.choice(templates).format(
            generate_pattern(depth - 1), generate_pattern(depth - 1)
        )

    texts = ["".join(rng.choices("aaabbbkKKé ", k=14)) for _ in range(400)]
    for compiled in (
        re.compile(generate_pattern(rng.randint(1, 3))) for _ in range(150)
    ):
        query = build_trigram_query(compiled)
        index = TrigramIndex([text.encode() for text in texts], trigrams_in(query))
        matching_indices = {i for i, text in enumerate(texts) if compiled.search(text)}
        assert matching_indices <= set(index.candidates(query)), compiled
