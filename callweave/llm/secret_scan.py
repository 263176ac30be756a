"""Credential scanning, using a trigram index to prefilter the documents for each rule.

The index is partitioned by document: each task builds an inverted index of its own chunk,
intersects the posting lists in a rule's query, and runs the rule only on the resulting candidates.
No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callweave.llm.arrays import lengths_to_bounds
from callweave.llm.corpus import map_text_chunks, to_strings, to_utf8_bytes
from callweave.llm.trigram_queries import AllOf, Query, build_trigram_query, trigrams_in


class SecretRule(NamedTuple):
    """A rule that flags ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.compiled().finditer(text):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials detected by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]{2,12} )?PRIVATE KEY(?: BLOCK)?-----"
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) per row.

    Offsets are in code points and ``end`` is exclusive. Each rule's matches are leftmost and
    non-overlapping, but matches from different rules may overlap. The array is sorted by start,
    then rule order. Null or empty texts produce an empty array, and long texts are not truncated.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    queries = [build_trigram_query(rule.compiled()) for rule in rules]
    trigrams = set().union(*map(trigrams_in, queries))

    def scan_chunk(chunk: pa.Table) -> dict:
        index = TrigramIndex(to_utf8_bytes(chunk["text"]), trigrams)
        texts = to_strings(chunk["text"])
        matches = [[] for _ in texts]
        for rule, query in zip(rules, queries):
            for row in index.candidates(query):
                matches[row] += [(rule.kind, *span) for span in rule.spans(texts[row])]
        secrets = [sorted(spans, key=lambda span: span[1]) for spans in matches]
        return {"doc_id": chunk["doc_id"], "secrets": secrets}

    schema = (
        "doc_id BIGINT, secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    return map_text_chunks(documents, scan_chunk, schema)


class TrigramIndex:
    """A case-insensitive inverted index from the given trigrams to sorted text indices."""

    def __init__(self, texts: Sequence[bytes], trigrams: Collection[str]):
        self._everything = np.arange(len(texts))
        data = b"".join(texts).lower()
        codes = np.ndarray(len(data), "<u4", data + bytes(4), strides=1) & 0xFFFFFF
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[_encode_trigram(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed.take(codes))
        bounds = lengths_to_bounds(list(map(len, texts)))
        rows = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + 3 <= bounds[rows + 1]
        self._postings = np.sort(
            (codes[positions].astype(np.int64) << 32 | rows)[in_bounds]
        )

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``."""
        if isinstance(query, str):
            start, end = np.searchsorted(
                self._postings, np.add(_encode_trigram(query), [0, 1]) << 32
            )
            return np.unique(self._postings[start:end] & 0xFFFFFFFF)
        posting_lists = map(self.candidates, query.parts)
        if isinstance(query, AllOf):
            return reduce(np.intersect1d, posting_lists, self._everything)
        return reduce(np.union1d, posting_lists)


def _encode_trigram(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "little")
