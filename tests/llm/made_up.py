"""Synthetic languages and documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka ri sko vel thu mik orn bja".split(),
    "south": "la mo ñe qui ros ado tí za".split(),
    "east": "жа ми ро ус ток нел вы да".split(),
}

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """row row_key count key size start end score stays repeats document digest weight
    held_out tokens label toxic block shard n_words component own carried offset license""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "12 34",
    "one",
    "One  two",
    "İstanbul ÉCOLE Straße",
    "no break space and\x00nul \x1c sep",
    "😀 😀😀 é",
]


def prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate ``n_words`` random words in the given synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, "another text under a used id"), (None, rows[2][1])]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a DataFrame from ``rows`` with a dummy column for each name in ``CLASHING_NAMES``."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def to_multiset(rows: Iterable) -> list[str]:
    """Return sorted row representations for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
