"""License detection by matching digests of canonicalized text.

Documents and known licenses are canonicalized the same way, following the SPDX matching guidelines,
then joined on their digests. A license is often only part of a document, so each paragraph and line
is looked up in addition to the full text. Partial lines are never matched.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from callweave.llm.corpus import broadcast_if_small, row_key
from callweave.llm.known_licenses import iter_license_texts
from callweave.operators.skew import repeat_rows
from callweave.workspace import written

# Variant spellings that do not affect license matching, mapped to their canonical forms.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_PREFIX_PATTERN = r"(?dm)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[<\[])|©|\(c\) *+\d{4}).*+"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"


def license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in license texts as a DataFrame with ``license`` and ``text`` columns."""
    spdx_ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license": spdx_ids, "text": texts}))


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, the text's ``canonical_sha256``, ``licenses`` and ``matches`` per row.

    Each match has a ``scope`` (``text``, ``paragraph`` or ``line``), a zero-based index within that
    scope (``number``) and a ``license``. Matches are reported at the widest scope they fully cover.
    Both arrays are sorted, and text shared by several licenses matches all of them.

    Null or blank texts get the digest of the empty string and match nothing; null or blank
    catalogue entries are ignored. Long texts are not truncated. Duplicate rows and null IDs are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    catalogue = (
        license_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    license_digests_df = written(
        catalogue.select(
            "license",
            _join_canonical_lines(_canonicalize_lines(col("text"))).alias("wording"),
        )
        .filter("wording <> '' AND license IS NOT NULL")
        .groupBy(sha2("wording", 256).alias("digest"))
        .agg(sort_array(collect_set("license")).alias("licenses"))
        .select("digest", posexplode("licenses").alias("namesake", "license"))
    )
    is_full_text = col("scope") == "text"
    is_match = isnotnull("license")
    matches = collect_set(when(is_match, struct("scope", "number", "license")))
    results_df = written(
        _hash_segments(documents)
        .join(broadcast_if_small(license_digests_df), "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("row_key")
        .agg(
            count_if(is_full_text & expr("coalesce(namesake, 0) = 0")).alias("repeats"),
            any_value(when(is_full_text, col("digest")), True).alias(
                "canonical_sha256"
            ),
            sort_array(collect_set("license")).alias("licenses"),
            sort_array(matches).alias("matches"),
        )
        .selectExpr(
            "row_key.id AS doc_id", "canonical_sha256", "licenses", "matches", "repeats"
        )
    )
    duplicates_df = results_df.filter("repeats > 1")
    expanded_df = repeat_rows(
        duplicates_df, "repeats", duplicates_df.agg(F.sum("repeats")).first()[0] or 0
    )
    return results_df.filter("repeats = 1").drop("repeats").unionByName(expanded_df)


def _canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling; strip copyright lines, list markers, spaces and punctuation."""
    lowercased = lower(coalesce(text.cast("string"), lit("")))
    text = regexp_replace(
        lowercased,
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines into a single string.

    "All rights reserved" directly before a license is part of the copyright notice and is removed.
    """
    joined = replace(lines, lit("\n"), lit(""))
    return regexp_replace(
        joined, r"allrightsreserved(?=redistribution|permission|licensed)", ""
    )


def _hash_segments(documents: DataFrame) -> DataFrame:
    """Hash each text, paragraph and line, skipping segments that span their entire parent."""

    def enumerate_segments(scope: str, texts: Column) -> Column:
        return transform(
            texts,
            lambda text, index: struct(
                lit(scope).alias("scope"), index.alias("number"), text.alias("wording")
            ),
        )

    def is_in_multiline_paragraph(line: Column) -> Column:
        neighbor_nonempty = [
            get("lines", line["number"] + offset) != "" for offset in (-1, 1)
        ]
        return (line["wording"] != "") & (neighbor_nonempty[0] | neighbor_nonempty[1])

    canonical_df = documents.select(
        row_key(), _canonicalize_lines(col("text")).alias("canonical")
    )
    paragraphs = array_remove(
        transform(split("canonical", r"\n\n++"), _join_canonical_lines), ""
    )
    split_df = canonical_df.select(
        "row_key",
        _join_canonical_lines(col("canonical")).alias("whole"),
        paragraphs.alias("paragraphs"),
        split("canonical", "\n").alias("lines"),
    )
    segments = concat(
        enumerate_segments("text", array("whole")),
        F.filter(
            enumerate_segments("paragraph", col("paragraphs")),
            lambda _: size("paragraphs") > 1,
        ),
        F.filter(enumerate_segments("line", col("lines")), is_in_multiline_paragraph),
    )
    exploded_df = split_df.select("row_key", inline(segments))
    return exploded_df.select(
        "row_key", "scope", "number", sha2("wording", 256).alias("digest")
    )
