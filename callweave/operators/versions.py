"""Call deduplication, latest-version selection and multiset comparison of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, struct, when

from callweave.functions.values import digest
from callweave.operators.skew import KeySet, repeat_rows
from callweave.workspace import checkpoint

# Order versions by landing time. The other columns break ties, so input order never matters.
VERSION_ORDER = (
    "landed_at",
    "conversation",
    "presigned_url_path",
    "datetime",
    "duration",
)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_row")
    )
    return latest.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def get_latest_versions(raw_calls: DataFrame) -> DataFrame:
    """Return the latest row for each non-null ``audiofile``."""
    return get_latest_by_key(
        raw_calls.filter("audiofile IS NOT NULL"), ["audiofile"], VERSION_ORDER
    )


def get_latest_values(raw_calls: DataFrame, column: str) -> DataFrame:
    """Return ``audiofile`` and one narrow ``column`` from each recording's latest row.

    To avoid shuffling every transcript, transcripts are compared only for recordings whose latest
    deliveries have conflicting values in that column.
    """
    keyed_calls = raw_calls.filter("audiofile IS NOT NULL")
    value = struct(column)
    deliveries = keyed_calls.groupBy("audiofile", "landed_at").agg(
        F.max(column).alias(column), (F.min(value) != F.max(value)).alias("is_tied")
    )
    latest = checkpoint(get_latest_by_key(deliveries, ["audiofile"], ["landed_at"]))
    unambiguous = latest.filter("NOT is_tied").select("audiofile", column)
    tied_keys = KeySet(latest.filter("is_tied").select("audiofile"))
    if not tied_keys.count:
        return unambiguous
    resolved_ties = get_latest_versions(tied_keys.matching(keyed_calls, "audiofile"))
    return unambiguous.unionByName(resolved_ties.select("audiofile", column))


def get_latest_transcripts(raw_calls: DataFrame) -> DataFrame:
    """Return each recording's latest row, provided it has a transcript."""
    return get_latest_versions(raw_calls).filter("conversation IS NOT NULL")


def count_deliveries(raw_calls: DataFrame) -> DataFrame:
    """Count deliveries and distinct transcripts for each non-null ``audiofile``."""
    transcript_digest = when(isnotnull("conversation"), digest("conversation"))
    return (
        raw_calls.filter("audiofile IS NOT NULL")
        .select("audiofile", transcript_digest.alias("transcript"))
        .groupBy("audiofile")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("transcript").alias("transcripts"),
        )
    )


def get_latest_label(reviews: DataFrame, label: str) -> DataFrame:
    """Return each call's latest non-null ``label`` with its ``audiofile`` and ``review_id``."""
    labelled = reviews.filter(f"audiofile IS NOT NULL AND {label} IS NOT NULL")
    return get_latest_by_key(
        labelled.select("audiofile", "review_id", label), ["audiofile"], ["review_id"]
    )


def find_missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``source`` rows missing from ``target``, with ``EXCEPT ALL`` semantics.

    A row that occurs n times in the source and m times in the target is returned max(n - m, 0)
    times. Rows are compared by ``row_digest`` only. Target transcripts are never read, and when few
    rows are missing, only their transcripts are shuffled.
    """
    missing_counts = checkpoint(
        source.selectExpr("row_digest", "1 AS copies")
        .union(target.selectExpr("row_digest", "-1"))
        .groupBy("row_digest")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    digests = KeySet(missing_counts.select("row_digest"))
    if not digests.count:
        return source.limit(0)
    candidates = digests.matching(source, "row_digest") if digests.is_small else source
    deduplicated = candidates.dropDuplicates(["row_digest"])
    total_copies = missing_counts.select(F.sum("copies")).first()[0]
    return repeat_rows(
        deduplicated.join(missing_counts, "row_digest"), "copies", total_copies
    )
