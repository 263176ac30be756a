"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008) using Spark SQL functions.

Stop words are frequent in prose and rare in menus and tables, so they serve as anchors. A spot
signature is an anchor plus the chain of content words that follows it, and a fingerprint is the set
of a text's signatures.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from callweave.functions.values import bind
from callweave.workspace import written

# Articles, forms of "to be" and the most common prepositions and conjunctions.
STOP_WORDS = {
    "en": "a an and are as be by for from in is it of on that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pour que qui sur un une",
    "es": "con de del el en es la las los para por que se un una y",
}
ANCHORS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)

MIN_SIMILARITY = 0.1


def spot_signatures(
    text: Column, anchors: Sequence[str] = ANCHORS, chain_length: int = 2
) -> Column:
    """Return the sorted, distinct 64-bit hashes of a text's spot signatures (always at least one).

    Words are lowercased runs of letters and digits. Chains skip subsequent anchors and may be
    truncated at the end of the text. If a text has no anchors, every word starts a chain. If it has
    no words, the whole text is hashed as one signature. Null is treated as an empty string.
    """
    text = coalesce(text.cast("string"), lit(""))
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)

    def hash_chain(anchor: Column, content: Column, start: Column) -> Column:
        return xxhash64(
            anchor, *[get(content, start + step) for step in range(chain_length)]
        )

    def build_signatures(words: Column, anchor_positions: Column) -> Column:
        # The k-th anchor, at position p, has p - k content words before it.
        anchored = bind(
            F.filter(words, lambda word: ~word.isin(*anchors)),
            lambda content: transform(
                anchor_positions, lambda p, k: hash_chain(words[p], content, p - k)
            ),
        )
        unanchored = transform(words, lambda word, p: hash_chain(word, words, p + 1))
        signatures = when(F.size(anchor_positions) > 0, anchored).when(
            F.size(words) > 0, unanchored
        )
        return signatures.otherwise(array(xxhash64(text)))

    def find_anchors(words: Column) -> Column:
        positions = transform(
            words, lambda word, p: when(word.isin(*anchors), p).otherwise(-1)
        )
        return array_remove(positions, -1)

    signatures = bind(
        words,
        lambda words: bind(
            find_anchors(words), lambda positions: build_signatures(words, positions)
        ),
    )
    return sort_array(array_distinct(signatures))


def length_partition(size: Column, min_likeness: float = MIN_SIMILARITY) -> Column:
    """Map a set size to a partition, so that similar sets fall in the same or adjacent ones."""
    return floor(F.log(size) / (1e-9 - log(min_likeness)))


def likeness(
    left: Column, right: Column, min_likeness: float = MIN_SIMILARITY
) -> Column:
    """Return the Jaccard similarity of two signature columns, or 0 if below ``min_likeness``.

    The intersection is computed only for pairs that pass the partition and size-ratio filters.
    """
    if not 0 < min_likeness <= 1:
        raise ValueError("min_likeness must be above 0 and at most 1.")
    sizes = F.size(left), F.size(right)
    partitions = [length_partition(size, min_likeness) for size in sizes]
    is_adjacent = F.abs(partitions[0] - partitions[1]) <= 1
    passes_size_filter = least(*sizes) / greatest(*sizes) >= min_likeness

    def compute_jaccard(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return when(similarity >= min_likeness, similarity).otherwise(0.0)

    score = bind(F.size(array_intersect(left, right)), compute_jaccard)
    return when(is_adjacent & passes_size_filter, score).otherwise(0.0)


def serialize_fingerprint(signatures: Column) -> Column:
    """Serialize a fingerprint as comma-separated hexadecimal signatures."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), ",")


def compare_texts(
    documents: DataFrame,
    compare_cols: Sequence[str] = (),
    passthrough_cols: Sequence[str] = ("doc_id",),
    min_likeness: float = MIN_SIMILARITY,
) -> DataFrame:
    """Fingerprint ``text`` and ``compare_cols``, and compare ``text`` with each of those columns.

    Returns ``passthrough_cols``, ``fingerprint``, and for each compared column
    ``<name>_fingerprint`` and its similarity as ``near_<name>``. Identical texts, including null
    and empty ones, have identical fingerprints and similarity 1. Long texts are not truncated.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    no rows. No shuffle is required.
    """
    fingerprints = documents.select(
        struct(*passthrough_cols).alias("carried"),
        spot_signatures(col("text")).alias("own"),
        *[spot_signatures(col(name)).alias(f"of_{name}") for name in compare_cols],
    )
    return fingerprints.select(
        "carried.*",
        serialize_fingerprint(col("own")).alias("fingerprint"),
        *[
            serialize_fingerprint(col(f"of_{name}")).alias(f"{name}_fingerprint")
            for name in compare_cols
        ],
        *[
            likeness(col("own"), col(f"of_{name}"), min_likeness).alias(f"near_{name}")
            for name in compare_cols
        ],
    )


def find_matches(
    queries: DataFrame, documents: DataFrame, min_likeness: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``n_matches`` and the best ``match_id`` and ``likeness`` per query row.

    Distinct document fingerprints are indexed by length partition and their rarest signatures. The
    indexed prefix is long enough to overlap any set that meets ``min_likeness``. Each query probes
    its own and both adjacent partitions, so there are no false negatives. Ties are broken by the
    smallest id, and ``match_id`` is null if nothing matches. Edge cases such as nulls and
    duplicates are handled as in ``compare_texts``.
    """
    query_signatures = written(_compute_signatures(queries))
    doc_signatures = _compute_signatures(documents)
    doc_sets = written(
        doc_signatures.groupBy("digest").agg(
            first("spots").alias("spots"),
            F.min("doc_id").alias("match_id"),
            count("*").alias("copies"),
        )
    )
    query_sets = query_signatures.dropDuplicates(["digest"]).selectExpr(
        "digest AS query", "spots AS wanted"
    )
    partition = length_partition(F.size("wanted"), min_likeness)
    probes = query_sets.withColumn(
        "partition", explode(sequence(partition - 1, partition + 1))
    )
    probes = probes.select("query", "partition", explode("wanted").alias("spot"))
    candidates = probes.join(
        _build_pruned_index(doc_sets, min_likeness), ["partition", "spot"]
    )
    sort_key = struct(-col("likeness"), isnull("match_id"), "match_id")
    matches = (
        candidates.select("query", "digest")
        .distinct()
        .join(query_sets, "query")
        .join(doc_sets, "digest")
        .withColumn("likeness", likeness(col("wanted"), col("spots"), min_likeness))
        .filter("likeness > 0")
        .groupBy(col("query").alias("digest"))
        .agg(
            F.sum("copies").alias("n_matches"),
            F.min(sort_key)["match_id"].alias("match_id"),
            F.max("likeness").alias("likeness"),
        )
    )
    results = query_signatures.select("doc_id", "digest").join(
        written(matches), "digest", "left"
    )
    return results.drop("digest").fillna(0, ["n_matches", "likeness"])


def _compute_signatures(documents: DataFrame) -> DataFrame:
    fingerprints = documents.select(
        "doc_id", spot_signatures(col("text")).alias("spots")
    )
    return fingerprints.withColumn(
        "digest", sha2(serialize_fingerprint(col("spots")), 256)
    )


def _build_pruned_index(doc_sets: DataFrame, min_likeness: float) -> DataFrame:
    postings = doc_sets.select("digest", explode("spots").alias("spot"))
    frequencies = written(postings.groupBy("spot").count())
    rarest_first = sort_array(collect_list(struct("count", "spot")))["spot"]
    ranked = (
        postings.join(frequencies, "spot")
        .groupBy("digest")
        .agg(rarest_first.alias("spots"))
    )
    size = F.size("spots")
    return written(
        ranked.select(
            "digest",
            length_partition(size, min_likeness).alias("partition"),
            explode(F.slice("spots", 1, size - floor(size * min_likeness) + 1)).alias(
                "spot"
            ),
        )
    )
