"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Cluster sets that share one of their rarest part keys into candidate groups (``neighbourhood``).
   Similar pairs never span groups, and most sets belong to no group.
3. Sort each group by set size and split it into blocks. Each pair of blocks with compatible size
   ranges forms a tile, which is self-joined using a signature tree.
4. Emit a representative (``leader``) and a link count per set from each tile, never the pairs, then
   compute connected components over the representatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
)

from callweave.llm.corpus import (
    ROW_KEY_DDL,
    broadcast_if_small,
    row_key,
    map_text_chunks,
    with_running_total,
)
from callweave.llm.shingle_sets import ShingleSets
from callweave.llm.signature_tree import SignatureTree
from callweave.operators.components import find_connected_components, union_components
from callweave.workspace import written

# Approximate number of shingles per block. Each task holds two blocks in memory at a time.
BLOCK_SHINGLES = 500_000

# Minimum weight of a set within a block, which bounds the number of set pairs per tile.
_MIN_LOAD = 128


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document row.

    Text is split on whitespace, with A-Z lowercased, and converted to a set of ``width``-word
    shingles; a shorter text yields one shingle. Shingles are compared by 64-bit hash. Two rows are
    linked if their Jaccard similarity is at least ``min_percent`` percent (inclusive).
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` is the
    number of other rows directly linked to the row.

    Null or blank texts have no links. Duplicate rows are preserved and linked to each other. A row
    with a null ``doc_id`` is linked normally but is ignored when choosing ``component_id``. Other
    columns are ignored, and empty input produces no rows.
    """
    components = _assign_components(documents, width, min_percent, block_shingles)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component of ``jaccard_components``.

    Rows without words are always kept. Other rows with the same id and text are deduplicated. All
    columns pass through unchanged, regardless of their names.
    """
    linked = written(
        _assign_components(documents, width, min_percent).filter("n_links > 0")
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    canonical_keys = linked.groupBy("component").agg(
        F.min(sort_key)["row_key"].alias("row_key")
    )
    keep_flags = written(
        linked.groupBy("row_key")
        .agg(count("*").alias("repeats"))
        .join(canonical_keys, "row_key", "left")
        .selectExpr("row_key", "repeats", "component IS NOT NULL AS stays")
    )
    rows = documents.select(struct("*").alias("row"), row_key())
    rows = rows.join(broadcast_if_small(keep_flags), "row_key", "left")
    deduplicated = rows.filter("stays IS NULL OR stays AND repeats = 1")
    if not keep_flags.filter("stays AND repeats > 1").isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.filter("stays AND repeats > 1").dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    documents: DataFrame,
    width: int,
    min_percent: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")

    def compute_set_metadata(chunk: pa.Table) -> dict:
        sets = ShingleSets(chunk["text"], width)
        metadata = {
            "set_id": sets.ids(),
            "digest": sets.digests(),
            "n_shingles": sets.sizes,
        }
        return {"row_key": chunk["row_key"], **metadata}

    schema = f"{ROW_KEY_DDL}, set_id BIGINT, digest STRING, n_shingles BIGINT"
    rows = written(
        map_text_chunks(documents, compute_set_metadata, schema, [row_key()])
    )
    distinct_sets = written(
        rows.filter("n_shingles > 0")
        .groupBy("set_id", "digest", "n_shingles")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    candidates = written(
        distinct_sets.join(
            _find_candidate_groups(documents, width, min_percent), "set_id"
        )
    )
    tiles = _assign_tiles(candidates, min_percent, block_shingles).join(
        _recompute_shingles(candidates, documents, width), "digest"
    )
    components = _resolve_components(distinct_sets, _join_tiles(tiles, min_percent))
    return rows.join(components, "digest", "left").select(
        col("row_key.id").alias("doc_id"),
        "n_shingles",
        coalesce("component_id", "row_key.id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component",
        "row_key",
    )


def _find_candidate_groups(
    documents: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the candidate group (``neighbourhood``) of each ``set_id`` that may have a match."""
    keys = map_text_chunks(
        documents,
        lambda chunk: ShingleSets(chunk["text"], width).part_keys(min_percent),
        "key BIGINT, set_id BIGINT, size_class INT, spare INT",
        carry=(),
    )
    shared_keys = written(keys.groupBy("key").count().filter("count > 1"))
    most_frequent_first = sort_array(collect_set(struct("count", "key")), asc=False)
    rarest_keys = written(
        keys.join(shared_keys, "key")
        .groupBy("set_id", "size_class", "spare")
        .agg(most_frequent_first["key"].alias("keys"))
        .select(
            "set_id", explode(expr("slice(keys, spare + 1, size(keys))")).alias("key")
        )
    )
    min_set_ids = written(rarest_keys.groupBy("key").agg(F.min("set_id").alias("low")))
    edges = (
        rarest_keys.join(min_set_ids, "key")
        .selectExpr("low", "set_id AS high")
        .filter("low <> high")
    )
    edges = written(edges.distinct())
    components = find_connected_components(_get_edge_nodes(edges), edges)
    return components.selectExpr("node AS set_id", "component AS neighbourhood")


def _get_edge_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("low", "high")).alias("node")).distinct()


def _assign_tiles(
    candidates: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Return one row per candidate and containing tile (a ``left``, ``right`` block pair)."""
    metadata = candidates.select("neighbourhood", "digest", "n_shingles", "copies")
    metadata = metadata.withColumn("load", greatest("n_shingles", lit(_MIN_LOAD)))
    order_cols = ["n_shingles", "digest"]
    running_totals = with_running_total(
        metadata, "filled", "load", order_cols, ["neighbourhood"]
    )
    block_assignments = written(
        running_totals.withColumn("block", expr(f"(filled - 1) div {block_shingles}"))
    )
    blocks = block_assignments.groupBy("neighbourhood", "block").agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
    )
    tiles = (
        blocks.selectExpr("neighbourhood", "block AS left", "largest")
        .join(
            blocks.selectExpr("neighbourhood", "block AS right", "smallest"),
            "neighbourhood",
        )
        .filter(f"left <= right AND 100 * largest >= {min_percent} * smallest")
        .withColumn("block", explode(array_distinct(array("left", "right"))))
    )
    return block_assignments.join(tiles, ["neighbourhood", "block"]).select(
        "neighbourhood", "left", "right", "block", "digest", "n_shingles", "copies"
    )


def _recompute_shingles(
    candidates: DataFrame, documents: DataFrame, width: int
) -> DataFrame:
    """Recompute ``shingles`` for each candidate ``digest`` from one representative document."""

    def compute_shingles(chunk: pa.Table) -> dict:
        sets = ShingleSets(chunk["text"], width)
        return {"digest": sets.digests(), "shingles": sets.as_lists()}

    candidate_keys = broadcast_if_small(candidates.select("row_key"))
    texts = documents.select("text", row_key()).join(
        candidate_keys, "row_key", "left_semi"
    )
    sets = map_text_chunks(
        texts, compute_shingles, "digest STRING, shingles ARRAY<BIGINT>", carry=()
    )
    return sets.dropDuplicates(["digest"])


def _join_tiles(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Run the similarity join within each tile and aggregate the results per linked set.

    ``links`` counts linked rows from other sets, and ``leaders`` holds the set's representatives
    across tiles.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n_shingles", "ascending"), ("digest", "ascending")])
        shingles = tile["shingles"].combine_chunks()
        block_ids = tile["block"].to_numpy()
        row_counts = tile["copies"].to_numpy()
        left_end = np.count_nonzero(block_ids == tile["left"][0].as_py())
        right_start = np.count_nonzero(block_ids < tile["right"][0].as_py())
        tree = SignatureTree(
            shingles.values.to_numpy(), shingles.offsets.to_numpy().astype(int)
        )
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right in tree.similar_pairs(min_percent, left_end, right_start):
            roots = union_components(roots, left, right)
            np.add.at(link_counts, left, row_counts[right])
            np.add.at(link_counts, right, row_counts[left])
        digests = tile["digest"]
        result = pa.table(
            {"digest": digests, "leader": digests.take(roots), "links": link_counts}
        )
        return result.filter(link_counts > 0)

    return written(
        tiles.groupBy("neighbourhood", "left", "right")
        .applyInArrow(join_tile, "digest STRING, leader STRING, links BIGINT")
        .groupBy("digest")
        .agg(F.sum("links").alias("links"), collect_set("leader").alias("leaders"))
    )


def _resolve_components(distinct_sets: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Return the component and per-row link count of each set that has a link or a duplicate."""
    linked_sets = tile_results.withColumn("node", array_min("leaders"))
    edges = linked_sets.select(
        col("node").alias("low"), explode("leaders").alias("high")
    )
    edges = written(edges.filter("low <> high").distinct())
    linked_sets = linked_sets.join(
        written(find_connected_components(_get_edge_nodes(edges), edges)),
        "node",
        "left",
    )
    members = written(
        distinct_sets.join(linked_sets, "digest", "left")
        .select(
            "digest",
            "first_id",
            coalesce("component", "node", "digest").alias("component"),
            expr("coalesce(links, 0) + copies - 1 AS n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = written(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return written(members.join(component_ids, "component").drop("first_id"))
