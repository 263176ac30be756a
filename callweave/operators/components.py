"""Connected components of a graph stored as an edge list.

Uses randomized contraction (after Boegeholz, Brand and Todor, ICDE 2020). Each iteration merges
every node with some of its neighbours and relabels the edges, until no edges remain. The graph
shrinks by a constant fraction per iteration, so even a long chain converges in O(log n)
iterations. No step requires all edges of a node to be in the same partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from callweave.operators.skew import ROWS_PER_SLICE, lookup_join
from callweave.workspace import checkpoint, written

# Maximum number of edges that a task holds in memory at once.
LINKS_PER_CHUNK = 200_000


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with the ID of its connected ``component``.

    ``edges`` has the columns ``low`` and ``high``, both strings or both integers. It is scanned
    several times, so it should be cheap to read.
    """
    mappings = []
    for iteration in count():
        edge_count = edges.count()
        if not edge_count:
            break
        mapping = checkpoint(
            _merge_neighbours(edges, edge_count, iteration, chunk_size)
        )
        mappings.append(mapping)
        low_relabelled = _relabel_nodes(edges, "low", mapping, edge_count)
        edges = written(
            _relabel_nodes(low_relabelled, "high", mapping, edge_count)
            .filter("low <> high")
            .selectExpr("least(low, high) AS low", "greatest(low, high) AS high")
            .distinct()
        )
    if not mappings:
        return nodes.selectExpr("node", "node AS component")
    # Compose the mappings in reverse order, starting with the last and smallest.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = _relabel_nodes(
            mapping, "component", final_mapping, mapping.count()
        )
    return nodes.join(final_mapping, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component"
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, row_count: int
) -> DataFrame:
    """Replace node IDs in ``column`` with their component IDs, leaving unmapped nodes unchanged."""
    labels = mapping.selectExpr(f"node AS {column}", "component AS new_name")
    if row_count > ROWS_PER_SLICE:
        joined_df = lookup_join(df, labels, [column])
    else:
        joined_df = df.join(labels, column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")


def _merge_neighbours(
    edges: DataFrame, edge_count: int, iteration: int, chunk_size: int
) -> DataFrame:
    """Map each node in ``edges`` to the minimum-rank node reachable within any single chunk.

    Ranks are hashes salted with the iteration number, so a worst-case node ordering does not
    persist across iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_size):
            yield from _merge_chunk(chunk).to_batches(max_chunksize=1 << 16)

    # Fuller chunks merge more nodes at once, which reduces the number of iterations.
    ranked_edges = edges.repartition(ceil(edge_count / chunk_size)).select(
        "low",
        "high",
        xxhash64("low", lit(iteration)).alias("low_rank"),
        xxhash64("high", lit(iteration)).alias("high_rank"),
    )
    node_type = edges.schema["low"].dataType.simpleString()
    return (
        ranked_edges.mapInArrow(
            contract_partition, f"node {node_type}, leader {node_type}, rank BIGINT"
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("component"))
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and len(buffer):
        yield buffer


def _merge_chunk(edges: pa.Table) -> pa.Table:
    """Map each node to the minimum-rank node of its connected component within the chunk."""
    endpoints = [edges.select([side, f"{side}_rank"]) for side in ("low", "high")]
    nodes = pa.concat_tables(
        table.rename_columns(["node", "rank"]) for table in endpoints
    )
    nodes = (
        nodes.group_by(["node", "rank"], use_threads=False)
        .aggregate([])
        .sort_by("rank")
    )
    low, high = (
        pc.index_in(edges[side], nodes["node"]).to_numpy() for side in ("low", "high")
    )
    roots = nodes.take(union_components(np.arange(len(nodes)), low, high))
    return pa.table(
        {"node": nodes["node"], "leader": roots["node"], "rank": roots["rank"]}
    )


def union_components(
    parent: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Apply edges to a copy of a union-find array, where ``parent[i]`` is the minimum of i's set."""
    parent = parent.copy()
    while (is_disjoint := parent[low] != parent[high]).any():
        low = parent[low[is_disjoint]]
        high = parent[high[is_disjoint]]
        np.minimum.at(parent, np.maximum(low, high), np.minimum(low, high))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
