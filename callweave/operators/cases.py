"""Grouping claim and policy numbers into cases by their co-occurrence in calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count_if, explode

from callweave.functions.identifiers import (
    extract_distinct_identifiers,
    identifier_kind,
)
from callweave.operators.components import LINKS_PER_CHUNK, find_connected_components
from callweave.operators.projection import with_pushdown_barrier
from callweave.operators.skew import lookup_join
from callweave.workspace import checkpoint


def link_cases(calls: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK) -> DataFrame:
    """Return each mentioned identifier with its case ID and the case's claim and policy counts.

    A case is a connected component of identifiers, and its ID is the smallest of them.
    """
    # Linking each identifier to the call's smallest gives the same components as linking all pairs.
    call_identifiers = with_pushdown_barrier(
        calls.select(extract_distinct_identifiers(col("conversation")).alias("all"))
    )
    edges = checkpoint(
        call_identifiers.select(array_min("all").alias("low"), "all")
        .select("low", explode("all").alias("high"))
        .distinct()
    )
    nodes = edges.select(col("high").alias("node")).distinct()
    node_components = checkpoint(
        find_connected_components(nodes, edges.filter("low <> high"), links_per_chunk)
    )
    is_claim = identifier_kind(col("node")) == "claim"
    cases = node_components.groupBy("component").agg(
        F.min("node").alias("case_id"),
        count_if(is_claim).alias("case_claims"),
        count_if(~is_claim).alias("case_policies"),
    )
    nodes_with_cases = lookup_join(node_components, cases, ["component"])
    return nodes_with_cases.drop("component").withColumnRenamed("node", "identifier")
