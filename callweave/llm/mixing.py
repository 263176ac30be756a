"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
its source's cumulative word count divided by the source's target. Selecting documents in order of
finish time maintains the target proportions throughout the mixture.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from callweave.llm.corpus import (
    broadcast_if_small,
    null_safe_join,
    map_text_chunks,
    with_running_total,
)
from callweave.llm.words import WordBatch
from callweave.workspace import written

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_DOCUMENT_KEY_COLUMNS = ["doc_id", "source"]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(default))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.selectExpr("*", "source IS NULL AS unnamed", "1 AS one")
        ranked_df = with_running_total(flagged_df, "rank", "one", ["unnamed", "source"])
        weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns, lit(list(weights))[weight_idx].alias("weight")
        )

    return assign_weights


class DataMixture:
    """A mixture weighted by ``source``, with a budget of ``budget_share`` times the input's words.

    Each document is sampled at most ``max_passes`` times. Any resulting shortfall in a source is
    redistributed to the others by weight. The mixture is deterministic given the rows and ``seed``.

    Words are split on whitespace. Null or blank texts have size 0 and are never sampled, and long
    texts are not truncated. Null is treated as its own source. Rows with the same ``doc_id`` and
    source, including nulls, are sampled together. Ties are broken by source, then ID. Other columns
    do not affect sampling, and empty input returns no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        weighting: Weighting,
        budget_share: float = 1.0,
        max_passes: int = 2,
        seed: int = 0,
    ):
        self._documents = documents
        self._sizes = written(_sizes(documents))
        sources_df = written(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
        self.targets = _targets(written(weighting(sources_df)), budget, max_passes)
        self.schedule = written(
            _build_schedule(self._sizes, self.targets, budget, max_passes, seed)
        )
        self._takes = self.schedule.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            count("*").alias("repeats"), F.min("offset").alias("first_offset")
        )

    def report(self) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, and words sampled (``taken``)."""
        joined_df = null_safe_join(self._sizes, self.targets, ["source"])
        return null_safe_join(
            joined_df, self._takes, _DOCUMENT_KEY_COLUMNS, "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(repeats, 0) AS taken",
            "source",
            "first_offset",
        )

    def documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled. See ``schedule`` for the order."""
        join_key = expr(
            "struct(CAST(doc_id AS BIGINT), xxhash64(string(source))) AS document"
        )
        repeats_df = broadcast_if_small(
            written(self._takes.select(join_key, "repeats"))
        )
        joined_df = self._documents.select(struct("*").alias("row"), join_key).join(
            repeats_df, "document"
        )
        return joined_df.select("row", explode(sequence(lit(1), "repeats"))).select(
            "row.*"
        )


def _sizes(documents: DataFrame) -> DataFrame:
    def count_words(chunk: pa.Table) -> dict:
        word_counts = WordBatch(chunk["text"]).counts
        return {
            "doc_id": chunk["doc_id"],
            "source": chunk["source"],
            "size": word_counts,
        }

    passthrough_cols = ["doc_id", col("source").cast("string")]
    return map_text_chunks(
        documents,
        count_words,
        "doc_id BIGINT, source STRING, size BIGINT",
        passthrough_cols,
    )


def _targets(sources_df: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at its capacity."""
    capacity = col("source_size") * float(max_passes)
    fill_level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * fill_level < capacity
        num_uncapped, uncapped_weight, capped_words = sources_df.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, col("weight"))),
            F.sum(when(~is_uncapped, capacity)),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources_df.withColumn(
                "target", least(col("weight") * fill_level, capacity)
            )
        fill_level = max(fill_level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _build_schedule(
    sizes_df: DataFrame,
    targets_df: DataFrame,
    budget: float,
    max_passes: int,
    seed: int,
) -> DataFrame:
    """Return one row per sampled document and pass, with its ``finish`` time and ``offset``."""
    queues_df = written(
        sizes_df.filter("size > 0")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("size").alias("size"))
        .withColumn("pass_no", explode(sequence(lit(1), lit(max_passes))))
        .withColumn("place", xxhash64("doc_id", "pass_no", lit(seed)))
    )
    source_cumulative_df = with_running_total(
        queues_df, "offered", "size", ["pass_no", "place", "doc_id"], ["source"]
    )
    finish_times_df = written(
        null_safe_join(
            source_cumulative_df, targets_df.filter("target > 0"), ["source"]
        ).selectExpr(
            *_DOCUMENT_KEY_COLUMNS, "pass_no", "size", "offered / target AS finish"
        )
    )
    mixed_df = with_running_total(
        finish_times_df, "mixed", "size", ["finish", "source", "doc_id"]
    )
    schedule_df = mixed_df.selectExpr(
        *finish_times_df.columns, "mixed - size AS offset"
    )
    return schedule_df.filter(col("offset") < budget)
