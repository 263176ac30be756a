"""Persisted model completions: per-row inference, prompt caching and retries with validation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, to_json, when

from callweave.functions.json_values import is_json_object
from callweave.functions.values import digest
from callweave.operators.inference import REPLY_COLUMNS, ModelClient
from callweave.operators.skew import lookup_join
from callweave.sources.table import KeyedTable, Table
from callweave.workspace import checkpoint


def materialize_completions(
    df: DataFrame, prompt_col: str, client: ModelClient, model: str, path: str
) -> DataFrame:
    """Run inference and replace ``prompt_col`` with ``reply``, ``failed`` and ``error_text``.

    The result is written to ``path``, which must not exist yet, and read back so that downstream
    actions do not rerun inference.
    """
    passthrough_cols = [name for name in df.columns if name != prompt_col]
    responses = client.spread(df).withColumn(
        "_answer", client.complete(model, col(prompt_col))
    )
    completions = responses.select(
        *passthrough_cols,
        "_answer.reply",
        isnotnull("_answer.error_text").alias("failed"),
        "_answer.error_text",
    )
    completions.write.parquet(path)
    return df.sparkSession.read.schema(completions.schema).parquet(path)


class ReplyCache:
    """Persistent reply cache, keyed by model and prompt hash, that avoids duplicate requests."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = KeyedTable(
            spark,
            path,
            f"model STRING, prompt_digest BINARY, {REPLY_COLUMNS}",
            keys=["model", "prompt_digest"],
        )

    def complete(
        self, df: DataFrame, prompt_col: str, client: ModelClient, model: str
    ) -> DataFrame:
        """Add ``reply``, ``error_text`` and ``from_cache``, calling the model only on cache misses.

        Prompts that failed in an earlier run are retried.
        """
        keyed_df = df.withColumn("prompt_digest", digest(prompt_col))
        cached_digests = (
            self._read(model).filter("error_text IS NULL").select("prompt_digest")
        )
        misses = checkpoint(
            keyed_df.filter(isnotnull(prompt_col))
            .select("prompt_digest", prompt_col)
            .dropDuplicates(["prompt_digest"])
            .join(cached_digests, "prompt_digest", "left_anti")
        )
        updates = client.spread(misses).withColumn(
            "answer", client.complete(model, col(prompt_col))
        )
        revision = self._entries.upsert(
            updates.select(lit(model).alias("model"), "prompt_digest", "answer.*")
        )
        from_cache = coalesce(col("revision") < revision, lit(False))
        return lookup_join(keyed_df, self._read(model), ["prompt_digest"]).select(
            *df.columns, "reply", "error_text", from_cache.alias("from_cache")
        )

    def _read(self, model: str) -> DataFrame:
        return self._entries.read().filter(col("model") == model).drop("model")


def ask_until_valid(
    calls: DataFrame,
    request_fn: Callable[[DataFrame, int], DataFrame],
    quarantine: Table,
    is_valid: Callable[[Column], Column] = is_json_object,
    max_attempts: int = 3,
) -> DataFrame:
    """Request a reply for each call, retrying only the calls that still lack a valid one.

    ``request_fn(pending_calls, attempt)`` must add ``reply`` and ``can_retry``, which is false when
    no further reply is available. Returns each call's last response, the attempt count as
    ``rounds``, and an ``outcome`` of ``valid``, ``gave_up`` or ``unanswered``. Calls that end
    without a valid reply are also appended to ``quarantine``.
    """
    pending_calls, completed_dfs = calls, []
    for attempt in range(1, max_attempts + 1):
        outcome = (
            when(is_valid(col("reply")), "valid")
            .when(lit(attempt == max_attempts), "gave_up")
            .when(~col("can_retry"), "unanswered")
        )
        responses = checkpoint(
            request_fn(pending_calls, attempt).withColumns(
                {"outcome": outcome, "rounds": lit(attempt)}
            )
        )
        completed_dfs.append(responses.filter("outcome IS NOT NULL").drop("can_retry"))
        pending_calls = responses.filter("outcome IS NULL").select(*calls.columns)
        if attempt < max_attempts and pending_calls.isEmpty():
            break
    results = reduce(DataFrame.unionByName, completed_dfs)
    quarantine.append(
        results.filter("outcome <> 'valid'").select(
            lit("model").alias("source"),
            col("outcome").alias("reason"),
            to_json(struct("*")).alias("record"),
        )
    )
    return results
