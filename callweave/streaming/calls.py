"""Streaming aggregations over incoming calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from callweave.functions.cues import CLAIM_DISPUTE
from callweave.functions.identifiers import CLAIM_PREFIX, extract_first_identifier
from callweave.operators.projection import with_pushdown_barrier
from callweave.operators.rules import intent
from callweave.operators.sentiment import Lexicon
from callweave.sources.table import KeyedTable, Progress
from callweave.streaming.runtime import Run, deduplicate_stream

ESCALATION_CALL_THRESHOLD = 3


class DailyIntents:
    """Total and negative call counts by date and intent. Late calls count on their call date."""

    def __init__(self, spark: SparkSession, path: str):
        self._totals = KeyedTable(
            spark,
            path,
            "datetime DATE, call_intent STRING, calls BIGINT, negative_calls BIGINT,"
            " valence_total BIGINT",
            keys=["datetime", "call_intent"],
        )

    def follow(self, calls: DataFrame, lexicon: Lexicon, config: Run) -> StreamingQuery:
        """Add each micro-batch of ``calls`` to the stored totals, the job's only state."""

        def update_totals(batch_df: DataFrame, progress: Progress) -> None:
            increments = (
                lexicon.score(batch_df)
                .groupBy("datetime", intent(col("conversation")).alias("call_intent"))
                .agg(
                    count("*").alias("calls"),
                    count_if(col("valence_sum") < 0).alias("negative_calls"),
                    F.sum(zeroifnull("valence_sum")).alias("valence_total"),
                )
            )
            self._totals.add(increments, progress)

        return config.for_each_batch(
            calls.select("datetime", "conversation"), update_totals
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read().drop("revision")


class ClaimStates:
    """Tracks the state of each claim and flags disputes with repeated calls for escalation."""

    def __init__(self, spark: SparkSession, path: str):
        self._claims = KeyedTable(
            spark,
            path,
            "claim_number STRING, calls BIGINT, first_date DATE, last_date DATE,"
            " last_intent STRING, disputed BOOLEAN, escalate BOOLEAN",
            keys=["claim_number"],
        )

    def follow(self, calls: DataFrame, config: Run) -> StreamingQuery:
        """Upsert the claims updated by each micro-batch of ``calls``.

        State per claim has a fixed size. Instead of collecting recordings into a set, each (claim,
        recording) pair is a separate deduplication key, and only new pairs increment the count.
        """
        conversation = col("conversation")
        claim_number = extract_first_identifier(conversation, CLAIM_PREFIX).alias(
            "claim_number"
        )
        claim_calls = with_pushdown_barrier(
            calls.select(
                claim_number, "audiofile", "datetime", "landed_at", conversation
            )
        ).filter("claim_number IS NOT NULL")
        recordings = claim_calls.filter("audiofile IS NOT NULL").select(
            "claim_number", "audiofile"
        )
        mentions = claim_calls.select(
            "claim_number",
            "datetime",
            "landed_at",
            intent(conversation).alias("intent"),
        )
        states = (
            deduplicate_stream(recordings, *recordings.columns)
            .unionByName(mentions, allowMissingColumns=True)
            .groupBy("claim_number")
            .agg(
                count("audiofile").alias("calls"),
                F.min("datetime").alias("first_date"),
                F.max("datetime").alias("last_date"),
                F.max(struct("datetime", "landed_at", "intent"))["intent"].alias(
                    "last_intent"
                ),
                bool_or(col("intent") == CLAIM_DISPUTE).alias("disputed"),
            )
            .withColumn(
                "escalate",
                col("disputed") & (col("calls") >= ESCALATION_CALL_THRESHOLD),
            )
        )
        return config.for_each_batch(
            states, lambda updates, _: self._claims.upsert(updates), "update"
        )

    def read(self) -> DataFrame:
        """Return the latest record for each claim."""
        return self._claims.read().drop("revision")
