"""Streaming jobs that monitor the model service's request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from callweave.functions.json_values import is_json_object
from callweave.functions.values import epoch_micros, time_bucket
from callweave.operators.skew import lookup_join
from callweave.sources.table import Progress, Table
from callweave.streaming.runtime import Run, deduplicate_stream
from callweave.workspace import checkpoint

SERVICE_ERRORS = ("unavailable", "rate_limited", "timeout")


def match_replies(
    calls: DataFrame, log: DataFrame, path: str, config: Run, within_seconds: int = 3600
) -> StreamingQuery:
    """Join call deliveries to details replies in the next ``within_seconds``; append to ``path``.

    Either side may arrive first. The join key includes a time bucket of ``within_seconds``, so
    calls that share a common file name are only compared with replies from nearby buckets.
    """
    deliveries = calls.filter("audiofile IS NOT NULL").select("audiofile", "landed_at")
    deliveries = deduplicate_stream(deliveries, *deliveries.columns).withColumn(
        "slot", time_bucket(col("landed_at"), within_seconds)
    )
    replies = log.filter(
        "task_name = 'details' AND audiofile IS NOT NULL AND reply IS NOT NULL"
    )
    replies = replies.select(
        "audiofile",
        "reply_id",
        "requested_at",
        is_json_object(col("reply")).alias("usable"),
    )
    bucket = time_bucket(col("requested_at"), within_seconds)
    replies = deduplicate_stream(replies, "reply_id").withColumn(
        "slot", explode(array(bucket - 1, bucket))
    )
    wait_micros = epoch_micros(col("requested_at")) - epoch_micros(col("landed_at"))
    matches = (
        deliveries.join(replies, ["audiofile", "slot"])
        .withColumn("wait", wait_micros)
        .filter(col("wait").between(0, within_seconds * 1_000_000))
        .selectExpr(
            "audiofile", "landed_at", "reply_id", "wait DIV 1000 AS wait_ms", "usable"
        )
    )
    return config.to_parquet(matches, path)


class Outages:
    """Sessionizes service errors per task. Errors at most ``gap_seconds`` apart form one burst.

    Time buckets are ``gap_seconds`` wide, so all errors in a bucket belong to the same burst.
    Merging therefore needs only one row per bucket regardless of error volume, and each micro-batch
    recounts only the bursts it affects. A late-arriving error can merge two stored bursts.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 600):
        self._gap_seconds = gap_seconds
        self._errors = Table(
            spark,
            f"{path}/errors",
            "task_name STRING, slot BIGINT, reply_id BIGINT, audiofile STRING",
        )
        self._bursts = Table(
            spark,
            f"{path}/bursts",
            "task_name STRING, first_error_at TIMESTAMP_NTZ, last_error_at TIMESTAMP_NTZ,"
            " errors BIGINT, calls BIGINT",
        )

    def follow(self, log: DataFrame, config: Run) -> StreamingQuery:
        """Update the stored bursts after each micro-batch of ``log``."""
        errors = log.filter(col("error_code").isin(*SERVICE_ERRORS)).select(
            "task_name", "requested_at", "reply_id", "audiofile"
        )
        return config.for_each_batch(
            errors.withColumn("slot", self._slot("requested_at")), self._add
        )

    def read(self, min_errors: int = 2) -> DataFrame:
        """Return bursts of at least ``min_errors``. Smaller ones stay stored, as they may grow."""
        return self._bursts.read().filter(col("errors") >= min_errors)

    def _slot(self, timestamp_col: str) -> Column:
        return time_bucket(col(timestamp_col), self._gap_seconds)

    def _add(self, errors: DataFrame, progress: Progress) -> None:
        if not self._errors.has_reached(progress):
            self._errors.append(errors, progress)
        min_new_bucket = errors.select(F.min("slot")).first()[0]
        if min_new_bucket is None:
            return
        start_bucket = self._slot("first_error_at")
        end_bucket = self._slot("last_error_at")
        # Bursts ending more than one gap before all new errors are unaffected and skip the sort.
        existing = self._bursts.read()
        is_unaffected = end_bucket < min_new_bucket - 1
        bursts = checkpoint(self._merged(errors, existing.filter(~is_unaffected)))
        burst_keys = ["task_name", "first_error_at", "last_error_at"]
        affected = bursts.filter("touched").select(*burst_keys)
        min_affected_bucket = affected.select(F.min(start_bucket)).first()[0]
        buckets = affected.withColumn(
            "slot", explode(sequence(start_bucket, end_bucket))
        )
        candidate_errors = self._errors.read().filter(
            col("slot") >= min_affected_bucket
        )
        recounted = (
            lookup_join(candidate_errors, buckets, ["task_name", "slot"], "inner")
            .groupBy(*burst_keys)
            .agg(
                count_distinct("reply_id").alias("errors"),
                count_distinct("audiofile").alias("calls"),
            )
        )
        unchanged = existing.filter(is_unaffected).unionByName(
            bursts.filter("NOT touched").drop("touched")
        )
        self._bursts.overwrite(recounted.unionByName(unchanged))

    def _merged(self, errors: DataFrame, bursts: DataFrame) -> DataFrame:
        """Merge ``errors`` into ``bursts``. Rows flagged ``touched`` have stale counts."""
        intervals = (
            errors.groupBy("task_name", "slot")
            .agg(
                F.min("requested_at").alias("first_error_at"),
                F.max("requested_at").alias("last_error_at"),
            )
            .unionByName(bursts, allowMissingColumns=True)
        )
        window = Window.partitionBy("task_name").orderBy("first_error_at")
        prev_end = F.max("last_error_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = epoch_micros(col("first_error_at")) - epoch_micros(prev_end)
        return (
            intervals.withColumn(
                "opens_burst", gap_micros > self._gap_seconds * 1_000_000
            )
            .withColumn("burst_no", count_if("opens_burst").over(window))
            .groupBy("task_name", "burst_no")
            .agg(
                F.min("first_error_at").alias("first_error_at"),
                F.max("last_error_at").alias("last_error_at"),
                F.sum("errors").alias("errors"),
                F.sum("calls").alias("calls"),
                bool_or(isnotnull("slot")).alias("touched"),
            )
            .drop("burst_no")
        )
