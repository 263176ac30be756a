"""Select replies from the model request log and parse them into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    btrim,
    col,
    count,
    inline,
    lead,
    lit,
    map_entries,
    posexplode,
    row_number,
    struct,
    transform,
    try_parse_json,
    when,
)

from callweave.functions import json_values
from callweave.functions.details import (
    DETAIL_COLUMNS,
    DETAIL_KEYS,
    extract_typed_fields,
)
from callweave.functions.turns import parse_generated_turns
from callweave.functions.values import parse_decimal
from callweave.operators.skew import lookup_join
from callweave.operators.versions import get_latest_by_key
from callweave.workspace import checkpoint


def get_task_replies(log: DataFrame, task: str) -> DataFrame:
    """Return the logged requests for a task, deduplicated by ``reply_id``."""
    return log.filter(col("task_name") == task).dropDuplicates(["reply_id"])


def get_latest_replies(log: DataFrame, task: str) -> DataFrame:
    """Return the latest non-null ``reply`` and its ``reply_id`` per ``audiofile`` for a task."""
    answered = _filter_answered(log).filter(col("task_name") == task)
    return get_latest_by_key(
        answered.select("audiofile", "reply_id", "reply"), ["audiofile"], ["reply_id"]
    )


def pivot_latest_replies(log: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Pivot to one row per call, with a struct per task: latest non-null reply, ID and model."""
    task_name = col("task_name")
    reply_struct = struct("reply_id", "model_name", "reply")
    latest_replies = [
        F.max(when(task_name == task, reply_struct)).alias(task) for task in tasks
    ]
    return (
        _filter_answered(log)
        .filter(task_name.isin(*tasks))
        .groupBy("audiofile")
        .agg(*latest_replies)
    )


def _filter_answered(log: DataFrame) -> DataFrame:
    return log.filter("audiofile IS NOT NULL AND reply IS NOT NULL")


def sentiment_value(reply: Column) -> Column:
    """Parse a sentiment score, returning null unless the trimmed reply is a plain decimal."""
    return parse_decimal(btrim(reply, lit(" \t\n\v\f\r")))


def parse_details_replies(log: DataFrame) -> DataFrame:
    """Parse details replies, returning the variant, raw text, type and key count of valid JSON."""
    document = col("call_details")
    parsed = get_task_replies(log, "details").select(
        "reply_id", "reply", json_values.parse_json(col("reply")).alias("call_details")
    )
    return parsed.select(
        "reply_id",
        json_values.json_kind(document).alias("json_kind"),
        json_values.key_count(document).alias("key_count"),
        document,
        when(document.isNotNull(), btrim("reply", lit(" \t\r\n"))).alias("json_text"),
    )


def extract_embedded_details(log: DataFrame) -> DataFrame:
    """Extract the JSON object from each details reply, ignoring surrounding text or code fences.

    Malformed JSON is never repaired, because guessing the model's intent could fabricate values.
    """
    reply = col("reply")
    document = col("call_details")
    outcome = (
        when(reply.isNull(), "no_reply")
        .when(document.isNull(), "lost")
        .when(json_values.is_json_object(reply), "clean")
        .otherwise("salvaged")
    )
    return (
        get_task_replies(log, "details")
        .withColumn("call_details", json_values.extract_json_object(reply))
        .select(
            "reply_id",
            outcome.alias("outcome"),
            json_values.key_count(document).alias("key_count"),
            json_values.string_member(document, "Issue").alias("issue"),
            document,
        )
    )


def get_typed_details(
    log: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return the ``reply_id``, model and validated fields of each call's latest JSON object."""
    reply = col("reply")
    object_replies = (
        _filter_answered(log)
        .filter("task_name = 'details'")
        .filter(json_values.is_json_object(reply))
    ).select("audiofile", "reply_id", "model_name", reply)
    return (
        get_latest_by_key(object_replies, ["audiofile"], ["reply_id"])
        .withColumn("document", try_parse_json(reply))
        .select(
            "audiofile",
            "reply_id",
            "model_name",
            *extract_typed_fields(col("document"), columns),
        )
    )


def profile_json_keys(log: DataFrame) -> DataFrame:
    """Compute the frequency of each top-level JSON key and value type per model."""
    reply = col("reply")
    key_type_pairs = transform(
        map_entries(json_values.variant_to_map(try_parse_json(reply))),
        lambda entry: struct(
            entry["key"].alias("json_key"),
            json_values.json_kind(entry["value"]).alias("value_kind"),
        ),
    )
    # Append a null sentinel to each object to count objects, even empty ones, in the same pass.
    counts = checkpoint(
        get_task_replies(log.filter(json_values.is_json_object(reply)), "details")
        .select(
            struct("model_name").alias("model"),
            inline(array_append(key_type_pairs, None)),
        )
        .groupBy("model", "json_key", "value_kind")
        .agg(count("*").alias("replies"))
    )
    object_counts = counts.filter("json_key IS NULL").selectExpr(
        "model", "replies AS objects"
    )
    return lookup_join(
        counts.filter("json_key IS NOT NULL"), object_counts, ["model"]
    ).select(
        "model.model_name",
        "json_key",
        "value_kind",
        "replies",
        (col("replies") / col("objects")).alias("share"),
        col("json_key").isin(*DETAIL_KEYS).alias("expected"),
    )


def explode_dialogue_turns(log: DataFrame) -> DataFrame:
    """Explode model-generated dialogues into one row per speaker-attributed turn."""
    exploded = get_task_replies(log, "dialogue").select(
        "reply_id", posexplode(parse_generated_turns(col("reply")))
    )
    return exploded.selectExpr("reply_id", "pos + 1 AS turn_no", "col.*")


class LogReplay:
    """Replay the log in place of the model. Attempt n returns a call's n-th logged request."""

    def __init__(self, log: DataFrame, task: str, max_attempts: int):
        attempt_window = Window.partitionBy("audiofile").orderBy("reply_id")
        # Spark applies the window group limit in each task before the shuffle, which limits skew.
        self._tries = checkpoint(
            get_task_replies(log.filter("audiofile IS NOT NULL"), task)
            .select(
                "audiofile",
                "reply_id",
                "reply",
                row_number().over(attempt_window).alias("attempt"),
            )
            .filter(col("attempt") <= max_attempts + 1)
            .withColumn("can_retry", lead("reply_id").over(attempt_window).isNotNull())
        )

    def calls(self) -> DataFrame:
        """Return the calls with at least one logged request."""
        return self._tries.filter("attempt = 1").select("audiofile")

    def ask(self, pending_calls: DataFrame, attempt: int) -> DataFrame:
        """Join this attempt's ``reply_id``, ``reply`` and ``can_retry`` to ``pending_calls``."""
        replies = self._tries.filter(col("attempt") == attempt).drop("attempt")
        return pending_calls.join(replies, "audiofile")
