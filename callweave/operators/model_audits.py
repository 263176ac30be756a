"""Audits of model output: faithfulness to the transcripts, completeness and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from callweave.functions.identifiers import (
    NOT_FOUND,
    extract_distinct_identifiers,
    identifier_kind,
)
from callweave.functions.text import ALPHANUMERIC_PATTERN, words
from callweave.operators.replies import get_latest_replies, get_typed_details
from callweave.operators.rules import with_call_fields
from callweave.operators.skew import lookup_join
from callweave.operators.versions import get_latest_transcripts, get_latest_by_key
from callweave.schemas import MODEL_TASKS
from callweave.workspace import checkpoint


def _with_transcript_identifiers(replies: DataFrame, raw_calls: DataFrame) -> DataFrame:
    """Inner-join replies to calls, with one row per distinct ``identifier`` in their transcripts.

    A transcript without identifiers yields a null identifier so that its call is not dropped.
    """
    transcript_identifiers = raw_calls.filter("audiofile IS NOT NULL").select(
        "audiofile",
        extract_distinct_identifiers(col("conversation")).alias("identifier"),
    )
    joined_df = lookup_join(transcript_identifiers, replies, ["audiofile"], "inner")
    return joined_df.withColumn("identifier", explode_outer("identifier")).distinct()


def check_identifier_grounding(raw_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Check whether each call's extracted claim and policy numbers appear in its transcripts."""
    details = get_typed_details(log, ["claim_number", "policy_number"])
    identifier = col("identifier")
    fields = [
        struct(
            lit(kind).alias("field_name"),
            col(f"{kind}_number").alias("model_value"),
            count(when(identifier_kind(identifier) == kind, identifier)).alias(
                "spoken_count"
            ),
            count_if(identifier == col(f"{kind}_number")).alias("hits"),
        )
        for kind in ("claim", "policy")
    ]
    value = col("model_value")
    spoken_count = col("spoken_count")
    verdict = (
        when(value.isNull(), "invalid")
        .when(value == NOT_FOUND, when(spoken_count == 0, "absent").otherwise("missed"))
        .when(col("hits") > 0, "grounded")
        .otherwise("invented")
    )
    return (
        _with_transcript_identifiers(details, raw_calls)
        .groupBy("audiofile", "claim_number", "policy_number")
        .agg(array(*fields).alias("fields"))
        .select("audiofile", inline("fields"))
        .select(
            "audiofile",
            "field_name",
            value,
            spoken_count.cast("int"),
            verdict.alias("verdict"),
        )
    )


def check_summary_faithfulness(raw_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Report the identifiers that each call's latest summary omitted or hallucinated."""
    summaries = get_latest_replies(log, "summary")
    transcript_identifiers = _with_transcript_identifiers(
        summaries.drop("reply"), raw_calls
    )
    summary_identifiers = summaries.withColumn(
        "identifier", explode(extract_distinct_identifiers(col("reply")))
    )
    keys = ["audiofile", "reply_id", "identifier"]

    def concat_identifiers(condition: str) -> Column:
        identifiers = expr(f"collect_list(identifier) FILTER (WHERE {condition})")
        return array_join(sort_array(identifiers), ",")

    return (
        transcript_identifiers.selectExpr(*keys, "true AS in_call")
        .union(summary_identifiers.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(
            expr("bool_or(in_call) AS spoken"), expr("bool_or(NOT in_call) AS written")
        )
        .groupBy("audiofile", "reply_id")
        .agg(
            expr("int(count(identifier) FILTER (WHERE spoken)) AS spoken_count"),
            concat_identifiers("NOT written").alias("dropped"),
            concat_identifiers("NOT spoken").alias("invented"),
            bool_or("spoken").alias("known_call"),
        )
        .filter("known_call")
        .withColumn("faithful", expr("dropped = '' AND invented = ''"))
        .drop("known_call")
    )


def compute_dialogue_word_overlap(raw_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the word overlap between each call's latest transcript and latest model dialogue.

    Both sides have one row per call, and the word counts reuse the partitioning of their join.
    """
    pairs = get_latest_transcripts(raw_calls).join(
        get_latest_replies(log, "dialogue"), "audiofile"
    )
    texts = posexplode(array("conversation", "reply")).alias("side", "text")
    word = explode_outer(words(col("text"), ALPHANUMERIC_PATTERN)).alias("word")
    return (
        pairs.select("audiofile", "reply_id", texts)
        .select("audiofile", "reply_id", "side", word)
        .groupBy("audiofile", "reply_id", "word")
        .agg(
            expr("count(word) FILTER (WHERE side = 0)").alias("spoken"),
            expr("count(word) FILTER (WHERE side = 1)").alias("written"),
        )
        .groupBy("audiofile", "reply_id")
        .agg(
            F.sum("spoken").cast("int").alias("transcript_words"),
            F.sum("written").cast("int").alias("dialogue_words"),
            F.sum(least("spoken", "written")).cast("int").alias("kept_words"),
        )
        .withColumn("kept_share", try_divide("kept_words", "transcript_words"))
    )


def get_details_with_fallback(raw_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Return each current call's key fields, using valid model values or a rule-based fallback."""

    def is_grounded_name(value: Column) -> Column:
        return (value != "") & col("conversation").contains(value)

    def is_grounded_identifier(value: Column) -> Column:
        return array_contains("identifiers", value)

    validators = {
        "representative": is_grounded_name,
        "customer_name": is_grounded_name,
        "claim_number": is_grounded_identifier,
        "policy_number": is_grounded_identifier,
        "call_intent": isnotnull,
        "call_quality": isnotnull,
        "promoter_score": isnotnull,
    }
    details = get_typed_details(log, list(validators)).select(
        "audiofile", struct(*validators).alias("model")
    )
    calls = get_latest_transcripts(raw_calls).join(details, "audiofile", "left")
    valid_values = {
        name: when(is_valid(col(f"model.{name}")), col(f"model.{name}"))
        for name, is_valid in validators.items()
    }
    return with_call_fields(calls, *validators, "identifiers").select(
        "audiofile",
        *[coalesce(value, name).alias(name) for name, value in valid_values.items()],
        sum(value.isNotNull().cast("int") for value in valid_values.values()).alias(
            "model_fields"
        ),
    )


def find_backlog(raw_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Return the (transcribed call, task) pairs that were never sent or failed on every attempt."""
    expected_tasks = (
        raw_calls.filter("audiofile IS NOT NULL AND conversation IS NOT NULL")
        .groupBy("audiofile")
        .agg(F.min("landed_at").alias("waiting_since"))
        .withColumn("task_name", explode(lit(list(MODEL_TASKS))))
    )
    attempts = (
        log.filter("audiofile IS NOT NULL")
        .groupBy("audiofile", "task_name")
        .agg(
            count_distinct("reply_id").alias("tries"),
            max_by("error_code", "reply_id").alias("last_error"),
            bool_or(isnotnull("reply")).alias("answered"),
        )
    )
    return (
        expected_tasks.join(attempts, ["audiofile", "task_name"], "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "audiofile",
            "task_name",
            "IF(tries IS NULL, 'never_sent', 'failed') AS backlog_state",
            "coalesce(tries, 0) AS tries",
            "last_error",
            "waiting_since",
        )
    )


def compute_usage_metrics(log: DataFrame) -> DataFrame:
    """Aggregate requests, failures, retries, tokens and p95 latency by day, task and model."""
    group_key = struct(
        to_date("requested_at").alias("request_day"), "task_name", "model_name"
    )
    requests = checkpoint(
        log.select(
            group_key.alias("group"),
            "reply_id",
            "audiofile",
            "latency_ms",
            "token_usage.*",
            isnotnull("error_code").alias("failed"),
        ).distinct()
    )
    totals = requests.groupBy("group").agg(
        count("*").alias("requests"),
        count_if("failed").alias("failures"),
        count_distinct("audiofile").alias("calls"),
        count("audiofile").alias("named_requests"),
        F.sum(zeroifnull("prompt_tokens")).alias("prompt_tokens"),
        F.sum(zeroifnull("reply_tokens")).alias("reply_tokens"),
    )
    # Among requests with a non-null audiofile, all but the first per call and task are retries.
    first_attempts = (
        requests.filter("audiofile IS NOT NULL")
        .groupBy("audiofile", "group.task_name")
        .agg(min_by("group", "reply_id").alias("group"))
        .groupBy("group")
        .agg(count("*").alias("first_tries"))
    )
    # The window runs over a histogram with one row per millisecond value, not over the requests.
    group_window = Window.partitionBy("group")
    cumulative_count = F.sum("count").over(group_window.orderBy("latency_ms"))
    p95_latency = (
        requests.filter("latency_ms IS NOT NULL")
        .groupBy("group", "latency_ms")
        .count()
        .withColumn(
            "covers", cumulative_count * 100 >= F.sum("count").over(group_window) * 95
        )
        .filter("covers")
        .groupBy("group")
        .agg(F.min("latency_ms").alias("p95_latency_ms"))
    )
    return (
        totals.join(first_attempts, "group", "left")
        .join(p95_latency, "group", "left")
        .selectExpr(
            "group.*",
            "requests",
            "failures",
            "calls",
            "named_requests - coalesce(first_tries, 0) AS retries",
            "prompt_tokens",
            "reply_tokens",
            "p95_latency_ms",
        )
    )


def compute_review_agreement(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute Cohen's kappa between each model and the latest human reviews, per field."""
    predictions = get_typed_details(
        log, ["call_intent", "call_quality", "first_call_resolution"]
    )
    labels = reviews.select(
        "audiofile", "review_id", "intent_label", "quality_label", "resolved_label"
    )
    unpivot_expr = """stack(
        3,
        'intent', call_intent, intent_label,
        'quality', call_quality, quality_label,
        'resolved', string(first_call_resolution >= 0.5), string(resolved_label)
    ) AS (field_name, by_model, by_person)"""
    label_counts = (
        predictions.join(
            get_latest_by_key(labels, ["audiofile"], ["review_id"]), "audiofile"
        )
        .selectExpr("model_name", unpivot_expr)
        .filter("by_model IS NOT NULL AND by_person IS NOT NULL")
        .withColumn("value", explode(array_distinct(array("by_model", "by_person"))))
        .groupBy("model_name", "field_name", "value")
        .agg(
            expr("count_if(by_model = value)").alias("from_model"),
            expr("count_if(by_person = value)").alias("from_person"),
            expr("count_if(by_model = by_person)").alias("from_both"),
        )
    )
    # Scale proportions by the squared pair count so that a chance agreement of 1 is detected exactly.
    pair_count = col("pairs").cast("decimal(18,0)")
    chance_agreement = col("by_chance")
    kappa = try_divide(
        (pair_count * col("agreed") - chance_agreement).cast("double"),
        (pair_count * pair_count - chance_agreement).cast("double"),
    )
    return (
        label_counts.groupBy("model_name", "field_name")
        .agg(
            F.sum("from_model").alias("pairs"),
            F.sum("from_both").alias("agreed"),
            expr("sum(CAST(from_model AS DECIMAL(18,0)) * from_person)").alias(
                "by_chance"
            ),
        )
        .withColumn("kappa", F.round(kappa, 9))
        .drop("by_chance")
    )
