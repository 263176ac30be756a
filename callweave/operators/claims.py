"""Tracking claims and policies across calls. The input has one row per recording.

A fleet policy can account for a large share of all calls. To limit this skew, calls are aggregated
to one row per policy and day, windows run over the aggregates, and the results are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    lead,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from callweave.functions.cues import CLAIM_STATUS
from callweave.functions.identifiers import NOT_FOUND
from callweave.operators.projection import with_pushdown_barrier
from callweave.operators.rules import with_call_fields
from callweave.operators.skew import lookup_join, number_rows
from callweave.workspace import checkpoint


def _get_calls_with_identifier(
    calls: DataFrame, id_column: str, *fields: str
) -> DataFrame:
    """Return dated calls where ``id_column`` is found, replacing the transcript with ``fields``."""
    dated_calls = calls.filter("datetime IS NOT NULL").select(
        "audiofile", "datetime", "conversation"
    )
    parsed_calls = with_pushdown_barrier(with_call_fields(dated_calls, id_column))
    matched_calls = parsed_calls.filter(col(id_column) != NOT_FOUND)
    return with_call_fields(matched_calls, *fields).select(
        "audiofile", id_column, "datetime", *fields
    )


def _build_date_window(id_column: str) -> WindowSpec:
    return Window.partitionBy(id_column).orderBy(unix_date("datetime"))


def build_claim_timeline(calls: DataFrame) -> DataFrame:
    """Number each claim's calls by date, adding the previous call's intent and days since it."""
    numbered_calls = number_rows(
        _get_calls_with_identifier(calls, "claim_number", "call_intent"),
        keys=["claim_number"],
        order=["datetime", "audiofile"],
        carry=["call_intent"],
    )
    return numbered_calls.selectExpr(
        "audiofile",
        "claim_number",
        "datetime",
        "call_intent",
        "int(row_no) AS call_no",
        "group_rows AS claim_calls",
        "datediff(datetime, previous_row.datetime) AS days_since_previous",
        "previous_row.call_intent AS previous_intent",
        "datediff(datetime, first_row.datetime) AS days_open",
    )


def flag_follow_up_calls(calls: DataFrame, within_days: int = 7) -> DataFrame:
    """Classify each call by whether it appeared resolved and whether it had a follow-up.

    A follow-up is a call about the same policy 1 to ``within_days`` days later.
    """
    policy_calls = checkpoint(
        _get_calls_with_identifier(calls, "policy_number", "resolved")
    )
    date_window = _build_date_window("policy_number")
    follow_up_count = F.sum("count").over(date_window.rangeBetween(1, within_days))
    follow_ups = (
        policy_calls.groupBy("policy_number", "datetime")
        .count()
        .select(
            "policy_number",
            "datetime",
            zeroifnull(follow_up_count).alias("later_calls"),
            lead("datetime").over(date_window).alias("next_call_date"),
        )
    )
    is_resolved = col("resolved")
    has_no_follow_up = col("later_calls") == 0
    outcome = (
        when(is_resolved & has_no_follow_up, "held")
        .when(is_resolved, "reopened")
        .when(has_no_follow_up, "silent")
        .otherwise("chased")
    )
    return lookup_join(policy_calls, follow_ups, ["policy_number", "datetime"]).select(
        "audiofile",
        "policy_number",
        "datetime",
        "later_calls",
        "next_call_date",
        is_resolved,
        outcome.alias("outcome"),
    )


def infer_claim_numbers(calls: DataFrame, within_days: int = 30) -> DataFrame:
    """Suggest the policy's most recently mentioned claim for calls with only a policy number."""
    policy_calls = checkpoint(
        _get_calls_with_identifier(calls, "policy_number", "claim_number")
    )
    has_claim = col("claim_number") != NOT_FOUND
    claim_mention = when(has_claim, struct("datetime", "audiofile", "claim_number"))
    latest_mentions = (
        policy_calls.groupBy("policy_number", "datetime")
        .agg(F.max(claim_mention).alias("source"))
        .withColumn("source", F.max("source").over(_build_date_window("policy_number")))
        .withColumn("days_before", datediff("datetime", "source.datetime"))
        .filter(col("days_before") <= within_days)
    )
    calls_without_claim = policy_calls.filter(~has_claim)
    return lookup_join(
        calls_without_claim, latest_mentions, ["policy_number", "datetime"]
    ).selectExpr(
        "audiofile",
        "policy_number",
        "datetime",
        "source.claim_number AS suggested_claim",
        "source.audiofile AS source_audiofile",
        "days_before",
    )


def compute_promise_deadlines(calls: DataFrame) -> DataFrame:
    """Return each promised update's due date and the date of the first status inquiry after it."""
    claim_calls = checkpoint(
        _get_calls_with_identifier(
            calls, "claim_number", "call_intent", "promised_hours"
        ).selectExpr(
            "*", "date_add(datetime, int(ceil(promised_hours / 24))) AS due_date"
        )
    )
    promises = claim_calls.filter("promised_hours IS NOT NULL")
    due_dates = promises.selectExpr("claim_number", "due_date AS day")
    status_inquiries = claim_calls.filter(
        col("call_intent") == CLAIM_STATUS
    ).selectExpr("claim_number", "datetime AS day", "datetime AS asked_on")
    later_days_window = (
        Window.partitionBy("claim_number")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_inquiries = (
        due_dates.unionByName(status_inquiries, allowMissingColumns=True)
        .groupBy("claim_number", "day")
        .agg(F.max("asked_on").alias("asked_on"))
        .withColumn("chased_on", F.min("asked_on").over(later_days_window))
        .selectExpr("claim_number", "day AS due_date", "chased_on")
    )
    return lookup_join(promises, next_inquiries, ["claim_number", "due_date"]).select(
        "audiofile",
        "claim_number",
        "datetime",
        "promised_hours",
        "due_date",
        "chased_on",
    )
