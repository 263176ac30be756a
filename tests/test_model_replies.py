"""Tests for model reply parsing, using a strict Python JSON decoder as the reference."""

import json
from collections import defaultdict

from callweave.operators.model_audits import check_summary_faithfulness
from callweave.plans.model_log import (
    parse_model_json,
    retry_until_valid,
    salvage_model_json,
)
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.fakes import call, make_df


def refuse(_):
    raise ValueError


STRICT_DECODER = json.JSONDecoder(
    parse_constant=refuse,
    object_pairs_hook=lambda pairs: (
        dict(pairs) if len(dict(pairs)) == len(pairs) else refuse(pairs)
    ),
)


def attempt(parse):
    """Return ``[parse()]``, or an empty list if it raises TypeError or ValueError."""
    try:
        return [parse()]
    except (TypeError, ValueError):
        return []


def is_json_object(text):
    return any(
        isinstance(value, dict)
        for value in attempt(lambda: STRICT_DECODER.decode(text))
    )


def read_details_replies(data_dir):
    log = read_table_rows(data_dir, "model_replies")
    by_id = {row["reply_id"]: row for row in log if row["task_name"] == "details"}
    return [by_id[reply_id] for reply_id in sorted(by_id)]


def parsed(reply_id, reply, **_):
    values = attempt(lambda: STRICT_DECODER.decode(reply))
    return {
        "reply_id": reply_id,
        "call_details": json.dumps(values[0]) if values else None,
    }


def salvaged(reply_id, reply, **_):
    row = {"reply_id": reply_id, "key_count": None, "issue": None, "call_details": None}
    if reply is None:
        return {**row, "outcome": "no_reply"}
    for record, _ in attempt(
        lambda: STRICT_DECODER.raw_decode(reply, reply.index("{"))
    ):
        return {
            **row,
            "outcome": "clean" if is_json_object(reply) else "salvaged",
            "key_count": len(record),
            "issue": record["Issue"] if isinstance(record.get("Issue"), str) else None,
            "call_details": json.dumps(record),
        }
    return {**row, "outcome": "lost"}


def test_parses_only_complete_standard_json(spark, data_dir):
    actual = collect_rows(
        parse_model_json(spark, data_dir).select("reply_id", "call_details")
    )
    assert_same_rows(actual, [parsed(**row) for row in read_details_replies(data_dir)])


def test_salvage_extracts_object_at_first_brace(spark, data_dir):
    expected = [salvaged(**row) for row in read_details_replies(data_dir)]
    assert_same_rows(collect_rows(salvage_model_json(spark, data_dir)), expected)


def test_faithfulness_check_handles_thousands_of_identifiers(spark):
    # The call and its summary are synthetic.
    claim_numbers = [f"CLM{number}" for number in range(3000)]
    calls = make_df(spark, "raw_calls", [call("a", " ".join(claim_numbers[1:]))])
    summary = {
        "reply_id": 1,
        "task_name": "summary",
        "reply": " ".join(claim_numbers[:-1]),
    }
    log = make_df(spark, "model_replies", [{**summary, "audiofile": "a"}])
    assert check_summary_faithfulness(calls, log).collect() == [
        ("a", 1, 2999, "CLM2999", "CLM0", False)
    ]


def test_retries_stop_at_first_json_object_or_third_attempt(spark, data_dir):
    attempts_by_file = defaultdict(list)
    for row in read_details_replies(data_dir):
        attempts = attempts_by_file[row["audiofile"]]
        if len(attempts) < 3 and not any(
            is_json_object(prior["reply"]) for prior in attempts
        ):
            attempts.append(row)
    failures = {1: "unanswered", 2: "unanswered", 3: "gave_up"}
    expected = [
        {
            "audiofile": name,
            "outcome": (
                "valid"
                if is_json_object(attempts[-1]["reply"])
                else failures[len(attempts)]
            ),
            "rounds": len(attempts),
            "reply_id": attempts[-1]["reply_id"],
        }
        for name, attempts in attempts_by_file.items()
        if name is not None
    ]
    assert_same_rows(collect_rows(retry_until_valid(spark, data_dir)), expected)
