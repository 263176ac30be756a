"""Boundary tests for jobs, using small synthetic inputs and hand-computed expected results."""

import hashlib
import json
import math
from datetime import date, datetime, timedelta

import pytest

from callweave.cli import discover_jobs
from tests.awkward_tables import write_tables
from tests.fakes import call

JOBS = discover_jobs()


@pytest.fixture
def job(spark, tmp_path_factory):
    """Provide a function that runs a job on the given tables and returns sorted, projected rows."""

    def run_job(job_name, columns, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp(job_name), tables)
        rows = JOBS[job_name](spark, data_dir).select(*columns.split()).collect()
        return sorted(
            map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
        )

    return run_job


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


def make_call_on_day(offset, audiofile, text):
    return call(audiofile, text, datetime=day(offset))


def reply(reply_id, audiofile, content, task="details", **overrides):
    return {
        "reply_id": reply_id,
        "audiofile": audiofile,
        "task_name": task,
        "model_name": "m",
        "requested_at": datetime(2025, 1, 1),
        "reply": json.dumps(content) if isinstance(content, dict) else content,
        **overrides,
    }


def review(review_id, audiofile, **labels):
    return {"review_id": review_id, "audiofile": audiofile, **labels}


def test_latest_version_breaks_ties_by_greatest_transcript(job):
    calls = [
        call("a", "z", 1),
        call("a", "x", 2),
        call("a", None, 2),
        *[call("a", "y", 2)] * 2,
    ]
    columns = "audiofile conversation deliveries transcripts"
    actual = job(
        "latest_call_versions", columns, raw_calls=[*calls, call("A", None), call(None)]
    )
    assert actual == [("A", None, 1, 0), ("a", "y", 5, 3)]


def test_raw_profile_counts_row_as_late_from_day_three(job):
    calls = [
        *[call("a" * 100, " \t", 5, datetime=day(2), duration=0.0)] * 2,
        call("a" * 101, "💥💥💥", 5, datetime=day(1)),
        call(None, None, 5, datetime=None, duration=math.nan),
    ]
    columns = "row_count distinct_rows no_date no_text long_names"
    columns += " bad_durations late_rows longest_text"
    assert job("profile_raw_calls", columns, raw_calls=calls) == [
        (4, 3, 1, 3, 1, 3, 1, 3)
    ]


def test_claim_timeline_orders_same_day_calls_by_audiofile(job):
    calls = [
        make_call_on_day(0, "b", "CLM1 status"),
        make_call_on_day(0, "B", "CLM1 dispute"),
    ]
    calls += [make_call_on_day(4, "a", "CLM1"), call("c", "POL1")]
    columns = (
        "call_no audiofile claim_calls days_since_previous previous_intent days_open"
    )
    assert job("claim_timeline", columns, raw_calls=calls) == [
        (1, "B", 3, None, None, 0),
        (2, "b", 3, 0, "Claim Dispute", 0),
        (3, "a", 3, 4, "Claim Status", 4),
    ]


def test_repeat_contact_window_includes_day_seven_but_not_zero_or_eight(job):
    resolved = "POL1 is resolved."
    calls = [
        make_call_on_day(0, "a", resolved),
        make_call_on_day(0, "b", "POL1"),
        make_call_on_day(7, "c", resolved),
    ]
    columns = "audiofile later_calls next_call_date outcome"
    assert job(
        "repeat_contacts",
        columns,
        raw_calls=[*calls, make_call_on_day(15, "d", "POL1")],
    ) == [
        ("a", 1, day(7), "reopened"),
        ("b", 1, day(7), "chased"),
        ("c", 0, day(15), "held"),
        ("d", 0, None, "silent"),
    ]


def test_claim_suggestion_lookback_is_thirty_days_inclusive(job):
    with_claim = [
        make_call_on_day(1, "x", "POL1 CLM2"),
        make_call_on_day(1, "y", "POL1 CLM1"),
    ]
    without_claim = [
        make_call_on_day(offset, name, "POL1")
        for name, offset in zip("abcd", [0, 1, 31, 32])
    ]
    columns = "audiofile suggested_claim source_audiofile days_before"
    assert job(
        "fill_missing_claims", columns, raw_calls=with_claim + without_claim
    ) == [
        ("a", None, None, None),
        ("b", "CLM1", "y", 0),
        ("c", "CLM1", "y", 30),
        ("d", None, None, None),
    ]


def test_overdue_promise_requires_follow_up_after_due_date(job):
    calls = [
        make_call_on_day(0, "a", "CLM1. I will call within 25 hours."),
        make_call_on_day(0, "b", "CLM2. I will call within two days."),
        *[make_call_on_day(offset, str(offset), "CLM1 status") for offset in (2, 4, 5)],
        make_call_on_day(3, "c", "CLM1"),
    ]
    actual = job(
        "overdue_promises",
        "audiofile promised_hours due_date chased_on",
        raw_calls=calls,
    )
    assert actual == [("a", 25, day(2), day(4))]


def test_review_queue_selects_five_most_negative_unreviewed_calls(job):
    negative_counts = {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 2, "g": 3, "h": 0}
    queue = job(
        "review_queue",
        "queue_no audiofile",
        raw_calls=[
            call(name, "This is Ana.\n" + "bad " * count)
            for name, count in negative_counts.items()
        ],
        call_reviews=[review(1, "g"), review(2, None)],
        sentiment_words=[{"term": "bad", "valence": -1}],
    )
    assert queue == list(enumerate("fabcd", start=1))


def test_sample_size_is_one_per_fifty_calls_rounded_up(job):
    def make_hash_sorted_names(prefix, count):
        names = [f"{prefix}{i}" for i in range(count)]
        return sorted(names, key=lambda name: hashlib.sha256(name.encode()).digest())

    with_rep = make_hash_sorted_names("a", 50)
    without_rep = make_hash_sorted_names("b", 51)
    calls = [call(name, "This is Ana.") for name in with_rep] + [
        call(name) for name in without_rep
    ]
    actual = job(
        "sample_calls_for_review",
        "audiofile group_calls sample_weight",
        raw_calls=calls,
    )
    assert actual == [
        (with_rep[0], 50, 50),
        *[(name, 51, 25.5) for name in sorted(without_rep[:2])],
    ]


def test_keyword_requires_at_least_five_calls(job):
    texts = ["Hail roof car rare"] * 4 + ["roof hail hail car", "car"]
    calls = [call(str(i), text) for i, text in enumerate(texts)]
    reviews = [
        review(n, str(n), intent_label="Storm" if n < 5 else "Other") for n in range(6)
    ]
    columns = "term_rank term intent_calls all_calls"
    actual = job("intent_keywords", columns, raw_calls=calls, call_reviews=reviews)
    assert actual == [(1, "hail", 5, 5), (2, "roof", 5, 5), (3, "car", 5, 6)]


def test_frequent_phrase_threshold_is_one_in_five_hundred(job):
    utterances = [
        "la " * 999,
        "My car, broke",
        "my car broke",
        "said only once",
        "too short",
    ]
    calls = [call("a", f"not the customer\n{text}") for text in utterances]
    actual = job(
        "frequent_customer_phrases",
        "phrase count_estimate total_phrases",
        raw_calls=calls,
    )
    assert actual == [("la la la", 997, 1_000), ("my car broke", 2, 1_000)]


def test_totals_use_month_of_latest_version_after_tie_break(job):
    calls = [
        make_call_on_day(0, "a", "later text"),
        make_call_on_day(40, "a", "earlier text"),
    ]
    calls.append(call("b", datetime=None))
    replies = [
        reply(1, "a", {"Net Promoter Score": 20, "ClaimNumber": "CLM1"}),
        reply(2, "b", {"Net Promoter Score": 50, "ClaimNumber": "NotFound"}),
        reply(3, "unknown call", {}),
    ]
    columns = "call_month calls mean_resolution mean_promoter with_claim"
    totals = [
        ("2025-01", 1, None, 20, 1),
        ("ALL", 2, None, 35, 1),
        ("unknown", 1, None, 50, 0),
    ]
    actual = job(
        "intent_quality_totals", columns, raw_calls=calls, model_replies=replies
    )
    assert actual == [total for total in totals for _ in range(4)]


def test_typed_details_validate_each_field_of_latest_json_object(job):
    keys = "ClaimNumber", "CallIntent", "FirstCallResolution", "Net Promoter Score"
    replies = [
        reply(1, "a", dict(zip(keys, ["POL_NotAvailable", "File Claim", 0.99, 70.0]))),
        reply(2, "a", "[]"),
        reply(3, "b", dict(zip(keys, ["POL1", "Animal collision", 1, "70"]))),
    ]
    columns = "reply_id claim_number call_intent first_call_resolution promoter_score"
    assert job("typed_call_details", columns, model_replies=replies) == [
        (1, "NotFound", "File Claim", 0.99, 70),
        (3, None, None, None, None),
    ]


def test_key_profile_counts_empty_objects_and_deduplicates_replies(job):
    replies = [
        *[reply(1, "a", {"Issue": None, "issue": {"x": 1}})] * 2,
        reply(2, "a", {}),
    ]
    columns = "json_key value_kind replies share expected"
    assert job(
        "detail_key_profile", columns, model_replies=[*replies, reply(3, "a", "7")]
    ) == [
        ("Issue", "null", 1, 0.5, True),
        ("issue", "object", 1, 0.5, False),
    ]


@pytest.mark.parametrize(
    "name", ["parse_model_json", "salvage_model_json", "build_enriched_table"]
)
def test_overflowing_numbers_and_infinity_strings_keep_json_types(job, name):
    texts = ['{"a":[1e400,-1e400]}', '{"b":"Infinity"}']
    replies = [reply(i, str(i), text) for i, text in enumerate(texts)]
    actual = job(
        name, "call_details", model_replies=replies, raw_calls=[call("0"), call("1")]
    )
    assert [json.loads(text) for (text,) in actual] == list(map(json.loads, texts))


def test_dialogue_parsing_skips_preamble_and_strips_bullets(job):
    text = (
        "Sure!\nRepresentative: Ana Ek\nCustomer: Bo\n\n* Ana : Hi \nBo:\n- x\nCy: a: b"
    )
    columns = "turn_no speaker speaker_role utterance"
    replies = [reply(1, "a", text, "dialogue")]
    assert job("parse_model_dialogues", columns, model_replies=replies) == [
        (1, "Ana", "representative", "Hi"),
        (2, "Bo", "customer", ""),
        (3, "Cy", None, "a: b"),
    ]


def test_identifier_grounding_assigns_each_verdict(job):
    calls = [call("a", "CLM1 CLM1"), call("a", "CLM2 POL3"), call("b", None), call("c")]
    records = [
        ("a", "CLM2", "NotFound"),
        ("b", "CLM2", "NotFound"),
        ("c", "clm2", None),
    ]
    replies = [
        reply(i, name, {"ClaimNumber": claim, "PolicyNumber": policy})
        for i, (name, claim, policy) in enumerate(records)
    ]
    columns = "audiofile field_name spoken_count verdict"
    assert job(
        "ungrounded_identifiers", columns, raw_calls=calls, model_replies=replies
    ) == [
        ("a", "claim", 2, "grounded"),
        ("a", "policy", 1, "missed"),
        ("b", "claim", 0, "invented"),
        ("b", "policy", 0, "absent"),
        ("c", "claim", 0, "invalid"),
        ("c", "policy", 0, "invalid"),
    ]


def test_fidelity_uses_multiset_intersection_of_words(job):
    calls = [call("a", "No, no, no CLM1"), call("b", "?")]
    replies = [
        reply(1, "a", "Bo: clm1 clm1 NO", "dialogue"),
        reply(2, "b", "x", "dialogue"),
    ]
    columns = "transcript_words dialogue_words kept_words kept_share"
    actual = job("dialogue_fidelity", columns, raw_calls=calls, model_replies=replies)
    assert actual == [(0, 1, 0, None), (4, 4, 2, 0.5)]


def test_ungrounded_model_values_fall_back_to_rules(job):
    record = {
        "Representative": "Eve",
        "ClaimNumber": "CLM2",
        "PolicyNumber": "NotFound",
    }
    actual = job(
        "complete_call_details",
        "representative claim_number policy_number call_quality model_fields",
        raw_calls=[call("a", "This is Ana. CLM1 CLM2 POL3")],
        model_replies=[reply(1, "a", {**record, "CallQuality": "Good"})],
    )
    assert actual == [("Ana", "CLM2", "POL3", "Good", 2)]


def test_backlog_treats_empty_reply_as_completed(job):
    replies = [
        reply(1, "a", "", "dialogue"),
        reply(2, "a", "oops"),
        reply(3, "a", None),
        reply(4, "a", None, "summary", error_code="timeout"),
        *[reply(5, "a", None, "summary", error_code="too_long")] * 2,
    ]
    calls = [call("a", None, 1), call("a", "x", 2), call("b", None)]
    columns = "task_name backlog_state tries last_error waiting_since"
    assert job(
        "enrichment_backlog", columns, raw_calls=calls, model_replies=replies
    ) == [
        ("sentiment", "never_sent", 0, None, datetime(2025, 1, 2)),
        ("summary", "failed", 2, "too_long", datetime(2025, 1, 2)),
    ]


def test_usage_counts_retries_across_models_and_uses_nearest_rank_p95(job):
    tokens = {"prompt_tokens": 2, "reply_tokens": None}
    replies = [
        reply(n, "ab"[n % 2], "x", latency_ms=n, token_usage=tokens)
        for n in range(1, 21)
    ]
    replies += [reply(21, "a", None, model_name=None, error_code="timeout")] * 2
    columns = "model_name requests failures calls retries prompt_tokens reply_tokens p95_latency_ms"
    assert job("model_usage_report", columns, model_replies=replies) == [
        ("m", 20, 0, 2, 18, 40, 0, 19),
        (None, 1, 1, 1, 1, 0, 0, None),
    ]


def test_kappa_is_null_when_chance_agreement_is_one(job):
    cases = [(0.5, True), (0.9, False), (0.49, False), (0.1, False)]
    replies = [
        reply(n, str(n), {"CallQuality": "Good", "FirstCallResolution": score})
        for n, (score, _) in enumerate(cases)
    ]
    reviews = [
        review(n, str(n), quality_label="Good", resolved_label=label)
        for n, (_, label) in enumerate(cases)
    ]
    columns = "field_name pairs agreed kappa"
    actual = job(
        "model_review_agreement", columns, model_replies=replies, call_reviews=reviews
    )
    assert actual == [("quality", 4, 4, None), ("resolved", 4, 3, 0.5)]


def test_schema_inference_picks_narrowest_compatible_type(job):
    csv_text = "DATETIME,n,,x,y\n2024-02-29,-1,1,2025-02-29,\n,2,1.5,,\nshort,row\n"
    actual = job(
        "infer_landing_schemas",
        "column_no column_name inferred_type value_count name_expected",
        landing_files=[{"file_name": "a.csv", "file_text": csv_text}],
    )
    assert actual == [
        (1, "DATETIME", "date", 1, True),
        (2, "n", "integer", 2, False),
        (3, None, "decimal", 2, False),
        (4, "x", "text", 1, False),
        (5, "y", "empty", 0, False),
    ]
