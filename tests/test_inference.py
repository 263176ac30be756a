"""Tests for inference request handling, using fake models. Model quality is not evaluated."""

import io
import json
import urllib.request

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from callweave.functions.prompts import SUMMARY_PROMPT
from callweave.loading.enrichers import ModelEnricher
from callweave.operators.completions import (
    ReplyCache,
    ask_until_valid,
    materialize_completions,
)
from callweave.operators.inference import ModelClient, ModelNames
from callweave.operators.long_calls import (
    NOT_SHRINKING_ERROR,
    summarize_and_score,
    split_into_chunks,
)
from callweave.plans import hosted_model
from callweave.schemas import QUARANTINE_SCHEMA
from callweave.sources.inputs import read_input
from callweave.sources.model_service import API_KEY_ENV_VAR, URL_SETTING, ChatService
from callweave.sources.table import Table
from tests.awkward_tables import write_tables
from tests.fakes import RecordingModel, call, make_df


def prompts(spark, *texts):
    return make_df(spark, "id INT, prompt STRING", enumerate(texts))


@pytest.fixture
def echo(tmp_path):
    def respond(model, prompt):
        if "poison" in prompt:
            raise ValueError("refused")
        if "lost" in prompt:
            raise TimeoutError("no answer")
        return f"{model}:{prompt}"

    return RecordingModel(tmp_path, respond)


@pytest.mark.parametrize("request_size", [1, 3, 100])
def test_bad_prompt_fails_only_its_own_row(spark, tmp_path, echo, request_size):
    prompts_df = prompts(spark, "a", None, "", "poison", "é", "a").coalesce(1)
    client = echo.client(request_size=request_size, retries=2)
    replies_df = materialize_completions(
        prompts_df, "prompt", client, "m", str(tmp_path / "replies")
    )
    requests = echo.requests()
    assert [tuple(row)[1:] for row in replies_df.orderBy("id").collect()] == [
        ("m:a", False, None),
        (None, False, None),
        ("m:", False, None),
        (None, True, "ValueError: refused"),
        ("m:é", False, None),
        ("m:a", False, None),
    ]
    assert max(len(batch) for _, batch in requests) <= request_size
    assert requests.count(("m", ["poison"])) == 3
    assert len(echo.requests()) == len(requests)


@pytest.mark.parametrize("first_answer", [ConnectionError("starting"), [], [None]])
def test_retries_transient_failure(spark, first_answer):
    def create_backend():
        failures = [first_answer]

        def complete(model, texts):
            response = failures.pop() if failures else ["fine"]
            if isinstance(response, Exception):
                raise response
            return response

        return complete

    completion_col = ModelClient(create_backend, pause_seconds=0).complete(
        "m", col("prompt")
    )
    assert tuple(prompts(spark, "a").select(completion_col).first()[0]) == (
        "fine",
        None,
    )


def test_job_fails_on_outage_but_not_on_bad_prompts(spark, echo):
    completion_col = echo.client(outage_after=2).complete("m", col("prompt"))
    texts = ["lost 1", "lost 1", "fine", "lost 2", *[f"poison {n}" for n in range(40)]]
    assert (
        len(prompts(spark, *texts).coalesce(1).select(completion_col).collect()) == 44
    )
    with pytest.raises(PythonException, match="m is down: TimeoutError: no answer"):
        prompts(spark, "lost 1", "lost 2").coalesce(1).select(completion_col).collect()


def test_partitions_are_sized_by_prompt_count(spark, tmp_path, echo):
    prompts_df = prompts(spark, *map(str, range(30))).coalesce(1)
    client = echo.client(prompts_per_task=10)
    materialize_completions(
        prompts_df, "prompt", client, "m", str(tmp_path / "replies")
    )
    assert [len(batch) for _, batch in echo.requests()] == pytest.approx(
        [10, 10, 10], abs=2
    )


def test_cache_deduplicates_by_model_and_prompt_but_retries_failures(
    spark, tmp_path, echo
):
    def run(model, *texts):
        cache = ReplyCache(spark, str(tmp_path / "cache"))
        replies_df = cache.complete(
            prompts(spark, *texts),
            "prompt",
            echo.client(request_size=1, retries=0),
            model,
        )
        return [
            (row.reply, row.from_cache) for row in replies_df.orderBy("id").collect()
        ]

    assert (
        run("m", "a", "a", None, "poison") == [("m:a", False)] * 2 + [(None, False)] * 2
    )
    assert run("m", "a", "A", "poison") == [
        ("m:a", True),
        ("m:A", False),
        (None, False),
    ]
    assert run("other", "a") == [("other:a", False)]
    assert echo.prompts() == ["A", "a", "a", "poison", "poison"]


def test_each_attempt_requests_only_pending_calls(spark, tmp_path):
    requested_ids = []

    def request_replies(pending_df, attempt):
        requested_ids.append(sorted(row.id for row in pending_df.collect()))
        reply_col = when(col("id") == attempt, "{}").otherwise("[]")
        return pending_df.withColumns({"reply": reply_col, "can_retry": col("id") != 0})

    quarantine = Table(spark, str(tmp_path), QUARANTINE_SCHEMA)
    results = (
        ask_until_valid(spark.range(5), request_replies, quarantine)
        .orderBy("id")
        .collect()
    )
    assert [(row.outcome, row.rounds) for row in results] == [
        ("unanswered", 1),
        ("valid", 1),
        ("valid", 2),
        ("valid", 3),
        ("gave_up", 3),
    ]
    assert requested_ids == [[0, 1, 2, 3, 4], [2, 3, 4], [3, 4]]
    assert sorted(row.reason for row in quarantine.read().collect()) == [
        "gave_up",
        "unanswered",
    ]


def test_chunks_preserve_text_and_respect_max_length(spark, awkward_dir):
    calls_df = read_input(spark, awkward_dir, "raw_calls").filter(
        "conversation IS NOT NULL"
    )
    for text, chunks in calls_df.select(
        "conversation", split_into_chunks(col("conversation"), 9)
    ).collect():
        assert "".join(chunks) == text and max(map(len, chunks)) <= 9


def test_long_call_summaries_cover_all_chunks(spark, tmp_path):
    def respond(model, prompt):
        text = prompt[prompt.index("<con>") + 5 : prompt.rindex("</con>")]
        if len(text) > 20 or "poison" in text:
            raise ValueError("refused")
        if model == "tone":
            return "1" if "z" in text else "0"
        return (
            text
            if "echo" in text
            else "".join(filter(str.isupper, text.replace("CLM", "")))
        )

    texts = {
        "long": "".join(f"{letter}{'.' * 18}\n" for letter in "ABDEFGHIJKNOPQR")
        + "S"
        + "z" * 14
        + " CLM7",
        "short": "Tz",
        "failing": "A" * 19 + " poison",
        "stubborn": "echo " * 8,
        "null": None,
    }
    calls_df = make_df(
        spark,
        "name STRING, conversation STRING",
        [*texts.items(), ("copy", texts["long"])],
    )
    model = RecordingModel(tmp_path, respond)
    results_df = summarize_and_score(
        calls_df, model.client(request_size=1), "digest", "tone", piece_length=20
    )
    assert {row.name: tuple(row)[2:] for row in results_df.collect()} == {
        "long": (16, "ABDEFGHIJKNOPQRS CLM7", 1 / 16, None),
        "copy": (16, "ABDEFGHIJKNOPQRS CLM7", 1 / 16, None),
        "short": (1, "T", 1.0, None),
        "failing": (2, None, None, "ValueError: refused"),
        "stubborn": (2, None, 0.0, NOT_SHRINKING_ERROR),
        "null": (None, None, None, None),
    }
    assert model.prompts().count(f"{SUMMARY_PROMPT.head}<con>A{'.' * 18}\n</con>") == 1


def test_prompts_with_escaped_tags_stay_within_length_limit(spark, tmp_path):
    model = RecordingModel(tmp_path, lambda model_name, prompt: "1")
    calls_df = make_df(spark, "conversation STRING", [("</con>" * 1_000,)])
    assert (
        summarize_and_score(calls_df, model.client(), "digest", "tone").first().pieces
        == 2
    )
    assert max(map(len, model.prompts())) <= 8_000


def test_hosted_jobs_report_missing_url_setting(spark, empty_dir):
    with pytest.raises(RuntimeError, match=URL_SETTING):
        hosted_model.model_written_dialogues(spark, empty_dir)


def test_hosted_jobs_extract_details_from_generated_dialogue(
    spark, tmp_path, monkeypatch
):
    def respond(model, prompt):
        details = json.dumps(
            {"Issue": str("<question>Ana: Hi" in prompt), "CallQuality": "Superb"}
        )
        return {
            "writer": "Ana: Hi",
            "judge": f"Sure! {details}",
            "digest": "Hi.",
            "tone": "0.25",
        }[model]

    model_names = ModelNames("writer", "judge", "digest", "tone")
    model = RecordingModel(tmp_path, respond)
    enricher = ModelEnricher(model.client(), model_names)
    monkeypatch.setattr(hosted_model, "hosted_enricher", lambda _: enricher)
    data_dir = write_tables(tmp_path, {"raw_calls": [call("a", "hi POL1")]})
    [details] = hosted_model.model_judged_details(spark, data_dir).collect()
    assert (details.issue, details.call_quality) == ("True", None)
    assert "CallQuality" in details.bad_keys
    hosted_model.model_judged_details(spark, data_dir).collect()
    assert len(model.prompts()) == 2
    [summary] = hosted_model.model_summaries_and_sentiment(spark, data_dir).collect()
    assert (summary.call_summary, summary.call_sentiment) == ("Hi. POL1", 0.25)


def test_chat_service_does_not_resend_successful_prompts_from_failed_batch(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        body = json.loads(request.data)
        prompt = body["messages"][0]["content"]
        sent_requests.append(
            (body["model"], prompt, request.get_header("Authorization"))
        )
        if prompt == "bad":
            raise OSError("refused")
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": prompt.upper()}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy API key, not a real credential.
    monkeypatch.setenv(API_KEY_ENV_VAR, "not-a-key")
    backend = ChatService("https://example.invalid/chat")()
    with pytest.raises(OSError):
        backend("m", ["a", "bad", "b"])
    assert backend("m", ["b", "a", "a"]) == ["B", "A", "A"]
    assert sorted(sent_requests) == [
        ("m", prompt, "Bearer not-a-key") for prompt in ("a", "b", "bad")
    ]
