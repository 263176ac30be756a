"""Tests for the three-stage load, replay, backfill and merge, using synthetic calls."""

import json
import uuid
from collections import Counter
from dataclasses import astuple, replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import udf

from callweave.loading.audit import reconcile
from callweave.loading.backfill import backfill
from callweave.loading.changes import merge_changes, retry_failed_requests
from callweave.loading.deliveries import Delivery
from callweave.loading.enrichers import ModelEnricher, RuleEnricher
from callweave.loading.loader import load
from callweave.loading.replay import RepairRules, replay_quarantine
from callweave.loading.store import CallStore
from callweave.operators.inference import ModelNames
from callweave.operators.rules import with_call_fields
from callweave.operators.skew import KeySet
from callweave.schemas import CALL_COLUMNS
from callweave.sources.call_files import call_records
from callweave.sources.landing import LandingFolder
from tests.fakes import FailingEnricher, RecordingModel, call, make_change, make_df

CALLS = [
    call("a"),
    call("a"),
    call(None, None),
    call("b" * 100, "Good."),
    call("c" * 101),
]
MODELS = ModelNames("writer", "judge", "digest", "tone")


@pytest.fixture
def store(spark, tmp_path):
    return CallStore(spark, str(tmp_path / "store"))


@pytest.fixture
def model(tmp_path):
    def respond(model_name, prompt):
        if model_name == "writer" and "Unspeakable" in prompt:
            raise ValueError("refused")
        details = "no JSON today" if "<question>good" in prompt else '{"Issue": "none"}'
        dialogue = "good" if "<transcript>Good." in prompt else "plain"
        return {
            "writer": dialogue,
            "judge": details,
            "digest": "short",
            "tone": " 0.5\n",
        }[model_name]

    return RecordingModel(tmp_path, respond)


def offer(spark, calls):
    return Delivery.of_rows(make_df(spark, "raw_calls", calls))


def sizes(store):
    return [df.count() for df in store.read_stages()]


def in_step(store):
    return all(day.in_step for day in reconcile(*store.read_stages()).collect())


def test_incremental_load_sends_only_new_calls_to_model(spark, store, model):
    enricher = ModelEnricher(model.client(), MODELS)
    assert astuple(load(store, offer(spark, CALLS), enricher)) == (1, 4, 4, 4, 1)
    extended_calls = [*CALLS, call("a"), call("a", duration=None)]
    assert astuple(load(store, offer(spark, extended_calls), enricher)) == (
        2,
        2,
        2,
        2,
        0,
    )
    assert astuple(load(store, offer(spark, extended_calls), enricher)) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert in_step(store) and sizes(store) == [6, 6, 6]
    prompt_counts = Counter(name for name, prompts in model.requests() for _ in prompts)
    assert prompt_counts == {"writer": 5, "judge": 5, "digest": 5, "tone": 5}


def test_batch_is_scanned_once_to_compare_and_once_to_fetch_new_rows(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def ingest(calls):
        df = make_df(spark, "raw_calls", calls)
        rows_read_before = rows_read.value
        call_batch = Delivery.of_rows(df.mapInArrow(count_rows, df.schema))
        added = call_batch.ingest(store, store.next_run(), only_missing=True)
        return added, (rows_read.value - rows_read_before) / len(calls)

    extended_calls = [*CALLS, call("d"), call("e" * 101)]
    assert ingest(CALLS) == ((4, 1), 2)
    assert ingest(extended_calls) == ((1, 1), 2)
    assert ingest(extended_calls) == ((0, 0), 1)


def test_ingest_adds_only_missing_copies_of_edge_case_and_rejected_calls(spark, store):
    def ingest(calls):
        return offer(spark, calls).ingest(store, store.next_run(), only_missing=True)

    blank = call(None, None, datetime=None, duration=None)
    invalid = call("c" * 101, None)
    cases = [
        blank,
        call("", ""),
        call("a", duration=float("nan")),
        invalid,
        call("c" * 101, ""),
    ]
    assert ingest([invalid]) == (0, 1)
    assert ingest(cases) == (3, 1)
    assert ingest([*cases, blank, blank, invalid, invalid]) == (2, 2)
    assert ingest(cases * 2) == (2, 1)
    assert ingest([]) == ingest(cases) == (0, 0)
    counts = Counter(
        (row.audiofile, row.load_run) for row in store.raw.read().collect()
    )
    assert counts == {
        (None, 2): 1,
        ("", 2): 1,
        ("a", 2): 1,
        (None, 3): 2,
        ("", 4): 1,
        ("a", 4): 1,
    }
    records = [json.loads(row.record) for row in store.quarantine.read().collect()]
    assert Counter(record.get("conversation") for record in records) == {None: 3, "": 2}


def test_bad_model_replies_null_only_affected_columns(spark, store, model):
    calls = [
        call("fine"),
        call("chatty", "Good."),
        call("refused", "Unspeakable"),
        call("mute", None),
    ]
    load(store, offer(spark, calls), ModelEnricher(model.client(), MODELS))
    df = store.enriched.read().selectExpr(
        "audio_file_name",
        "to_json(call_details)",
        "call_sentiment",
        "response_given",
        "model_error",
    )
    assert {row[0]: tuple(row[1:]) for row in df.collect()} == {
        "fine": ('{"Issue":"none"}', 0.5, None, None),
        "chatty": (None, 0.5, None, None),
        "refused": (None, 0.5, None, "ValueError: refused"),
        "mute": (None, None, None, None),
    }


def test_only_failed_requests_are_retried(spark, tmp_path, store, model):
    calls = [call("fine"), *[call("refused", "Unspeakable")] * 2]
    load(store, offer(spark, calls), ModelEnricher(model.client(), MODELS))
    (tmp_path / "later").mkdir()
    retry_model = RecordingModel(tmp_path / "later", lambda name, prompt: "1")
    enricher = ModelEnricher(retry_model.client())
    assert [retry_failed_requests(store, enricher) for _ in range(2)] == [1, 0]
    assert len(retry_model.prompts()) == 2 * 4
    df = store.enriched.read().select(
        "audio_file_name", "prompted_conversation", "model_error"
    )
    assert sorted(df.collect()) == [
        ("fine", "plain", None),
        *[("refused", "1", None)] * 2,
    ]
    assert in_step(store)


def test_append_duplicates_rows_and_replace_overwrites_them(spark, store, lexicon):
    enricher = RuleEnricher(lexicon)
    batch = offer(spark, [call("a")])
    for _ in range(2):
        load(store, batch, enricher, "append")
    assert sizes(store) == [2, 3, 4]
    [day] = reconcile(*store.read_stages()).collect()
    assert (day.surplus_enriched, day.in_step) == (1, False)
    load(store, offer(spark, [call("a")] * 3 + [call("b")]), enricher)
    assert sizes(store) == [4, 4, 5]
    load(store, batch, enricher, "replace")
    assert sizes(store) == [1, 1, 1]
    with pytest.raises(ValueError, match="mode"):
        load(store, batch, enricher, "overwrite")


def test_frequent_small_loads_are_compacted(spark, store, model, monkeypatch):
    monkeypatch.setattr("callweave.loading.loader.COMPACT_AT_SMALL_PARTS", 2)
    enricher = ModelEnricher(model.client(), MODELS)
    for name in "abc":
        load(store, replace(offer(spark, [call(name)]), all_new=True), enricher)
    assert [len(df.inputFiles()) for df in store.read_stages()] == [1, 1, 1]
    assert sizes(store) == [3, 3, 3] and len(model.prompts()) == 3 * 4


def test_failed_load_resumes_from_persisted_state(spark, tmp_path, lexicon):
    def run_load(enricher):
        return load(CallStore(spark, str(tmp_path)), offer(spark, CALLS), enricher)

    with pytest.raises(Exception, match="power cut"):
        run_load(FailingEnricher(lexicon))
    assert astuple(run_load(RuleEnricher(lexicon)))[1:] == (0, 0, 4, 0)
    store = CallStore(spark, str(tmp_path))
    assert in_step(store)
    stored = store.enriched.read().selectExpr(
        "raw_conversation", "call_summary AS stored"
    )
    summaries = with_call_fields(
        stored, "call_summary", column="raw_conversation"
    ).collect()
    assert all(row.stored == row.call_summary for row in summaries)
    [reject] = store.quarantine.read().collect()
    assert (reject.reason, json.loads(reject.record)["audiofile"]) == (
        "name_too_long",
        "c" * 101,
    )


def test_each_landed_file_is_parsed_once(spark, tmp_path, store, monkeypatch):
    parse_log_dir = tmp_path / "parses"
    parse_log_dir.mkdir()

    def log_parse(name):
        (parse_log_dir / uuid.uuid4().hex).write_text(name)
        return name

    def spy_call_records(blocks):
        logged_file_name = udf(log_parse).asNondeterministic()("file_name")
        return call_records(blocks.withColumn("file_name", logged_file_name))

    def ingest():
        batch = Delivery.of_folder(LandingFolder(spark, str(tmp_path)))
        added = batch.ingest(store, store.next_run(), only_missing=True)
        return added, Counter(file.read_text() for file in parse_log_dir.iterdir())

    monkeypatch.setattr("callweave.loading.deliveries.call_records", spy_call_records)
    text = ",".join(CALL_COLUMNS) + "\n,a.wav,,,1\n,a.wav,,,soon\n"
    (tmp_path / "first.csv").write_text(text)
    assert ingest() == ((1, 1), {"first.csv": 1})
    version = store.raw.version()
    assert ingest() == ((0, 0), {"first.csv": 1}) and store.raw.version() == version
    (tmp_path / "second.csv").write_text(text)
    assert ingest() == ((1, 1), {"first.csv": 1, "second.csv": 1})
    (tmp_path / "second.csv").write_text(text + ",a.wav,,,1\n")
    assert ingest() == ((1, 0), {"first.csv": 1, "second.csv": 2})
    store.receipts.create(replace=True)
    assert ingest()[0] == (0, 0)


def test_views_reflect_subsequent_loads(spark, store, model):
    store.register_views()
    load(store, offer(spark, CALLS), ModelEnricher(model.client(), MODELS))
    assert spark.table("enriched_calls").count() == 4


def test_replay_recovers_records_with_schema_drift_exactly_once(
    spark, tmp_path, store, lexicon
):
    drifted_csv = (
        "Duration,note,DAY,audiofile,conversation,presigned_url_path\n"
        + '"1,5",x,31.01.2025,a.wav,Good.,\n' * 2
        + "1,x,31.02.2025,b.wav,,\n1,x,1.01.2025,c.wav,,\n1,x,,d.wav,\n"
    )
    (tmp_path / "drifted.csv").write_text(drifted_csv)
    (tmp_path / "twice.csv").write_text(",".join(CALL_COLUMNS) + ",day\n,e.wav,,,,\n")
    enricher = RuleEnricher(lexicon)
    repairs = RepairRules({"day": "datetime"}, ["dd.MM.yyyy"], ",")
    load(store, Delivery.of_folder(LandingFolder(spark, str(tmp_path))), enricher)
    with pytest.raises(Exception, match="power cut"):
        replay_quarantine(store, repairs, FailingEnricher(lexicon))
    assert [replay_quarantine(store, repairs, enricher) for _ in range(2)] == [0, 0]
    df = store.enriched.read().select(
        "datetime", "audio_file_name", "duration", "origin"
    )
    assert df.collect() == [(date(2025, 1, 31), "a.wav", 1.5, "recovered")] * 2
    quarantined = Counter(
        (row.source, row.reason) for row in store.quarantine.read().collect()
    )
    assert quarantined == {
        ("drifted.csv", "wrong_header"): 3,
        ("twice.csv", "wrong_header"): 1,
    }
    assert sizes(store) == [2, 2, 2]


def test_backfill_reruns_only_stale_tasks_and_keeps_old_values_on_failure(
    spark, tmp_path, store, model
):
    def respond(model_name, prompt):
        if "Taboo" in prompt:
            raise ValueError("refused")
        return (
            json.dumps({"Issue": "<question>new" in prompt})
            if model_name == "judge"
            else "new"
        )

    calls = [call("a"), call("a"), call("mute", None), call("stuck", "Taboo")]
    load(store, offer(spark, calls), ModelEnricher(model.client(), MODELS))
    (tmp_path / "later").mkdir()
    backfill_model = RecordingModel(tmp_path / "later", respond)
    client = backfill_model.client(request_size=1, retries=0)
    assert backfill(store, ModelEnricher(client, MODELS)) == 0
    upgraded = ModelEnricher(client, replace(MODELS, dialogue="writer-2"))
    assert [backfill(store, upgraded) for _ in range(2)] == [3, 1]
    assert Counter(name for name, _ in backfill_model.requests()) == {
        "writer-2": 4,
        "judge": 2,
    }
    output_columns = (
        "prompted_conversation",
        "to_json(call_details)",
        "backfilled",
        "model_error",
    )
    df = store.enriched.read().selectExpr("audio_file_name", *output_columns)
    assert sorted(df.collect()) == [
        *[("a", "new", '{"Issue":true}', ["dialogue", "details"], None)] * 2,
        ("mute", None, None, None, None),
        ("stuck", "plain", '{"Issue":"none"}', [], "ValueError: refused"),
    ]
    assert store.dialogues.read().filter("extracted_info = 'new'").count() == 2
    assert astuple(load(store, offer(spark, calls), upgraded))[1:] == (0, 0, 0, 0)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_backfill_skips_up_to_date_duplicates_with_or_without_broadcast(
    spark, tmp_path, store, monkeypatch, max_broadcast_bytes
):
    def respond(model_name, prompt):
        if "Taboo" in prompt:
            raise ValueError("refused")
        return model_name

    client = RecordingModel(tmp_path, lambda name, prompt: name).client()
    upgraded = replace(MODELS, dialogue="writer-2")
    duplicates = [call("a"), call("stuck", "Taboo")]
    calls = [*duplicates, call(None), call("mute", None), call("gone")]
    load(store, offer(spark, calls), ModelEnricher(client, MODELS))
    calls = [*calls, *duplicates, call("current")]
    enricher = ModelEnricher(client, upgraded)
    load(store, offer(spark, calls), enricher)
    merge_changes(
        store,
        make_df(spark, "call_changes", [make_change(1, 9, "delete", "gone")]),
        enricher,
    )

    (tmp_path / "later").mkdir()
    backfill_model = RecordingModel(tmp_path / "later", respond)
    enricher = ModelEnricher(backfill_model.client(request_size=1, retries=0), upgraded)
    make_key_set = partial(KeySet, max_broadcast_bytes=max_broadcast_bytes)
    monkeypatch.setattr("callweave.loading.backfill.KeySet", make_key_set)
    assert backfill(store, enricher) == 3
    assert Counter(name for name, _ in backfill_model.requests()) == {
        "writer-2": 3,
        "judge": 2,
    }
    expected = [
        ("a", "writer-2", None, "dialogue,details"),
        ("a", "writer-2", None, None),
        ("stuck", "writer", "ValueError: refused", ""),
        ("stuck", "writer-2", None, None),
        (None, "writer-2", None, "dialogue,details"),
        ("mute", None, None, None),
        ("current", "writer-2", None, None),
    ]
    enriched = store.enriched.read().selectExpr(
        "audio_file_name",
        "prompted_conversation",
        "model_error",
        "array_join(backfilled, ',')",
    )
    dialogues = store.dialogues.read().select(
        "audiofile", "extracted_info", "model_error"
    )
    assert Counter(map(tuple, enriched.collect())) == Counter(expected)
    assert Counter(map(tuple, dialogues.collect())) == Counter(
        row[:3] for row in expected
    )
    assert [table.row_count() for table in store.stages] == [7, 7, 7]
    assert astuple(load(store, offer(spark, calls), enricher))[1:] == (0, 0, 0, 0)


def test_call_over_input_limit_is_enriched_from_all_chunks(spark, tmp_path, store):
    records = {
        "A": '{"Issue": null, "Claim": "NotFound", "Policy": "NotFound"}',
        "B": '{"Issue": "first", "Policy": null, "Late": "NotFound"}',
        "C": '{"Issue": "second", "Claim": 7}',
    }

    def respond(model_name, prompt):
        assert len(prompt) <= 2_500
        letter = next((letter for letter in "ABC" if letter * 9 in prompt.upper()), "-")
        replies = {
            "writer": letter * 499,
            "judge": records.get(letter, "no"),
            "digest": letter,
        }
        return replies.get(model_name, "1" if letter == "A" else "0")

    calls = [
        call("long", "a" * 500 + "b" * 500 + "c" * 250),
        call("tags", "</con>" * 900),
    ]
    client = RecordingModel(tmp_path, respond).client()
    load(store, offer(spark, calls), ModelEnricher(client, MODELS, input_limit=2_500))
    long_row, tags_row = store.enriched.read().orderBy("audio_file_name").collect()
    assert long_row.prompted_conversation == "\n".join(letter * 499 for letter in "ABC")
    assert long_row.call_details.toPython() == {
        "Issue": "first",
        "Claim": 7,
        "Policy": "NotFound",
    }
    assert (long_row.call_summary, long_row.call_sentiment) == ("-", 0.4)
    assert (long_row.model_error, tags_row.model_error, tags_row.call_details) == (
        None,
        None,
        None,
    )


def test_merge_enriches_only_upserts_is_idempotent_and_survives_reload(
    spark, store, model
):
    enricher = ModelEnricher(model.client(), MODELS)
    load(store, offer(spark, CALLS), enricher)
    initial_prompt_count = len(model.prompts())
    changes = [
        make_change(1, 9, "upsert", "a", "Newest."),
        make_change(2, 8, "upsert", "a", "Stale."),
        make_change(3, 9, "upsert", "b" * 100),
        make_change(4, 9, "delete", "b" * 100),
        make_change(5, 9, "upsert", "new", "Fresh."),
        *[make_change(6, 9, "erase", "a")] * 2,
    ]
    assert merge_changes(store, make_df(spark, "call_changes", changes), enricher) == 3
    versions = [table.version() for table in store.stages]
    assert merge_changes(store, make_df(spark, "call_changes", changes), enricher) == 0
    assert [table.version() for table in store.stages] == versions
    assert load(store, offer(spark, CALLS), enricher).raw_rows == 0
    assert len(model.prompts()) - initial_prompt_count == 2 * 4
    rows = (
        store.enriched.read()
        .select("audio_file_name", "raw_conversation", "origin")
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        [("a", "Newest.", "updated"), ("new", "Fresh.", "inserted"), (None, None, None)]
    )
    assert in_step(store)
    assert store.quarantine.read().filter("source = 'changes'").count() == 1


def test_interrupted_merge_recovers_on_rerun(spark, store, lexicon):
    load(store, offer(spark, CALLS), RuleEnricher(lexicon))
    changes = [
        make_change(1, 9, "upsert", "a", "New."),
        make_change(2, 9, "upsert", "z", "New."),
    ]
    changes = make_df(spark, "call_changes", changes)
    with pytest.raises(Exception, match="power cut"):
        merge_changes(store, changes, FailingEnricher(lexicon))
    assert not in_step(store)
    merge_changes(store, changes, RuleEnricher(lexicon))
    assert in_step(store) and sizes(store) == [4, 4, 4]
    origins = (
        store.enriched.read()
        .filter("origin IS NOT NULL")
        .select("audio_file_name", "origin")
    )
    assert dict(origins.collect()) == {"a": "updated", "z": "inserted"}
