"""Tests for the physical plan properties that determine job performance at scale."""

from functools import partial

import pytest

from callweave.loading.audit import count_rows_by_stage
from callweave.loading.backfill import backfill
from callweave.loading.deliveries import Delivery
from callweave.loading.enrichers import (
    ModelEnricher,
    RuleEnricher,
    dialogue_rows,
    enriched_rows,
)
from callweave.loading.loader import load
from callweave.loading.store import CallStore, with_row_digest
from callweave.operators.rules import with_call_fields
from callweave.operators.skew import KeySet
from callweave.plans import landing, loads, model_log, prompts, reports
from callweave.schemas import ENRICHED_COLUMN_RENAMES
from callweave.sources.inputs import read_input
from callweave.workspace import written
from tests.fakes import RecordingModel, call, make_df


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_offline_enrichment_has_no_shuffle_or_python_udf(
    spark, sample_dir, lexicon, plan_of
):
    enricher = RuleEnricher(lexicon)
    calls = read_input(spark, sample_dir, "raw_calls")
    plan = plan_of(enriched_rows(dialogue_rows(calls, enricher), enricher))
    assert "Exchange" not in plan and "Python" not in plan


def test_unused_rules_and_columns_are_pruned(spark, sample_dir, plan_of):
    calls = with_call_fields(
        read_input(spark, sample_dir, "raw_calls"), "issue", "claim_number"
    )
    plan = plan_of(calls.filter("duration > 60").select("claim_number"))
    assert "Representative" not in plan
    assert "GreaterThan(duration,60.0)" in plan
    assert "ReadSchema: struct<conversation:string,duration:double>" in plan


def test_lateral_join_is_planned_as_native_generator(spark, sample_dir, plan_of):
    plan = plan_of(prompts.lateral_table_function(spark, sample_dir))
    assert "Join" not in plan and "Python" not in plan


def test_partition_udtf_shuffles_once_and_uses_arrow(spark, sample_dir, plan_of):
    plan = plan_of(prompts.partition_table_function(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "ArrowEvalPythonUDTF" in plan and "BatchEvalPython" not in plan


def test_latest_versions_use_partial_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(loads.latest_call_versions(spark, sample_dir))
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [reports.review_queue, reports.intent_keywords])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, job):
    assert ", Partial" in plan_of(job(spark, sample_dir))


def test_landed_records_are_not_broadcast(spark, sample_dir, plan_of):
    calls = landing.read_calls_csv(spark, sample_dir)
    large_df = spark.range(10**9).selectExpr("string(id) AS audiofile")
    assert "SortMergeJoin [audiofile" in plan_of(calls.join(large_df, "audiofile"))


def test_size_estimates_do_not_compound_across_materialized_steps(spark, plan_of):
    df = spark.range(100)
    for _ in range(3):
        df = written(df.join(df.selectExpr("id"), "id"))
    assert "Broadcast" in plan_of(spark.range(10**9).join(df, "id"))


def test_large_backfill_shuffles_and_writes_transcripts_once_per_pass(
    spark, tmp_path, monkeypatch, plan_of
):
    # The calls and model replies are synthetic.
    calls = with_row_digest(
        make_df(spark, "raw_calls", [call("a"), call("b"), call("mute", None)])
    )
    store = CallStore(spark, str(tmp_path))
    model = RecordingModel(tmp_path, lambda *_: "1")
    store.enriched.append(calls.withColumnsRenamed(ENRICHED_COLUMN_RENAMES))
    plans, original_write = [], type(calls).write.fget

    def spy_write(df):
        plans.append(plan_of(df))
        return original_write(df)

    monkeypatch.setattr(type(calls), "write", property(spy_write))
    monkeypatch.setattr(
        "callweave.loading.backfill.KeySet", partial(KeySet, max_broadcast_bytes=0)
    )
    assert backfill(store, ModelEnricher(model.client())) == 2
    assert [(plan.count("Exchange"), "Join" in plan) for plan in plans] == [
        (1, False)
    ] * 2
    assert len(model.prompts()) == 2 * 4 and store.enriched.read().count() == 3


def test_append_load_scans_raw_table_only_to_build_dialogues(
    spark, tmp_path, monkeypatch, lexicon
):
    # The calls are synthetic.
    calls = make_df(
        spark, "raw_calls", [call("a"), call("a"), call(None, None), call("b", "")]
    )
    store = CallStore(spark, str(tmp_path))
    scanned_files = []
    original_first = type(calls).first

    def spy_first(df):
        scanned_files.extend(df.inputFiles())
        return original_first(df)

    monkeypatch.setattr(type(calls), "first", spy_first)
    for _ in range(2):
        load(store, Delivery.of_rows(calls), RuleEnricher(lexicon), "append")
    assert not scanned_files
    counts = count_rows_by_stage(*store.read_stages(), by=["audiofile"]).drop(
        "scored_rows"
    )
    assert set(map(tuple, counts.collect())) == {
        ("a", 4, 6, 8),
        (None, 2, 3, 4),
        ("b", 2, 3, 4),
    }


def test_task_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(task_name,details)" in plan_of(
        model_log.parse_model_json(spark, sample_dir)
    )
