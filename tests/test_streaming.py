"""Tests for streaming jobs, restarted for every batch. All calls and log rows are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from callweave.loading.enrichers import RuleEnricher
from callweave.loading.store import CallStore, with_row_digest
from callweave.schemas import CALL_COLUMNS
from callweave.sources.landing import LandingFolder
from callweave.streaming.calls import ClaimStates, DailyIntents
from callweave.streaming.loading import (
    apply_changes,
    drop_duplicate_calls,
    load_landing_files,
)
from callweave.streaming.model_log import Outages, match_replies
from callweave.streaming.runtime import Run, read_input_stream
from tests.fakes import FailingEnricher, call, make_change, make_df

NOON = datetime(2025, 3, 9, 12)


class Feed:
    def __init__(self, spark, tmp_path, table):
        self._spark = spark
        self._table = table
        self._folder = tmp_path / table

    def after(self, rows):
        """Append ``rows`` to the source directory and return a streaming DataFrame over it."""
        make_df(self._spark, self._table, rows).write.mode("append").parquet(
            str(self._folder)
        )
        return read_input_stream(self._spark, str(self._folder), self._table)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"), stop_when_done=True)


def to_multiset(df):
    return Counter(map(tuple, df.collect()))


def request(reply_id, offset_minutes, audiofile="a", **overrides):
    requested_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "reply_id": reply_id,
        "audiofile": audiofile,
        "task_name": "details",
        "requested_at": requested_at,
        **overrides,
    }


def test_replaying_file_batch_is_idempotent(spark, tmp_path, run, lexicon):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    folder = LandingFolder(spark, str(landing_dir))
    store = CallStore(spark, str(tmp_path / "store"))
    csv_text = (
        ",".join(CALL_COLUMNS) + "\n2020-01-01,a.wav,Good.,,1\nyesterday,b.wav,,,\n"
    )
    (landing_dir / "first.csv").write_text(csv_text)
    with pytest.raises(StreamingQueryException, match="power cut"):
        load_landing_files(
            folder, store, FailingEnricher(lexicon), run
        ).awaitTermination()
    for name in ("second 100%.csv", "_third.csv", "receipt.json"):
        (landing_dir / name).write_text(csv_text)
    for _ in range(2):
        load_landing_files(folder, store, RuleEnricher(lexicon), run).awaitTermination()
    assert [df.count() for df in store.read_stages()] == [3, 3, 3]
    assert to_multiset(store.quarantine.read().select("source", "reason")) == {
        (name, "bad_date"): 1 for name in ("first.csv", "second 100%.csv", "_third.csv")
    }


def test_stale_upsert_does_not_undo_delete(spark, tmp_path, run):
    store = CallStore(spark, str(tmp_path / "store"))
    feed = Feed(spark, tmp_path, "call_changes")
    store.raw.append(
        with_row_digest(make_df(spark, "raw_calls", [call("a"), call("b"), call(None)]))
    )
    for changes in (
        [
            make_change(1, 9, "delete", "a"),
            make_change(2, 9, "delete", "b"),
            make_change(3, 9, "delete", None),
        ],
        [
            make_change(4, 8, "upsert", "a", "Stale."),
            make_change(5, 9, "upsert", "b", "Back."),
        ],
    ):
        apply_changes(feed.after(changes), store, run).awaitTermination()
    raw_df = store.raw.read().select("audiofile", "conversation", "change_id")
    assert to_multiset(raw_df) == {("b", "Back.", 5): 1, (None, "Hello.", None): 1}
    assert to_multiset(store.quarantine.read().select("reason")) == {("no_name",): 1}


def test_deduplicates_calls_across_restarts(spark, tmp_path, run):
    feed = Feed(spark, tmp_path, "raw_calls")
    output_path = str(tmp_path / "distinct")
    far_future = datetime(2030, 1, 1)
    for calls in (
        [call("a"), call("a"), call(None, None)],
        [call("a", landed_at=far_future), call(None, None), call(None, "")],
    ):
        drop_duplicate_calls(feed.after(calls), output_path, run).awaitTermination()
    deduplicated_df = spark.read.parquet(output_path).select(
        "audiofile", "conversation"
    )
    assert to_multiset(deduplicated_df) == {
        ("a", "Hello."): 1,
        (None, None): 1,
        (None, ""): 1,
    }


def test_late_call_updates_totals_for_its_event_date(spark, tmp_path, run, lexicon):
    feed = Feed(spark, tmp_path, "raw_calls")
    totals = DailyIntents(spark, str(tmp_path / "totals"))
    for calls in (
        [call("a", "good status"), call("b", None, 30)],
        [call("c", "bad bad status")],
    ):
        totals.follow(feed.after(calls), lexicon, run).awaitTermination()
    assert to_multiset(totals.read()) == {
        (date(2025, 1, 1), "Claim Status", 2, 1, -2): 1,
        (date(2025, 1, 30), None, 1, 0, 0): 1,
    }


def test_claim_escalates_on_third_distinct_recording(spark, tmp_path, run):
    feed = Feed(spark, tmp_path, "raw_calls")
    claims = ClaimStates(spark, str(tmp_path / "claims"))
    first_batch = [
        call("a", "dispute CLM1", 5),
        call("b", "status CLM1", 9),
        call(None, "CLM2"),
        call("x"),
    ]
    claims.follow(feed.after(first_batch), run).awaitTermination()
    assert not any(row.escalate for row in claims.read().collect())
    claims.follow(
        feed.after([*first_batch[:2], call("c", "renew CLM1", 2)]), run
    ).awaitTermination()
    assert to_multiset(claims.read()) == {
        ("CLM1", 3, date(2025, 1, 2), date(2025, 1, 9), "Claim Status", True, True): 1,
        (
            "CLM2",
            0,
            date(2025, 1, 1),
            date(2025, 1, 1),
            "General Inquiry",
            False,
            False,
        ): 1,
    }


def test_calls_join_replies_regardless_of_arrival_order(spark, tmp_path, run):
    call_feed = Feed(spark, tmp_path, "raw_calls")
    reply_feed = Feed(spark, tmp_path, "model_replies")
    output_path = str(tmp_path / "matches")
    early_reply = request(1, 0, "b", reply="{}")
    late_reply = request(2, 60, reply="oops")
    unmatched_replies = [
        request(3, 60.001, reply="{}"),
        request(4, -1, reply="{}"),
        request(5, 1),
    ]
    for calls, replies in (
        ([call("a", landed_at=NOON)], [early_reply]),
        (
            [call("a", landed_at=NOON), call("b", landed_at=NOON)],
            [early_reply, late_reply, *unmatched_replies],
        ),
    ):
        match_replies(
            call_feed.after(calls), reply_feed.after(replies), output_path, run
        ).awaitTermination()
    assert to_multiset(spark.read.parquet(output_path)) == {
        ("b", NOON, 1, 0, True): 1,
        ("a", NOON, 2, 3_600_000, False): 1,
    }


def test_late_error_merges_adjacent_bursts(spark, tmp_path, run):
    feed = Feed(spark, tmp_path, "model_replies")
    outages = Outages(spark, str(tmp_path / "outages"))

    def ingest_and_get_bursts(*offsets):
        errors = [
            request(offset, offset, f"call {offset % 2}", error_code="timeout")
            for offset in offsets
        ]
        outages.follow(feed.after(errors), run).awaitTermination()
        bursts_df = outages.read().selectExpr(
            "minute(first_error_at)", "minute(last_error_at)", "errors", "calls"
        )
        return sorted(map(tuple, bursts_df.collect()))

    assert ingest_and_get_bursts(0, 2, 22, 24, 35, 50, 52) == [
        (0, 2, 2, 1),
        (22, 24, 2, 1),
        (50, 52, 2, 1),
    ]
    assert ingest_and_get_bursts(12) == [(0, 24, 5, 1), (50, 52, 2, 1)]
    assert ingest_and_get_bursts(2, 25) == [(0, 35, 7, 2), (50, 52, 2, 1)]
    assert ingest_and_get_bursts(59) == [(0, 35, 7, 2), (50, 59, 3, 2)]
