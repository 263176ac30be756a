"""Tests for stored tables: schema enforcement, atomic writes, merges and upserts."""

import pytest
from pyspark.sql.functions import col, lit, to_json

from callweave.functions.json_values import parse_json
from callweave.functions.values import digest
from callweave.loading.retractions import CorrectableTable
from callweave.operators.skew import KeySet
from callweave.sources.catalog import CallDatabase
from callweave.sources.table import KeyedTable, Table, TableVersion
from tests.fakes import call, make_df

COLUMNS = "name STRING, amount BIGINT"


def read_sorted_rows(table):
    return sorted(
        (tuple(row) for row in table.read().drop("revision").collect()), key=repr
    )


def test_append_resolves_columns_by_name_and_fills_missing_with_null(spark, tmp_path):
    table = Table(spark, str(tmp_path), "name VARCHAR(3), amount BIGINT, note STRING")
    assert read_sorted_rows(table) == []
    assert (
        table.append(make_df(spark, "amount INT, name STRING", [(1, "💥💥💥")] * 2))
        == 2
    )
    assert read_sorted_rows(table) == [("💥💥💥", 1, None)] * 2


@pytest.mark.parametrize(
    "document",
    ["null", "{}", "[]", '{"":1,"A":{},"a":[null],"a b.c":1.5}', "[" * 300 + "]" * 300],
)
def test_variant_column_round_trips_json_values(spark, tmp_path, document):
    table = Table(spark, str(tmp_path), "document VARIANT")
    table.append(
        spark.range(0, 3, 1, 1).select(parse_json(lit(document)).alias("document"))
    )
    assert table.read().select(to_json("document")).collect() == [(document,)] * 3


def test_varchar_overflow_fails_atomically_without_truncating(spark, tmp_path):
    table = Table(spark, str(tmp_path), "name VARCHAR(3)")
    table.append(make_df(spark, "name STRING", [("old",)]))
    with pytest.raises(Exception, match="more than 3 characters"):
        table.append(
            spark.range(0, 1001, 1, 4).select(col("id").cast("string").alias("name"))
        )
    assert read_sorted_rows(Table(spark, str(tmp_path), "name STRING")) == [("old",)]


def test_replacing_table_preserves_files_and_existing_snapshots(spark, tmp_path):
    table = Table(spark, str(tmp_path), COLUMNS)
    table.append(make_df(spark, COLUMNS, [("a", 1)]), {"feed": 3})
    table.create()
    snapshot_df = table.read()
    original_files = set(tmp_path.rglob("*"))
    assert table.has_reached({"feed": 3}) and not table.has_reached({"feed": 4})
    table.create(replace=True)
    assert read_sorted_rows(table) == [] and not table.has_reached({"feed": 3})
    assert snapshot_df.count() == 1 and original_files <= set(tmp_path.rglob("*"))


def test_version_tracks_max_rows_per_file(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT")
    table.append(spark.range(0))
    assert table.version().fullest_file == 0
    table.append(spark.range(0, 40, 1, 4).filter("id < 25"))
    table.append(spark.range(0, 12, 1, 4))
    assert Table(spark, str(tmp_path), "id BIGINT").version().fullest_file == 10
    table.overwrite(spark.range(0, 12, 1, 4))
    assert table.version().fullest_file == 3
    assert TableVersion(1, {"part without a figure": 7}).fullest_file == 7


def test_other_table_instances_resolve_latest_version(spark, tmp_path):
    writer = Table(spark, str(tmp_path), COLUMNS)
    reader = Table(spark, str(tmp_path), COLUMNS)
    for version_number in range(1, 21):
        writer.create(replace=True)
        assert Table(spark, str(tmp_path), COLUMNS).version().number == version_number
    assert reader.version().number == 20


@pytest.mark.parametrize(
    "max_broadcast_bytes, max_retractions", [(0, 10), (1000, 10), (1000, 3)]
)
def test_merge_rewrites_files_only_when_retractions_exceed_limit(
    spark, tmp_path, max_broadcast_bytes, max_retractions
):
    def make_hashed_df(*rows):
        return make_df(spark, COLUMNS, rows).withColumn(
            "row_digest", digest("name", "amount")
        )

    def merge_and_read(names, updates_df):
        keys = KeySet(make_df(spark, "name STRING", zip(names)), max_broadcast_bytes)
        table.merge("name", keys, updates_df)
        return sorted((row[:2] for row in table.read().collect()), key=repr)

    path = str(tmp_path / "odd name %20")
    table = CorrectableTable(
        spark, path, f"{COLUMNS}, row_digest BINARY", max_retractions
    )
    table.append(
        make_hashed_df(
            ("kept", 1), (None, 2), ("old", 3), ("old", 3), ("old", 4), ("gone", 7)
        )
    )
    original_version = table.version()
    original_files = set(table.read().inputFiles())
    merged = merge_and_read(
        ["old", "gone", "new"], make_hashed_df(("old", 3), ("new", 9))
    )
    assert merged == [("kept", 1), ("new", 9), ("old", 3), (None, 2)]
    assert table.row_count() == 4 and table.read_since(original_version) is None
    assert (
        original_files < set(table.read().inputFiles())
        and len(table.version().parts) == 2
    )
    assert merge_and_read(["old"], make_hashed_df(("gone", 7))) == [
        ("gone", 7),
        ("kept", 1),
        ("new", 9),
        (None, 2),
    ]
    assert table.row_count() == 4
    assert original_files.isdisjoint(table.read().inputFiles()) == (
        max_retractions == 3
    )


def test_catalog_table_appends_are_visible_to_sql(spark, tmp_path):
    database = CallDatabase(spark, "appended_calls", str(tmp_path / "it's here"))
    calls = make_df(spark, "raw_calls", [call("a")])
    for count in (1, 2):
        database.append("raw_calls", calls.select(*reversed(calls.columns)))
        names = spark.sql("SELECT audiofile FROM appended_calls.raw_calls")
        assert names.collect() == [("a",)] * count
    reopened = CallDatabase(spark, "reopened_calls", str(tmp_path / "it's here"))
    assert reopened.read("raw_calls").count() == 2


def test_insert_resolves_columns_by_position_and_quarantines_invalid_rows(
    spark, tmp_path
):
    database = CallDatabase(spark, "inserted_calls", str(tmp_path))
    exprs = [
        "date(NULL)",
        "repeat('n', id)",
        "'url'",
        "'raw'",
        "'said'",
        "1D",
        "parse_json('7')",
    ]
    database.insert_enriched(spark.range(99, 102).selectExpr(*exprs, "'short'", "0.5D"))
    stored = database.read("enriched_calls").selectExpr(
        "length(audio_file_name)",
        "prompted_conversation",
        "call_sentiment",
        "response_given",
    )
    assert sorted(stored.collect()) == [
        (99, "said", 0.5, None),
        (100, "said", 0.5, None),
    ]
    [quarantined_row] = database.read("quarantined_records").collect()
    assert (
        quarantined_row.reason == "name_too_long"
        and "n" * 101 in quarantined_row.record
    )


def test_upsert_replaces_rows_by_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["name"], compact_after=2)
    for rows in ([("a", 1), (None, 1)], [("b", 2)], [("a", None)], [(None, 4)]):
        table.upsert(make_df(spark, COLUMNS, rows))
    assert read_sorted_rows(table) == [("a", None), ("b", 2), (None, 4)]
    assert len(table.history.version().parts) == 2


def test_add_is_idempotent_and_writes_only_affected_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["name"])
    table.add(make_df(spark, COLUMNS, [("a", 1), (None, 2)]), {"feed": 0})
    for _ in range(2):
        table.add(make_df(spark, COLUMNS, [(None, 10)]), {"feed": 1})
    assert read_sorted_rows(table) == [("a", 1), (None, 12)]
    assert table.history.version().row_count == 3
