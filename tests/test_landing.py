"""Tests for landing folder CSV ingestion. All files are synthetic, some deliberately malformed."""

import csv
import io
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from callweave.functions.csv_text import parse_csv_fields
from callweave.schemas import CALL_COLUMNS
from callweave.sources.call_files import call_records
from callweave.sources.landing import LandingFolder
from tests.awkward_tables import EdgeCaseTables
from tests.fakes import make_df

HEADER = ",".join(CALL_COLUMNS)


def make_landing_folder(spark, path, file_contents):
    folder = LandingFolder(spark, str(path))
    uploads_df = make_df(
        spark, "file_name STRING, file_text STRING", file_contents.items()
    )
    assert folder.place(uploads_df) == len(file_contents)
    return folder


def test_uploads_preserve_content_and_overwrite_existing_files(spark, tmp_path):
    path = tmp_path / "süd 100% landing [1]"
    make_landing_folder(spark, path, {"a.csv.gz": "first", "b": "", "_uploads": "x"})
    folder = make_landing_folder(spark, path, {"a.csv.gz": "\ufeffé\r\n"})
    assert (path / "a.csv.gz").read_bytes() == "\ufeffé\r\n".encode()
    files_df = folder.files().with_checksums().drop("checksum")
    assert sorted(files_df.collect()) == [("_uploads", 1), ("a.csv.gz", 7), ("b", 0)]


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    with pytest.raises(PythonException, match="cannot name a file"):
        make_landing_folder(spark, tmp_path / "landing", {"../outside.csv": "x"})
    assert not (tmp_path / "outside.csv").exists()


def test_missing_folder_lists_no_files(spark, tmp_path):
    assert (
        LandingFolder(spark, str(tmp_path / "absent"))
        .files()
        .with_checksums()
        .collect()
        == []
    )


@pytest.mark.parametrize("block_bytes", [7, 1000, 1 << 20])
def test_records_match_csv_module_for_any_block_size(spark, tmp_path, block_bytes):
    generator = EdgeCaseTables(block_bytes)
    file_contents = {f"{i}.csv": generator.csv_text(25) for i in range(8)}
    records_df = call_records(
        make_landing_folder(spark, tmp_path, file_contents)
        .files()
        .csv_blocks(block_bytes)
    )
    actual = records_df.select("file_name", parse_csv_fields(col("record"))).collect()
    expected = [
        (name, tuple(field or None for field in fields))
        for name, text in file_contents.items()
        for fields in list(
            filter(None, csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")))
        )[1:]
    ]
    assert Counter((name, tuple(fields)) for name, fields in actual) == Counter(
        expected
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    record = '2025-01-01,a.wav,"one\r\n""two"",\nthree",,1\r\n'
    folder = make_landing_folder(
        spark, tmp_path, {"large.csv": f"{HEADER}\r\n{record * 60_000}"}
    )
    records_df = call_records(folder.files().csv_blocks(block_bytes=50_000))
    partition_counts = (
        records_df.groupBy(spark_partition_id(), "conversation", "outcome")
        .count()
        .collect()
    )
    assert {(row.conversation, row.outcome) for row in partition_counts} == {
        ('one\r\n"two",\nthree', "accepted")
    }
    assert sum(row["count"] for row in partition_counts) == 60_000
    assert len(partition_counts) > 1


@pytest.mark.parametrize("stray", ['a 5" dent', '"never closed'])
@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_unmatched_quote_is_literal_and_drops_no_records(
    spark, tmp_path, stray, block_bytes
):
    text = f"{HEADER}\n,a.wav,{stray},,1\n" + ",b.wav,fine,,1\n" * 1_000
    blocks_df = (
        make_landing_folder(spark, tmp_path, {"calls.csv": text})
        .files()
        .csv_blocks(block_bytes)
    )
    assert blocks_df.agg(F.max(length("body"))).first()[0] < block_bytes + 50
    counts_df = call_records(blocks_df).groupBy("conversation", "outcome").count()
    assert sorted(counts_df.collect()) == [
        (stray, "accepted", 1),
        ("fine", "accepted", 1_000),
    ]


def test_reads_regular_files_without_python_udfs_and_skips_subfolders(
    spark, tmp_path, capsys
):
    file_contents = {"calls.csv": f"{HEADER}\n,a.wav,,,1"}
    make_landing_folder(spark, tmp_path / "day=1", file_contents)
    records_df = call_records(
        make_landing_folder(spark, tmp_path, file_contents).files().csv_blocks()
    )
    records_df.explain()
    assert "Arrow" not in capsys.readouterr().out and records_df.count() == 1


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    file_contents = {
        "unclosed.csv": f'{HEADER}\n,a.wav,"never closed,,1\n' + "x," * 200_000,
        "stray.csv": f'{HEADER}\n,b"c.wav,"x"y",,1\n"',
        "sound.csv": f'{HEADER}\n,d.wav,"' + '""' * 200_000 + '",,1',
    }
    records = call_records(
        make_landing_folder(spark, tmp_path, file_contents).files().csv_blocks()
    ).collect()
    valid_records = [
        (row.conversation, row.outcome)
        for row in records
        if row.file_name == "sound.csv"
    ]
    assert valid_records == [('"' * 200_000, "accepted")]
