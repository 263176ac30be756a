"""Tests for table functions (UDTFs) called from SQL, using synthetic calls."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import udtf

from callweave.operators.table_functions import (
    PartitionFunction,
    join_table_function,
    register_mentions_function,
    register_prompt_function,
)
from tests.fakes import make_df

COLUMNS = "name STRING, conversation STRING"


def test_mention_offsets_count_code_points(spark):
    register_mentions_function(spark, "mentions")
    rows = spark.sql("SELECT * FROM mentions('CLM1 💥 xPOL2 POL03,CLM1')").collect()
    assert [tuple(row) for row in rows] == [
        (1, "CLM1", 1),
        (2, "POL03", 14),
        (3, "CLM1", 20),
    ]
    offsets = spark.sql(
        "SELECT start_at FROM mentions(repeat('#💥CLM1\n', 100000))"
    ).toArrow()
    assert offsets["start_at"].to_pylist() == list(range(3, 700_000, 7))


def test_joins_custom_python_udtf_with_column_aliases(spark):
    @udtf(returnType="piece STRING")
    class SplitWords:
        def eval(self, text):
            yield from ((word,) for word in (text or "").split())

    spark.udtf.register("pieces", SplitWords)
    calls = make_df(spark, COLUMNS, [("a", "x y"), ("a", "x y"), ("b", None)])
    joined = join_table_function(calls, "pieces", "conversation", ["a word"])
    assert Counter(map(tuple, joined.select("name", "a word").collect())) == {
        ("a", "x"): 2,
        ("a", "y"): 2,
    }


def test_prompt_function_is_callable_from_sql_with_any_partitioning(spark):
    calls = make_df(
        spark, COLUMNS, [("a", "x"), ("a", "x"), ("a", None), (None, "</transcript>")]
    )
    register_prompt_function(spark, calls.schema, "prompts")
    result_df = spark.sql(
        "SELECT name, partition_rows, tagged_text FROM prompts(TABLE({calls}) PARTITION BY name)",
        calls=calls,
    )
    assert Counter(map(tuple, result_df.collect())) == {
        ("a", 3, "<transcript>x</transcript>"): 2,
        ("a", 3, None): 1,
        (None, 1, "<transcript>&lt;/transcript&gt;</transcript>"): 1,
    }


def make_counting_function(spark, calls, row_wise):
    return PartitionFunction(
        spark,
        "seen",
        build=lambda texts: [texts, pa.repeat(len(texts), len(texts))],
        returns="echo STRING, handed BIGINT",
        passes=calls.schema,
        row_wise=row_wise,
    )


def test_large_partition_is_passed_as_single_batch(spark):
    calls = spark.range(0, 120_006, 1, 6).selectExpr(
        "IF(id < 6, string(id % 2), NULL) AS name", "string(id) AS conversation"
    )
    result_df = make_counting_function(spark, calls, row_wise=False).apply(
        calls, ["name"]
    )
    sizes = (
        result_df.filter("echo = conversation")
        .groupBy("partition_rows", "handed")
        .count()
    )
    assert sorted(sizes.collect()) == [(3, 3, 6), (120_000, 120_000, 120_000)]


def test_row_wise_function_splits_skewed_partition_across_tasks(spark, many_partitions):
    calls = (
        spark.range(0, 1800, 1, 2)
        .filter("id < 900")
        .selectExpr(
            "IF(id % 3 = 0, NULL, string(id DIV 9)) AS name",
            "string(id) AS conversation",
        )
    )
    function = make_counting_function(spark, calls, row_wise=True)
    rows = function.apply(calls, ["name"], rows_per_slice=50).collect()
    assert sorted(
        int(row.echo) for row in rows if row.echo == row.conversation
    ) == list(range(900))
    assert {(row.name is None, row.partition_rows) for row in rows} == {
        (True, 300),
        (False, 6),
    }
    assert max(row.handed for row in rows) < 300
