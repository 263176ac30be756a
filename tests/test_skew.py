"""Check that skew-aware operators match built-in results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    first,
    lag,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
)

from callweave.functions.values import digest
from callweave.operators.skew import (
    HotKeys,
    repartition_if_skewed,
    lookup_join,
    number_rows,
    repeat_rows,
)
from callweave.operators.versions import find_missing_rows
from tests.compare import assert_same_rows, collect_rows
from tests.fakes import make_df


@pytest.fixture
def skewed(spark):
    key = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key"
    return spark.range(0, 3000, 1, 8).selectExpr(
        "id", key, "IF(id % 7 = 0, NULL, id % 5) AS note"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = make_df(
        spark, "key STRING, label INT", [("hot", 1), ("hot", 2), ("4", 3), (None, 4)]
    )
    salted = lookup_join(skewed, lookup, ["key"], how, rows_per_slice=100)
    assert_same_rows(
        collect_rows(salted), collect_rows(skewed.join(lookup, "key", how))
    )


@pytest.mark.parametrize("input_partitions", [8, 1])
def test_hot_and_null_keys_are_salted(skewed, input_partitions):
    df = skewed.coalesce(input_partitions)
    salted = HotKeys(df, ["key"], rows_per_slice=100).slice(df)
    assert (
        salted.groupBy("key", "slice_no").count().agg(F.max("count")).first()[0] <= 125
    )


def test_identical_rows_are_salted_by_input_partition(spark):
    df = spark.range(0, 3000, 1, 30).selectExpr(
        "'hot' AS key", "parse_json('1') AS unhashable"
    )
    salted = HotKeys(df, ["key"], rows_per_slice=100).slice(df)
    assert salted.select("slice_no").distinct().count() > 10


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_numbering_matches_single_window(
    skewed, keys, many_partitions
):
    window = Window.partitionBy(*keys).orderBy("id")
    row = struct("id", "note")
    expected = skewed.withColumns(
        {
            "row_no": row_number().over(window),
            "group_rows": count("*").over(Window.partitionBy(*keys)),
            "first_row": first(row).over(window),
            "previous_row": lag(row).over(window),
        }
    )
    numbered = number_rows(skewed, keys, ["id"], ["note"])
    assert numbered.orderBy("id").collect() == expected.orderBy("id").collect()


def test_repeat_rows_distributes_copies_across_tasks(spark):
    counts = {"many": 1001, "even": 20, "one": 1, "none": 0, "surplus": -3}
    counts_df = make_df(spark, "name STRING, copies BIGINT", counts.items())
    repeated = repeat_rows(counts_df, "copies", total_copies=1022, rows_per_slice=100)
    rows = repeated.select("name", spark_partition_id().alias("task")).collect()
    assert sorted(row.name for row in rows) == ["even"] * 20 + ["many"] * 1001 + ["one"]
    assert len({row.task for row in rows if row.name == "many"}) > 4


def test_repartitions_only_when_a_partition_is_oversized(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced = spark.range(0, 10_000 * cores, 1, cores)
    assert repartition_if_skewed(balanced) is balanced
    result = repartition_if_skewed(balanced.filter("id < 10000"))
    row_counts = [
        row["count"] for row in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 10_000 and len(row_counts) == min(cores, 10)


def test_rows_are_counted_unless_file_stats_rule_out_skew(spark):
    cores = spark.sparkContext.defaultParallelism
    unreadable = spark.range(1).filter(raise_error("read").isNull())
    assert (
        repartition_if_skewed(unreadable, 1_000_000 * cores, fullest_file=1_000)
        is unreadable
    )
    # Spark packs small files into one partition, which can be oversized even if no single file is.
    with pytest.raises(Exception, match="read"):
        repartition_if_skewed(unreadable, 1_000_000 * cores, fullest_file=500_000)


def test_find_missing_rows_matches_except_all(skewed):
    df = skewed.select("id", "key", "note", digest("key", "note").alias("row_digest"))
    source = df.filter("id < 2000").drop("id")
    target = df.filter("id > 1200").drop("id")
    assert_same_rows(
        collect_rows(find_missing_rows(source, target)),
        collect_rows(source.exceptAll(target)),
    )


def test_digests_match_if_and_only_if_values_match(spark):
    texts = [None, "", "-", "1:a", "a", "a1:", "A"]
    rows = [
        (a, b, x) for a in texts for b in texts for x in (None, 0.0, -0.0, float("nan"))
    ]
    digests = make_df(spark, "a STRING, b STRING, x DOUBLE", rows).select(
        digest("a", "b", "x")
    )
    assert digests.distinct().count() == len(texts) ** 2 * 3
