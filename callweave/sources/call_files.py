"""Parsing, validation and per-file schema inference for call CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    posexplode,
    rlike,
    when,
)

from callweave.functions.csv_text import parse_csv_fields, split_csv_records
from callweave.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_iso_date,
    name_too_long,
    parse_decimal,
)
from callweave.operators.projection import with_pushdown_barrier
from callweave.schemas import CALL_COLUMNS

CSV_SUFFIX = ".csv"

ACCEPTED = "accepted"
WRONG_HEADER = "wrong_header"
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_DURATION = "bad_duration"
NAME_TOO_LONG = "name_too_long"


def call_records(blocks: DataFrame) -> DataFrame:
    """Parse CSV ``blocks`` into one row per record, with the five typed call columns.

    ``header`` and ``record`` hold the raw text, and ``outcome`` is ``accepted`` or the record's
    first validation failure. Unparseable dates and durations become null.
    """
    header, fields = col("names"), col("fields")
    num_columns = len(CALL_COLUMNS)
    is_valid_header = (array_size(header) == num_columns) & array_join(
        header, ",", ""
    ).rlike(rf"(?i)\A{','.join(CALL_COLUMNS)}\z")
    records = with_pushdown_barrier(
        _with_header_fields(blocks)
        .select("file_name", "header", is_valid_header.alias("header_fits"), "body")
        .withColumn("record", explode(split_csv_records(col("body"))))
        .drop("body")
        .withColumn("fields", parse_csv_fields(col("record")))
    )
    raw_cols = {name: get(fields, index) for index, name in enumerate(CALL_COLUMNS)}
    typed_cols = {
        **raw_cols,
        "datetime": parse_iso_date(raw_cols["datetime"]),
        "duration": parse_decimal(raw_cols["duration"]),
    }
    outcome = (
        when(~col("header_fits"), WRONG_HEADER)
        .when(array_size(fields) != num_columns, FIELD_COUNT)
        .when(
            raw_cols["datetime"].isNotNull() & typed_cols["datetime"].isNull(), BAD_DATE
        )
        .when(
            raw_cols["duration"].isNotNull() & typed_cols["duration"].isNull(),
            BAD_DURATION,
        )
        .when(name_too_long(raw_cols["audiofile"]), NAME_TOO_LONG)
        .otherwise(ACCEPTED)
    )
    return records.withColumns({**typed_cols, "outcome": outcome}).select(
        "file_name", *CALL_COLUMNS, "header", "record", "outcome"
    )


def filter_parseable_calls(records: DataFrame) -> DataFrame:
    """Return records with a valid header and field count, even if their values are invalid."""
    parseable = records.filter(~col("outcome").isin(WRONG_HEADER, FIELD_COUNT))
    return parseable.select("file_name", *CALL_COLUMNS)


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Return one row per column of each file, with the narrowest type that fits all its values."""
    header = col("names")
    fields = col("fields")
    value = col("value")
    values = (
        _with_header_fields(blocks)
        .select(
            "file_name",
            header,
            explode_outer(split_csv_records(col("body"))).alias("record"),
        )
        .select("file_name", header, parse_csv_fields(col("record")).alias("fields"))
        .select("*", posexplode(header).alias("place", "column_name"))
        .withColumn(
            "value",
            when(array_size(fields) == array_size(header), get(fields, col("place"))),
        )
    )
    type_checks = {
        "integer": value.rlike(INTEGER_PATTERN),
        "decimal": value.rlike(DECIMAL_PATTERN),
        "date": parse_iso_date(value).isNotNull(),
    }
    counts = values.groupBy("file_name", "place", "column_name").agg(
        count(value).alias("value_count"),
        *[count_if(check).alias(type_name) for type_name, check in type_checks.items()],
    )
    inferred_type = when(col("value_count") == 0, "empty")
    for type_name in type_checks:
        inferred_type = inferred_type.when(
            col(type_name) == col("value_count"), type_name
        )
    expected_pattern = get(
        lit([rf"(?i)\A{name}\z" for name in CALL_COLUMNS]), col("place")
    )
    return counts.select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "column_name",
        inferred_type.otherwise("text").alias("inferred_type"),
        "value_count",
        coalesce(rlike("column_name", expected_pattern), lit(False)).alias(
            "name_expected"
        ),
    )


def _with_header_fields(blocks: DataFrame) -> DataFrame:
    blocks = blocks.withColumn("header", get(split_csv_records(col("header")), 0))
    return blocks.withColumn("names", parse_csv_fields(col("header")))
