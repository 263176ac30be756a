"""Helpers for comparing job output with reference SQL over the same input tables."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from callweave.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str, *extra_tables: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables and ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for table in (*INPUT_SCHEMAS, *extra_tables):
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(sql))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return run_sql(f"FROM {table}", data_dir).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect ``df`` as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignored_cols: tuple[str, ...] = ()
) -> None:
    """Assert equal column names, types and unordered rows, skipping columns SQL cannot express."""
    assert set(ignored_cols) <= set(df.columns)
    actual = df.toArrow().drop_columns(list(ignored_cols))
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing JSON by value and floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    rows = [
        {name: _canonicalize(name, value) for name, value in sorted(row.items())}
        for row in rows
    ]

    def sort_key(row: dict) -> tuple:
        floats = [
            f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
        ]
        return [
            "" if isinstance(value, float) else repr(value) for value in row.values()
        ], floats

    return sorted(rows, key=sort_key)


def _canonicalize(name: str, value: object) -> object:
    if name != "call_details" or value is None:
        return value
    parsed = json.loads(value, parse_int=_number, parse_float=_number)
    return json.dumps(parsed, sort_keys=True)


def _number(text: str) -> float:
    return float(text) + 0.0


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
