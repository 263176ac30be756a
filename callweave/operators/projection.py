"""Projection helpers for conforming to a schema and evaluating expensive columns only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructField, StructType, VarcharType


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with a barrier that blocks predicate pushdown.

    Spark pushes down a filter on a derived column by inlining the column's expression, which is
    then evaluated once for the filter and again for the projection. A generator prevents this but
    also blocks column pruning, so select the required columns first.
    """
    return df.select(inline(array(struct("*"))))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by name, filling missing columns with null and dropping extras.

    Values that exceed a ``VARCHAR`` length fail the job instead of being truncated.
    """
    existing_cols = set(df.columns)
    return df.selectExpr(
        *[_build_conform_expr(field, field.name in existing_cols) for field in schema]
    )


def _build_conform_expr(field: StructField, is_present: bool) -> str:
    source_expr = f"`{field.name}`" if is_present else "NULL"
    if not isinstance(field.dataType, VarcharType):
        return (
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    string_expr = f"CAST({source_expr} AS STRING)"
    max_length = field.dataType.length
    error_expr = f"raise_error('{field.name} holds more than {max_length} characters')"
    return f"IF(length({string_expr}) > {max_length}, {error_expr}, {string_expr}) AS `{field.name}`"
