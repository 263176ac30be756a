"""Strict parsing, validation and hashing of scalar values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    length,
    lit,
    pmod,
    transform,
    when,
)

from callweave.schemas import MAX_FILE_NAME_LENGTH

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference. Inside a higher-order function that means
    once per element, which makes the cost quadratic in transcript length.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double. Exponents or whitespace return null."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid dates or other formats."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def valid_duration_or_null(duration: Column) -> Column:
    """Return ``duration`` if it is finite and positive, otherwise null."""
    return when((duration > 0) & (duration < float("inf")), duration)


def name_too_long(file_name: Column) -> Column:
    """Check whether a file name exceeds the enriched table's length limit. Null returns false."""
    return coalesce(length(file_name) > MAX_FILE_NAME_LENGTH, lit(False))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, regardless of the session time zone."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a ``TIMESTAMP_NTZ``."""
    micros = epoch_micros(timestamp)
    bucket_micros = lit(bucket_seconds * 1_000_000)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def digest(*columns: str) -> Column:
    """Compute a 32-byte SHA-256 hash of the named columns for null-safe comparisons.

    Values are length-prefixed, so column boundaries are unambiguous and null differs from an
    empty string. Comparing digests keeps transcripts out of shuffles and state stores.
    """
    parts = []
    for name in columns:
        value_sql = f"CAST(`{name}` AS STRING)"
        value_sql = f"IF(typeof(`{name}`) = 'double' AND {value_sql} = '-0.0', '0.0', {value_sql})"
        parts.append(
            f"coalesce(concat(octet_length({value_sql}), ':', {value_sql}), '-')"
        )
    return expr(f"unhex(sha2(concat({', '.join(parts)}), 256))")
