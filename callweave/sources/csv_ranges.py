"""Byte-range reader for CSV files that Spark's file sources cannot read or cannot split.

Whether a line feed ends a record depends on all preceding bytes. A first pass therefore checks
whether each line-aligned range ends inside a quoted field, for both possible start states (outside
and inside quotes). Composing these transitions in file order gives each range's actual start state
(the two-pass approach of Ge et al., SIGMOD 2019).
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, last, lit

from callweave.functions.csv_text import (
    OPENING_QUOTE_PATTERN,
    QUOTED_FIELD_TAIL_PATTERN,
)

# A quote that is not closed within this many bytes is treated as unmatched.
MAX_QUOTED_FIELD_BYTES = 64 << 20

_READ_BYTES = 1 << 16
_CLOSING_QUOTE = re.compile(QUOTED_FIELD_TAIL_PATTERN.encode())
_UNTIL_OPEN_QUOTE = re.compile(
    rf'(?:[^"]++|(?!{OPENING_QUOTE_PATTERN})"|"{QUOTED_FIELD_TAIL_PATTERN})*+'.encode()
)

Batches = Iterator[pa.RecordBatch]


def iter_open_files(
    folder_uri: str, batch: pa.RecordBatch
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row of the batch with an open file handle for its ``file_name``."""
    fs, folder = FileSystem.from_uri(folder_uri)
    for row in batch.to_pylist():
        with fs.open_input_file(f"{folder}/{row['file_name']}") as file:
            yield row, file


def read_ranges(
    listing: DataFrame, folder_uri: str, range_bytes: int, num_tasks: int
) -> DataFrame:
    """Return ``file_name``, ``header`` and a ``body`` of complete records for each byte range."""

    def probe_ranges(batches: Batches) -> Batches:
        for batch in batches:
            for byte_range, file in iter_open_files(folder_uri, batch):
                yield pa.RecordBatch.from_pylist(
                    [_probe_quote_states(file, byte_range)]
                )

    def read_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for byte_range, file in iter_open_files(folder_uri, batch):
                yield pa.RecordBatch.from_pylist([_read_block(file, byte_range)])

    starts = f"explode(sequence(0L, size_bytes - 1, {range_bytes})) AS start"
    ranges = listing.selectExpr("file_name", starts).withColumn(
        "stop", col("start") + range_bytes
    )
    probed_ranges = ranges.repartition(num_tasks, "file_name", "start").mapInArrow(
        probe_ranges,
        "file_name STRING, start BIGINT, stop BIGINT, if_outside BOOLEAN, if_inside BOOLEAN",
    )
    resolved_ranges = _with_quote_states(probed_ranges.filter("start < stop"))
    return resolved_ranges.repartition(num_tasks, "file_name", "start").mapInArrow(
        read_blocks, "file_name STRING, header STRING, body STRING"
    )


def _with_quote_states(ranges: DataFrame) -> DataFrame:
    """Add the quote state at the start and end of each range.

    A range preserves, toggles or overwrites the state, so count toggles since the last overwrite.
    """
    file_window = Window.partitionBy("file_name").orderBy("start")
    toggle_count = count_if(expr("if_outside AND NOT if_inside")).over(file_window)
    base = expr("IF(if_outside = if_inside, int(if_outside) + swaps, NULL)")
    state = coalesce(last(base, ignorenulls=True).over(file_window), lit(0)) + col(
        "swaps"
    )
    return (
        ranges.withColumn("swaps", toggle_count)
        .withColumn("stops_inside", state % 2 == 1)
        .withColumn(
            "starts_inside", lag("stops_inside", default=False).over(file_window)
        )
    )


def _probe_quote_states(file: pa.NativeFile, byte_range: dict) -> dict:
    def align_to_line(offset: int) -> int:
        return min(
            file.size(), offset and offset + len(next(_iter_lines(file, offset), b""))
        )

    start = align_to_line(byte_range["start"])
    stop = align_to_line(byte_range["stop"])
    data = file.read_at(stop - start, start) if stop < file.size() else b""
    end_states = {
        "if_outside": _ends_inside_quotes(data, False),
        "if_inside": _ends_inside_quotes(data, True),
    }
    return {
        "file_name": byte_range["file_name"],
        "start": start,
        "stop": stop,
        **end_states,
    }


def _read_block(file: pa.NativeFile, byte_range: dict) -> dict:
    def read_text(start: int, stop: int) -> str:
        return (
            file.read_at(stop - start, start).decode(errors="replace")
            if stop > start
            else ""
        )

    def align_to_record(offset: int, in_quotes: bool) -> int:
        return _find_record_end(file, offset, in_quotes) if in_quotes else offset

    header_start = len(codecs.BOM_UTF8) if file.read_at(3, 0) == codecs.BOM_UTF8 else 0
    header_end = _find_record_end(file, header_start)
    while read_text(header_start, header_end) in ("\n", "\r\n"):
        header_start = header_end
        header_end = _find_record_end(file, header_end)
    start = max(
        header_end, align_to_record(byte_range["start"], byte_range["starts_inside"])
    )
    body = read_text(
        start, align_to_record(byte_range["stop"], byte_range["stops_inside"])
    )
    return {
        "file_name": byte_range["file_name"],
        "header": read_text(header_start, header_end),
        "body": body,
    }


def _find_record_end(file: pa.NativeFile, offset: int, in_quotes: bool = False) -> int:
    """Return the next line end outside quotes, or this line's end if the quote is unmatched."""
    end = offset
    for line in _iter_lines(file, offset):
        end += len(line)
        if not (in_quotes := _ends_inside_quotes(line, in_quotes)):
            return end
        if end - offset > MAX_QUOTED_FIELD_BYTES:
            break
    return offset + len(next(_iter_lines(file, offset), b""))


def _ends_inside_quotes(data: bytes, starts_in_quotes: bool) -> bool:
    closing = _CLOSING_QUOTE.match(data) if starts_in_quotes else None
    if starts_in_quotes and not closing:
        return True
    return _UNTIL_OPEN_QUOTE.match(data, closing.end() if closing else 0).end() < len(
        data
    )


def _iter_lines(file: pa.NativeFile, offset: int) -> Iterator[bytes]:
    line_buffer = []
    for position in range(offset, file.size(), _READ_BYTES):
        *lines, remainder = file.read_at(_READ_BYTES, position).split(b"\n")
        for line in lines:
            yield b"".join([*line_buffer, line, b"\n"])
            line_buffer = []
        line_buffer.append(remainder)
    if any(line_buffer):
        yield b"".join(line_buffer)
