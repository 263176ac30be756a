"""Recovering quarantined CSV records whose headers or formats have drifted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    date_format,
    get,
    lit,
    lower,
    size,
    transform,
    translate,
    try_to_date,
    when,
)

from callweave.functions.csv_text import parse_csv_fields
from callweave.functions.values import parse_iso_date, name_too_long, parse_decimal
from callweave.loading.deliveries import append_raw_calls
from callweave.loading.enrichers import Enricher
from callweave.loading.loader import run_downstream_stages
from callweave.loading.store import CallStore, with_row_digest
from callweave.operators.skew import KeySet
from callweave.schemas import CALL_COLUMNS
from callweave.workspace import checkpoint, written

RECOVERED = "recovered"


@dataclass(frozen=True)
class RepairRules:
    """Additional parsing rules applied when replaying quarantined records.

    ``aliases`` maps alternative header names to call columns, ``date_formats`` lists Spark date
    patterns, and each character in ``decimal_marks`` is a valid decimal separator for durations.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)
    date_formats: Sequence[str] = ()
    decimal_marks: str = ""

    def column_name(self, header_name: Column) -> Column:
        name = lowercase_name = lower(header_name)
        for alias, column in self.aliases.items():
            name = when(lowercase_name == alias.lower(), column).otherwise(name)
        return name

    def date(self, text: Column) -> Column:
        def parse_strict(pattern: str) -> Column:
            parsed_date = try_to_date(text, pattern)
            return when(
                date_format(parsed_date, pattern) == text, parsed_date.cast("string")
            )

        return parse_iso_date(coalesce(*map(parse_strict, self.date_formats), text))

    def decimal(self, text: Column) -> Column:
        return parse_decimal(
            translate(text, self.decimal_marks, "." * len(self.decimal_marks))
        )


def replay_quarantine(store: CallStore, rules: RepairRules, enricher: Enricher) -> int:
    """Move recoverable quarantined CSV records into all three tables and return the number added.

    Columns are matched by name, regardless of order or case, and unknown columns are ignored.
    A record is recovered if its header contains each call column exactly once, its field count
    matches the header, and its values pass load validation. Its ``origin`` is set to "recovered".
    The quarantine is updated last, so an interrupted replay can be resumed by rerunning it.
    """
    parsed_records = written(_apply_repairs(store.quarantine.read(), rules))
    calls = parsed_records.filter("readable").selectExpr("*", "source AS file_name")
    file_names = KeySet(checkpoint(calls.select("file_name").distinct()))
    if not file_names.count:
        return 0
    calls = with_row_digest(calls, "file_name").withColumn("origin", lit(RECOVERED))
    run_id = store.next_run()
    added_count = append_raw_calls(
        store, store.unseen_in_files(calls, file_names, RECOVERED), run_id
    )
    run_downstream_stages(store, enricher, run_id)
    store.quarantine.overwrite(parsed_records.filter("NOT readable"))
    store.refresh_views()
    return added_count


def _apply_repairs(quarantine: DataFrame, rules: RepairRules) -> DataFrame:
    """Parse the five call columns using ``rules`` and flag valid records as ``readable``."""
    header_names = col("names")
    fields = col("fields")
    positions = {
        name: array_position(header_names, name).cast("int") for name in CALL_COLUMNS
    }
    raw_values = {
        name: get(fields, position - 1) for name, position in positions.items()
    }
    typed_columns = {
        **raw_values,
        "datetime": rules.date(raw_values["datetime"]),
        "duration": rules.decimal(raw_values["duration"]),
    }
    checks = [
        size(fields) == size(header_names),
        *[
            size(array_remove(header_names, name)) == size(header_names) - 1
            for name in CALL_COLUMNS
        ],
        *[
            raw_values[name].isNull() | typed_columns[name].isNotNull()
            for name in ("datetime", "duration")
        ],
        ~name_too_long(raw_values["audiofile"]),
    ]
    split_records = quarantine.withColumns(
        {
            "names": transform(
                parse_csv_fields(col("header")), lambda name: rules.column_name(name)
            ),
            "fields": parse_csv_fields(col("record")),
        }
    )
    return split_records.withColumns(
        {**typed_columns, "readable": reduce(and_, checks).eqNullSafe(True)}
    )
