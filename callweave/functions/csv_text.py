"""Parse CSV text into records and fields.

Spark's CSV source does not expose a record's raw text, its field count or its file's header, all
of which the quarantine needs, so two regexes are used instead. A quote is special only if it starts
a field and is closed; any other is literal, so bad quoting yields malformed records but no error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    replace,
    substring,
    transform,
    when,
)

from callweave.functions.text import matches

# These patterns behave the same in the Java and Python regex engines.
QUOTED_FIELD_TAIL_PATTERN = r'[^"]*+(?:""[^"]*+)*+"'
OPENING_QUOTE_PATTERN = r'(?<![^,\n])"'
RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|{OPENING_QUOTE_PATTERN}{QUOTED_FIELD_TAIL_PATTERN}|"|\r(?!\n))++'
)

_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{QUOTED_FIELD_TAIL_PATTERN})?+[^,]*+)'


def split_csv_records(text: Column) -> Column:
    """Split ``text`` into raw records without line terminators, skipping empty lines."""
    return matches(text, RECORD_PATTERN)


def parse_csv_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become null."""
    return transform(
        matches(concat(lit(","), record), _FIELD_AFTER_COMMA_PATTERN, 1), _unquote_field
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(is_quoted, replace(inner_text, lit('""'), lit('"')))
        .otherwise(field)
    )
