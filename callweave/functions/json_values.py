"""Parse model-generated JSON. Malformed JSON returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    create_map,
    instr,
    lit,
    map_keys,
    md5,
    regexp_replace,
    schema_of_variant,
    substr,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from callweave.functions.values import bind

# Maps the first four characters of a variant's Spark type name to its JSON type.
_JSON_TYPES_BY_PREFIX = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
}


def parse_json(text: Column) -> Column:
    """Parse ``text`` as a variant if it is exactly one standard JSON value with no duplicate keys.

    Spark's parser stops after the first value and would read ``42 calls`` as 42. To detect trailing
    content, the text is parsed as the first element of an array whose second element must be a
    sentinel. The sentinel is the text's own hash, which the text cannot contain.
    """
    sentinel = md5(text)
    return bind(
        try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]'))),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        ),
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null."""
    return text.rlike(r"\A[ \t\r\n]*+\{") & parse_json(text).isNotNull()


def extract_json_object(text: Column) -> Column:
    """Parse the complete JSON object starting at the first ``{``, ignoring surrounding text."""
    start = instr(text, "{")
    return when(start > 0, try_parse_json(substr(text, start)))


def json_text(value: Column) -> Column:
    """Serialize a variant to a JSON string.

    A number that overflows a double is stored as infinity, which Spark serializes as a string. It
    is rewritten as a number, unless that would also convert an actual string value.
    """

    def restore_infinities(text: Column) -> Column:
        unquoted = regexp_replace(
            text, r'(?<![^:,\[])"(-?)Infinity"(?![^,\]}])', "$11e999"
        )
        schema_matches = schema_of_variant(
            try_parse_json(unquoted)
        ) == schema_of_variant(value)
        return when(text.contains('Infinity"') & schema_matches, unquoted).otherwise(
            text
        )

    return bind(to_json(value), restore_infinities)


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    type_map = create_map(
        *[lit(text) for pair in _JSON_TYPES_BY_PREFIX.items() for text in pair]
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 4))


def variant_to_map(value: Column) -> Column:
    """Convert a variant object to a map of its top-level fields. Non-objects return null."""
    return try_variant_get(value, "$", "map<string,variant>")


def key_count(value: Column) -> Column:
    """Count the top-level keys of a variant object. Non-objects return null."""
    return array_size(map_keys(variant_to_map(value)))


def string_member(value: Column, key: str) -> Column:
    """Return the value for ``key`` (exact match) if it is a JSON string, otherwise null."""
    return _get_typed_field(value, key, "STRING", "string")


def number_member(value: Column, key: str) -> Column:
    """Return the value for ``key`` (exact match) if it is a JSON number, otherwise null."""
    return _get_typed_field(value, key, "BIGINT|DECIMAL|DOUBLE", "double")


def _get_typed_field(
    value: Column, key: str, type_pattern: str, result_type: str
) -> Column:
    path = f'$["{key}"]'
    stored_type = schema_of_variant(try_variant_get(value, path, "variant"))
    type_matches = stored_type.rlike(rf"\A(?:{type_pattern})")
    return when(type_matches, try_variant_get(value, path, result_type))
