"""Schema of the 15 call detail fields: JSON keys, validation rules and variant conversion."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint, struct, to_variant_object, when

from callweave.functions.identifiers import CLAIM_PREFIX, NOT_FOUND, POLICY_PREFIX
from callweave.functions.json_values import number_member, string_member

# Allowed field values, and the sentinels a model returns for a missing identifier.
QUALITY_RATINGS = ("Good", "Average", "Poor")
RESOLUTION_RANGE = (0.01, 0.99)
PROMOTER_RANGE = (10, 100)
ABSENT_IDENTIFIERS = (NOT_FOUND, "CL_NotAvailable", "POL_NotAvailable")


def _identity(value: Column) -> Column:
    return value


def _make_identifier_validator(prefix: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(rf"\A{prefix}[0-9]++\z"), value).when(
        value.isin(*ABSENT_IDENTIFIERS), NOT_FOUND
    )


def _validate_intent(value: Column) -> Column:
    return when(value.rlike(r"\A(?!(?i:animal collision)\z)\p{L}++ \p{L}++\z"), value)


def _validate_resolution_score(value: Column) -> Column:
    return when(value.between(*RESOLUTION_RANGE), value)


def _validate_quality_rating(value: Column) -> Column:
    return when(value.isin(*QUALITY_RATINGS), value)


def _validate_promoter_score(value: Column) -> Column:
    return when(
        value.between(*PROMOTER_RANGE) & (value == rint(value)), value.try_cast("int")
    )


@dataclass(frozen=True)
class DetailField:
    """A detail field's JSON key, column name, prompt instruction, JSON type and validator."""

    key: str
    column: str
    request: str
    json_type: str = "string"
    accept: Callable[[Column], Column] = _identity

    def read(self, document: Column) -> Column:
        """Extract this field from a variant document, returning null if missing or invalid."""
        get_member = string_member if self.json_type == "string" else number_member
        return self.accept(get_member(document, self.key))


DETAIL_FIELDS = (
    DetailField("Representative", "representative", "the representative's name"),
    DetailField("Customer", "customer_name", "the customer's full name"),
    DetailField(
        "ClaimNumber",
        "claim_number",
        f'{CLAIM_PREFIX} and its digits, or "{NOT_FOUND}" if no claim number is spoken',
        accept=_make_identifier_validator(CLAIM_PREFIX),
    ),
    DetailField(
        "PolicyNumber",
        "policy_number",
        f'{POLICY_PREFIX} and its digits, or "{NOT_FOUND}" if no policy number is spoken',
        accept=_make_identifier_validator(POLICY_PREFIX),
    ),
    DetailField(
        "CallIntent",
        "call_intent",
        "what the customer wants, in exactly two words; an animal collision is never an intent",
        accept=_validate_intent,
    ),
    DetailField("CallToAction", "call_to_action", "what the customer is asked to do"),
    DetailField("Issue", "issue", "the customer's problem"),
    DetailField("Resolution", "resolution", "what was done about it"),
    DetailField("NextSteps", "next_steps", "what is to happen after the call"),
    DetailField(
        "ModeofUpdate", "mode_of_update", "the channel on which an update was promised"
    ),
    DetailField("PurposeOfCall", "purpose_of_call", "why the customer rang"),
    DetailField(
        "ResponseMode", "response_mode", "the channel that the customer prefers"
    ),
    DetailField(
        "FirstCallResolution",
        "first_call_resolution",
        "from 0.01 to 0.99, how likely it is that this call settled the matter",
        "number",
        _validate_resolution_score,
    ),
    DetailField(
        "CallQuality",
        "call_quality",
        "Good, Average or Poor, for clear speech, keeping to protocol and care of the customer",
        accept=_validate_quality_rating,
    ),
    DetailField(
        "Net Promoter Score",
        "promoter_score",
        "a whole number from 10 to 100 that weighs resolution, response time and skill",
        "integer",
        _validate_promoter_score,
    ),
)

DETAIL_KEYS = tuple(field.key for field in DETAIL_FIELDS)
DETAIL_COLUMNS = tuple(field.column for field in DETAIL_FIELDS)


def build_details_variant() -> Column:
    """Combine the 15 detail columns into one variant object, using their JSON keys."""
    aliased_columns = [col(field.column).alias(field.key) for field in DETAIL_FIELDS]
    return to_variant_object(struct(*aliased_columns))


def extract_typed_fields(
    document: Column, columns: Iterable[str] = DETAIL_COLUMNS
) -> list[Column]:
    """Extract the named fields from a variant document as validated, typed columns."""
    fields_by_column = {field.column: field for field in DETAIL_FIELDS}
    return [fields_by_column[name].read(document).alias(name) for name in columns]


def bad_keys() -> Column:
    """Return the comma-separated JSON keys of the row's null detail columns."""
    key_exprs = ", ".join(
        f"IF({field.column} IS NULL, '{field.key}', NULL)" for field in DETAIL_FIELDS
    )
    return expr(f"concat_ws(',', {key_exprs})")
