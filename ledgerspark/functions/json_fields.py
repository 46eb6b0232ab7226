"""Typed accessors for JSON in variant columns. A field that is null or has the wrong type is treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import Cell, column

_NUMERIC_TYPES_PATTERN = "BIGINT|DECIMAL|DOUBLE"


def wrap_in_json_array(text: Cell) -> Column:
    """Wrap a JSON string in a single-element JSON array.

    Spark's parsers stop after the first value; wrapping it in an array makes them reject trailing garbage.
    """
    return F.concat(F.lit("["), text, F.lit("]"))


def try_parse_variant(text: Cell) -> Column:
    """Parse a JSON string into a variant; null if it is malformed or truncated."""
    return F.try_variant_get(
        F.try_parse_json(wrap_in_json_array(text)), "$[0]", "variant"
    )


def field(record: Cell, path: str) -> Column:
    """Extract the variant at a dotted path."""
    return F.try_variant_get(record, f"$.{path}", "variant")


def elements(record: Cell, path: str) -> Column:
    """Extract the array at a dotted path; null if it is missing or not an array."""
    return F.try_variant_get(record, f"$.{path}", "array<variant>")


def is_null_variant(value: Cell) -> Column:
    return F.isnull(value) | F.is_variant_null(value)


def as_number(value: Cell, number_type: str = "bigint") -> Column:
    return _cast_if_type_matches(value, _NUMERIC_TYPES_PATTERN, number_type)


def number_field(record: Cell, path: str, number_type: str = "bigint") -> Column:
    return as_number(field(record, path), number_type)


def text_field(record: Cell, path: str) -> Column:
    return _cast_if_type_matches(field(record, path), "STRING", "string")


def id_field(record: Cell, path: str) -> Column:
    """Extract an id as a string, whether the portal sent it as a string or as a number."""
    return _cast_if_type_matches(
        field(record, path), f"STRING|{_NUMERIC_TYPES_PATTERN}", "string"
    )


def flag_field(record: Cell, path: str) -> Column:
    return _cast_if_type_matches(field(record, path), "BOOLEAN", "boolean")


def _cast_if_type_matches(value: Cell, type_pattern: str, result_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^(?:{type_pattern})"),
        column(value).try_cast(result_type),
    )
