"""Strict parsing of schemaless JSON with Spark's built-in parser.

With a string schema, ``from_json`` does not distinguish ``12.0`` from ``"12.0"``, and it ignores trailing content
after the first complete value. Upload parsing must detect both, so documents are preprocessed: every string value
is prefixed with a marker, and an unmarked end sentinel is appended to the document. A *marked value* is the marker
plus the text for a string, null for JSON null, or the JSON text for any other type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    when,
)

_STRING_MARKER = "'"
_END_SENTINEL = '["end"]'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_UP_TO_STRING_VALUE = rf'(?s)\G([^"]*+(?:"{_STRING_BODY}"\s*+:[^"]*+)*+")'
_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _prepare_document(document: Column) -> Column:
    marked = regexp_replace(
        document, f'{_UP_TO_STRING_VALUE}({_STRING_BODY}")', f"$1{_STRING_MARKER}$2"
    )
    return concat(lit("["), marked, lit(f",{_END_SENTINEL}]"))


def parse_array(document: Column) -> Column:
    """Parse a document as a JSON array. Assign the result to a named column, then read it with ``get_elements``."""
    return from_json(
        _prepare_document(document), "array<array<string>>", _STRICT_JSON_OPTIONS
    )


def get_elements(parsed: Column) -> Column:
    """Return the marked elements of a parsed document, or null if it was not exactly one strict JSON array."""
    return when(F.slice(parsed, 2, 2) == array(array(lit("end"))), get(parsed, 0))


def is_json(document: Column) -> Column:
    """Check whether the document is exactly one strict JSON value."""
    parsed = from_json(
        _prepare_document(document), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.slice(parsed, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def is_object(value: Column) -> Column:
    """Check whether a marked value is a JSON object."""
    return value.startswith("{").eqNullSafe(True)


def parse_object(value: Column) -> Column:
    """Parse a marked object. Assign the result to a named column, then read it with ``get_fields``."""
    return from_json(value, "map<string,string>")


def get_fields(parsed: Column) -> Column:
    """Return a parsed object's top-level ``keys`` and marked ``values`` in reverse order, keeping duplicate keys."""
    return struct(
        reverse(map_keys(parsed)).alias("keys"),
        reverse(map_values(parsed)).alias("values"),
    )


def has_field(fields: Column, key: Column | str) -> Column:
    """Check whether the key is present, even if its value is null."""
    return array_contains(fields["keys"], key)


def field(fields: Column, key: Column | str) -> Column:
    """Return the marked value for a key, or null if it is missing. Duplicate keys resolve to the last value."""
    return get(fields["values"], array_position(fields["keys"], key).cast("int") - 1)


def json_kind(value: Column) -> Column:
    """Return the JSON type name of a marked value."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return a JSON string or integer as text, or null for any other value."""
    is_string = value.startswith(_STRING_MARKER)
    is_integer = value.rlike(rf"\A{_INTEGER_PATTERN}\z")
    return when(is_string, substr(value, lit(2))).when(is_integer, value)


def _as_number(value: Column, quoted_pattern: str, data_type: str) -> Column:
    """Cast a marked value to ``data_type``. The parser validates unquoted numbers, so only quoted ones need a regex."""
    quoted_number = regexp_extract(value, rf"\A{_STRING_MARKER}({quoted_pattern})\z", 1)
    return (
        when(value.startswith(_STRING_MARKER), quoted_number)
        .otherwise(value)
        .try_cast(data_type)
    )


def as_long(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer, returning null for any other value."""
    return _as_number(value, _INTEGER_PATTERN, "bigint")


def as_double(value: Column) -> Column:
    """Parse a quoted or unquoted JSON number as a double, returning null for any other value."""
    return _as_number(value, _NUMBER_PATTERN, "double")


def as_boolean(value: Column) -> Column:
    """Parse a quoted or unquoted JSON boolean, returning null for any other value."""
    return when(value.isin("true", f"{_STRING_MARKER}true"), True).when(
        value.isin("false", f"{_STRING_MARKER}false"), False
    )


def strip_markers(value: Column) -> Column:
    """Remove string markers, returning the text of a string or the plain JSON text of any other value."""
    unmarked_json = regexp_replace(
        value, f'{_UP_TO_STRING_VALUE}{_STRING_MARKER}?({_STRING_BODY}")', "$1$2"
    )
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2))).otherwise(
        unmarked_json
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z")
