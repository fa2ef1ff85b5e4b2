"""Strict JSON parsing against a schema. Malformed input yields null and never fails the query.

Keys are case-sensitive, keys outside the schema are ignored, and every type is nullable. Integers
must be unquoted whole numbers within the range of their type.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from fivestack.functions.binding import let

_CORRUPT_RECORD_COLUMN = "_unreadable"

# Terminates the JSON wrapper. It is random so that input cannot forge it to close the wrapper early.
_DECIMAL_SENTINEL = secrets.randbits(63)

# From the previous match, skips strings, integers and punctuation up to the next decimal number.
_NEXT_DECIMAL = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Numbers that may lose precision as doubles: an exponent, or 8+ digits on either side of the point.
_LOSSY_DECIMAL = r"[:,\[]\s*+-?(?:\d{8,}+\.|\d++(?:\.\d{8}|(?:\.\d++)?[eE]))"

# An explicit mode also stops Spark from pruning unused fields, which would hide type mismatches.
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def try_parse_object(text: Column, schema: str) -> Column:
    """Parse the JSON object at the start of ``text``. Check the result with ``succeeded``."""
    return F.from_json(text, f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING", _OPTIONS)


def succeeded(attempted: Column) -> Column:
    """Return whether ``try_parse_object`` parsed an object with no type mismatches."""
    return attempted.isNotNull() & attempted[_CORRUPT_RECORD_COLUMN].isNull()


def parse_object_or_null(text: Column, schema: str) -> Column:
    """Return the result of ``try_parse_object``, or null if parsing failed."""
    return let(
        try_parse_object(text, schema),
        lambda attempted: F.when(succeeded(attempted), attempted),
    )


def parse_scalar_fields(text: Column, schema: str) -> Column:
    """Parse scalar fields from a known-valid JSON object; fields of the wrong type become null."""
    return F.from_json(text, schema, _OPTIONS)


def starts_with_object(text: Column) -> Column:
    """Return whether ``text`` starts with any complete JSON object, ignoring trailing text."""
    parsed = F.from_json(text, f"{_CORRUPT_RECORD_COLUMN} STRING", _OPTIONS)
    return let(parsed, succeeded)


def _parse_wrapped_value(text: Column, data_type: str) -> Column:
    """Parse a value into a one-element array, or null on failure. Wrapping rejects trailing text."""
    wrapped = F.concat(
        F.lit('{"box":['), text, F.lit(f'],"seal":{_DECIMAL_SENTINEL}}}')
    )

    def extract_payload(row: Column) -> Column:
        is_valid = succeeded(row) & (row["seal"] == _DECIMAL_SENTINEL)
        return F.when(is_valid & (F.size(row["box"]) == 1), row["box"])

    return let(
        try_parse_object(wrapped, f"box ARRAY<{data_type}>, seal BIGINT"),
        extract_payload,
    )


def parse_strict_value(text: Column, data_type: str) -> Column:
    """Parse all of ``text`` as a single JSON value of ``data_type``, or return null."""
    return F.get(_parse_wrapped_value(text, data_type), 0)


def is_json(text: Column) -> Column:
    """Return whether all of ``text`` is a single JSON value of any type."""
    return _parse_wrapped_value(text, "STRING").isNotNull()


def has_lossy_numbers(text: Column) -> Column:
    """Return whether a number may lose precision when Spark re-serialises part of ``text``."""
    return text.rlike(_LOSSY_DECIMAL)


def wrap_decimals(text: Column) -> Column:
    """Wrap each number that has a fraction or exponent so that parsing preserves it verbatim.

    The wrapper is an array, which is valid JSON in exactly the same positions as a number.
    """
    return F.regexp_replace(text, _NEXT_DECIMAL, f'$1["{_DECIMAL_SENTINEL}:$2"]')


def unshield_decimals(text: Column) -> Column:
    """Reverse ``wrap_decimals`` on any fragment of its output."""
    return F.regexp_replace(text, rf'\["{_DECIMAL_SENTINEL}:([^"]++)"\]', "$1")
