"""Text parsing and decoding helpers. The strict parsers return null for malformed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    make_valid_utf8,
    substr,
    try_validate_utf8,
    when,
)

_DIGITS_PATTERN = r"^[0-9]++\z"
_DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Spark casts accept whitespace, signs, exponents and partial dates; input validation is stricter.
_PATTERNS_BY_TYPE = {
    "smallint": _DIGITS_PATTERN,
    "int": _DIGITS_PATTERN,
    "integer": _DIGITS_PATTERN,
    "bigint": _DIGITS_PATTERN,
    "long": _DIGITS_PATTERN,
    "float": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": _ISO_DATE_PATTERN,
}


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``; null if it is malformed or out of range."""
    pattern = _PATTERNS_BY_TYPE.get(sql_type.lower())
    value = text.try_cast(sql_type)
    return value if pattern is None else when(text.rlike(pattern), value)


def try_decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8; null if they contain an invalid sequence."""
    return try_validate_utf8(content.cast("string"))


def decode_utf8_lossy(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF), if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated lines on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
