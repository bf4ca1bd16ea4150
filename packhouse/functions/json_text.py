"""Strict JSON parsing.

With a string schema, ``from_json`` returns any value as text, so a JSON string is indistinguishable
from a number or object with the same text. It also accepts trailing content after a document. To
work around both, every string in the document, including keys, is first *tagged* with a prefix
character. Values read as strings then retain their type, and an untagged sentinel appended to the
document detects trailing content because no input value can collide with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TAG = "~"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def parse_json_document(text: Column) -> Column:
    """Return ``text`` in tagged form if it is exactly one JSON value; otherwise null."""
    tagged = regexp_replace(text, _STRING_PATTERN, f'"{_TAG}$1')
    items = from_json(
        concat(lit("["), tagged, lit(',"end"]')), "array<string>", _STRICT_JSON_OPTIONS
    )
    return transform(
        array(items),
        lambda arr: when((size(arr) == 2) & (get(arr, 1) == "end"), get(arr, 0)),
    )[0]


def extract_members(value: Column, **member_types: str) -> Column:
    """Extract the named members of a tagged object as a struct; null for any other value.

    Members that do not match the requested type are null. ``string`` accepts any tagged value.
    """
    tagged_schema = ", ".join(
        f"`{_TAG}{name}` {sql_type}" for name, sql_type in member_types.items()
    )
    output_schema = ", ".join(
        f"`{name}`: {sql_type}" for name, sql_type in member_types.items()
    )
    parsed = when(
        value.startswith("{"), from_json(value, tagged_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.cast(f"struct<{output_schema}>")


def as_text(value: Column) -> Column:
    """Strip the tag from a tagged string; null for any other value."""
    return when(value.startswith(_TAG), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """Cast a number with up to 20 integer digits to an exact decimal; null for any other value."""
    return value.try_cast("decimal(38, 18)")
