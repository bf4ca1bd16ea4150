"""Column expressions for texts and spans in them, made of built-in functions only."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from packhouse.functions.evaluation import evaluate_once

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    # ``lower`` is many times faster, and does the same where there are no other letters.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def named_struct(**fields: Column) -> Column:
    """A struct of named fields. Structs sort by their fields, in this order."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def literal_table(rows: list[dict], schema: str) -> Column:
    """A small table as an array of structs, which the optimizer turns into one literal."""
    return from_json(lit(json.dumps(rows)), schema)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return transform(array(value), lambda bound: use(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array under an associative ``combine``.

    Each pass doubles the reach of every total, which costs n log n. Appending to an array in one
    ``aggregate`` would cost n squared.
    """

    def widen(totals: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda own, i: when(i < reach, own).otherwise(
                combine(get(totals, i - reach), own)
            ),
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items) - 1, lit(1)) + 0.5).cast("int")
        return aggregate(sequence(lit(0), last_step), items, widen)

    return let(values, scan)


def find_matches(
    text: Column, pattern: Column, width: Callable[[Column], Column] = length
) -> Column:
    """The leftmost non-overlapping matches of a pattern that matches no empty string.

    Each has its ``value``, its ``start`` and exclusive ``end`` in the units that ``width`` counts,
    and the text ``before`` and ``after`` it, as far as the neighbouring matches.
    """

    def place(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: width(get(gaps, i)) + width(value))
        return transform(
            prefix_scan(strides, lambda left, right: left + right),
            lambda end, i: named_struct(
                start=end - width(get(values, i)),
                end=end,
                value=get(values, i),
                before=get(gaps, i),
                after=get(gaps, i + 1),
            ),
        )

    def place_any(values: Column) -> Column:
        placed = let(split(text, pattern), lambda gaps: place(values, gaps))
        return when(size(values) > 0, placed).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), place_any)


def sorted_by(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    """An array in the rising order of the values that ``key`` gives, then of the items."""
    keyed = transform(
        items, lambda item: named_struct(key=struct(*key(item)), item=item)
    )
    return sort_array(keyed)["item"]


def drop_nested_spans(spans: Column) -> Column:
    """Those of ``spans``, sorted by start and longest first, that lie in no earlier one."""
    return let(
        prefix_scan(spans["end"], greatest),
        lambda reach: F.filter(
            spans, lambda span, i: (i == 0) | (span["end"] > get(reach, i - 1))
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Put a replacement in place of each span of code points. Spans are sorted, and may overlap."""

    def rebuild(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        pieces = transform(
            spans,
            lambda span, i: concat(
                between(coalesce(get(reach, i - 1), lit(0)), span["start"]),
                replacement(span),
            ),
        )
        return concat(array_join(pieces, ""), between(array_max(reach), length(text)))

    # In a fixed-width encoding a piece is found at once, not by reading the text from its start.
    rebuilt = let(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda wide: let(
            prefix_scan(spans["end"], greatest), lambda reach: rebuild(wide, reach)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)


def passthrough_columns(
    docs: DataFrame, results: Iterable[str], within: str = ""
) -> list[Column]:
    """The columns of ``docs`` that no result replaces, optionally as fields of a struct column."""
    taken = {name.lower() for name in results}
    quoted = [
        name.replace("`", "``") for name in docs.columns if name.lower() not in taken
    ]
    return [col(f"{within}.`{name}`" if within else f"`{name}`") for name in quoted]


def stash_columns(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and every given column under a number, so that none can clash."""
    numbered = [f"given_{place}" for place in range(len(docs.columns))]
    return docs.select("doc_id", "text", "*").toDF("doc_id", "text", *numbered)


def restore_columns(rows: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``docs`` from rows that began as ``set_aside(docs)``, then ``results``."""
    given = enumerate(docs.columns)
    kept = {
        f"given_{place}": name for place, name in given if name.lower() not in results
    }
    return rows.select(*kept, *results.values()).toDF(*kept.values(), *results)


def with_sequential_columns(rows: DataFrame, **steps: Column) -> DataFrame:
    """Add columns in turn. Each is computed once per row, wherever later ones refer to it."""
    for name, value in steps.items():
        rows = rows.withColumn(name, evaluate_once(value))
    return rows
