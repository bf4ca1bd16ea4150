"""Parse whole CSV files stored in a string column into typed records, entirely in the JVM.

Dialect: comma-delimited with LF or CRLF line endings. Double-quoted fields may contain commas,
line breaks and doubled quotes. A byte-order mark and empty lines are ignored, and the first record
is the header. An unquoted empty field is null and a quoted one is an empty string. Whitespace is
not trimmed. ``from_csv`` parses one record at a time and cannot count fields, so splitting uses
regular expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from packhouse.functions.evaluation import evaluate_once
from packhouse.functions.text import parse_as, strip_bom

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


class Field(NamedTuple):
    """A CSV column definition, including the record status to report if its value is malformed."""

    name: str
    type: str = "string"
    problem: str = "bad_value"
    required: bool = False


def parse_records(
    files_df: DataFrame,
    text_col: str,
    fields: Sequence[tuple],
    record_offset: Column | int = 0,
) -> DataFrame:
    """Parse the CSV text in ``text_col`` into one row per data record, mapping fields by position.

    ``fields`` contains ``Field`` instances or plain (name, type) pairs. The other columns of
    ``files_df`` are passed through, and ``record_no``, ``record`` (the raw text) and ``status`` are
    added. The status is ``field_count``, the ``problem`` of the first malformed field, or ``ok``;
    the typed fields are null unless it is ``ok``. Records are repartitioned before casting to
    avoid skew from a single large file. If the text is one block of a larger file,
    ``record_offset`` is the number of records preceding it.
    """
    fields = [Field(*field) for field in fields]
    passthrough_cols = [name for name in files_df.columns if name != text_col]
    offset = lit(record_offset)
    body = when(offset == 0, strip_bom(col(text_col))).otherwise(col(text_col))
    records_df = (
        files_df.select(
            *passthrough_cols,
            posexplode(split_records(body)).alias("record_no", "record"),
        )
        .withColumn("record_no", col("record_no") + offset)
        .filter("record_no > 0")
        .repartition("record_no", "record")
        .select("*", evaluate_once(_split_cells(col("record"))).alias("_cells"))
    )
    cells = {field.name: get("_cells", i) for i, field in enumerate(fields)}
    typed_df = records_df.withColumns(
        {f.name: parse_as(cells[f.name], f.type) for f in fields}
    )

    status = when(size("_cells") != len(fields), "field_count")
    for field in fields:
        is_null = isnull(field.name)
        if field.required:
            status = status.when(is_null, field.problem)
        elif field.type != "string":
            status = status.when(is_null & cells[field.name].isNotNull(), field.problem)

    is_ok = col("status") == "ok"
    return typed_df.select(
        "*", evaluate_once(status.otherwise("ok")).alias("status")
    ).select(
        *passthrough_cols,
        col("record_no").cast("bigint"),
        "record",
        "status",
        *[when(is_ok, col(field.name)).alias(field.name) for field in fields],
    )


def split_records(text: Column) -> Column:
    """Split CSV text into an array of raw records, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(RECORD_PATTERN)), "")


def _split_cells(record: Column) -> Column:
    raw_cells = when(
        record.contains('"'),
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})")),
    ).otherwise(split(record, ","))
    return transform(raw_cells, _unquote)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).when(
        cell != "", cell
    )
