"""Parallel reading of arbitrarily large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot know whether its first line starts a record or continues a
quoted field, so each byte range is first scanned speculatively under both assumptions. Chaining
these small results in file order determines the actual quote state, the record boundaries and the
number of preceding records.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, collect_list, lit, sort_array, struct

from packhouse.functions.csv_text import RECORD_PATTERN
from packhouse.functions.evaluation import flat_map_rows
from packhouse.runtime import get_task_count
from packhouse.sources import filesystem

_RECORD_PATTERN = re.compile(RECORD_PATTERN.replace(r"\z", r"\Z").encode())
_SCAN_RESULT_SCHEMA = (
    "struct<first: bigint, n_records: bigint, ends_in_quotes: boolean>"
)


def split_csv_into_blocks(
    files: DataFrame, key: str, block_bytes: int = filesystem.BLOCK_BYTES
) -> DataFrame:
    """Split the file at each ``location`` into record-aligned blocks of about ``block_bytes``.

    Each output row has the file's ``key``, the block's ``content``, ``records_before`` (the number
    of preceding records, including the header) and ``is_utf8`` (whether the whole file is UTF-8).
    """
    n_tasks = get_task_count(files.sparkSession)
    file_fields = f"{key} {files.schema[key].dataType.simpleString()}, location string"
    ranges = flat_map_rows(
        files.select(key, "location", lit(block_bytes)),
        _split_byte_ranges,
        f"{file_fields}, start bigint, end bigint",
    )
    probes = flat_map_rows(
        ranges.repartition(n_tasks, "location", "start"),
        _probe_range,
        f"{file_fields}, end bigint, is_utf8 boolean, readings array<{_SCAN_RESULT_SCHEMA}>",
    )
    probes_by_file = probes.groupBy(key, "location").agg(
        bool_and("is_utf8"), sort_array(collect_list(struct("end", "readings")))
    )
    block_fields = "is_utf8 boolean, records_before bigint"
    blocks = flat_map_rows(
        probes_by_file,
        _resolve_block_boundaries,
        f"{file_fields}, {block_fields}, start bigint, end bigint",
    )
    partitioned_blocks = blocks.repartition(n_tasks, "location", "start")
    return flat_map_rows(
        partitioned_blocks,
        _read_block,
        f"{file_fields}, {block_fields}, content binary",
    ).drop("location")


def _split_byte_ranges(key, location: str, block_bytes: int) -> Iterator[tuple]:
    size = filesystem.get_file_info(location).size
    for start in range(0, size, block_bytes):
        yield key, location, start, min(start + block_bytes, size)


def _probe_range(key, location: str, start: int, end: int) -> list[tuple]:
    """Scan the lines that start in a byte range under both initial states: unquoted and quoted."""
    with filesystem.open_file(location) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(end - start + 1)
        start = stream.tell()
        lines = stream.read(max(end - start, 0))
        if lines and not lines.endswith(b"\n"):
            lines += stream.readline()
    if start == 0 and lines.startswith(codecs.BOM_UTF8):
        start, lines = len(codecs.BOM_UTF8), lines.removeprefix(codecs.BOM_UTF8)
    is_utf8 = lines.decode(errors="ignore").encode() == lines
    return [
        (
            key,
            location,
            end,
            is_utf8,
            [_scan_lines(lines, start, in_quotes) for in_quotes in (False, True)],
        )
    ]


def _scan_lines(
    lines: bytes, start: int, in_quotes: bool
) -> tuple[int | None, int, bool]:
    """Return the first record's offset, the non-empty record count and the final quote state."""
    # Prepending a quote makes the pattern start inside a quoted field. The trailing sentinel "x"
    # matches as a separate record only if the lines end outside quotes.
    text = b'"' * in_quotes + lines + b"x"
    first_offset = _RECORD_PATTERN.match(text).end() if in_quotes else 0
    records = [
        record for record in _RECORD_PATTERN.findall(text, first_offset) if record
    ]
    ends_outside_quotes = records[-1:] == [b"x"]
    n_records = len(records) - ends_outside_quotes
    return (
        start + first_offset - in_quotes if n_records else None,
        n_records,
        not ends_outside_quotes,
    )


def _resolve_block_boundaries(
    key, location: str, is_utf8: bool, probes: list[dict]
) -> Iterator[tuple]:
    in_quotes, n_before, block_starts = False, 0, []
    for probe in probes:
        first_offset, n_records, in_quotes = probe["readings"][in_quotes].values()
        if n_records:
            block_starts.append((n_before, first_offset))
        n_before += n_records
    block_ends = [first_offset for _, first_offset in block_starts[1:]] + [
        probes[-1]["end"]
    ]
    for start, end in zip(block_starts, block_ends):
        yield key, location, is_utf8, *start, end


def _read_block(
    key, location: str, is_utf8: bool, n_before: int, start: int, end: int
) -> list[tuple]:
    with filesystem.open_file(location) as stream:
        stream.seek(start)
        return [(key, location, is_utf8, n_before, stream.read(end - start))]
