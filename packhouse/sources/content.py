"""Access to file contents.

A DataFrame of files stores the bytes inline in a ``content`` column, references them through a
``location`` column, or mixes both. Operators access bytes only through this module, so they all
support either representation. Rows with neither represent unreadable files.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    substring,
    substring_index,
    when,
)

from packhouse.functions.evaluation import evaluate_once, flat_map_rows
from packhouse.runtime import get_task_count
from packhouse.skew import bloom_prefilter
from packhouse.sources import filesystem

BYTE_COLUMNS = {"content": "binary", "location": "string"}


def get_byte_columns(files: DataFrame) -> list[str]:
    """Return the byte columns (``content``, ``location``) present in ``files``."""
    return [name for name in BYTE_COLUMNS if name in files.columns]


def prepare_for_reading(
    files: DataFrame, *columns: str, spread: bool = True
) -> DataFrame:
    """Select ``columns``, ``content`` and ``location`` as input for tasks that open each file.

    Location-only rows are tiny, so Spark would pack millions of files into one task. If
    ``spread`` is true they are repartitioned first. Rows with inline content are not shuffled.
    """
    n_tasks = get_task_count(files.sparkSession)
    if spread and "content" not in files.columns:
        files = files.repartition(n_tasks)
    elif spread and "location" in files.columns:
        external_files = files.filter("location IS NOT NULL").repartition(n_tasks)
        files = files.filter("location IS NULL").union(external_files)
    missing_columns = {
        name: lit(None).cast(sql_type)
        for name, sql_type in BYTE_COLUMNS.items()
        if name not in files.columns
    }
    return files.withColumns(missing_columns).select(*columns, *BYTE_COLUMNS)


def open_bytes(content: bytes | None, location: str | None) -> BinaryIO | None:
    """Open a row's bytes as a binary stream within a task, or return ``None`` if unreadable."""
    if content is not None:
        return io.BytesIO(content)
    try:
        return None if location is None else filesystem.open_file(location)
    except filesystem.UNREADABLE:
        return None


def hash_files(files: DataFrame) -> DataFrame:
    """Replace the byte columns with ``hash`` (SHA-256) and ``n_bytes``, both null if unreadable.

    Inline content is hashed in the task that scans it. Content at a location is streamed, so
    there is no limit on file size.
    """
    return _with_digest(files).drop(*BYTE_COLUMNS)


def verify_hashes(files: DataFrame, expected_hash_col: str) -> DataFrame:
    """Verify hashes, adding ``n_bytes`` and ``failure`` (``no_copy``, ``corrupt_copy`` or null).

    The byte columns are set to null for files that fail verification.
    """
    failure = when(isnull("hash"), "no_copy").when(
        col("hash") != col(expected_hash_col), "corrupt_copy"
    )
    checked_df = _with_digest(files).withColumn("failure", failure).drop("hash")
    masked_columns = {
        name: when(isnull("failure"), col(name)) for name in get_byte_columns(files)
    }
    return checked_df.withColumns(masked_columns)


def with_content(files: DataFrame) -> DataFrame:
    """Load the bytes of each file into ``content``."""
    return _read_from_locations(files, lambda stream: stream.read())


def with_first_bytes(files: DataFrame, n_bytes: int) -> DataFrame:
    """Set ``content`` to the first ``n_bytes`` bytes of each file."""
    files = _read_from_locations(files, lambda stream: stream.read(n_bytes))
    return files.withColumn("content", substring("content", 1, n_bytes))


def with_first_line(files: DataFrame) -> DataFrame:
    """Set ``content`` to the bytes before the first LF of each file."""
    files = _read_from_locations(files, lambda stream: stream.readline())
    first_line = substring_index(col("content").cast("string"), "\n", 1)
    return files.withColumn("content", first_line.cast("binary"))


def attach_bytes(df: DataFrame, files: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join the byte columns of ``files`` onto ``df``. Unmatched rows count as unreadable.

    ``files`` is prefiltered, so a run that needs only a few files does not shuffle the rest.
    """
    candidate_files = bloom_prefilter(
        files.select(*on, *get_byte_columns(files)), df, on
    )
    # Never broadcast file contents: compressed size on disk is a poor estimate of in-memory size.
    return df.join(candidate_files.hint("merge"), list(on), "left")


def _read_from_locations(
    files: DataFrame, read_func: Callable[[BinaryIO], bytes]
) -> DataFrame:
    if "location" not in files.columns:
        return files

    def read_file(*row):
        *other_fields, content, location = row
        stream = open_bytes(content, location)
        if stream is None:
            return [(*other_fields, None)]
        with stream:
            return [(*other_fields, read_func(stream))]

    input_df = prepare_for_reading(
        files, *[name for name in files.columns if name not in BYTE_COLUMNS]
    )
    # Spark estimates the result size from the small list of locations and might broadcast it.
    return flat_map_rows(
        input_df, read_file, input_df.drop("location").schema.toNullable()
    ).hint("merge")


def _with_digest(files: DataFrame) -> DataFrame:
    columns = files.columns
    digest = expr(
        "struct(sha2(content, 256) AS hash, bigint(length(content)) AS n_bytes)"
    )
    if "location" in columns:
        files = prepare_for_reading(
            files, *[name for name in columns if name not in BYTE_COLUMNS]
        )
        digest_udf = arrow_udf(_compute_digests, "hash string, n_bytes bigint")
        digest = coalesce(digest_udf("location"), digest)
    # Evaluate once, or pushdown of a filter or join on the hash would hash the file again.
    return files.select(*columns, evaluate_once(digest).alias("digest")).select(
        *columns, "digest.*"
    )


def _compute_digests(locations):
    digest_type = pa.struct({"hash": pa.string(), "n_bytes": pa.int64()})
    return pa.array(map(_compute_file_digest, locations.to_pylist()), digest_type)


def _compute_file_digest(location: str | None) -> tuple[str, int] | None:
    stream = open_bytes(None, location)
    if stream is None:
        return None
    digest = hashlib.sha256()
    with stream:
        for block in filesystem.iter_blocks(stream):
            digest.update(block)
        return digest.hexdigest(), stream.tell()
