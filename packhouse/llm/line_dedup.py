"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from packhouse.llm import columns
from packhouse.runtime import ScratchTable
from packhouse.skew import lookup

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove frequent lines from each row's ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A
    line of at least ``min_length`` code points that appears in ``min_documents`` or more documents
    is kept only in the one with the largest ``doc_id``, which retains all its occurrences.

    A null or empty text counts as one empty line and is unchanged. Rows with the same ``doc_id``
    count as one document. Rows with a null ``doc_id`` are not counted, and have every frequent
    line removed.

    Lines are shuffled only as 128-bit hashes. Each text is shuffled at most once and never sorted.
    """
    line_hashes = ScratchTable(_hash_lines(docs, min_length))
    frequent_lines = (
        line_hashes.rows.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    lines_to_drop = line_hashes.replaced_by(
        lookup(line_hashes.rows, frequent_lines, _LINE_HASH_COLUMNS, "inner")
        .filter("doc_id IS DISTINCT FROM keeper")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
    )

    join_condition = expr("doc_id <=> loser AND xxhash64(text) = text_hash")
    # A sort-merge join would sort all texts. Hash the much smaller table of positions instead.
    drops_by_row = lines_to_drop.rows.withColumnRenamed("doc_id", "loser").hint(
        "shuffle_hash"
    )
    joined = columns.stash_columns(docs).join(drops_by_row, join_condition, "left")
    text, dropped = col("text"), col("dropped")
    cleaned_text = columns.let(
        split(text, "\n"), lambda lines: _join_remaining_lines(lines, dropped)
    )
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return columns.restore_columns(
        joined,
        docs,
        text=when(dropped.isNull(), text).otherwise(cleaned_text),
        n_lines=zeroifnull(n_newlines).cast("long") + 1,
        n_dropped=zeroifnull(array_size(dropped)).cast("long"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select("doc_id", "text", xxhash64("text").alias("text_hash")).select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = columns.with_sequential_columns(
        lines, line=btrim("line", lit(_WHITESPACE))
    )
    keyed = columns.with_sequential_columns(
        trimmed.filter(length("line") >= min_length),
        key=columns.ascii_lower(col("line")),
    )
    hashes = [xxhash64(lit(name), "key").alias(name) for name in _LINE_HASH_COLUMNS]
    return keyed.select(*hashes, "doc_id", "text_hash", "position")


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return array_join(transform(sort_array(positions), lambda i: get(lines, i)), "\n")
