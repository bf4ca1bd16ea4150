"""Skew-tolerant joins, deduplication and window functions.

A single uploader, pack, folder or content hash can account for a third of all rows, so operators
use these helpers instead of a plain window wherever group size is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    spark_partition_id,
    struct,
    substring,
    zeroifnull,
)

from packhouse.runtime import materialize, materialize_and_count

# Maximum number of rows that ``bloom_prefilter`` broadcasts. At two longs each, this is 32 MB.
FILTER_WORDS = 1 << 21


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on keys that may be heavily skewed in ``rows``.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join does not share
    its shuffles with an upstream or downstream aggregation. Wrapping the keys in a no-op
    expression before and after the join keeps those shuffles separate.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: least(key, key) for key in keys}
    return rows.join(other.withColumns(wrapped_keys), keys, how).withColumns(
        wrapped_keys
    )


def anti_join(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose key appears in ``excluded_df``, which is usually small or empty.

    The excluded keys are materialized and counted first, so ``rows`` is shuffled only if there
    are too many to broadcast.
    """
    keys, n_keys = materialize_and_count(excluded_df.select(key))
    return lookup(rows, keys, key, "left_anti") if n_keys else rows


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter, without shuffling, before a join with ``keys_df``.

    Each key in ``keys_df`` sets three bits in one of a fixed number of words. There are no false
    negatives, but the false positive rate climbs beyond roughly ten million keys. The join keys
    must have the same types on both sides.
    """
    key = ", ".join(on)
    word_index = expr(f"pmod(xxhash64({key}), {FILTER_WORDS})")
    mask = expr(" | ".join(f"shiftleft(1L, hash({key}, {seed}))" for seed in range(3)))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def with_path_key(rows: DataFrame, path: str) -> DataFrame:
    """Add ``path_key``, a hash of the path column, for use as the leading join or grouping key.

    Paths share long prefixes, which makes them slow to sort. The hash resolves most comparisons
    up front and still keeps a folder's rows together.
    """
    return rows.selectExpr("*", f"xxhash64({path}) AS path_key")


def join_on_paths(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup``, for when the first join key is a path or a similar string."""
    joined_df = with_path_key(rows, on[0]).join(
        with_path_key(other, on[0]), ["path_key", *on], how
    )
    return joined_df.drop("path_key")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` with nulls last."""
    rank = struct(*[field for name in order for field in (isnull(name), name)])
    return _pick_row_per_key(rows, keys, min_by, rank)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order`` with nulls first."""
    return _pick_row_per_key(rows, keys, max_by, struct(*order))


def _pick_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: Callable, rank: Column
) -> DataFrame:
    # Partial aggregation means each task shuffles only one row per key, however many it reads.
    payload = struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, rank).alias("_row"))
        .select(*keys, "_row.*")
    )


def set_fingerprint(digest_col: str) -> Column:
    """Aggregate a set of distinct hex SHA-256 digests into a fingerprint without collecting it.

    The fingerprint is the XOR of the first 180 bits of each digest.
    """
    chunks = [conv(substring(digest_col, start, 15), 16, 10) for start in (1, 16, 31)]
    return concat_ws("-", *[F.hex(bit_xor(chunk.cast("bigint"))) for chunk in chunks])


class WindowMeasure(NamedTuple):
    """A window function split into three phases, for ``apply_ordered_window``.

    ``summary`` aggregates one slice (range partition) of a group, given its sort key. ``carry``
    computes the state a slice needs from the group's other slices. ``finish`` computes each row's
    value from that carry and a window over the row's own slice. The carry is null for a group
    that fits in a single slice.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def position() -> WindowMeasure:
    """Return a measure equivalent to ``row_number``, as a bigint."""
    return running_sum(lit(1))


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null ``value`` through the current row."""
    return WindowMeasure(
        lambda _: F.sum(value),
        lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda carry, rows: zeroifnull(carry)
        + F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the whole group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        lambda _: F.sum(value),
        lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(*full_frame)
        ),
        lambda carry, rows: coalesce(
            carry, F.sum(value).over(rows.rowsBetween(*full_frame))
        ),
    )


def lag_measure(value: Column | str) -> WindowMeasure:
    """Return a ``lag`` measure: the previous row's value, or null for the group's first row."""
    return _offset_measure(value, lag, max_by)


def lead_measure(value: Column | str) -> WindowMeasure:
    """Return a ``lead`` measure: the next row's value, or null for the group's last row."""
    return _offset_measure(value, lead, min_by)


def _offset_measure(
    value: Column | str, offset_func: Callable, outermost: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row.
    wrapped_value = named_struct(lit("value"), value)
    return WindowMeasure(
        lambda sort_key: outermost(wrapped_value, sort_key),
        lambda boundary_values, slice_window: offset_func(boundary_values).over(
            slice_window
        ),
        lambda carry, rows: coalesce(offset_func(wrapped_value).over(rows), carry)[
            "value"
        ],
    )


def apply_ordered_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_slices: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window ``measures``, grouped by ``keys`` and sorted by ``order`` ascending.

    ``order`` must be unique within a group. Rows are range-partitioned into evenly sized slices,
    so a large group spans many tasks. Each slice is windowed independently and then adjusted with
    the state carried over from the other slices. With no keys, the whole table is one group. If
    ``n_slices`` is omitted, AQE chooses the number of slices.
    """
    # Range boundaries are sampled, so materialize to fix them before the result is used twice.
    partitioned_df = rows.repartitionByRange(
        *[n_slices] if n_slices else [], *keys, *order
    )
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    sort_key = struct(*order)
    summaries = sliced_df.groupBy(*slice_keys).agg(
        *[measure.summary(sort_key).alias(name) for name, measure in measures.items()]
    )

    # Only groups that cross a slice boundary need a carry, so there are at most two rows per slice.
    constant_key = isnotnull("_slice")
    group_window = Window.partitionBy(*keys or [constant_key])
    slice_window = group_window.orderBy("_slice")
    carries = summaries.select(
        struct(*slice_keys).alias("_piece"),
        struct(
            *[
                measure.carry(col(name), slice_window).alias(name)
                for name, measure in measures.items()
            ]
        ).alias("_carry"),
        count("*").over(group_window).alias("_n_slices"),
    ).filter("_n_slices > 1")

    row_window = Window.partitionBy(*slice_keys).orderBy(*order)
    return sliced_df.join(
        broadcast(carries), struct(*slice_keys) == col("_piece"), "left"
    ).select(
        *rows.columns,
        *[
            measure.finish(col("_carry")[name], row_window).alias(name)
            for name, measure in measures.items()
        ],
    )
