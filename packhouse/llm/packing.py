"""Best-fit packing of tokenized documents into fixed-capacity training sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). All pieces are then packed together in bulk-synchronous steps:

1. Open the minimum number of new sequences that the longer pending pieces are known to need.
2. Range-sort the pending pieces and the gaps (unused capacity) of all sequences by size.
3. Sweep from largest to smallest, assigning each piece to the smallest gap that fits it. When
   pieces compete for a gap, the highest-ranked one gets it and the rest move to the next larger.
4. Shrink the gaps and repeat with the pieces that are still unassigned.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnull,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from packhouse import skew
from packhouse.llm import columns
from packhouse.llm.tokens import ID_TYPE
from packhouse.runtime import ScratchTable, get_task_count

# Only open sequences for pieces whose length is within this factor of the longest. Opening them
# for all pieces at once would scatter the long pieces and increase fragmentation.
_OPEN_SIZE_RATIO = 4


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``ids`` into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, and the piece's ``start`` in the document,
    ``length`` and ``ids``.
    """
    token_bytes = ID_TYPE.itemsize
    n_tokens = (length("ids") / token_bytes).cast("int")
    pieces = transform(
        sequence(lit(0), n_tokens - 1, lit(capacity)),
        lambda start, index: columns.named_struct(
            piece=index,
            start=start.cast("long"),
            length=least(n_tokens - start, lit(capacity)).cast("long"),
            ids=substring("ids", start * token_bytes + 1, capacity * token_bytes),
        ),
    )
    return tokenized.select("doc_id", inline(when(n_tokens > 0, pieces)))


def assign_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Ties in length are
    broken by the other columns, so the result is deterministic. Duplicate rows are all placed. Rows
    are shuffled in every step until they are placed, so they should be narrow.
    """
    # The generated ids only distinguish duplicate rows, and are stable once the table is written.
    numbered = pieces.select(struct("*"), monotonically_increasing_id()).toDF(
        "doc", "copy"
    )
    state = ScratchTable(
        numbered.selectExpr(
            "'piece' AS kind",
            "CAST(doc.length AS long) AS size",
            "CAST(NULL AS long) AS sequence_id",
            "CAST(NULL AS long) AS offset",
            "doc",
            "copy",
        ),
        counting="kind = 'piece'",
    )
    step_results, n_sequences = [state.rows], 0
    while state.count:
        stats = _PackingStats.of(state.rows, capacity)
        new_gaps = pieces.sparkSession.range(
            n_sequences, n_sequences + stats.n_needed
        ).selectExpr(
            "'gap' AS kind", f"{capacity}L AS size", "id AS sequence_id", "0L AS offset"
        )
        n_sequences += stats.n_needed
        entries = state.rows.filter("kind != 'placed'").unionByName(
            new_gaps, allowMissingColumns=True
        )
        matched = _match_pieces_to_slots(_split_gaps_into_slots(entries, stats))
        state = ScratchTable(
            _apply_placements(matched, capacity), counting="kind = 'piece'"
        )
        step_results.append(state.rows)

    placed = reduce(DataFrame.unionByName, step_results).filter("kind = 'placed'")
    placement_cols = ["sequence_id", "offset"]
    return placed.select(
        *columns.passthrough_columns(pieces, placement_cols, within="doc"),
        *placement_cols,
    )


def pack_sequences(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Pack the ``ids`` of all documents, and return one row per sequence.

    Each row has the ordered ``doc_ids`` and ``lengths`` of its pieces, for attention masks, and
    their concatenated ``ids``. Token ids are staged in a scratch table while the pieces are placed.
    Rows with null ``ids`` produce no pieces.
    """
    digest = unhex(sha2("ids", 256))
    pieces = ScratchTable(
        split_into_pieces(tokenized, capacity).withColumn("digest", digest)
    ).rows
    ids_by_digest = pieces.select("digest", "ids").distinct()
    placed = skew.lookup(
        assign_best_fit(pieces.drop("ids"), capacity), ids_by_digest, "digest", "inner"
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "length")))
    return placed.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )


class _PackingStats(NamedTuple):
    """Summary statistics of the pending pieces and gaps, used to plan one packing step.

    The step needs no gaps larger than ``widest_gap``, and at most ``widest_slots`` slots in each
    gap of that size.
    """

    n_needed: int
    smallest_piece: int
    largest_piece: int
    widest_gap: int
    widest_slots: int

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> _PackingStats:
        """Compute the statistics from size histograms, collecting at most ``2 * capacity`` counts."""
        size = when(col("size").between(1, capacity), col("size")).otherwise(0)
        histograms = {
            kind: np.zeros(capacity + 1, np.int64) for kind in ("piece", "gap")
        }
        size_counts = state.filter("kind != 'placed'").groupBy("kind", size).count()
        for kind, entry_size, n in size_counts.collect():
            histograms[kind][entry_size] = n
        piece_counts, gap_counts = histograms.values()
        if piece_counts[0]:
            raise ValueError(f"every length must be from 1 to {capacity}")

        sizes = np.arange(capacity + 1)
        smallest, largest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        n_needed = _min_sequences_needed(
            piece_counts * (sizes >= largest // _OPEN_SIZE_RATIO), gap_counts
        )
        gap_counts[capacity] += n_needed
        cumulative_slots = np.cumsum(gap_counts * (sizes // largest))
        n_assignable = min(piece_counts.sum(), cumulative_slots[-1])
        widest_gap = int(np.searchsorted(cumulative_slots, n_assignable))
        widest_slots = -(
            (cumulative_slots[widest_gap - 1] - n_assignable) // gap_counts[widest_gap]
        )
        return cls(n_needed, smallest, largest, widest_gap, int(widest_slots))


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given size histograms of pieces and gaps.

    For every size, the pieces of at least that size must fit into gaps of at least that size, both
    by total volume and by count.
    """
    capacity = len(piece_counts) - 1
    excess_volume = np.cumsum(
        ((piece_counts - gap_counts) * np.arange(capacity + 1))[::-1]
    ).max()
    suffix_counts = np.cumsum(piece_counts[::-1])[::-1]
    gap_sizes = np.flatnonzero(gap_counts)
    count_bounds = [
        -(
            (gap_counts[gap_sizes] @ (gap_sizes // size) - suffix_counts[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    ]
    return int(max(0, -(-excess_volume // capacity), *count_bounds))


def _split_gaps_into_slots(unplaced: DataFrame, stats: _PackingStats) -> DataFrame:
    """Split gaps that fit the largest piece several times into slots, to fill them in one step.

    Slots sort by the size of their whole gap, so a gap is filled before a larger one is used. The
    number of slots is at most the number of pieces plus gaps. Gaps too small for any piece are
    dropped, because their sequences are complete.
    """
    n_slots_sql = (
        f"CASE WHEN size < {stats.widest_gap} THEN size DIV {stats.largest_piece} "
        f"WHEN size = {stats.widest_gap} THEN {stats.widest_slots} END"
    )
    slots = expr(
        f"explode(IF(kind = 'gap', sequence(1L, greatest({n_slots_sql}, 1)), array(copy)))"
    )
    return unplaced.filter(col("size") >= stats.smallest_piece).withColumn(
        "copy", slots
    )


def _match_pieces_to_slots(entries: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` and ``offset`` of the smallest free slot that fits it.

    In descending size order, slots and pieces match like opening and closing parentheses. A running
    sum gives the nesting depth, and a piece's slot is the preceding entry at the same depth. Each
    depth has at most one slot and one piece per size, even when many pieces have the same length.
    """
    sort_keys = ["tightness", "kind", "sequence_id", "doc", "copy"]
    with_depth = skew.apply_ordered_window(
        entries.withColumn("tightness", -col("size")),
        keys=[],
        order=sort_keys,
        n_slices=get_task_count(entries.sparkSession),
        depth=skew.running_sum(expr("IF(kind = 'gap', 1, -1)")),
    )
    depth = expr("depth + IF(kind = 'gap', 0, 1)")
    depth_window = Window.partitionBy(depth).orderBy("tightness", "kind")
    return with_depth.withColumns(
        {
            name: coalesce(name, lag(name).over(depth_window))
            for name in ("sequence_id", "offset")
        }
    )


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: newly placed pieces, pending pieces, and the remaining gaps."""
    # Pending pieces have a null sequence_id, so salt them with a row hash to avoid partition skew.
    sequence_window = Window.partitionBy(
        "sequence_id", when(isnull("sequence_id"), xxhash64("doc", "copy"))
    ).orderBy(desc("kind"), desc("size"), "doc", "copy")
    preceding_rows = sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    used_tokens = zeroifnull(
        F.sum(expr("IF(kind = 'piece', size, 0)")).over(preceding_rows)
    )
    return (
        matched.filter("kind = 'piece' OR copy = 1")
        .withColumn("offset", col("offset") + used_tokens)
        .selectExpr(
            "IF(kind = 'piece' AND sequence_id IS NOT NULL, 'placed', kind) AS kind",
            f"IF(kind = 'gap', {capacity} - offset, size) AS size",
            "sequence_id",
            "offset",
            "doc",
            "copy",
        )
        .filter("size > 0")
    )
