"""Exact set similarity join using prefix filtering (Bayardo, Ma and Srikant, 2007).

Each set's elements are ranked by descending frequency. If two sets share ``k`` elements, the rarest
of those ranks ``k``-th or later in both, the next rarest ``k - 1``-th or later, and so on. Sets are
therefore compared only in the *bucket* of a rare element, and an element that is common to all sets
generates no candidates.

When sets draw on a small vocabulary, even their rarest elements are frequent. A skewed bucket is
then split repeatedly by the next element its members could share, as long as that reduces the work.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from packhouse.runtime import ScratchTable, get_task_count
from packhouse.skew import lookup, apply_ordered_window, position

# Approximate number of pairs that can be pruned in the time it takes to shuffle one row.
_PAIRS_PER_ROW = 32
# Each task compares a bucket's larger sets with a block of about this many smaller sets.
_BLOCK = 512
_BITMAPS = ("bits_0", "bits_1", "bits_2", "bits_3")


def find_similar_sets(
    elements: DataFrame, min_shared: int, threshold: Fraction
) -> DataFrame:
    """Return ``a``, ``b``, ``n_shared`` and ``similarity`` for set pairs that meet both thresholds.

    ``elements`` has one row for each ``hash`` in a set, with the ``set_id`` and its ``size``.
    """
    ranked_elements = _rank_shared_elements(elements)
    return (
        _generate_candidate_pairs(
            assign_buckets(ranked_elements, min_shared, threshold),
            ranked_elements,
            threshold,
        )
        .join(ranked_elements.selectExpr("set_id AS a", "hash"), "a")
        .join(
            ranked_elements.selectExpr("set_id AS b", "hash"),
            ["b", "hash"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("n_shared"))
        .filter(
            f"n_shared >= {min_shared} AND {_similarity_predicate('n_shared', threshold)}"
        )
        .selectExpr("a", "b", "n_shared", "n_shared / (sizes - n_shared) AS similarity")
    )


def assign_buckets(
    ranked_elements: DataFrame, min_shared: int, threshold: Fraction
) -> DataFrame:
    """Assign each set to the buckets where it may be the smaller or larger set of a similar pair."""
    # At threshold t, the overlap is at least t of the larger set and 2t / (1 + t) of the smaller.
    p, q = threshold.numerator, threshold.denominator
    min_overlap = f"if(is_smaller, ({2 * p} * size - 1) div {p + q}, ({p} * size - 1) div {q}) + 1"
    members = _with_bucket_counts(
        ranked_elements.selectExpr("*", "explode(array(true, false)) AS is_smaller")
        .selectExpr(
            "xxhash64(hash) AS bucket",
            "1 AS depth",
            "* EXCEPT (hash)",
            f"greatest({min_overlap}, {min_shared}) AS needed",
        )
        .filter("rank >= needed")
    )
    is_skewed = f"n_open * n_larger > {_PAIRS_PER_ROW} * n_continuations AND n_open > 0"
    level, finalized = ScratchTable(members, is_skewed), []
    while level.count:
        # A smaller set that needs no more shared elements is paired in its current bucket.
        can_split = f"{is_skewed} AND (depth < needed OR NOT is_smaller)"
        next_level = ScratchTable(
            _split_skewed_buckets(level.rows.filter(can_split), ranked_elements),
            is_skewed,
        )
        split_buckets = next_level.rows.selectExpr(
            "coarser AS bucket", "true AS was_split"
        ).distinct()
        flagged = lookup(level.rows, split_buckets, "bucket")
        keep_in_parent = "if(is_smaller, depth >= needed, n_open < n_smaller)"
        finalized.append(flagged.filter(f"was_split IS NULL OR {keep_in_parent}"))
        level = next_level
    return reduce(
        DataFrame.union,
        [df.select(*members.columns) for df in (*finalized, level.rows)],
    )


def _rank_shared_elements(elements: DataFrame) -> DataFrame:
    """Add each element's ``rank``, dropping elements unique to one set, which would rank last."""
    frequencies = elements.groupBy("hash").count().filter("count > 1")
    shared = lookup(
        elements, frequencies.selectExpr("hash", "-count AS rarity"), "hash", "inner"
    )
    ranked = apply_ordered_window(
        shared, ["set_id"], ["rarity", "hash"], rank=position()
    )
    return ScratchTable(ranked.drop("rarity")).rows


def _with_bucket_counts(members: DataFrame) -> DataFrame:
    """Add per-bucket counts to the members, dropping buckets that cannot produce a pair."""
    counts = members.groupBy("bucket").agg(
        expr("count_if(is_smaller) AS n_smaller"),
        expr("count_if(NOT is_smaller) AS n_larger"),
        expr("count_if(is_smaller AND depth < needed) AS n_open"),
        expr("sum(rank - greatest(needed - depth, 1)) AS n_continuations"),
    )
    return lookup(
        members, counts.filter("n_smaller > 0 AND n_larger > 1"), "bucket", "inner"
    )


def _split_skewed_buckets(
    skewed_members: DataFrame, ranked_elements: DataFrame
) -> DataFrame:
    """Return the sub-bucket members of each skewed bucket whose split yields far fewer pairs."""
    next_elements = ranked_elements.selectExpr("set_id", "hash", "rank AS next_rank")
    sub_buckets = _with_bucket_counts(
        skewed_members.filter("rank > 1")
        .withColumn(
            "next_rank",
            expr("explode(sequence(greatest(needed - depth, 1), rank - 1))"),
        )
        .join(next_elements, ["set_id", "next_rank"])
        .selectExpr(
            "xxhash64(bucket, hash) AS bucket",
            "depth + 1 AS depth",
            "set_id",
            "size",
            "next_rank AS rank",
            "is_smaller",
            "needed",
            "bucket AS coarser",
            "n_open * n_larger AS coarser_pairs",
        )
    )
    reduces_pairs = expr("sum(if(is_smaller, n_larger, 0)) < max(coarser_pairs) * 0.75")
    split_decisions = sub_buckets.groupBy("coarser").agg(
        reduces_pairs.alias("is_worth_it")
    )
    return lookup(
        sub_buckets, split_decisions.filter("is_worth_it"), "coarser", "left_semi"
    )


def _generate_candidate_pairs(
    members: DataFrame, ranked_elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs in each bucket that pass the positional and bitmap filters.

    Every element flips one bit of its set's bitmap, so the Hamming distance of two bitmaps is a
    lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap
    filter", 2020).
    """
    bit_mask = "shiftleft(1L, hash(hash, 1))"
    bitmap_exprs = [
        f"bit_xor(if(pmod(hash(hash), {len(_BITMAPS)}) = {i}, {bit_mask}, 0)) AS {name}"
        for i, name in enumerate(_BITMAPS)
    ]
    bitmaps = ranked_elements.groupBy("set_id").agg(
        count("*").alias("n_ranked"), *map(expr, bitmap_exprs)
    )
    positional_bound = expr("rank + depth - 1 AS room")
    signatures = lookup(members, bitmaps, "set_id", "inner").select(
        "bucket",
        "is_smaller",
        expr(f"n_smaller div {_BLOCK} + 1 AS n_blocks"),
        struct("size", "set_id", positional_bound, "n_ranked", *_BITMAPS).alias("s"),
    )
    smaller = signatures.filter("is_smaller").selectExpr(
        "bucket", "pmod(xxhash64(s.set_id), n_blocks) AS block", "s AS x"
    )
    larger = signatures.filter("NOT is_smaller").selectExpr(
        "bucket", "explode(sequence(0L, n_blocks - 1)) AS block", "s AS y"
    )
    # Repartition explicitly: the cost is in the pairs, which AQE cannot predict from the small input.
    repartitioned = larger.repartition(
        get_task_count(members.sparkSession), "bucket", "block"
    )
    hamming_distance = " + ".join(
        f"bit_count(x.{name} ^ y.{name})" for name in _BITMAPS
    )
    max_overlap = (
        f"least(x.room, y.room, (x.n_ranked + y.n_ranked - ({hamming_distance})) div 2)"
    )
    return (
        repartitioned.join(smaller.hint("shuffle_hash"), ["bucket", "block"])
        .withColumn("sizes", expr("x.size + y.size"))
        .filter(
            f"{_similarity_predicate(max_overlap, threshold)} AND x.set_id != y.set_id AND x < y"
        )
        .selectExpr("x.set_id AS a", "y.set_id AS b", "sizes")
        .distinct()
    )


def _similarity_predicate(overlap: str, threshold: Fraction) -> str:
    """Build an integer-only SQL test of the Jaccard threshold; ``sizes`` is the sum of set sizes."""
    p, q = threshold.numerator, threshold.denominator
    return f"{overlap} * {p + q} >= sizes * {p}"
