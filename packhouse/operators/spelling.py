"""Fuzzy matching of misspelt names to candidate words by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from packhouse.skew import join_on_paths, bloom_prefilter

_JOIN_KEYS = ["rest", "gap"]


def match_within_one_edit(names: DataFrame, words: DataFrame) -> DataFrame:
    """Return all pairs of a ``typed`` name and a ``meant`` word within Levenshtein distance 1.

    An edit inserts, deletes or substitutes one character. An equi-join on single-character
    deletion variants finds every pair without a cross join.
    """
    word_variants = _generate_deletion_variants(words.select("meant"), "meant")
    name_variants = _generate_deletion_variants(
        names.select("typed").distinct(), "typed"
    ).selectExpr(
        "typed",
        # One join key per edit type: the name has a substituted, missing or extra character.
        "stack(3, rest, gap, typed, gap + 1, rest, 0) AS (rest, gap)",
    )
    # Spark's size estimates ignore row explosion, so hint a sort-merge join to prevent a broadcast.
    candidates = bloom_prefilter(word_variants, name_variants, _JOIN_KEYS).hint("merge")
    return (
        join_on_paths(name_variants, candidates, _JOIN_KEYS)
        .select("typed", "meant")
        .distinct()
    )


def _generate_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Emit each string as ``rest`` with the character at position ``gap`` deleted (0 for none)."""
    return df.selectExpr(
        column, f"explode(sequence(0, length({column}))) AS gap"
    ).selectExpr(
        "*", f"concat(left({column}, gap - 1), substr({column}, gap + 1)) AS rest"
    )
