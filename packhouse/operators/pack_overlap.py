"""Find packs that share content. This matters because each file is attributed to only one pack."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from packhouse.operators.graph import connected_components
from packhouse.operators.set_similarity import find_similar_sets
from packhouse.runtime import materialize
from packhouse.skew import lookup, set_fingerprint

MIN_SHARED_HASHES = 3
MIN_SIMILARITY = Fraction(3, 5)

# Salting spreads the packs that have the same hash set across up to this many tasks.
_NUM_SALTS = 32


def find_connected_pack_groups(hashed_files: DataFrame) -> DataFrame:
    """Group the packs from ``hash_deliveries`` into components connected by shared non-empty files.

    Each pack is linked only to the lowest ``pack_id`` with the same hash, so the number of edges
    is linear in the number of packs that share a hash.
    """
    pack_hashes = materialize(
        hashed_files.filter("NOT isdir")
        .selectExpr("pack_id", "if(n_bytes > 0, hash, NULL) AS hash")
        .distinct()
    )
    non_empty = pack_hashes.filter("hash IS NOT NULL")
    hash_stats = non_empty.groupBy("hash").agg(
        F.min("pack_id").alias("a"), count("*").alias("n")
    )
    edges = lookup(non_empty, hash_stats.filter("n > 1"), "hash", "inner").selectExpr(
        "a", "pack_id AS b"
    )
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup(components, groups, "component").withColumnRenamed("id", "pack_id")
    return (
        pack_hashes.select("pack_id")
        .distinct()
        .join(members, "pack_id", "left")
        .selectExpr(
            "pack_id",
            "coalesce(group_id, pack_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def find_similar_packs(
    hashed_files: DataFrame,
    min_shared: int = MIN_SHARED_HASHES,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Return all pack pairs that meet both thresholds, with their exact overlap.

    Similarity is the Jaccard index of the packs' sets of non-empty file hashes. Packs with
    identical sets are deduplicated to the lowest ``pack_id`` for the search and expanded back into
    individual pairs in the result.
    """
    pack_hashes = materialize(
        hashed_files.filter("n_bytes > 0").select("pack_id", "hash").distinct()
    )
    packs = materialize(
        pack_hashes.groupBy("pack_id")
        .agg(count("*").alias("size"), set_fingerprint("hash").alias("set_id"))
        .filter(col("size") >= min_shared)
    )
    unique_sets = packs.groupBy("set_id", "size").agg(
        F.min("pack_id").alias("pack_id"), count("*").alias("n_packs")
    )
    elements = lookup(pack_hashes, unique_sets, "pack_id", "inner").select(
        "set_id", "size", "hash"
    )
    identical_pairs = unique_sets.filter("n_packs > 1").selectExpr(
        "set_id AS a", "set_id AS b", "size AS n_shared", "1D AS similarity"
    )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    pairs = find_similar_sets(elements, min_shared, threshold).unionByName(
        identical_pairs
    )
    for side in ("a", "b"):
        salted_packs = packs.selectExpr(
            f"set_id AS {side}",
            f"pack_id AS pack_{side}",
            f"pmod(hash(pack_id), {_NUM_SALTS}) AS salt",
        )
        salted_pairs = pairs.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
        )
        pairs = salted_pairs.join(salted_packs, [side, "salt"]).drop("salt")
    return pairs.filter("a != b OR pack_a < pack_b").selectExpr(
        "least(pack_a, pack_b) AS pack_a",
        "greatest(pack_a, pack_b) AS pack_b",
        "n_shared",
        "similarity",
    )
