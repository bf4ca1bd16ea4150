"""Group near duplicates with MinHash LSH, avoiding all-pairs comparison within a bucket.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each member of an LSH bucket is compared only with the bucket's hub (its most central member),
   first by signature and then on the full sets. This resolves pairs and most duplicate clusters.
3. A bucket that still spans several connected components may have undetected matches among its
   other members, for example when many documents share a passage. These are found exactly by
   prefix filtering on the members' rarest shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
    zip_with,
)

from packhouse.llm.components import star_components
from packhouse.llm.minhash import MinHash
from packhouse.runtime import ScratchTable, materialize_with_cleanup
from packhouse.skew import lookup, bloom_prefilter

_ROW_KEY = ["doc_id", "set_key"]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Texts that are null or have no words never match. Neither do rows with a null ``doc_id``,
    which are kept and get a null component. Rows with the same id and text get the same result.
    """
    texts = docs.select("doc_id", "text")
    sketches = ScratchTable(minhash.with_bands(texts).drop("text")).rows
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = ScratchTable(_find_exact_duplicates(eligible)).rows
    representatives = eligible.join(
        exact_duplicates, _ROW_KEY, "left_anti"
    ).dropDuplicates(_ROW_KEY)
    components = _find_components(texts, representatives, minhash).toDF(
        "original", "component_id"
    )

    doc_to_representative = sketches.join(exact_duplicates, _ROW_KEY, "left").select(
        "doc_id", "n_shingles", coalesce("original", "doc_id").alias("original")
    )
    component_id = coalesce("component_id", "original")
    return lookup(doc_to_representative, components, "original").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per near-duplicate group, plus all rows with a null ``doc_id``.

    Rows with the same id are treated as one document, and are kept or dropped together.
    """
    duplicate_ids = materialize_with_cleanup(
        lambda: find_near_duplicate_groups(docs, minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids.rows, docs["doc_id"] == duplicate_ids.rows["doc_id"], "left_anti"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to the smallest id with the same shingle set, as ``original``."""
    keyed = sketches.select(*_ROW_KEY)
    groups = keyed.groupBy("set_key").agg(
        expr("min(doc_id) AS original"), expr("count(*) AS n")
    )
    members = lookup(keyed, groups.filter("n > 1"), "set_key", "inner")
    return members.filter("doc_id != original").drop("n").distinct()


def _find_components(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash
) -> DataFrame:
    doc_buckets = ScratchTable(
        representatives.select("doc_id", explode("buckets").alias("bucket"))
    )
    bucket_sizes = (
        doc_buckets.rows.groupBy("bucket")
        .count()
        .filter("count > 1")
        .toDF("bucket", "n_members")
    )
    members = doc_buckets.replaced_by(
        lookup(doc_buckets.rows, bucket_sizes, "bucket", "inner")
    )

    # Compute full shingle sets only for documents that share a bucket.
    candidate_ids = members.rows.select("doc_id").distinct()
    candidate_texts = bloom_prefilter(texts, candidate_ids, ["doc_id"]).join(
        candidate_ids, "doc_id", "left_semi"
    )
    shingle_sets = ScratchTable(
        minhash.with_sets(candidate_texts.distinct()).drop("text")
    )

    components = star_components(
        _verify_pairs(_pair_with_bucket_hubs(members.rows), shingle_sets.rows, minhash)
    )
    unresolved = shingle_sets.rows.join(
        _find_unresolved_documents(members.rows, components), "doc_id"
    )
    prefix_index = ScratchTable(_build_prefix_index(unresolved, minhash.percent))
    missed_edges = prefix_index.replaced_by(
        _verify_pairs(
            _find_prefix_candidates(prefix_index.rows, minhash.percent),
            shingle_sets.rows,
            minhash,
        )
    )
    if missed_edges.count:
        components = star_components(components.union(missed_edges.rows))
    for table in (members, shingle_sets, missed_edges):
        table.release()
    return components


def _pair_with_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the hub: the member whose buckets have the largest total size."""
    centrality = members.groupBy("doc_id").agg(F.sum("n_members").alias("company"))
    hubs = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max(struct("company", "doc_id"))["doc_id"].alias("partner"))
    )
    pairs = lookup(members, hubs, "bucket", "inner").filter("doc_id != partner")
    return pairs.select("doc_id", "partner").distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter candidate pairs by signature agreement, then by exact Jaccard similarity."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        values = shingle_sets.select("doc_id", column)
        pair_ids = df.select("doc_id", "partner")
        with_left_values = lookup(
            pair_ids, values.toDF("doc_id", "a"), "doc_id", "inner"
        )
        return lookup(with_left_values, values.toDF("partner", "b"), "partner", "inner")

    agreement = size(array_remove(zip_with("a", "b", lambda x, y: x == y), False))
    candidates = join_both_sides(pairs, "signature").filter(
        agreement >= minhash.min_agreement
    )
    intersection_size = size(array_intersect("a", "b")).cast("long")
    total_size = size("a").cast("long") + size("b")
    is_similar = (
        100 + minhash.percent
    ) * intersection_size >= minhash.percent * total_size
    return (
        join_both_sides(candidates, "shingles")
        .filter(is_similar)
        .select("doc_id", "partner")
    )


def _find_unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents and component ids from buckets that may still have undetected matches."""
    labelled = (
        members.filter("n_members > 2")
        .join(components, "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )
    is_split = F.min("component_id") != F.max("component_id")
    split_buckets = (
        labelled.groupBy("bucket").agg(is_split.alias("is_split")).filter("is_split")
    )
    unresolved = lookup(labelled, split_buckets, "bucket", "left_semi")
    return unresolved.select("doc_id", "component_id").distinct()


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a near duplicate.

    All sets use the same global order, rarest shingles first, and ``rest`` is the suffix length
    starting at a shingle. If that shingle is the first that two sets share, their intersection
    size is at most ``rest``.
    """
    sized = shingle_sets.withColumn("size", size("shingles").cast("long"))
    shingles = sized.select(
        "doc_id", "component_id", "size", explode("shingles").name("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    suffix_window = Window.partitionBy("doc_id").orderBy(desc("count"), desc("shingle"))
    return (
        lookup(shingles, shared_shingles, "shingle", "inner")
        .withColumn("rest", row_number().over(suffix_window).cast("long"))
        .filter(f"100 * rest >= {percent} * size")
        .drop("count")
    )


def _find_prefix_candidates(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle early enough to meet the threshold.

    This is the positional filter of Xiao et al., "Efficient similarity joins for near duplicate
    detection" (2008). It is first applied to groups of partners with the same shingle, component
    and size, so a large group can be pruned without joining to its individual members.
    """

    def build_positional_filter(max_overlap: str, total_size: str) -> str:
        return f"{100 + percent} * {max_overlap} >= {percent} * ({total_size})"

    group_keys = ["shingle", "partner_component", "partner_size"]
    partners = prefix_index.filter(
        build_positional_filter("rest", "2 * size")
    ).selectExpr(
        "shingle",
        "component_id AS partner_component",
        "size AS partner_size",
        "rest AS partner_rest",
        "doc_id AS partner",
    )
    partner_groups = partners.groupBy(*group_keys).agg(
        F.max("partner_rest").alias("best_rest")
    )
    candidate_groups = lookup(prefix_index, partner_groups, "shingle", "inner").filter(
        "(partner_size < size OR partner_size = size AND partner_component < component_id)"
        " AND partner_component != component_id AND "
        + build_positional_filter("least(rest, best_rest)", "size + partner_size")
    )
    pairs = lookup(candidate_groups, partners, group_keys, "inner")
    return (
        pairs.filter(build_positional_filter("partner_rest", "size + partner_size"))
        .select("doc_id", "partner")
        .distinct()
    )
