"""Audits of the upload tree: skipped, duplicate and changed files, formats and disk usage."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zeroifnull,
)

from packhouse.functions.evaluation import evaluate_once
from packhouse.functions.formats import SIGNATURE_BYTES, detect_format, expected_format
from packhouse.functions.names import ancestor_paths, extension, extension_in, join_path
from packhouse.functions.text import decode_utf8_lossy, strip_bom, strip_trailing_cr
from packhouse.operators import discovery
from packhouse.operators.registry import DEDUP_ORDER, get_registered_hashes
from packhouse.operators.spelling import match_within_one_edit
from packhouse.rules import DEFAULT_RULES, UploadRules
from packhouse.runtime import materialize
from packhouse.skew import join_on_paths, lookup, first_row_per_key, bloom_prefilter
from packhouse.sources.content import hash_files, with_first_bytes, with_first_line

# Skip reasons, indexed by the deepest level of the expected layout that a file's path matches.
_SKIP_REASONS = ("no_home", "outside_inbox", "no_jurisdiction", "no_pack", "too_deep")


def unreached_uploads(
    entries: DataFrame, jurisdictions: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the files under the base directory that intake skips, each with a ``reason``."""
    folders, roots, packs = discovery.resolve_layout(
        entries, jurisdictions, rules=rules
    )
    packs = materialize(packs)
    paths_by_level = [
        roots.select("home"),
        roots.select("root"),
        discovery.find_jurisdiction_folders(folders, roots, jurisdictions).select(
            "jurisdiction_path"
        ),
        packs.select("pack_path"),
    ]
    layout_paths = reduce(
        DataFrame.union,
        [
            paths.toDF("path").withColumn("stage", lit(i))
            for i, paths in enumerate(paths_by_level, 1)
        ],
    )
    delivery_folders = discovery.find_delivery_folders(folders, packs).selectExpr(
        "fpath AS parent"
    )
    skipped = entries.filter(
        ~col("isdir")
        & col("parent").startswith(f"{rules.base}/")
        & ~col("name").isin(*rules.reserved_names)
    ).join(delivery_folders, "parent", "left_anti")

    ancestors = ancestor_paths(regexp_replace(join_path(), r"/[^/]*+\z", ""))
    file_ancestors = skipped.select(
        "parent", "name", "size", explode(ancestors).alias("path")
    )
    return (
        lookup(file_ancestors, layout_paths, "path")
        .groupBy("parent", "name", "size")
        .agg(get(lit(list(_SKIP_REASONS)), zeroifnull(F.max("stage"))).alias("reason"))
    )


def suggest_folder_labels(
    entries: DataFrame, jurisdictions: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest the closest label within edit distance 1 for root folders matching no jurisdiction.

    Matching ignores case and surrounding spaces, and treats ``_`` as ``-``.
    """
    labels = jurisdictions.filter("isolabel_ext IS NOT NULL").selectExpr(
        "isolabel_ext AS name", "osm_id"
    )
    folders = discovery.list_root_folders(
        entries, discovery.resolve_roots(entries, rules=rules)
    )
    unmatched = materialize(
        lookup(folders, labels.select("name").distinct(), "name", "left_anti").select(
            "parent", "name", _normalize_label("name").alias("typed")
        )
    )
    normalized_labels = labels.groupBy(_normalize_label("name").alias("meant")).agg(
        F.min(struct("osm_id", "name")).alias("first"), count("*").alias("n_candidates")
    )
    by_distance = (
        match_within_one_edit(unmatched, normalized_labels)
        .join(normalized_labels, "meant")
        .groupBy("typed", expr("int(typed != meant) AS distance"))
        .agg(F.min("first").alias("first"), F.sum("n_candidates").alias("n_candidates"))
    )
    best_matches = first_row_per_key(by_distance, ["typed"], ["distance"])
    return lookup(unmatched, best_matches, "typed").selectExpr(
        "parent",
        "name",
        "first.name AS suggested_label",
        "first.osm_id",
        "distance",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def _normalize_label(col_name: str) -> Column:
    return translate(lower(trim(col_name)), "_", "-")


def find_duplicate_uploads(hashed_files: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the hashes delivered more than once and the bytes that deduplication would save."""
    files = materialize(
        hashed_files.filter("hash IS NOT NULL").select(
            "hash", "n_bytes", "username", "pack_id", "fname", "fpath"
        )
    )
    # Most hashes are unique, so filter them out before the more expensive aggregations.
    duplicate_hashes = files.groupBy("hash").count().filter("count > 1")
    duplicate_stats = (
        lookup(files, duplicate_hashes, "hash", "left_semi")
        .groupBy("hash", "n_bytes")
        .agg(
            count("*").alias("n_files"),
            count_distinct("pack_id").alias("n_packs"),
            count_distinct("username").alias("n_users"),
            F.min(struct(*DEDUP_ORDER)).alias("first"),
        )
    )
    return duplicate_stats.join(get_registered_hashes(origins), "hash", "left").select(
        "hash",
        "n_files",
        "n_packs",
        "n_users",
        expr("n_bytes * (n_files - 1) AS spare_bytes"),
        join_path("first.fpath", "first.fname").alias("first_path"),
        isnotnull("is_known").alias("is_registered"),
    )


def uploads_since_registration(origins: DataFrame, entries: DataFrame) -> DataFrame:
    """Report whether each origin's uploaded file is unchanged, changed, moved or deleted."""
    uploads = materialize(
        hash_files(entries.filter("NOT isdir")).select("parent", "name", "hash")
    )
    hash_candidates = bloom_prefilter(
        uploads, origins.selectExpr("fhash AS hash"), ["hash"]
    )
    copies = hash_candidates.groupBy(col("hash").alias("fhash")).agg(
        count("*").alias("n_copies"), F.min(join_path()).alias("found_at")
    )
    join_keys = ["parent", "name"]
    expected = origins.selectExpr(
        "id", "fhash", "fmeta.fpath AS parent", "fname AS name"
    )
    actual = bloom_prefilter(uploads, expected, join_keys).withColumn(
        "is_there", lit(True)
    )
    joined = join_on_paths(expected, actual, join_keys, "left")
    return lookup(joined, copies, "fhash").selectExpr(
        "id AS origin_id",
        """CASE WHEN fhash IS NULL OR parent IS NULL THEN 'unknown'
                WHEN hash = fhash THEN 'same'
                WHEN is_there AND hash IS NULL THEN 'unreadable'
                WHEN is_there THEN 'changed'
                WHEN n_copies > 0 THEN 'moved'
                ELSE 'gone' END AS status""",
        "coalesce(n_copies, 0) AS n_copies",
        "found_at",
    )


def diff_upload_listings(previous_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the files ``added``, ``removed`` or ``changed`` between two listings of a tree.

    Only added and changed files are read to compute ``hash``. Content changes that preserve size
    and modification time are not detected, which is why intake hashes every file.
    """

    def select_file_metadata(listing: DataFrame, version: str) -> DataFrame:
        return listing.filter("NOT isdir").selectExpr(
            *join_keys, f"struct(size, modification) AS {version}"
        )

    join_keys = ["parent", "name"]
    joined = join_on_paths(
        select_file_metadata(previous_entries, "old"),
        select_file_metadata(entries, "new"),
        join_keys,
        "full",
    )
    changes = materialize(joined.filter("old IS DISTINCT FROM new"))
    added_or_changed = changes.filter("new IS NOT NULL")
    candidates = bloom_prefilter(
        entries.filter("NOT isdir"), added_or_changed, join_keys
    )
    files_to_hash = join_on_paths(candidates, added_or_changed, join_keys, "left_semi")
    hashes = hash_files(files_to_hash).select(*join_keys, "hash")
    return join_on_paths(changes, hashes, join_keys, "left").selectExpr(
        *join_keys,
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
        *[
            f"{version}.{field} AS {version}_{field}"
            for field in ("size", "modification")
            for version in ("old", "new")
        ],
        "hash",
    )


def clearable_pack_folders(
    entries: DataFrame,
    packs: DataFrame,
    origins: DataFrame,
    store_files: DataFrame,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Check whether each pack folder can be deleted without data loss.

    All nested files except manifests and notes count, including those intake rejects or skips.
    A file is safe to delete if its hash is registered and matches a file in the store.
    A folder that could not be listed counts as one at-risk file, since its contents are unknown.
    """
    files = discovery.filter_delivery_candidates(entries, rules).filter("NOT isdir")
    files = hash_files(files).select("parent", "size", "hash")
    if "is_unlisted" in entries.columns:
        unlisted_folders = entries.filter("is_unlisted").select(
            join_path().alias("parent")
        )
        files = files.unionByName(unlisted_folders, allowMissingColumns=True)
    stored_hashes = (
        hash_files(store_files).selectExpr("hash", "true AS is_safe").distinct()
    )
    archived_hashes = stored_hashes.join(
        get_registered_hashes(origins), "hash", "left_semi"
    )
    folder_totals = (
        lookup(files, archived_hashes, "hash")
        .groupBy("parent")
        .agg(
            expr("count(*) AS n_files"),
            expr("count_if(is_safe IS NULL) AS n_at_risk"),
            expr("sum(size) AS n_bytes"),
        )
        .withColumn("pack_path", explode(ancestor_paths("parent")))
    )
    metric_cols = ["n_files", "n_at_risk", "n_bytes"]
    subtree_totals = folder_totals.groupBy("pack_path").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
    return (
        packs.join(subtree_totals, "pack_path", "left")
        .fillna(0, metric_cols)
        .selectExpr(
            "pack_path",
            "username",
            "pack_id",
            *metric_cols,
            "n_at_risk = 0 AS is_clearable",
        )
    )


def check_file_signatures(
    entries: DataFrame, jurisdictions: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Check that each file with an accepted extension has magic bytes matching that extension."""

    def detect_file_formats(candidates: DataFrame) -> DataFrame:
        signatures = with_first_bytes(candidates.filter("NOT isdir"), SIGNATURE_BYTES)
        return signatures.withColumn("detected", detect_format("content")).drop(
            "content"
        )

    return (
        discovery.list_delivered_files(
            entries, jurisdictions, rules=rules, read=detect_file_formats
        )
        .filter("is_valid")
        .select("fpath", "fname", lower("ext").alias("ext"), "detected")
        .withColumn("is_match", col("detected") == expected_format(col("ext")))
    )


def csv_header_census(
    entries: DataFrame, jurisdictions: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Count delivered CSV files and packs by content type, delimiter and header."""

    def read_header_lines(candidates: DataFrame) -> DataFrame:
        files = candidates.filter(
            ~col("isdir") & extension_in(extension("name"), "csv")
        )
        return (
            with_first_line(files)
            .withColumn("line", evaluate_once(decode_utf8_lossy(col("content"))))
            .withColumn("line", strip_trailing_cr(strip_bom(col("line"))))
        )

    count_matches = partial(regexp_count, "line")
    delimiter = when(count_matches(lit(";")) > count_matches(lit(",")), ";").otherwise(
        ","
    )
    column_names = transform(
        split("line", col("delimiter")), lambda name: trim(lower(name))
    )
    return (
        discovery.list_delivered_files(
            entries, jurisdictions, rules=rules, read=read_header_lines
        )
        .filter("line != ''")
        .withColumn("delimiter", delimiter)
        .groupBy("ctype", "delimiter", array_join(column_names, "|").alias("header"))
        .agg(count("*").alias("n_files"), count_distinct("pack_id").alias("n_packs"))
    )


def folder_usage(entries: DataFrame) -> DataFrame:
    """Compute each folder's recursive folder, file and byte totals and latest modification time.

    Entries are pre-aggregated per folder, so only those totals are rolled up to ancestors.
    """
    folder_totals = entries.groupBy("parent").agg(
        expr("count_if(isdir) AS n_folders"),
        expr("count_if(NOT isdir) AS n_files"),
        expr("sum(size) FILTER (WHERE NOT isdir) AS n_bytes"),
        expr("max(modification) FILTER (WHERE NOT isdir) AS last_modified"),
    )
    metric_cols = ["n_folders", "n_files", "n_bytes"]
    subtree_totals = (
        folder_totals.withColumn("path", explode(ancestor_paths("parent")))
        .groupBy("path")
        .agg(
            *[F.sum(name).alias(name) for name in metric_cols],
            F.max("last_modified").alias("last_modified"),
        )
    )
    metadata_cols = [
        name for name in ("parent", "name", "owner_name") if name in entries.columns
    ]
    folders = entries.filter("isdir").select(*metadata_cols, join_path().alias("path"))
    return (
        folders.join(subtree_totals, "path", "left").drop("path").fillna(0, metric_cols)
    )
