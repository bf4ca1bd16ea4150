"""Compute checksums of delivered files, and read, build and verify ``sha256sum`` manifests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    lower,
    posexplode,
    split,
    struct,
    when,
)

from packhouse.functions.evaluation import evaluate_once
from packhouse.functions.names import join_path
from packhouse.functions.text import decode_utf8_lossy, strip_trailing_cr
from packhouse.operators.discovery import list_delivered_files
from packhouse.rules import DEFAULT_RULES, UploadRules
from packhouse.runtime import materialize
from packhouse.skew import (
    join_on_paths,
    apply_ordered_window,
    running_sum,
    with_path_key,
)
from packhouse.sources.content import get_byte_columns, hash_files, with_content

# Maximum number of lines in a manifest part (about 5 MB); each part is built by a single task.
LINES_PER_PART = 50_000

_FILE_KEY = ["path_key", "fname", "fpath"]


def hash_deliveries(
    entries: DataFrame,
    jurisdictions: DataFrame,
    user: str | None = None,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the output of ``list_delivered_files`` with ``hash`` and ``n_bytes`` added.

    Both are null for folders and unreadable files. Every file is read: uploaders can set
    modification times, so unchanged metadata does not imply unchanged content.
    """
    hash_fn = partial(_hash_where, condition="NOT isdir")
    return list_delivered_files(entries, jurisdictions, user, rules, hash_fn)


def is_hashable() -> Column:
    """Return a predicate for the files that manifests cover: those matching the glob ``*.*``."""
    return expr("NOT isdir AND contains(fname, '.') AND NOT startswith(fname, '.')")


def filter_manifest_files(
    entries: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the entries that are checksum manifests, anywhere in the directory tree."""
    return entries.filter(~col("isdir") & (col("name") == rules.manifest))


def read_manifests(entries: DataFrame, rules: UploadRules = DEFAULT_RULES) -> DataFrame:
    """Parse each manifest line into ``refpath``, ``line_no``, ``hash``, ``hashtype`` and ``file``.

    A line is ``<hash> *<name>`` in binary mode or ``<hash>  <name>`` in text mode, and refers to
    a file in the manifest's folder, ``refpath``. The hash is kept verbatim, and the name extends
    to the end of the line. Empty and indented lines are skipped.
    """
    manifests = filter_manifest_files(entries, rules).select(
        "parent", *get_byte_columns(entries)
    )
    lines = posexplode(split(decode_utf8_lossy(col("content")), "\n")).alias(
        "pos", "line"
    )
    line = col("line")
    fields = split(strip_trailing_cr(line), r"\s++\*?", 2)
    is_binary = line.contains(" *") | line.rlike(r"\s\*")
    hashtype = when(is_binary, rules.hashtype("bin")).otherwise(rules.hashtype("text"))
    return (
        with_content(manifests)
        .select("parent", lines)
        .select("*", evaluate_once(fields).alias("halves"), hashtype.alias("hashtype"))
        .selectExpr(
            "parent AS refpath",
            "pos + 1L AS line_no",
            "halves[0] AS hash",
            "hashtype",
            "nullif(get(halves, 1), '') AS file",
        )
        .filter("hash != ''")
    )


def attach_hashes(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the ``hash`` and ``hashtype`` declared by the manifest in each file's own folder.

    If a file is listed more than once, the smallest ``(hash, hashtype)`` is used.
    """
    declared_hashes = (
        with_path_key(_key_by_file(manifest), "fpath")
        .groupBy(*_FILE_KEY)
        .agg(F.min(struct("hash", "hashtype")).alias("line"))
        .select(*_FILE_KEY, "line.*")
    )
    return (
        with_path_key(files, "fpath")
        .join(declared_hashes, _FILE_KEY, "left")
        .drop("path_key")
    )


def plan_hash_folders(files: DataFrame) -> DataFrame:
    """Return ``username`` and ``fpath`` of each folder with a delivered file, valid or not."""
    return files.select("username", "fpath").distinct()


def build_manifest_parts(
    hashed_files: DataFrame,
    rules: UploadRules = DEFAULT_RULES,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Build new manifests from the output of ``hash_deliveries``, as rows of ``path``, ``part``,
    ``n_files`` and ``text``.

    Lines are sorted by file name. Only very large folders have multiple parts, and each part is a
    valid manifest by itself. A folder with no files to list gets an empty manifest.
    """
    files = hashed_files.select(
        "fpath", "fname", when(is_hashable(), col("hash")).alias("hash")
    )
    line_no = running_sum(isnotnull("hash").cast("int"))
    files = apply_ordered_window(
        files, ["fpath"], ["fname"], line_no=line_no
    ).selectExpr("*", f"greatest(line_no - 1, 0) div {lines_per_part} AS part")
    return (
        with_path_key(files, "fpath")
        .withColumn("line", concat("hash", lit(" *"), "fname", lit("\n")))
        .groupBy(
            "path_key", join_path("fpath", lit(rules.manifest)).alias("path"), "part"
        )
        .agg(
            count("line").alias("n_files"),
            _concat_ordered("line", "fname").alias("text"),
        )
        .drop("path_key")
    )


def build_manifests(parts: DataFrame) -> DataFrame:
    """Merge ``build_manifest_parts`` output into ``path``, ``n_files``, ``text`` per manifest."""
    return parts.groupBy("path").agg(
        F.sum("n_files").alias("n_files"), _concat_ordered("text", "part").alias("text")
    )


def verify_declared_hashes(
    hashed_files: DataFrame, entries: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the hashes declared in delivery folder manifests with the actual file hashes."""
    hashed_files = materialize(hashed_files.select("fpath", "fname", "isdir", "hash"))
    folders = hashed_files.select("fpath").distinct()
    lines = _key_by_file(read_manifests(entries, rules)).select(
        "fpath", "fname", "hash"
    )
    declared_hashes = (
        with_path_key(join_on_paths(lines, folders, ["fpath"], "left_semi"), "fpath")
        .withColumn("hash", lower("hash"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.min("hash").alias("declared_hash"),
            count_distinct("hash").alias("n_declared"),
        )
    )
    actual_hashes = with_path_key(hashed_files.filter("NOT isdir"), "fpath").selectExpr(
        *_FILE_KEY, "hash AS actual_hash", "true AS has_arrived"
    )
    return actual_hashes.join(declared_hashes, _FILE_KEY, "full").selectExpr(
        "fpath",
        "fname",
        """CASE WHEN has_arrived IS NULL THEN 'no_file'
                WHEN n_declared IS NULL THEN 'undeclared'
                WHEN actual_hash IS NULL THEN 'unreadable'
                WHEN n_declared > 1 THEN 'conflict'
                WHEN actual_hash = declared_hash THEN 'match'
                ELSE 'mismatch' END AS status""",
        "actual_hash",
        "declared_hash",
        "coalesce(n_declared, 0) AS n_declared",
    )


def stale_manifest_folders(
    files: DataFrame, entries: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Flag delivery folders that need rehashing, using only file names and modification times."""
    manifest_times = filter_manifest_files(entries, rules).selectExpr(
        "parent AS fpath", "modification AS manifest_time"
    )
    lines = with_path_key(_key_by_file(read_manifests(entries, rules)), "fpath")
    listed_files = lines.select(*_FILE_KEY).distinct().withColumn("is_named", lit(True))
    files_with_times = join_on_paths(
        files.withColumn("hashable", is_hashable()), manifest_times, ["fpath"], "left"
    )
    return (
        with_path_key(files_with_times, "fpath")
        .join(listed_files, _FILE_KEY, "left")
        .groupBy("fpath", "username", "manifest_time")
        .agg(
            expr("count_if(hashable) AS n_files"),
            expr("count_if(hashable AND modification > manifest_time) AS n_newer"),
            expr("count_if(hashable AND is_named IS NULL) AS n_unlisted"),
        )
        .selectExpr(
            "* EXCEPT (manifest_time)",
            """CASE WHEN manifest_time IS NULL THEN 'no_manifest'
                    WHEN n_newer > 0 THEN 'newer_files'
                    WHEN n_unlisted > 0 THEN 'unlisted_files'
                    ELSE 'fresh' END AS status""",
        )
    )


def _hash_where(entries: DataFrame, condition: str) -> DataFrame:
    masked_columns = {
        name: expr(f"if({condition}, {name}, NULL)")
        for name in get_byte_columns(entries)
    }
    return hash_files(entries.withColumns(masked_columns))


def _key_by_file(manifest: DataFrame) -> DataFrame:
    return manifest.filter("file IS NOT NULL").withColumnsRenamed(
        {"refpath": "fpath", "file": "fname"}
    )


def _concat_ordered(text_col: str, order_col: str) -> Column:
    return expr(
        f"coalesce(listagg({text_col}) WITHIN GROUP (ORDER BY {order_col}), '')"
    )
