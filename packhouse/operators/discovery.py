"""Discover home folders, packs and delivered files from a listing of the upload tree.

``entries`` has one row per file or folder, with ``parent``, ``name``, ``isdir`` and any other
metadata. The few folder rows are materialized once, and the tree is traversed for all users at
once by joining each level's paths to the next level's parents. Files are joined in last. Every
intermediate folder must have its own row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, substr, when

from packhouse.functions.names import extension, extension_in, join_path
from packhouse.rules import (
    DEFAULT_RULES,
    UNKNOWN_EXTENSION_ERROR,
    DEFAULT_CONTENT_TYPE,
    UploadRules,
)
from packhouse.runtime import ScratchTable
from packhouse.skew import join_on_paths, lookup
from packhouse.sources.content import BYTE_COLUMNS

_PACK_PREFIX = "_pk"
_PACK_NAME_PATTERN = rf"{_PACK_PREFIX}[0-9]++\z"


def reconcile_users(
    entries: DataFrame, accounts: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile home folders with accounts, flagging users who are missing either one."""
    homes = _filter_top_level_folders(entries, rules).selectExpr(
        "name", "true AS has_home"
    )
    users = accounts.selectExpr("username AS name", "true AS has_account")
    error_prefix = when(
        isnull("has_account"), f"no auth_user for filesys_user {rules.base}/"
    ).when(isnull("has_home"), "no filesys_user for auth_user ")
    return homes.join(users, "name", "full").select(
        "name",
        error_prefix.isNull().alias("is_valid"),
        coalesce(concat(error_prefix, "name"), lit("")).alias("message"),
    )


def find_valid_users(
    entries: DataFrame, accounts: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``username`` of each user with both an account and a home folder."""
    homes = _filter_top_level_folders(entries, rules).selectExpr("name AS username")
    return homes.join(accounts, "username", "left_semi")


def resolve_roots(
    entries: DataFrame, user: str | None = None, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``username``, ``home`` and ``root`` for all users, or only for ``user``.

    Home folder names must be lowercase. If a home has an inbox, the inbox is the root and
    everything outside it is ignored; otherwise the root is the home itself.
    """
    homes = _filter_top_level_folders(entries, rules).filter("name = lower(name)")
    if user is not None:
        homes = homes.filter(col("name") == user.lower())
    inboxes = entries.filter(col("isdir") & (col("name") == rules.inbox)).select(
        col("parent").alias("home"), join_path().alias("inbox")
    )
    return (
        homes.select(col("name").alias("username"), join_path().alias("home"))
        .join(inboxes, "home", "left")
        .selectExpr("username", "home", "coalesce(inbox, home) AS root")
    )


def list_root_folders(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``username``, ``parent`` and ``name`` for each folder directly under a root."""
    folders = entries.filter("isdir").select("parent", "name")
    return folders.join(roots.selectExpr("root AS parent", "username"), "parent")


def find_jurisdiction_folders(
    entries: DataFrame, roots: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Match root folders to jurisdictions by label, using the lowest id for duplicate labels."""
    labels = jurisdictions.groupBy(col("isolabel_ext").alias("name")).agg(
        F.min("osm_id").alias("jurisdiction_osmid")
    )
    return lookup(list_root_folders(entries, roots), labels, "name", "inner").select(
        join_path().alias("jurisdiction_path"),
        "username",
        col("name").alias("jurisdiction_label"),
        "jurisdiction_osmid",
    )


def discover_packs(
    entries: DataFrame, roots: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Return one row per ``_pk<N>`` folder under a known jurisdiction's folder."""
    pack_id = substr("name", lit(len(_PACK_PREFIX) + 1)).try_cast("bigint")
    candidates = _filter_pack_candidates(entries).select(
        col("parent").alias("jurisdiction_path"),
        join_path().alias("pack_path"),
        pack_id.alias("pack_id"),
    )
    return (
        candidates.filter("pack_id IS NOT NULL")
        .join(
            find_jurisdiction_folders(entries, roots, jurisdictions),
            "jurisdiction_path",
        )
        .select(
            "pack_path",
            "username",
            "jurisdiction_label",
            "jurisdiction_osmid",
            "pack_id",
        )
    )


class Layout(NamedTuple):
    """The ``folders`` of a listing, and the ``roots`` and ``packs`` derived from them."""

    folders: DataFrame
    roots: DataFrame
    packs: DataFrame


def resolve_layout(
    entries: DataFrame,
    jurisdictions: DataFrame,
    user: str | None = None,
    rules: UploadRules = DEFAULT_RULES,
) -> Layout:
    """Resolve the layout for all users, or only for ``user``, in a single scan of the listing."""
    folder_rows = (
        filter_user_entries(entries, user, rules)
        .filter("isdir")
        .select("parent", "name")
    )
    folders = ScratchTable(folder_rows).rows.withColumn("isdir", lit(True))
    roots = resolve_roots(folders, user, rules)
    return Layout(folders, roots, discover_packs(folders, roots, jurisdictions))


def find_pack_folders(
    entries: DataFrame,
    jurisdictions: DataFrame,
    user: str | None = None,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the pack folders for all users, or only for ``user``."""
    return resolve_layout(entries, jurisdictions, user, rules).packs


def filter_user_entries(
    entries: DataFrame, user: str | None, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Filter the listing to the entries relevant to ``user``, allowing predicate pushdown."""
    if user is None:
        return entries
    parent = col("parent")
    home = f"{rules.base}/{user.lower()}"
    return entries.filter(parent.isin(rules.base, home) | parent.startswith(f"{home}/"))


def find_delivery_folders(entries: DataFrame, packs: DataFrame) -> DataFrame:
    """Return the folders that hold deliveries: each pack folder and its direct subfolders."""
    pack_folders = _filter_pack_candidates(entries).select(
        join_path().alias("pack_path"),
        join_path().alias("fpath"),
        lit(DEFAULT_CONTENT_TYPE).alias("ctype"),
    )
    ctype_folders = entries.filter(
        col("isdir") & col("parent").rlike(f"/{_PACK_NAME_PATTERN}")
    ).select(
        col("parent").alias("pack_path"),
        join_path().alias("fpath"),
        col("name").alias("ctype"),
    )
    return pack_folders.unionByName(ctype_folders).join(packs, "pack_path")


def filter_delivery_candidates(
    entries: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Prefilter entries by path alone. Apply this before reading content to reduce I/O."""
    return entries.filter(
        col("parent").contains(f"/{_PACK_PREFIX}")
        & ~col("name").isin(*rules.reserved_names)
    )


def list_pack_files(
    entries: DataFrame, folders: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """List the delivered entries in ``folders`` as ``fpath`` and ``fname``, with their pack.

    ``folders`` is the output of ``find_delivery_folders``. The listing is not recursive. A folder
    inside a content-type folder is listed like a file, so that it is reported to its uploader.
    """
    files = filter_delivery_candidates(entries, rules).withColumnsRenamed(
        {"parent": "fpath", "name": "fname"}
    )
    pack_files = join_on_paths(files, folders, ["fpath"]).filter(
        "NOT isdir OR fpath != pack_path"
    )
    return pack_files.drop("pack_path")


def classify_files(files: DataFrame, rules: UploadRules = DEFAULT_RULES) -> DataFrame:
    """Add ``ext`` and its validation result in ``is_valid`` and ``is_valid_err``."""
    return (
        files.withColumn("ext", extension("fname"))
        .withColumn("is_valid", extension_in("ext", *rules.extensions))
        .withColumn("is_valid_err", when(~col("is_valid"), UNKNOWN_EXTENSION_ERROR))
    )


def list_delivered_files(
    entries: DataFrame,
    jurisdictions: DataFrame,
    user: str | None = None,
    rules: UploadRules = DEFAULT_RULES,
    read: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """List every delivered file with its pack and extension validation result.

    ``read`` is an optional transform that derives values, such as a hash, from file content. It
    runs before all joins, so the content itself is never shuffled.
    """
    layout = resolve_layout(entries, jurisdictions, user, rules)
    entries = filter_user_entries(entries, user, rules)
    return list_layout_files(
        layout,
        read(filter_delivery_candidates(entries, rules)) if read else entries,
        rules,
    )


def list_layout_files(
    layout: Layout, entries: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """List files like ``list_delivered_files``, using an already resolved layout."""
    folders = find_delivery_folders(layout.folders, layout.packs)
    return classify_files(
        list_pack_files(entries.drop(*BYTE_COLUMNS), folders, rules), rules
    )


def _filter_top_level_folders(entries: DataFrame, rules: UploadRules) -> DataFrame:
    return entries.filter(col("isdir") & (col("parent") == rules.base))


def _filter_pack_candidates(entries: DataFrame) -> DataFrame:
    name = col("name")
    return entries.filter(
        col("isdir")
        & name.startswith(_PACK_PREFIX)
        & name.rlike(f"^{_PACK_NAME_PATTERN}")
    )
