"""Recursive directory listing as a DataFrame.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, but packs are stored
under such names. The tree is therefore listed by Spark tasks in a breadth-first traversal.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from packhouse.functions.evaluation import flat_map_rows
from packhouse.functions.names import join_path
from packhouse.runtime import materialize_and_count
from packhouse.sources import filesystem

_FOLDERS_PER_TASK = 10_000

_LISTING = """
    parent string, name string, isdir boolean, size bigint, modification timestamp, location string
"""


def scan_tree(
    spark: SparkSession,
    root: str,
    shown_as: str | None = None,
    max_depth: int | None = None,
    only_in: str | None = None,
) -> DataFrame:
    """Return one row per file and directory under ``root``, recursing up to ``max_depth`` if set.

    Columns are ``parent``, ``name``, ``isdir``, ``size`` (null for directories), ``modification``,
    ``location``, ``depth`` and ``is_unlisted``, which flags a directory whose listing may be
    incomplete because it was unreadable or not traversed. ``shown_as`` replaces the root prefix in
    ``parent``. If ``only_in`` is set, only that top-level directory is traversed. Symlinks and
    devices are listed as unreadable files and not followed, since they may point outside the tree.
    """
    if max_depth is not None and max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    location = filesystem.locate(spark, root)
    if not filesystem.exists(location):
        raise FileNotFoundError(location)

    display_root = str(root if shown_as is None else shown_as).rstrip("/")
    dirs_df = spark.sql("SELECT ? AS parent, ? AS location", [display_root, location])
    level_dfs = []
    for depth in count(1):
        should_traverse = expr("isdir AND location IS NOT NULL") & lit(
            depth != max_depth
        )
        if depth == 1 and only_in is not None:
            should_traverse &= col("name") == only_in
        entries_df = flat_map_rows(
            dirs_df, partial(_list_directory, depth == 1), _LISTING
        )
        level_df, n_dirs = materialize_and_count(
            entries_df.withColumns(
                {"depth": lit(depth), "is_entered": should_traverse}
            ),
            "is_entered",
        )
        level_dfs.append(level_df)
        if n_dirs == 0:
            return _with_unlisted_flag(reduce(DataFrame.unionByName, level_dfs))
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_dirs // _FOLDERS_PER_TASK
        )
        dirs_df = level_df.filter("is_entered").select(join_path(), "location")
        dirs_df = dirs_df.repartition(min(n_dirs, n_tasks))


def _with_unlisted_flag(entries_df: DataFrame) -> DataFrame:
    failed_df, _ = materialize_and_count(
        entries_df.filter("name IS NULL").selectExpr("location AS failed")
    )
    return (
        entries_df.filter("name IS NOT NULL")
        .join(failed_df, col("location") == col("failed"), "left")
        .withColumn(
            "is_unlisted", expr("isdir AND (NOT is_entered OR failed IS NOT NULL)")
        )
        .drop("is_entered", "failed")
    )


def _list_directory(is_root: bool, parent: str, location: str) -> Iterator[tuple]:
    """Yield a directory's entries, plus a sentinel row with a null name if listing is incomplete."""
    fs, path = filesystem.resolve_filesystem(location)
    is_local = isinstance(fs, arrow_fs.LocalFileSystem)
    entries = _mounted_entries(path) if is_local else _list_remote_entries(fs, path)
    try:
        for name, isdir, size, mtime_ns, can_open in entries:
            yield (
                parent,
                name,
                isdir,
                None if isdir else size,
                None if mtime_ns is None else mtime_ns // 1000,
                f"{location}/{name}" if can_open else None,
            )
    except filesystem.UNREADABLE:
        if is_root:
            raise
        yield parent, None, False, None, None, location


def _mounted_entries(path: str) -> Iterator[tuple]:
    with os.scandir(path.encode()) as entries:
        for entry in entries:
            try:
                entry_stat = entry.stat(follow_symlinks=False)
            except FileNotFoundError:
                continue
            name = entry.name.decode(errors="replace")
            isdir = stat.S_ISDIR(entry_stat.st_mode)
            can_open = (
                isdir or stat.S_ISREG(entry_stat.st_mode)
            ) and name.encode() == entry.name
            yield name, isdir, entry_stat.st_size, entry_stat.st_mtime_ns, can_open


def _list_remote_entries(fs: arrow_fs.FileSystem, path: str) -> Iterator[tuple]:
    for info in fs.get_file_info(arrow_fs.FileSelector(path)):
        isdir = info.type == arrow_fs.FileType.Directory
        yield info.base_name, isdir, info.size, info.mtime_ns, True
