"""Content-addressed store in which each file is named ``<hash>.<ext>``.

Files are sharded into subdirectories by the first two characters of the hash. This allows the store
to be listed in parallel and limits the size of each directory.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from packhouse import schemas
from packhouse.functions.evaluation import flat_map_rows
from packhouse.runtime import materialize_and_count, empty_dataframe, get_task_count
from packhouse.skew import anti_join, bloom_prefilter
from packhouse.sources import filesystem
from packhouse.sources.content import prepare_for_reading, hash_files, open_bytes
from packhouse.sources.tree import scan_tree

_SHARD_PREFIX_LENGTH = 2
_STORED_FILES_SCHEMA = "name string, size bigint, stored_at timestamp, location string"


class ContentStore:
    """A store directory, optionally overlaid on a table of previously archived files.

    Writes always go to the directory. A file there shadows a file of the same name in
    ``archived_df``, which is how a corrupt archived copy is replaced. Unsharded files placed
    directly in the directory by other writers are also included, unless a sharded file has the same
    name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archived_df: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = filesystem.locate(spark, folder)
        self.earlier = (
            empty_dataframe(spark, schemas.STORE_FILES)
            if archived_df is None
            else archived_df
        )

    def files(self, needed: DataFrame | None = None) -> DataFrame:
        """Return the ``name``, ``size``, ``stored_at`` and content or location of the stored files.

        If ``needed`` is given, its ``name`` values are looked up in parallel instead of listing the
        directory.
        """
        if not filesystem.exists(self.folder):
            return self.earlier
        if needed is None:
            stored_df = self._listed()
        else:
            names_df = (
                needed.select("name")
                .dropna()
                .distinct()
                .repartition(get_task_count(self.spark))
            )
            found_df = flat_map_rows(
                names_df, partial(_look_up, self.folder), _STORED_FILES_SCHEMA
            )
            stored_df, _ = materialize_and_count(found_df)
        archived_only_df = anti_join(
            self.earlier, stored_df.join(self.earlier, "name", "left_semi"), "name"
        )
        return stored_df.unionByName(archived_only_df, allowMissingColumns=True)

    def inspect(self, names_df: DataFrame) -> DataFrame:
        """Return the ``name`` and ``hash`` of the stored files listed in ``names_df``.

        The result may include other files because of Bloom filter false positives.
        """
        return hash_files(
            bloom_prefilter(self.files(names_df), names_df, ["name"])
        ).select("name", "hash")

    def put(self, files_df: DataFrame) -> DataFrame:
        """Write ``files_df`` to the store directory. See ``store_content``."""
        return store_content(files_df, self.folder)

    def _listed(self) -> DataFrame:
        files_df = scan_tree(self.spark, self.folder, shown_as="").filter("NOT isdir")
        is_sharded = expr(f"parent = '/' || left(name, {_SHARD_PREFIX_LENGTH})")
        sharded_df = files_df.filter(is_sharded)
        unsharded_df = files_df.filter(~is_sharded)
        visible_df = sharded_df.unionByName(
            unsharded_df.join(sharded_df.select("name"), "name", "left_anti")
        )
        return visible_df.selectExpr(
            "name", "size", "modification AS stored_at", "location"
        )


def store_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's content to its shard in ``folder`` as ``target``, and return the failures.

    A file is renamed into place only after it is fully written and verified against the row's
    ``hash``, so tasks can safely be retried at any point. Each ``target`` that was not written is
    returned with a ``failure`` of ``unsafe_name``, ``source_unreadable`` or ``source_changed``.
    """
    folder = filesystem.locate(files_df.sparkSession, folder)
    prepared_df = prepare_for_reading(files_df, "target", "hash")
    with filesystem.drafts_folder(folder) as temp_dir:
        failures_df = flat_map_rows(
            prepared_df, _FileCopier(folder, temp_dir), "target string, failure string"
        )
        return materialize_and_count(failures_df)[0]


class _HashMismatchError(Exception):
    """Raised when the copied content does not match its expected hash."""


class _FileCopier:
    """Copies a task's files, using a per-task temporary directory to reduce lock contention."""

    def __init__(self, folder: str, temp_dir: str):
        self.folder = folder
        self.drafts = temp_dir
        self.own_drafts = None
        self.shelves: set[str] = set()

    def __call__(
        self, target: str, expected_hash: str, content, location
    ) -> list[tuple]:
        if not _is_safe_name(target):
            return [(target, "unsafe_name")]
        source = open_bytes(content, location)
        if source is None:
            return [(target, "source_unreadable")]
        if self.own_drafts is None:
            self.own_drafts = f"{self.drafts}/{uuid.uuid4().hex}"
            filesystem.make_folder(self.own_drafts)
        shard_dir = _shard_path(self.folder, target)
        if shard_dir not in self.shelves:
            filesystem.make_folder(shard_dir)
            self.shelves.add(shard_dir)
        try:
            with source:
                blocks = _iter_verified_blocks(source, expected_hash)
                filesystem.write_atomic(
                    f"{shard_dir}/{target}", blocks, self.own_drafts
                )
        except _HashMismatchError:
            return [(target, "source_changed")]
        return []


def _iter_verified_blocks(source, expected_hash: str) -> Iterator[bytes]:
    digest = hashlib.sha256()
    for block in filesystem.iter_blocks(source):
        digest.update(block)
        yield block
    if digest.hexdigest() != expected_hash:
        raise _HashMismatchError


def _is_safe_name(name: str) -> bool:
    return filesystem.is_plain_name(name) and filesystem.is_plain_name(
        name[:_SHARD_PREFIX_LENGTH]
    )


def _shard_path(folder: str, name: str) -> str:
    return f"{folder}/{name[:_SHARD_PREFIX_LENGTH]}"


def _look_up(folder: str, name: str) -> list[tuple]:
    for candidate_dir in (
        (_shard_path(folder, name), folder) if _is_safe_name(name) else ()
    ):
        info = filesystem.get_file_info(f"{candidate_dir}/{name}")
        if info.is_file:
            return [(name, info.size, info.mtime, f"{candidate_dir}/{name}")]
    return []
