"""File operations on shared storage that can be used inside Spark tasks.

A *location* is an absolute path on a mounted file system, or ``scheme://host/path`` on HDFS or an
object store. Locations are not URL-encoded.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

BLOCK_BYTES = 8 << 20
MAX_NAME_BYTES = 255
_READ_AHEAD_BYTES = 1 << 20

# Errors specific to a single file. Any other error fails the task so that Spark retries it.
UNREADABLE = (FileNotFoundError, PermissionError, NotADirectoryError, IsADirectoryError)

_REMOTE = re.compile(r"([a-z][a-z0-9]*)://([^/]*)(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_connections: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def locate(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify ``path`` as Spark would, so tasks and Spark readers use the same location."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for a location and the path within it."""
    uri_match = _REMOTE.fullmatch(location)
    if uri_match is None or uri_match[1] == "file":
        root = "file:///"
        path = uri_match[3] if uri_match else location.removeprefix("file:")
    else:
        root = f"{_ARROW_SCHEMES.get(uri_match[1], uri_match[1])}://{uri_match[2]}/"
        path = uri_match[3]
    if root not in _connections:
        _connections[root] = arrow_fs.FileSystem.from_uri(root)
    fs, prefix = _connections[root]
    return fs, prefix.rstrip("/") + path


def get_file_info(location: str) -> arrow_fs.FileInfo:
    """Return the type, size and modification time of the entry at ``location``."""
    fs, path = resolve_filesystem(location)
    return fs.get_file_info(path)


def exists(location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    return get_file_info(location).type != arrow_fs.FileType.NotFound


def make_folder(location: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    fs, path = resolve_filesystem(location)
    fs.create_dir(path)


def names_in(location: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    fs, path = resolve_filesystem(location)
    entries = fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))
    return sorted(info.base_name for info in entries)


def is_plain_name(name: str) -> bool:
    """Return whether ``name`` is a valid file name that cannot cause path traversal."""
    return (
        name not in ("", ".", "..")
        and "/" not in name
        and "\0" not in name
        and len(name.encode()) <= MAX_NAME_BYTES
    )


def open_file(location: str) -> BinaryIO:
    """Open a file as a seekable binary stream. Small files are fetched in a single request."""
    fs, path = resolve_filesystem(location)
    stream = fs.open_input_file(path)
    if stream.size() > BLOCK_BYTES:
        return io.BufferedReader(stream, _READ_AHEAD_BYTES)
    with stream:
        return io.BytesIO(stream.read())


def iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the remainder of a stream in blocks of at most ``BLOCK_BYTES``."""
    while block := stream.read(BLOCK_BYTES):
        yield block


@contextmanager
def drafts_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent``.

    It is deleted on exit, along with any files left by failed tasks.
    """
    location = f"{parent}/.drafts-{uuid.uuid4().hex}"
    fs, path = resolve_filesystem(location)
    fs.create_dir(path)
    try:
        yield location
    finally:
        fs.delete_dir(path)


def write_atomic(
    location: str, blocks: Iterable[bytes], temp_dir: str | None = None
) -> None:
    """Write a file atomically by writing a temporary file and renaming it.

    The temporary file is created in ``temp_dir``, or next to the destination by default. If
    ``blocks`` raises, it is deleted and any existing destination file is left unchanged.
    """
    fs, path = resolve_filesystem(location)
    _, temp_path = resolve_filesystem(
        f"{temp_dir or location.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    )
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for block in blocks:
                stream.write(block)
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def move(source: str, location: str) -> None:
    """Move a fully written file to ``location``, overwriting any existing file."""
    fs, path = resolve_filesystem(location)
    fs.move(resolve_filesystem(source)[1], path)


def create_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file unless it exists, and return whether it was created.

    On mounted file systems and HDFS, only one of several concurrent writers succeeds. Object stores
    do not guarantee this, because the existence check and the write are separate operations.
    """
    parent = location.rpartition("/")[0]
    with drafts_folder(parent) as temp_dir:
        write_atomic(f"{temp_dir}/claim", [text.encode()])
        fs, temp_path = resolve_filesystem(f"{temp_dir}/claim")
        if not isinstance(fs, arrow_fs.LocalFileSystem):
            path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
            hadoop_fs = path_cls(parent).getFileSystem(
                spark.sparkContext._jsc.hadoopConfiguration()
            )
            return hadoop_fs.rename(path_cls(f"{temp_dir}/claim"), path_cls(location))
        try:
            os.link(temp_path, resolve_filesystem(location)[1])
        except FileExistsError:
            return False
        return True
