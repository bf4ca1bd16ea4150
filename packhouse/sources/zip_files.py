"""Extract zip archives into a DataFrame.

``archives_df`` has one row per origin: ``origin_id`` and the archive's bytes or location. Archives
are streamed, so neither they nor their members have to fit in memory.
"""

from __future__ import annotations

import hashlib
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from packhouse.functions.evaluation import flat_map_rows
from packhouse.skew import anti_join
from packhouse.sources.content import prepare_for_reading, open_bytes
from packhouse.sources.filesystem import iter_blocks

# Exceptions that ``zipfile`` raises for truncated, corrupt, encrypted or non-zip input.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_SUPPORTED_COMPRESSION_METHODS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
_UTF8_FLAG = 0x800

_BLOCKS_SCHEMA = """
    origin_id bigint, member string, block_no int, content binary, size bigint, sha256 string,
    failure string
"""


class LoadResult(NamedTuple):
    """The loaded ``rows``, and the ``failures`` with their ``origin_id`` and ``reason``."""

    rows: DataFrame
    failures: DataFrame


def unzip_to_blocks(archives_df: DataFrame) -> DataFrame:
    """Extract archive members as blocks, to be stored and passed to ``split_unzip_results``.

    The last block of a member includes its ``size`` and ``sha256``. For an unreadable archive,
    the last row has ``failure`` set to ``no_source`` or ``bad_zip``.
    """
    return flat_map_rows(
        prepare_for_reading(archives_df, "origin_id"), _unzip_archive, _BLOCKS_SCHEMA
    )


def split_unzip_results(blocks_df: DataFrame) -> LoadResult:
    """Split stored ``unzip_to_blocks`` output into fully readable archives' blocks and failures."""
    failures_df = blocks_df.filter("failure IS NOT NULL").selectExpr(
        "origin_id", "failure AS reason"
    )
    return LoadResult(
        anti_join(blocks_df.drop("failure"), failures_df, "origin_id"), failures_df
    )


def iter_flattened_members(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[str | None, zipfile.ZipInfo]]:
    """Yield the base name and ``ZipInfo`` of each file in an archive. Runs on executors.

    If base names collide, the first file keeps the name and the others get ``None``.
    """
    seen_names = set()
    for info in archive.infolist():
        name = _decode_member_name(info).rpartition("/")[2]
        if not name:
            continue
        if (
            info.compress_type not in _SUPPORTED_COMPRESSION_METHODS
            or info.header_offset < 0
        ):
            raise zipfile.BadZipFile(f"cannot read member {name}")
        yield (None if name in seen_names else name), info
        seen_names.add(name)


def verify_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    """Read a member in full, raising on a checksum mismatch. Runs on executors."""
    with archive.open(info) as member:
        for _ in iter_blocks(member):
            pass


def _decode_member_name(info: zipfile.ZipInfo) -> str:
    # Many tools write UTF-8 names without setting the flag; others use the legacy CP437 encoding.
    if info.flag_bits & _UTF8_FLAG:
        return info.filename
    try:
        return info.filename.encode("cp437").decode()
    except UnicodeError:
        return info.filename


def _unzip_archive(
    origin_id: int, content: bytes | None, location: str | None
) -> Iterator[tuple]:
    source = open_bytes(content, location)
    if source is None:
        yield origin_id, None, None, None, None, None, "no_source"
        return
    try:
        with source, zipfile.ZipFile(source) as archive:
            for name, info in iter_flattened_members(archive):
                if name is None:
                    verify_member(archive, info)
                    continue
                with archive.open(info) as member:
                    for block in _iter_numbered_blocks(member):
                        yield origin_id, name, *block, None
    except CORRUPT_ZIP_ERRORS:
        yield origin_id, None, None, None, None, None, "bad_zip"


def _iter_numbered_blocks(member) -> Iterator[tuple]:
    digest = hashlib.sha256()
    size = 0
    block_no = 0
    pending_block = b""
    for block in iter_blocks(member):
        if size:
            yield block_no, pending_block, None, None
            block_no += 1
        digest.update(block)
        size, pending_block = size + len(block), block
    yield block_no, pending_block, size, digest.hexdigest()
