"""Load zipped shapefiles into a single feature table.

The task that opens an archive only splits its ``.shp`` and ``.dbf`` into raw records. These are
repartitioned before decoding and casting, so one very large layer does not cause a straggler task.
Each layer is then validated across all of its records.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from packhouse.functions.evaluation import flat_map_rows
from packhouse.functions.geometry import (
    LINE_SHAPE,
    NULL_SHAPE,
    POINT_SHAPE,
    POLYGON_SHAPE,
    shape_to_wkb,
)
from packhouse.functions.names import stem
from packhouse.functions.text import try_decode_utf8
from packhouse.rules import DEFAULT_SRID
from packhouse.runtime import materialize
from packhouse.skew import anti_join
from packhouse.sources.content import prepare_for_reading, open_bytes
from packhouse.sources.filesystem import BLOCK_BYTES
from packhouse.sources.zip_files import (
    CORRUPT_ZIP_ERRORS,
    iter_flattened_members,
    verify_member,
)

# Attributes of a parcel layer. The corresponding .dbf field names are uppercase.
PARCEL_ATTRIBUTES = (
    ("ref", "string"),
    ("street", "string"),
    ("num", "string"),
    ("area", "double"),
)

# Constants of the .shp and .dbf file formats.
_SHP_FILE_CODE = 9994
_SHP_HEADER_BYTES = 100
_DBF_ENTRY_BYTES = 32
_DBF_END_OF_FIELDS = b"\r"
_DBF_DELETED = b"*"

# Each row is either a layer record or, if ``bundle`` is not null, the summary of an archive.
_RAW_RECORDS_SCHEMA = """
    origin_id bigint, gid bigint, shape binary, cells array<binary>,
    bundle struct<status: string, n_members: bigint, has_shx: boolean, has_prj: boolean>
"""


class LayerLoadResult(NamedTuple):
    """The ``features`` of all valid layers, and a ``bundles`` report with one row per archive.

    A bundle's ``status`` is the first applicable of ``no_source``, ``bad_zip``, ``no_shp``,
    ``no_dbf``, ``unsupported_shape``, ``bad_records`` and ``ok``.
    """

    features: DataFrame
    bundles: DataFrame

    @property
    def failures(self) -> DataFrame:
        """The ``origin_id`` and ``reason`` of each bundle that failed to load."""
        return self.bundles.filter("status != 'ok'").selectExpr(
            "origin_id", "status AS reason"
        )


def load_features(
    archives_df: DataFrame,
    attributes: Sequence[tuple[str, str]] = PARCEL_ATTRIBUTES,
    srid: int = DEFAULT_SRID,
) -> LayerLoadResult:
    """Load the shapefile matching each archive's base name. Each layer loads fully or not at all.

    ``archives_df`` has ``origin_id``, ``fname`` and either the file content or its location.
    ``attributes`` are (name, type) pairs; blank or missing values become null. Coordinates are
    tagged with ``srid`` and never reprojected.
    """
    attribute_names = [name for name, _ in attributes]
    decoded_df = materialize(_decode_records(archives_df, attributes))
    bundles_df = _build_bundle_report(decoded_df)
    valid_df = anti_join(
        decoded_df.filter("bundle IS NULL"),
        bundles_df.filter("status != 'ok'"),
        "origin_id",
    )
    features_df = valid_df.select(
        "origin_id", "gid", "geom", lit(srid).alias("srid"), *attribute_names
    )
    return LayerLoadResult(features_df, bundles_df)


def check_bundles(
    archives_df: DataFrame, attributes: Sequence[tuple[str, str]] = PARCEL_ATTRIBUTES
) -> DataFrame:
    """Return the same ``bundles`` report as ``load_features``, without materializing geometries."""
    return _build_bundle_report(_decode_records(archives_df, attributes))


def _decode_records(
    archives_df: DataFrame, attributes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Decode records into ``geom`` and typed attributes, setting ``is_broken`` if any is invalid."""
    records_df = flat_map_rows(
        prepare_for_reading(
            archives_df.withColumn("stem", stem("fname")), "origin_id", "stem"
        ),
        partial(_parse_bundle, [name.upper().encode() for name, _ in attributes]),
        _RAW_RECORDS_SCHEMA,
    ).repartition("origin_id", "gid")
    decoded_cols = {"geom": shape_to_wkb("shape")}
    is_malformed = isnotnull("shape") & isnull("geom")
    for i, (name, sql_type) in enumerate(attributes):
        text = trim(try_decode_utf8(get("cells", i)))
        decoded_cols[name] = when(text != "", text.try_cast(sql_type))
        is_malformed |= isnull(name) & ~text.eqNullSafe("")
    decoded_df = records_df.withColumns(decoded_cols).withColumn(
        "is_broken", isnull("bundle") & is_malformed
    )
    return decoded_df.drop("shape", "cells")


def _build_bundle_report(decoded_df: DataFrame) -> DataFrame:
    status = expr(
        "if(bundle.status = 'ok' AND is_broken, 'bad_records', bundle.status)"
    )
    return (
        decoded_df.groupBy("origin_id")
        .agg(
            F.max("bundle").alias("bundle"),
            count("gid").alias("n_records"),
            bool_or("is_broken").alias("is_broken"),
        )
        .withColumn("status", status)
        .selectExpr(
            "origin_id",
            "status",
            "bundle.n_members",
            "if(status = 'ok', n_records, 0) AS n_features",
            "bundle.has_shx",
            "bundle.has_prj",
        )
    )


class _InvalidBundleError(Exception):
    """Raised when a layer cannot be loaded. The argument is the bundle status."""


def _parse_bundle(wanted: list[bytes], origin_id: int, name: str, content, location):
    """Yield the raw records of an archive's layer, then a summary row with its structural status."""
    source = open_bytes(content, location)
    status, members, required_files = "no_source", {}, (f"{name}.shp", f"{name}.dbf")
    if source is not None:
        try:
            with source, zipfile.ZipFile(source) as archive:
                for member, info in iter_flattened_members(archive):
                    if member not in required_files:
                        verify_member(archive, info)
                    if member is not None:
                        members[member] = info
                records = _read_layer_records(
                    archive, [members.get(fname) for fname in required_files], wanted
                )
                for gid, (shape, cells) in enumerate(records, 1):
                    yield origin_id, gid, shape, cells, None
            status = "ok"
        except _InvalidBundleError as error:
            status = error.args[0]
        except CORRUPT_ZIP_ERRORS:
            status, members = "bad_zip", {}
    summary = status, len(members), f"{name}.shx" in members, f"{name}.prj" in members
    yield origin_id, None, None, None, summary


def _read_layer_records(
    archive: zipfile.ZipFile, member_infos: list, wanted: list[bytes]
) -> Iterator[tuple]:
    """Yield paired .shp and .dbf records, decompressing each file only once."""
    # Reads alternate between the two members, so use large buffers to minimize seeks in the archive.
    shp, dbf = (
        info
        and io.BufferedReader(archive.open(info), min(info.file_size + 1, BLOCK_BYTES))
        for info in member_infos
    )
    try:
        if not (shp and dbf):
            raise _InvalidBundleError("no_dbf" if shp else "no_shp")
        yield from _iter_non_deleted_records(shp, dbf, wanted)
    finally:
        # Drain both streams: CRCs are only checked at EOF, and a corrupt archive takes precedence
        # over any other error.
        for stream in filter(None, (shp, dbf)):
            while stream.read(1 << 16):
                pass


def _iter_non_deleted_records(shp, dbf, wanted: list[bytes]) -> Iterator[tuple]:
    missing = object()
    for shape, cells in zip_longest(
        _iter_shp_records(shp), _iter_dbf_records(dbf, wanted), fillvalue=missing
    ):
        _require_well_formed(shape is not missing and cells is not missing)
        if cells is not None:
            yield shape, cells


def _iter_shp_records(shp) -> Iterator[bytes | None]:
    """Yield the content of each .shp record, or ``None`` for a null shape."""
    header = _read_exact(shp, _SHP_HEADER_BYTES)
    file_code, n_words = struct.unpack_from(">i20xi", header)
    (layer_type,) = struct.unpack_from("<i", header, 32)
    _require_well_formed(file_code == _SHP_FILE_CODE)
    if layer_type not in (POINT_SHAPE, LINE_SHAPE, POLYGON_SHAPE):
        raise _InvalidBundleError("unsupported_shape")
    remaining = 2 * n_words - _SHP_HEADER_BYTES
    while remaining > 0:
        length = 2 * int.from_bytes(_read_exact(shp, 8)[4:], "big")
        remaining -= 8 + length
        _require_well_formed(length >= 4 and remaining >= 0)
        shape = _read_exact(shp, length)
        shape_type = int.from_bytes(shape[:4], "little")
        _require_well_formed(shape_type in (NULL_SHAPE, layer_type))
        yield None if shape_type == NULL_SHAPE else shape
    _require_well_formed(remaining == 0 and not shp.read(1))


def _iter_dbf_records(dbf, wanted: list[bytes]) -> Iterator[list[bytes] | None]:
    """Yield the ``wanted`` field values of each .dbf record, or ``None`` for a deleted record."""
    n_records, header_bytes, record_bytes = struct.unpack_from(
        "<IHH", _read_exact(dbf, _DBF_ENTRY_BYTES), 4
    )
    _require_well_formed(header_bytes > _DBF_ENTRY_BYTES)
    descriptors = _read_exact(dbf, header_bytes - _DBF_ENTRY_BYTES)
    field_slices, end = {}, 1
    while not descriptors.startswith(_DBF_END_OF_FIELDS):
        _require_well_formed(len(descriptors) > _DBF_ENTRY_BYTES)
        start, end = end, end + descriptors[16]
        field_slices.setdefault(descriptors[:11].partition(b"\0")[0], slice(start, end))
        descriptors = descriptors[_DBF_ENTRY_BYTES:]
    _require_well_formed(end <= record_bytes)
    selected_slices = [field_slices.get(name, slice(0)) for name in wanted]
    for _ in range(n_records):
        record = _read_exact(dbf, record_bytes)
        yield (
            None
            if record.startswith(_DBF_DELETED)
            else [record[span] for span in selected_slices]
        )


def _read_exact(stream, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    _require_well_formed(len(data) == n_bytes)
    return data


def _require_well_formed(is_well_formed: bool) -> None:
    if not is_well_formed:
        raise _InvalidBundleError("bad_records")
