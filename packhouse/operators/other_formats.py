"""Validate and profile deliveries in formats that are archived but not loaded."""

from __future__ import annotations

import zipfile
from collections import Counter
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from packhouse.functions.evaluation import flat_map_rows
from packhouse.functions.formats import SIGNATURE_BYTES, detect_format, expected_format
from packhouse.operators.loading import find_archived_copies
from packhouse.sources.content import prepare_for_reading, open_bytes, verify_hashes
from packhouse.sources.zip_files import (
    CORRUPT_ZIP_ERRORS,
    iter_flattened_members,
    verify_member,
)

OTHER_FORMATS = ("rar", "dwg", "pbf", "kmz")

_PROFILE_SCHEMA = """
    origin_id bigint, ext string, n_bytes bigint, head binary,
    status string, n_layers bigint, n_features bigint
"""


def profile_other_formats(origins: DataFrame, store_files: DataFrame) -> DataFrame:
    """Report each delivery's integrity, size and format version, plus content counts for KMZ.

    For KMZ, placemarks count as features and folders as layers; a document without folders counts
    as one layer. RAR, DWG and PBF content is not decoded: valid files get the status
    ``not_decoded`` and null counts. Files are streamed, so they may be of any size.
    """
    copies = verify_hashes(
        find_archived_copies(origins, store_files, *OTHER_FORMATS), "fhash"
    )
    files = prepare_for_reading(
        copies, "origin_id", "ext", "n_bytes", "failure", spread=False
    )
    profiles = flat_map_rows(files, _profile_file, _PROFILE_SCHEMA)
    version = expr(
        """CASE ext WHEN 'dwg' THEN try_validate_utf8(string(substring(head, 1, 6)))
                    WHEN 'rar' THEN if(substring(head, 7, 1) = X'01', 'RAR5', 'RAR4') END"""
    )
    is_expected_format = detect_format("head") == expected_format(col("ext"))
    return profiles.select(
        "origin_id",
        "ext",
        when(~is_expected_format, "wrong_format")
        .otherwise(col("status"))
        .alias("status"),
        "n_bytes",
        when(is_expected_format, version).alias("version"),
        "n_layers",
        "n_features",
    )


def _profile_file(
    origin_id: int, ext: str, n_bytes: int, failure: str, content, location
) -> list[tuple]:
    stream = open_bytes(content, location)
    if stream is None:
        return [(origin_id, ext, None, None, failure or "no_copy", None, None)]
    with stream:
        header = stream.read(SIGNATURE_BYTES)
        summary = _inspect_kmz(stream) if ext == "kmz" else ("not_decoded", None, None)
    return [(origin_id, ext, n_bytes, header, *summary)]


def _inspect_kmz(stream) -> tuple[str, int | None, int | None]:
    element_counts = []
    try:
        with zipfile.ZipFile(stream) as archive:
            for name, info in iter_flattened_members(archive):
                if name and name.lower().endswith(".kml"):
                    element_counts.append(_count_elements(archive.open(info)))
                else:
                    verify_member(archive, info)
    except (expat.ExpatError, LookupError):
        return "bad_kml", None, None
    except CORRUPT_ZIP_ERRORS:
        return "bad_zip", None, None
    if not element_counts:
        return "no_kml", None, None
    n_layers = sum(max(counts["Folder"], 1) for counts in element_counts)
    return "ok", n_layers, sum(counts["Placemark"] for counts in element_counts)


def _count_elements(document) -> Counter:
    counts, parser = Counter(), expat.ParserCreate()
    parser.StartElementHandler = lambda name, _: counts.update(
        [name.rpartition(":")[2]]
    )
    with document:
        parser.ParseFile(document)
    return counts
