"""Load archived text deliveries into DataFrames of typed CSV records and GeoJSON features.

Files referenced by ``location`` are never fully loaded into memory, so they may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packhouse.functions import json_text
from packhouse.functions.csv_text import parse_records
from packhouse.functions.evaluation import evaluate_once, flat_map_rows
from packhouse.functions.geometry import geojson_to_wkb
from packhouse.functions.text import try_decode_utf8
from packhouse.operators.registry import get_expected_copies, filter_open_origins
from packhouse.rules import ADDRESSES_CONTENT_TYPE, DEFAULT_SRID
from packhouse.runtime import ScratchTable, get_task_count
from packhouse.skew import anti_join
from packhouse.sources.content import (
    attach_bytes,
    prepare_for_reading,
    open_bytes,
    verify_hashes,
)
from packhouse.sources.csv_blocks import split_csv_into_blocks
from packhouse.sources.json_lists import iter_list_items
from packhouse.sources.zip_files import LoadResult

# Schema of an address delivery, in file column order.
ADDRESS_FIELDS = (
    ("gid", "bigint"),
    ("street", "string"),
    ("house_number", "string"),
    ("postcode", "string"),
    ("x", "double"),
    ("y", "double"),
    ("surveyed", "date"),
)


def find_archived_copies(
    origins: DataFrame, store_files: DataFrame, *extensions: str
) -> DataFrame:
    """Return the stored copies of open, valid origins with one of the given ``extensions``.

    Each row has ``origin_id``, ``ext``, the file's content or location, and its expected ``fhash``.
    """
    expected = get_expected_copies(filter_open_origins(origins, *extensions))
    expected = expected.selectExpr(
        "origin_id", "name", "fhash", "lower(fmeta.ext) AS ext"
    )
    return attach_bytes(expected, store_files, ["name"])


def load_csv_records(
    origins: DataFrame,
    store_files: DataFrame,
    ctype: str = ADDRESSES_CONTENT_TYPE,
    fields: Sequence[tuple[str, str]] = ADDRESS_FIELDS,
) -> DataFrame:
    """Load all archived CSVs of one content type using ``parse_csv_copies``."""
    matching_origins = origins.filter(col("ctype") == ctype)
    return parse_csv_copies(
        find_archived_copies(matching_origins, store_files, "csv"), fields
    )


def parse_csv_copies(
    copies: DataFrame, fields: Sequence[tuple[str, str]] = ADDRESS_FIELDS
) -> DataFrame:
    """Parse CSV files from ``find_archived_copies`` using a schema of (name, type) pairs.

    Each record has ``origin_id``, ``record_no`` and a ``status``. Missing, corrupt or non-UTF-8
    copies produce no records. Inline ``content`` is parsed as a single block.
    """
    blocks = []
    if "content" in copies.columns:
        inline_copies = verify_hashes(copies.drop("location"), "fhash")
        blocks.append(
            inline_copies.selectExpr("origin_id", "0L AS records_before", "content")
        )
    if "location" in copies.columns:
        external_copies = verify_hashes(copies.drop("content"), "fhash").filter(
            "failure IS NULL"
        )
        blocks.append(
            split_csv_into_blocks(external_copies, "origin_id")
            .filter("is_utf8")
            .drop("is_utf8")
        )
    decoded_blocks = reduce(DataFrame.unionByName, blocks).withColumn(
        "content", try_decode_utf8(col("content"))
    )
    records = parse_records(decoded_blocks, "content", fields, col("records_before"))
    return records.drop("record", "records_before")


def load_geojson_features(
    origins: DataFrame, store_files: DataFrame, srid: int = DEFAULT_SRID
) -> LoadResult:
    """Load all archived GeoJSON collections using ``parse_geojson_copies``."""
    return parse_geojson_copies(
        find_archived_copies(origins, store_files, "geojson"), srid
    )


def parse_geojson_copies(copies: DataFrame, srid: int = DEFAULT_SRID) -> LoadResult:
    """Parse GeoJSON collections from ``find_archived_copies``, all or nothing per file.

    The task that reads a collection only splits it into features. These are repartitioned evenly
    before being parsed and encoded.
    """
    raw_schema = "origin_id bigint, gid bigint, feature string, reason string"
    files = prepare_for_reading(
        verify_hashes(copies, "fhash"), "origin_id", "failure", spread=False
    )
    raw_features = ScratchTable(flat_map_rows(files, _iter_features, raw_schema)).rows
    failures = raw_features.filter("reason IS NOT NULL").select("origin_id", "reason")
    feature = json_text.extract_members(
        json_text.parse_json_document(col("feature")),
        geometry="string",
        properties="string",
    )
    geometry = json_text.extract_members(
        col("feature.geometry"), type="string", coordinates="string"
    )
    ref = json_text.extract_members(col("feature.properties"), ref="string")["ref"]
    parsed_features = (
        anti_join(raw_features, failures, "origin_id")
        .repartition(get_task_count(copies.sparkSession), "origin_id", "gid")
        .withColumn("feature", evaluate_once(feature))
        .withColumn("geometry", evaluate_once(geometry))
        .withColumn("geom_type", json_text.as_text(col("geometry.type")))
        .select(
            "origin_id",
            "gid",
            "geom_type",
            geojson_to_wkb(col("geom_type"), col("geometry.coordinates")).alias("geom"),
            lit(srid).alias("srid"),
            json_text.as_text(ref).alias("ref"),
        )
    )
    return LoadResult(parsed_features, failures)


def _iter_features(
    origin_id: int, failure: str | None, content, location
) -> Iterator[tuple]:
    stream = open_bytes(content, location)
    if stream is None:
        yield origin_id, None, None, failure or "no_copy"
        return
    try:
        with stream:
            for gid, feature in enumerate(iter_list_items(stream, "features"), 1):
                yield origin_id, gid, feature, None
    except ValueError:
        yield origin_id, None, None, "not_a_collection"
