"""Parse pack descriptors: JSON documents listing a pack's files and the layers to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    map_keys,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    transform,
)

from packhouse.functions.evaluation import evaluate_once
from packhouse.functions.json_text import (
    as_number,
    as_text,
    extract_members,
    parse_json_document,
)
from packhouse.functions.names import extract_hash
from packhouse.skew import lookup, first_row_per_key


def flatten_descriptors(descriptors: DataFrame) -> DataFrame:
    """Return one row per listed file, with an ``is_last`` flag and layer names in document order.

    A descriptor that lists no files or cannot be parsed still produces one row.
    """
    layer_names = transform(array_distinct(map_keys("layers")), as_text)
    return (
        _parse_descriptors(descriptors)
        .select(
            "doc_id",
            "files",
            size("files").alias("n_files"),
            layer_names.alias("layers_keys"),
        )
        .select("doc_id", "n_files", "layers_keys", posexplode_outer("files"))
        .withColumn("file", as_text(extract_members(col("col"), file="string")["file"]))
        .selectExpr(
            "doc_id", "pos", "file", "pos = n_files - 1 AS is_last", "layers_keys"
        )
    )


def descriptor_layer_sources(descriptors: DataFrame, origins: DataFrame) -> DataFrame:
    """Resolve each declared layer to its registered source file.

    ``srid`` is the layer's declared SRID, or null if it is missing or not an integer.
    """
    layers = _resolve_layer_files(_parse_descriptors(descriptors)).withColumn(
        "fhash", extract_hash("file")
    )
    origins_by_hash = first_row_per_key(
        origins.selectExpr(
            "fhash", "id AS origin_id", "pack_id AS origin_pack", "is_valid"
        ),
        ["fhash"],
        ["origin_id"],
    )
    return lookup(layers, origins_by_hash, "fhash").selectExpr(
        "doc_id",
        "layer",
        "file",
        "origin_id",
        """CASE WHEN file IS NULL THEN 'no_file'
                WHEN origin_id IS NULL THEN 'unregistered'
                WHEN (origin_pack = pack_id) IS NOT TRUE THEN 'other_pack'
                WHEN is_valid IS NOT TRUE THEN 'invalid'
                ELSE 'ok' END AS status""",
        "srid",
    )


def _parse_descriptors(descriptors: DataFrame) -> DataFrame:
    # Items are parsed individually so that a malformed one does not invalidate the whole list.
    members = extract_members(
        col("body"), files="array<string>", layers="map<string, string>"
    )
    return descriptors.withColumn(
        "body", evaluate_once(parse_json_document(col("body")))
    ).select("doc_id", "pack_id", inline(array(members)))


def _resolve_layer_files(parsed_descriptors: DataFrame) -> DataFrame:
    """Join each layer to the ``file`` of the first item whose ``p`` matches its file number."""
    item = extract_members(col("col"), p="string", file="string")
    files = (
        parsed_descriptors.select("doc_id", posexplode("files"))
        .withColumn("item", evaluate_once(item))
        .groupBy("doc_id", as_number(col("item.p")).alias("p"))
        .agg(min_by(as_text(col("item.file")), "pos").alias("file"))
    )
    # For duplicate layer names, keep the last occurrence, as most JSON parsers do.
    layers = (
        parsed_descriptors.select("doc_id", "pack_id", posexplode("layers"))
        .groupBy("doc_id", "pack_id", as_text(col("key")).alias("layer"))
        .agg(
            extract_members(max_by("value", "pos"), file="string", srid="string").alias(
                "declared"
            )
        )
        .withColumn("p", as_number(col("declared.file")))
        .withColumn("srid", col("declared.srid").try_cast("int"))
    )
    return lookup(layers, files, ["doc_id", "p"])
