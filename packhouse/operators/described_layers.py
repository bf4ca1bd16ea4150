"""Load the layers declared in pack descriptors from the store, in any supported format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from packhouse.functions.geometry import point_to_wkb
from packhouse.functions.names import extension, extension_in
from packhouse.operators import loading
from packhouse.rules import DEFAULT_SRID
from packhouse.runtime import ScratchTable, run_concurrently
from packhouse.skew import lookup
from packhouse.sources import shapefiles
from packhouse.sources.content import attach_bytes, verify_hashes
from packhouse.sources.zip_files import LoadResult


def load_layers(
    layers: DataFrame,
    origins: DataFrame,
    store_files: DataFrame,
    srid: int = DEFAULT_SRID,
) -> LoadResult:
    """Load the features of the layers returned by ``descriptor_layer_sources``.

    Layers that yield no features are reported as failures with a ``reason``. Each file is read
    once, even if several layers share it. Features get their layer's SRID, falling back to the
    ``srid`` argument; nothing is reprojected.
    """
    valid_layers = layers.filter("status = 'ok'").fillna({"srid": srid})
    source_files = valid_layers.selectExpr("file AS name", "origin_id AS id").distinct()
    # One origin can be stored under several names, so give each file a surrogate key to use as
    # ``origin_id`` in the loaders.
    files = ScratchTable(
        source_files.join(origins, "id").select(
            "name", "fhash", "fname", monotonically_increasing_id().alias("origin_id")
        )
    ).rows

    def get_stored_copies(ext: str) -> DataFrame:
        return attach_bytes(
            files.filter(extension_in(extension("name"), ext)), store_files, ["name"]
        )

    shp_result, geojson_result, points = run_concurrently(
        layers.sparkSession,
        lambda: _load_shapefile_features(get_stored_copies("zip")),
        lambda: loading.parse_geojson_copies(get_stored_copies("geojson")),
        lambda: _load_point_features(get_stored_copies("csv")),
    )
    file_names = files.selectExpr("origin_id", "name AS file")

    def union_with_file_names(dfs: list[DataFrame], *columns: str) -> DataFrame:
        combined = reduce(
            DataFrame.union, [df.select("origin_id", *columns) for df in dfs]
        )
        return lookup(combined, file_names, "origin_id", "inner").drop("origin_id")

    features = union_with_file_names(
        [shp_result.rows, geojson_result.rows, points], "gid", "geom", "ref"
    )
    layer_features = lookup(features, valid_layers, "file", "inner").select(
        "doc_id", "layer", "gid", "origin_id", "geom", "srid", "ref"
    )
    loaded_files = features.selectExpr("file", "'ok' AS status").distinct()
    failed_layers = lookup(layers, loaded_files, ["file", "status"], "left_anti")
    reason = coalesce(
        nullif(col("status"), lit("ok")),
        when(~extension_in(extension("file"), "zip", "geojson", "csv"), "other_format"),
        "reason",
        lit("no_readable_features"),
    )
    failures = lookup(
        failed_layers,
        union_with_file_names([shp_result.failures, geojson_result.failures], "reason"),
        "file",
    )
    return LoadResult(
        layer_features, failures.select("doc_id", "layer", reason.alias("reason"))
    )


def _load_shapefile_features(copies: DataFrame) -> LoadResult:
    result = shapefiles.load_features(verify_hashes(copies, "fhash"))
    return LoadResult(result.features, result.failures)


def _load_point_features(copies: DataFrame) -> DataFrame:
    records = loading.parse_csv_copies(copies).filter("status = 'ok'")
    points = records.withColumn("geom", point_to_wkb("x", "y"))
    return ScratchTable(
        points.selectExpr(
            "origin_id", "record_no AS gid", "geom", "string(NULL) AS ref"
        )
    ).rows
