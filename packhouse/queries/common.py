"""Intermediate DataFrames shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from packhouse.operators import checksums, discovery, validation
from packhouse.sources.tables import Tables


def get_delivered_files(tables: Tables) -> DataFrame:
    """Return every delivered file with its extension validation result."""
    return discovery.list_delivered_files(tables.upload_entries, tables.jurisdictions)


def get_hashed_files(tables: Tables) -> DataFrame:
    """Return every delivered file with its content hash."""
    return checksums.hash_deliveries(tables.upload_entries, tables.jurisdictions)


def get_validated_files(
    tables: Tables, layout: discovery.Layout | None = None
) -> DataFrame:
    """Return every delivered file with its declared hash and full validation result."""
    entries = tables.upload_entries
    layout = layout or discovery.resolve_layout(entries, tables.jurisdictions)
    files = discovery.list_layout_files(layout, entries)
    manifest = checksums.read_manifests(entries)
    return validation.validate_files(
        files, manifest, tables.auth_users, tables.donated_packs
    )


def get_all_features(tables: Tables) -> DataFrame:
    """Return the features of every loaded layer, regardless of its origin's status."""
    loaded = tables.if_present("loaded_features")
    return (
        tables.staged_features
        if loaded is None
        else tables.staged_features.unionByName(loaded)
    )


def with_hex_geometry(features: DataFrame) -> DataFrame:
    """Replace ``geom`` with ``geom_hex``, the hex-encoded WKB that GIS tools read."""
    return features.withColumn("geom", lower(F.hex("geom"))).withColumnRenamed(
        "geom", "geom_hex"
    )
