"""Queries that extract and load accepted deliveries and analyze the loaded layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from packhouse.operators import (
    layers,
    loading,
    other_formats,
    overlaps,
    spatial,
    staging,
)
from packhouse.plans import staging as staging_jobs
from packhouse.plans.workspace import Workspace
from packhouse.queries.common import get_all_features, with_hex_geometry
from packhouse.rules import DEFAULT_SRID, PARCEL_STAGING_RULES
from packhouse.runtime import run_concurrently
from packhouse.sources import shapefiles
from packhouse.sources.publications import ViewCatalog
from packhouse.sources.tables import Source, Tables


def plan_staging_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Plan the work directory, unzip step and parcel load step for each pending origin."""
    return staging_jobs.record_staging_steps(
        Workspace.trial(spark, source), PARCEL_STAGING_RULES
    )


def staging_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recorded staging steps of all open, valid origins in execution order."""
    tables = Tables.of(spark, source)
    return staging.build_staging_worklist(
        tables.origins, tables.if_present("staging_steps")
    )


def planned_staging_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Plan all pending origins and return the worklist: recorded commands, then new steps."""
    workspace = Workspace.trial(spark, source)
    staging_jobs.record_staging_steps(workspace, PARCEL_STAGING_RULES)
    return staging_worklist(spark, workspace.current())


def unzip_archives(spark: SparkSession, source: Source) -> DataFrame:
    """Extract every accepted zip and return its members with their size and hash."""
    workspace = Workspace.trial(spark, source)
    blocks = staging_jobs.unzip_archives(
        workspace, workspace.inputs.upload_entries
    ).rows
    return blocks.filter("sha256 IS NOT NULL").select(
        "origin_id", "member", "size", "sha256"
    )


def check_shapefile_bundles(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the shapefile in each accepted zip can be loaded, and report why if not."""
    tables = Tables.of(spark, source)
    archives = staging.get_zip_uploads(tables.origins, tables.upload_entries)
    return shapefiles.check_bundles(archives)


def load_shapefile_features(spark: SparkSession, source: Source) -> DataFrame:
    """Load the shapefile features from every accepted zip."""
    workspace = Workspace.trial(spark, source)
    load_result = staging_jobs.load_shapefiles(
        workspace, workspace.inputs.upload_entries
    )
    return with_hex_geometry(load_result.rows)


def load_geojson_features(spark: SparkSession, source: Source) -> DataFrame:
    """Load the features of every archived GeoJSON delivery."""
    return with_hex_geometry(
        staging_jobs.load_geojson(Workspace.trial(spark, source)).rows
    )


def load_address_csvs(spark: SparkSession, source: Source) -> DataFrame:
    """Load every archived address CSV as typed records."""
    return staging_jobs.publish_csv_deliveries(Workspace.trial(spark, source))


def union_staged_parcels(spark: SparkSession, source: Source) -> DataFrame:
    """Union the parcel layers loaded so far, tagging each feature with its origin."""
    return with_hex_geometry(
        staging_jobs.read_all_parcels(Workspace.trial(spark, source))
    )


def stage_parcel_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Load all pending parcel deliveries and return the union of all parcel layers."""
    workspace = Workspace.trial(spark, source)
    staging_result = staging_jobs.stage_parcel_layers(
        workspace, workspace.inputs.upload_entries
    )
    return with_hex_geometry(staging_result.rows)


def layer_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics for each loaded layer: counts, extent and area."""
    return layers.profile_layers(get_all_features(Tables.of(spark, source)))


def layer_novelty(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of each loaded layer is new, or duplicates or contradicts earlier ones."""
    return layers.compute_layer_novelty(get_all_features(Tables.of(spark, source)))


def profile_other_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Report integrity and version of accepted rar, dwg, pbf and kmz files, plus kmz contents."""
    tables = Tables.of(spark, source)
    return other_formats.profile_other_formats(tables.origins, tables.store_files)


def addresses_in_parcels(spark: SparkSession, source: Source) -> DataFrame:
    """Spatially join each donated address to the donated parcels that contain it."""
    tables = Tables.of(spark, source)
    addresses = loading.load_csv_records(tables.origins, tables.store_files)
    points = addresses.select("origin_id", "record_no", "x", "y")
    return spatial.join_points_to_parcels(
        points, _get_default_srid_parcels(tables)
    ).drop("x", "y")


def overlapping_parcels(
    spark: SparkSession, source: Source, min_area: float = overlaps.MIN_OVERLAP_AREA
) -> DataFrame:
    """For each parcel, count the other parcels that overlap it with different boundaries."""
    overlap_counts = overlaps.compute_parcel_overlaps(
        _get_default_srid_parcels(Tables.of(spark, source)), min_area
    )
    return overlap_counts.withColumnRenamed("origin_id", "gid_prefix")


def build_address_register(spark: SparkSession, source: Source) -> DataFrame:
    """Build one address list per jurisdiction, with a single position and source per address."""
    return staging_jobs.build_address_register(Workspace.trial(spark, source))


def load_described_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Load the features of every layer declared in a pack descriptor from the content store."""
    workspace = Workspace.trial(spark, source)
    load_result = staging_jobs.load_described_layers(
        workspace, workspace.inputs.pack_descriptors
    )
    return with_hex_geometry(load_result.rows)


def publish_lasting_views(
    spark: SparkSession,
    source: Source,
    parcels_view: str = staging_jobs.PARCELS_VIEW,
    addresses_view: str = staging_jobs.ADDRESSES_VIEW,
) -> DataFrame:
    """Publish parcels and addresses as persistent views and read them back in a new session."""
    workspace = Workspace.trial(spark, source)
    run_concurrently(
        spark,
        lambda: staging_jobs.publish_parcels(workspace, parcels_view),
        lambda: staging_jobs.publish_csv_deliveries(workspace, addresses_view),
    )
    catalog = ViewCatalog(spark.newSession(), workspace.publications.folder)
    parcels, addresses = (
        catalog.read(name).withColumn("view_name", lit(name))
        for name in (parcels_view, addresses_view)
    )
    return (
        with_hex_geometry(parcels)
        .withColumnsRenamed({"gid_prefix": "origin_id", "num": "house_number"})
        .unionByName(addresses, allowMissingColumns=True)
        .select(
            "view_name",
            "origin_id",
            "gid",
            "street",
            "house_number",
            "geom_hex",
            "x",
            "y",
        )
    )


def _get_default_srid_parcels(tables: Tables) -> DataFrame:
    loaded_features = tables.if_present("loaded_features")
    parcels = staging.get_staged_parcels(
        tables.staged_features, tables.origins, loaded_features
    )
    return parcels.filter(col("srid") == DEFAULT_SRID)
