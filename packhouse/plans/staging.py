"""Staging jobs that plan, extract and load the files accepted into the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from packhouse import schemas
from packhouse.operators import (
    addresses,
    described_layers,
    descriptors,
    loading,
    staging,
)
from packhouse.operators.registry import filter_open_origins
from packhouse.plans.workspace import Workspace
from packhouse.rules import (
    ADDRESSES_CONTENT_TYPE,
    DEFAULT_SRID,
    DEFAULT_STAGING_RULES,
    PARCEL_STAGING_RULES,
    StagingRules,
)
from packhouse.runtime import ScratchTable, run_concurrently
from packhouse.sources import shapefiles, zip_files
from packhouse.sources.zip_files import LoadResult

PARCELS_VIEW = "vw0_union1"
ADDRESSES_VIEW = "addresses"


def record_staging_steps(
    workspace: Workspace, rules: StagingRules = DEFAULT_STAGING_RULES
) -> DataFrame:
    """Append the missing staging steps for pending origins and return the new steps."""
    steps_table = workspace.staging_steps
    return steps_table.append(
        staging.plan_staging(workspace.origins.read(), steps_table.read(), rules)
    )


def stage_parcel_layers(
    workspace: Workspace,
    entries: DataFrame,
    rules: StagingRules = PARCEL_STAGING_RULES,
    view: str = PARCELS_VIEW,
) -> LoadResult:
    """Plan, extract and load pending parcel deliveries, then publish all parcels as one layer.

    New layers are appended in a single commit. Failures are recorded in ``staging_failures``
    and retried on the next run, since the upload may have been fixed by then.
    """
    record_staging_steps(workspace, rules)
    features_table = workspace.loaded_features
    pending = staging.get_origins_pending_load(
        workspace.origins.read(), workspace.staging_steps.read(), features_table.read()
    )
    layers = shapefiles.load_features(
        staging.get_zip_uploads(pending, entries), srid=rules.srid
    )
    failed = layers.failures.unionByName(staging.get_non_zip_origins(pending))
    _, failures = run_concurrently(
        workspace.spark,
        lambda: features_table.append(layers.features),
        lambda: workspace.table("staging_failures").replace(failed),
    )
    return LoadResult(publish_parcels(workspace, view), failures)


def read_all_parcels(workspace: Workspace) -> DataFrame:
    """Return the union of all loaded parcel layers."""
    return staging.union_staged_parcels(
        workspace.staged_features.read(),
        workspace.origins.read(),
        workspace.loaded_features.read(),
    )


def publish_parcels(workspace: Workspace, view: str = PARCELS_VIEW) -> DataFrame:
    """Publish the result of ``read_all_parcels`` as a persistent view and return it."""
    return workspace.publications.publish(view, read_all_parcels(workspace))


def unzip_archives(workspace: Workspace, entries: DataFrame) -> LoadResult:
    """Extract every accepted zip into the ``zip_members`` and ``unzip_failures`` tables."""
    archives = staging.get_zip_uploads(workspace.origins.read(), entries)
    blocks = workspace.table("zip_members").replace(zip_files.unzip_to_blocks(archives))
    members, failures = zip_files.split_unzip_results(blocks)
    return LoadResult(members, workspace.table("unzip_failures").replace(failures))


def load_shapefiles(
    workspace: Workspace, entries: DataFrame, srid: int = DEFAULT_SRID
) -> LoadResult:
    """Load every accepted zip, of any content type, into the ``shapefile_features`` table."""
    archives = staging.get_zip_uploads(workspace.origins.read(), entries)
    layers = shapefiles.load_features(archives, srid=srid)
    return _publish(
        workspace, "shapefile", LoadResult(layers.features, layers.failures)
    )


def load_geojson(workspace: Workspace, srid: int = DEFAULT_SRID) -> LoadResult:
    """Load every archived GeoJSON delivery into the ``geojson_features`` table."""
    origins = filter_open_origins(workspace.origins.read(), "geojson")
    result = loading.load_geojson_features(origins, workspace.copies_of(origins), srid)
    return _publish(workspace, "geojson", result)


def publish_csv_deliveries(
    workspace: Workspace,
    view: str = ADDRESSES_VIEW,
    ctype: str = ADDRESSES_CONTENT_TYPE,
    fields: Sequence[tuple[str, str]] = loading.ADDRESS_FIELDS,
) -> DataFrame:
    """Publish the archived CSVs of a content type as a persistent view.

    ``fields`` defines the schema as (name, type) pairs. The view contains only valid records;
    the returned DataFrame contains all records, each with its ``status``.
    """
    origins = filter_open_origins(workspace.origins.read(), "csv")
    records = loading.load_csv_records(
        origins, workspace.copies_of(origins), ctype, fields
    )
    records = ScratchTable(records).rows
    workspace.publications.publish(view, records.filter("status = 'ok'").drop("status"))
    return records


def build_address_register(workspace: Workspace, srid: int = DEFAULT_SRID) -> DataFrame:
    """Rebuild the ``address_register`` table from the address files and the parcels in ``srid``."""
    origins = workspace.origins.read()
    points = loading.load_csv_records(
        origins, workspace.copies_of(filter_open_origins(origins, "csv"))
    )
    parcels = staging.get_staged_parcels(
        workspace.staged_features.read(), origins, workspace.loaded_features.read()
    )
    register = addresses.address_register(
        points, parcels.filter(parcels["srid"] == srid), origins
    )
    return workspace.table("address_register").replace(register)


def load_described_layers(
    workspace: Workspace, pack_descriptors: DataFrame
) -> LoadResult:
    """Load the layers declared in pack descriptors from the store into ``described_features``.

    New layers are appended in a single commit, and layers already loaded are skipped. Failures
    are recorded in ``described_failures`` and retried on the next run. Returns both tables.
    """
    table = workspace.table("described_features", schemas.DESCRIBED_FEATURES)
    origins = workspace.origins.read()
    version = table.version()
    loaded_keys = table.read().select("doc_id", "layer").distinct()
    declared = descriptors.descriptor_layer_sources(pack_descriptors, origins)
    pending = ScratchTable(
        declared.join(loaded_keys, loaded_keys.columns, "left_anti")
    ).rows
    store_files = workspace.store.files(needed=pending.selectExpr("file AS name"))
    result = described_layers.load_layers(pending, origins, store_files)
    _, failures = run_concurrently(
        workspace.spark,
        lambda: table.append(result.rows, after=version),
        lambda: workspace.table("described_failures").replace(result.failures),
    )
    return LoadResult(table.read(), failures)


def _publish(workspace: Workspace, table_prefix: str, result: LoadResult) -> LoadResult:
    rows, failures = run_concurrently(
        workspace.spark,
        lambda: workspace.table(f"{table_prefix}_features").replace(result.rows),
        lambda: workspace.table(f"{table_prefix}_failures").replace(result.failures),
    )
    return LoadResult(rows, failures)
