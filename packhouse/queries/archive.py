"""Queries for archive ingestion and maintenance."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from packhouse.operators import checksums, registry, store_checks
from packhouse.plans import upkeep
from packhouse.plans.intake import Intake
from packhouse.plans.workspace import Workspace
from packhouse.queries.common import get_validated_files
from packhouse.rules import PARCEL_STAGING_RULES
from packhouse.sources.content import hash_files
from packhouse.sources.csv_files import export_origin_csv
from packhouse.sources.store import ContentStore
from packhouse.sources.tables import Source, Tables

START_OF_2025 = datetime(2025, 1, 1, tzinfo=timezone.utc)

_NEW_ORIGIN = (
    "fhash",
    "id",
    "jurisd_osm_id",
    "pack_id",
    "ctype",
    "fmeta.fpath",
    "fname",
)


def intake_run(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Run the full intake and return the newly registered origins."""
    intake = _create_scratch_intake(spark, source, user=user)
    _, registered = intake.run(intake.workspace.inputs.csv_downloads)
    upload_cols = ("fmeta.username", "fmeta.ext", "fmeta.size", "fmeta.hashtype")
    return registered.origins.select(*_NEW_ORIGIN, *upload_cols, "is_valid", "is_open")


def intake_and_export(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export the registry to one path before and after an intake run; return the final export."""
    intake = _create_scratch_intake(spark, source)
    workspace = intake.workspace
    folder = folder or workspace.folder("export")
    max_existing_id = workspace.origins.highest()
    export_origin_csv(workspace.origins.read(), folder)
    exported = intake.run_and_export(workspace.inputs.csv_downloads, folder)
    old_id = when(col("id") <= max_existing_id, col("id")).alias("old_id")
    return exported.select(old_id, *_NEW_ORIGIN, "fmeta.size", "is_valid", "is_open")


def resume_stopped_intake(spark: SparkSession, source: Source) -> DataFrame:
    """Resume an intake interrupted while copying and return the outcome of each required copy."""
    intake = _create_scratch_intake(spark, source)
    archived, _ = intake.run(intake.workspace.inputs.csv_downloads)
    origin_counts = (
        intake.workspace.origins.read().groupBy(col("fhash").alias("hash")).count()
    )
    return archived.copies.join(origin_counts, "hash", "left").selectExpr(
        "target", "hash", "action", "size", "coalesce(count, 0) AS n_origins"
    )


def hash_and_store_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Copy eligible, unregistered content into an empty store and return the stored files."""
    intake = _create_scratch_intake(spark, source)
    store = ContentStore(spark, intake.workspace.folder("store"))
    copies = intake.archive(intake.hash_uploads(), store).copies
    return copies.filter("size IS NOT NULL").select(
        "target", "hash", "size", "n_sources"
    )


def register_uploads(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Register files that pass manifest validation; return the new origins and staging actions."""
    intake = _create_scratch_intake(
        spark, source, user=user, staging=PARCEL_STAGING_RULES
    )
    registered = intake.register_by_manifest()
    actions = registered.steps.groupBy(col("origin_id").alias("id")).agg(
        expr("listagg(action, ',') WITHIN GROUP (ORDER BY step_no) AS actions")
    )
    return registered.origins.join(actions, "id").select(
        *_NEW_ORIGIN, "fmeta.hashtype", "is_open", "config.staging_db", "actions"
    )


def build_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Build a new checksum manifest for every directory that contains delivered files."""
    intake = _create_scratch_intake(spark, source)
    return checksums.build_manifests(intake.write_manifests(intake.hash_uploads()))


def plan_store_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid files that would be copied to the store, with their target paths."""
    tables = Tables.of(spark, source)
    return registry.plan_copies(get_validated_files(tables), tables.origins)


def audit_content_store(spark: SparkSession, source: Source) -> DataFrame:
    """Verify that every registered file is stored intact, and report orphaned store files."""
    tables = Tables.of(spark, source)
    return store_checks.audit_content_store(
        tables.origins, hash_files(tables.store_files)
    )


def spot_check_store(
    spark: SparkSession, source: Source, seed: str = "round1"
) -> DataFrame:
    """Verify a deterministic 5% sample of each pack in the store."""
    tables = Tables.of(spark, source)
    return store_checks.spot_check_store(tables.origins, tables.store_files, seed)


def repair_content_store(spark: SparkSession, source: Source) -> DataFrame:
    """Restore missing or corrupt copies and return the recovery source for each."""
    workspace = Workspace.trial(spark, source)
    return upkeep.repair_content_store(workspace, workspace.inputs.upload_entries)


def release_from_quarantine(
    spark: SparkSession, source: Source, now: datetime = START_OF_2025
) -> DataFrame:
    """Release content whose embargo has expired and return the decision for each open origin."""
    return upkeep.release_from_quarantine(Workspace.trial(spark, source), now)


def _create_scratch_intake(spark: SparkSession, source: Source, **options) -> Intake:
    workspace = Workspace.trial(spark, source)
    return Intake(workspace, workspace.inputs.upload_entries, **options)
