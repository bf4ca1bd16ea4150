"""Queries on donation metadata: donor sheets, pack sheets and pack descriptors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import descriptors, sheets
from packhouse.plans import donations
from packhouse.plans.workspace import Workspace
from packhouse.sources.tables import Source, Tables


def collect_pack_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Combine all sources' pack sheets into one typed table with a validation status per record."""
    workspace = Workspace.trial(spark, source)
    return donations.rebuild_pack_sheets(workspace, workspace.inputs.csv_downloads)


def refresh_donated_packs(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the current sheets and return the pack table with changes flagged."""
    workspace = Workspace.trial(spark, source)
    return donations.refresh_packs(workspace, workspace.inputs.csv_downloads)


def load_donors(spark: SparkSession, source: Source) -> DataFrame:
    """Build the donor table from the current sheets."""
    workspace = Workspace.trial(spark, source)
    return donations.load_donors(workspace, workspace.inputs.csv_downloads)


def pack_sheet_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return row-level diffs between consecutive versions of each pack sheet."""
    return sheets.diff_pack_sheet_versions(Tables.of(spark, source).csv_downloads)


def pack_responsibility_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the history of responsible users for each pack."""
    workspace = Workspace.trial(spark, source)
    return donations.rebuild_pack_responsibility(
        workspace, workspace.inputs.csv_downloads
    )


def flatten_descriptors(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten pack descriptors to one row per listed file."""
    return descriptors.flatten_descriptors(Tables.of(spark, source).pack_descriptors)


def descriptor_layer_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each layer declared in a pack descriptor to its registered source file."""
    tables = Tables.of(spark, source)
    sources = descriptors.descriptor_layer_sources(
        tables.pack_descriptors, tables.origins
    )
    return sources.drop("srid")
