"""Queries that build and audit the hierarchy of countries and their subdivisions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import hierarchy, subdivisions
from packhouse.plans import jurisdictions as jurisdiction_jobs
from packhouse.plans.workspace import Workspace
from packhouse.runtime import materialize
from packhouse.sources.tables import Source, Tables


def load_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Load countries as the hierarchy's root nodes and return them with new rows flagged."""
    workspace = Workspace.trial(spark, source)
    return jurisdiction_jobs.load_countries(workspace, workspace.inputs.countries)


def subdivisions_from_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each country's coded subdivisions from the knowledge base statements."""
    tables = Tables.of(spark, source)
    return subdivisions.extract_subdivisions_from_triples(
        tables.kb_statements, tables.countries
    )


def read_subdivision_csvs(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the downloaded per-country subdivision files into one typed feed."""
    feed = subdivisions.read_subdivision_csv(Tables.of(spark, source).csv_downloads)
    field_names = [field.name for field in subdivisions.FEED_FIELDS]
    return feed.select("download_id", "record_no", "country", "status", *field_names)


def normalize_subdivisions(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the downloaded subdivisions to jurisdiction rows linked to their country."""
    feed = read_subdivision_csvs(spark, source)
    validated = subdivisions.validate_feed(feed, Tables.of(spark, source).jurisdictions)
    return subdivisions.normalize_subdivisions(
        validated, keep=["download_id", "record_no"]
    )


def preview_subdivision_load(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the inserts and conflicts per country from loading the downloaded subdivisions."""
    candidates = materialize(normalize_subdivisions(spark, source))
    return subdivisions.preview_load(Tables.of(spark, source).jurisdictions, candidates)


def load_jurisdictions_from_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Load the downloaded subdivisions and return the full hierarchy."""
    workspace = Workspace.trial(spark, source)
    return jurisdiction_jobs.load_subdivision_files(
        workspace, workspace.inputs.csv_downloads
    )


def load_jurisdictions_from_statements(
    spark: SparkSession, source: Source, countries: Iterable[str] | None = None
) -> DataFrame:
    """Load extracted subdivisions into a sandbox copy of the hierarchy and return that copy."""
    workspace = Workspace.trial(spark, source)
    inputs = workspace.inputs
    return jurisdiction_jobs.dry_run_subdivision_load(
        workspace, inputs.kb_statements, inputs.countries, only=countries
    )


def load_into_corrected_copy(spark: SparkSession, source: Source) -> DataFrame:
    """Create and correct a sandbox table, load extracted subdivisions, and return the table."""
    workspace = Workspace.trial(spark, source)
    sources = workspace.inputs.kb_statements, workspace.inputs.countries
    sandbox = jurisdiction_jobs.snapshot_jurisdictions(workspace)
    corrected = jurisdiction_jobs.correct_sandbox_table(workspace, *sources)
    loaded = jurisdiction_jobs.load_into_sandbox_table(workspace, *sources).filter(
        "is_new"
    )
    states = corrected.union(loaded.selectExpr("osm_id", "'loaded'"))
    name_cols = ("abbrev", "isolabel_ext", "name", "name_en")
    return (
        sandbox.read()
        .join(states, "osm_id", "left")
        .select(
            "osm_id",
            "jurisd_base_id",
            *name_cols,
            "wikidata_id",
            "admin_level",
            "parent_id",
            "state",
        )
        .fillna({"state": "kept"})
    )


def jurisdiction_subtree(
    spark: SparkSession, source: Source, countries: Iterable[str] | None = None
) -> DataFrame:
    """Return the given countries (by default, the active ones) and all their descendants."""
    tables = Tables.of(spark, source)
    root_countries = (
        hierarchy.filter_active_countries(tables.countries)
        if countries is None
        else countries
    )
    return hierarchy.jurisdiction_subtree(tables.jurisdictions, root_countries)


def jurisdiction_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each jurisdiction's country, depth and ancestor path."""
    return hierarchy.jurisdiction_lineage(Tables.of(spark, source).jurisdictions)


def audit_jurisdictions(spark: SparkSession, source: Source) -> DataFrame:
    """Report inconsistencies in the hierarchy's ids, labels, levels and parent references."""
    return hierarchy.audit_jurisdictions(Tables.of(spark, source).jurisdictions)


def coverage_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up archive holdings and municipality coverage through the hierarchy."""
    tables = Tables.of(spark, source)
    return hierarchy.coverage_rollup(tables.jurisdictions, tables.origins)


def nearest_parcel_source(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most local parcel delivery that covers each municipality."""
    tables = Tables.of(spark, source)
    return hierarchy.find_nearest_parcel_source(tables.jurisdictions, tables.origins)


def subdivision_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored subdivisions whose code, names or OSM id no longer match the statements."""
    feed = subdivisions_from_statements(spark, source)
    return subdivisions.subdivision_drift(Tables.of(spark, source).jurisdictions, feed)


def dropped_subdivision_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coded places that a subdivision load drops, with the data each is missing."""
    tables = Tables.of(spark, source)
    return subdivisions.find_dropped_subdivision_items(
        tables.kb_statements, tables.countries, tables.jurisdictions
    )


def statement_containment(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each uncoded place to the nearest coded subdivision that contains it."""
    return hierarchy.resolve_statement_containment(
        Tables.of(spark, source).kb_statements
    )
