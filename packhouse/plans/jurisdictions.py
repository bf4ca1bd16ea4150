"""Jobs that load countries and their subdivisions into the jurisdiction table.

Loads are idempotent: they only insert rows whose ``osm_id`` is not already in the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packhouse import schemas
from packhouse.operators import sheets, subdivisions
from packhouse.plans.workspace import Workspace
from packhouse.rules import COUNTRY_LEVEL
from packhouse.runtime import run_concurrently, materialize
from packhouse.sources.csv_files import CsvTable, read_country_list
from packhouse.sources.versioned import VersionedTable


def append_jurisdictions(table: VersionedTable, candidates: DataFrame) -> DataFrame:
    """Append new ``candidates`` and return the full table, with inserts flagged ``is_new``."""
    existing = table.read()
    inserted = table.append(subdivisions.get_new_jurisdictions(existing, candidates))
    return existing.withColumn("is_new", lit(False)).unionByName(
        inserted.withColumn("is_new", lit(True))
    )


def load_countries(workspace: Workspace, countries: DataFrame | str) -> DataFrame:
    """Load countries from a DataFrame or CSV path and return them as jurisdiction rows."""
    if not isinstance(countries, DataFrame):
        countries = read_country_list(workspace.spark, str(countries))
    country_rows = subdivisions.countries_to_jurisdictions(countries)
    loaded = append_jurisdictions(workspace.jurisdictions, country_rows)
    return country_rows.join(loaded.select("osm_id", "is_new"), "osm_id")


def load_subdivision_files(
    workspace: Workspace, downloads: DataFrame, strict: bool = False
) -> DataFrame:
    """Load the downloaded subdivision files for all countries and return the full hierarchy.

    Records that are malformed or have an unknown country are written to ``rejected_subdivisions``.
    """
    table = workspace.jurisdictions
    feed = materialize(
        subdivisions.validate_feed(
            subdivisions.read_subdivision_csv(downloads), table.read()
        )
    )
    hierarchy, _ = run_concurrently(
        workspace.spark,
        lambda: append_jurisdictions(
            table, subdivisions.normalize_subdivisions(feed, strict=strict)
        ),
        lambda: workspace.table("rejected_subdivisions").replace(
            sheets.get_malformed_records(feed)
        ),
    )
    return hierarchy


def get_sandbox_table(workspace: Workspace) -> VersionedTable:
    """Return the sandbox copy of the hierarchy for dry runs. Any write counts as a correction."""
    return workspace.table(
        "trial_jurisdictions", schemas.JURISDICTIONS, keys=["osm_id"]
    )


def snapshot_jurisdictions(workspace: Workspace) -> VersionedTable:
    """Overwrite the sandbox table with the current hierarchy, discarding any corrections."""
    sandbox = get_sandbox_table(workspace)
    sandbox.replace(workspace.jurisdictions.read())
    return sandbox


def correct_sandbox_table(
    workspace: Workspace, statements: DataFrame, countries: DataFrame
) -> DataFrame:
    """Insert missing countries into the sandbox table and update stale subdivision names.

    Returns the ``osm_id`` and ``state`` (``country_added`` or ``corrected``) of each upserted row.
    """
    sandbox = get_sandbox_table(workspace)
    existing = sandbox.read()
    feed = subdivisions.extract_subdivisions_from_triples(statements, countries)
    updates = subdivisions.update_stale_names(
        existing, subdivisions.subdivision_drift(existing, feed)
    )
    inserts = subdivisions.get_new_jurisdictions(
        existing, subdivisions.countries_to_jurisdictions(countries)
    )
    return sandbox.upsert(updates.unionByName(inserts)).selectExpr(
        "osm_id",
        f"if(admin_level = {COUNTRY_LEVEL}, 'country_added', 'corrected') AS state",
    )


def load_into_sandbox_table(
    workspace: Workspace,
    statements: DataFrame,
    countries: DataFrame,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Extract subdivisions into the existing sandbox table and return the full table.

    ``only`` restricts the load to the given country codes. Rows are staged as CSV under
    ``subdivision_feed``, partitioned by country, so the files that each country signs off on
    match exactly what was loaded.
    """
    sandbox = get_sandbox_table(workspace)
    if not sandbox.version():
        raise FileNotFoundError("no trial copy has been prepared")
    if only is not None:
        countries = countries.filter(col("abbrev").isin(list(only)))
    feed_table = CsvTable(
        workspace.spark,
        workspace.folder("subdivision_feed"),
        schemas.SUBDIVISION_FEED,
        ["country"],
    )
    feed = feed_table.replace(
        subdivisions.extract_subdivisions_from_triples(statements, countries)
    )
    # Partition paths don't distinguish empty strings from nulls, and country codes are never null.
    validated = subdivisions.validate_feed(feed.fillna({"country": ""}), sandbox.read())
    return append_jurisdictions(sandbox, subdivisions.normalize_subdivisions(validated))


def dry_run_subdivision_load(
    workspace: Workspace,
    statements: DataFrame,
    countries: DataFrame,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Run ``load_into_sandbox_table`` against a fresh snapshot of the hierarchy."""
    snapshot_jurisdictions(workspace)
    return load_into_sandbox_table(workspace, statements, countries, only)
