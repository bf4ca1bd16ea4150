"""Queries on the registry: archive contents, donor contributions and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import discovery, holdings, integrity, registry, sheets
from packhouse.plans import models
from packhouse.plans.workspace import Workspace
from packhouse.queries.common import get_all_features, get_validated_files
from packhouse.runtime import new_scratch_path
from packhouse.sources.csv_files import export_origin_csv
from packhouse.sources.tables import Source, Tables


def export_registry_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Export the registry to CSV and return the rows read back from the export."""
    exported = export_origin_csv(
        Tables.of(spark, source).origins, new_scratch_path(spark, "export")
    )
    return exported.selectExpr(
        "* EXCEPT (fmeta, config, kx_cmds)",
        "fmeta.fpath",
        "fmeta.size",
        "fmeta.modification",
        "config.staging_db",
        "kx_cmds",
    )


def origin_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the valid and invalid open origins."""
    return registry.origin_summary(Tables.of(spark, source).origins)


def registry_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate origin counts and bytes overall, by country and by content type."""
    tables = Tables.of(spark, source)
    return holdings.summarize_registry(tables.origins, tables.jurisdictions)


def pack_delivery_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report each donation's progress through acceptance, upload and registration."""
    tables = Tables.of(spark, source)
    layout = discovery.resolve_layout(tables.upload_entries, tables.jurisdictions)
    files = get_validated_files(tables, layout)
    return holdings.pack_delivery_status(
        tables.donated_packs, layout.packs, files, tables.origins
    )


def audit_registry_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find key and referential integrity violations.

    Covers layers, origins, packs, donors, users and jurisdictions.
    """
    tables = Tables.of(spark, source)
    return integrity.audit_registry_links(
        tables.origins,
        tables.donated_packs,
        tables.jurisdictions,
        tables.auth_users,
        sheets.get_latest_donors(
            sheets.parse_current_donor_records(tables.csv_downloads)
        ),
        get_all_features(tables),
    )


def file_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of files redelivered under the same name."""
    return holdings.assign_file_versions(Tables.of(spark, source).origins)


def donor_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute archived content to donors and rank them by contribution."""
    tables = Tables.of(spark, source)
    donors = sheets.get_latest_donors(
        sheets.parse_current_donor_records(tables.csv_downloads)
    )
    return holdings.donor_contributions(tables.donated_packs, tables.origins, donors)


def registry_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly archive growth per country."""
    tables = Tables.of(spark, source)
    return holdings.registry_growth(tables.origins, tables.jurisdictions)


def learn_growth_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each country's monthly volume trend and forecast its storage needs for next year."""
    return holdings.forecast_growth(registry_growth(spark, source))


def learn_content_type(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the content type of holdout and unlabeled origins."""
    return models.train_content_type_model(Workspace.trial(spark, source))
