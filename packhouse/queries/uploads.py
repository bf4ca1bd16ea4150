"""Queries on the upload tree: delivery discovery, validation and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.operators import (
    checksums,
    discovery,
    pack_overlap,
    upload_checks,
    validation,
)
from packhouse.queries.common import (
    get_delivered_files,
    get_hashed_files,
    get_validated_files,
)
from packhouse.sources.tables import Source, Tables


def reconcile_users(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile home folders with user accounts, reporting which of the two is missing, if any."""
    tables = Tables.of(spark, source)
    return discovery.reconcile_users(tables.upload_entries, tables.auth_users)


def valid_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users who can deliver files."""
    tables = Tables.of(spark, source)
    return discovery.find_valid_users(tables.upload_entries, tables.auth_users)


def resolve_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the root folder that ingestion scans for each user's deliveries."""
    return discovery.resolve_roots(Tables.of(spark, source).upload_entries)


def discover_pack_folders(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Find the pack folders under known jurisdictions."""
    tables = Tables.of(spark, source)
    return discovery.find_pack_folders(
        tables.upload_entries, tables.jurisdictions, user
    )


def pack_folder_report(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Return the folders of registered packs with their donation details."""
    packs = discover_pack_folders(spark, source, user)
    return validation.build_pack_report(packs, Tables.of(spark, source).donated_packs)


def file_report_step1(
    spark: SparkSession,
    source: Source,
    user: str | None = None,
    is_valid: bool | None = None,
) -> DataFrame:
    """List every delivered file, numbered per user, with its extension validation result."""
    tables = Tables.of(spark, source)
    return validation.file_report_step1(
        tables.upload_entries, tables.jurisdictions, user, is_valid
    )


def file_report_step2(
    spark: SparkSession,
    source: Source,
    user: str | None = None,
    is_valid: bool | None = None,
) -> DataFrame:
    """Report which delivered files are valid for archiving and why the others are rejected."""
    tables = Tables.of(spark, source)
    return validation.file_report_step2(
        tables.upload_entries,
        tables.jurisdictions,
        tables.auth_users,
        tables.donated_packs,
        user,
        is_valid,
    )


def rejections_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Count each uploader's accepted and rejected files, by rejection reason."""
    return validation.count_rejections_by_user(
        get_validated_files(Tables.of(spark, source))
    )


def read_manifests(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lines of every checksum manifest in the upload tree."""
    return checksums.read_manifests(Tables.of(spark, source).upload_entries)


def plan_hash_folders(spark: SparkSession, source: Source) -> DataFrame:
    """List the folders that an ingestion run hashes, with their users."""
    return checksums.plan_hash_folders(get_delivered_files(Tables.of(spark, source)))


def hash_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the SHA-256 hash and size in bytes of every delivered file."""
    files = get_hashed_files(Tables.of(spark, source)).filter("NOT isdir")
    return files.select("fpath", "fname", "username", "pack_id", "hash", "n_bytes")


def verify_declared_hashes(spark: SparkSession, source: Source) -> DataFrame:
    """Verify each upload against the checksum declared in its manifest."""
    tables = Tables.of(spark, source)
    return checksums.verify_declared_hashes(
        get_hashed_files(tables), tables.upload_entries
    )


def stale_manifest_folders(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the delivery folders that need rehashing, so that a run can skip the rest."""
    tables = Tables.of(spark, source)
    return checksums.stale_manifest_folders(
        get_delivered_files(tables), tables.upload_entries
    )


def duplicate_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Find content delivered more than once and the storage saved by deduplicating it."""
    tables = Tables.of(spark, source)
    return upload_checks.find_duplicate_uploads(
        get_hashed_files(tables), tables.origins
    )


def unreached_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """List the files that ingestion skips, with the reason for each."""
    tables = Tables.of(spark, source)
    return upload_checks.unreached_uploads(tables.upload_entries, tables.jurisdictions)


def suggest_folder_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely jurisdiction for each misspelled upload folder."""
    tables = Tables.of(spark, source)
    return upload_checks.suggest_folder_labels(
        tables.upload_entries, tables.jurisdictions
    )


def uploads_since_registration(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each registered file's upload is unchanged, modified, moved or deleted."""
    tables = Tables.of(spark, source)
    return upload_checks.uploads_since_registration(
        tables.origins, tables.upload_entries
    )


def changed_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """List the files added, removed or modified since the previous listing, with new hashes."""
    tables = Tables.of(spark, source)
    return upload_checks.diff_upload_listings(
        tables.earlier_entries, tables.upload_entries
    )


def clearable_pack_folders(spark: SparkSession, source: Source) -> DataFrame:
    """Check which pack folders are safe to delete because all their files are archived intact."""
    tables = Tables.of(spark, source)
    packs = discovery.find_pack_folders(tables.upload_entries, tables.jurisdictions)
    return upload_checks.clearable_pack_folders(
        tables.upload_entries, packs, tables.origins, tables.store_files
    )


def check_file_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each file's signature (magic bytes) matches its extension."""
    tables = Tables.of(spark, source)
    return upload_checks.check_file_signatures(
        tables.upload_entries, tables.jurisdictions
    )


def csv_header_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delivered CSV files by header layout."""
    tables = Tables.of(spark, source)
    return upload_checks.csv_header_census(tables.upload_entries, tables.jurisdictions)


def folder_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the recursive file count and total bytes of every folder in the upload tree."""
    return upload_checks.folder_usage(Tables.of(spark, source).upload_entries)


def linked_pack_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group packs into connected components linked by shared content."""
    return pack_overlap.find_connected_pack_groups(
        get_hashed_files(Tables.of(spark, source))
    )


def similar_packs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of near-duplicate packs."""
    return pack_overlap.find_similar_packs(get_hashed_files(Tables.of(spark, source)))
