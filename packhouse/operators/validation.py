"""Validate delivered files for archiving and build validation reports for uploaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from packhouse.operators.checksums import attach_hashes, is_hashable, read_manifests
from packhouse.operators.discovery import list_delivered_files, filter_user_entries
from packhouse.rules import (
    DEFAULT_RULES,
    NOT_AUTHORIZED_ERROR,
    MISSING_HASH_ERROR,
    UNKNOWN_EXTENSION_ERROR,
    UploadRules,
)
from packhouse.skew import lookup, apply_ordered_window, position

_REPORT_BASE_COLUMNS = (
    "fpath",
    "fname",
    "username",
    "jurisdiction_osmid",
    "pack_id",
    "ctype",
)


def authorize_files(
    files: DataFrame, accounts: DataFrame, donated_packs: DataFrame | None
) -> DataFrame:
    """Add ``is_authorized``: the uploader has an account and is responsible for the pack.

    If ``donated_packs`` is None, only the account is checked.
    """
    permissions = accounts.select("username")
    if donated_packs is not None:
        responsible_users = donated_packs.selectExpr("user_resp AS username", "pack_id")
        permissions = responsible_users.join(permissions, "username", "left_semi")
    grants = permissions.withColumn("is_authorized", lit(True))
    return lookup(files, grants, permissions.columns).fillna({"is_authorized": False})


def apply_auth_and_hash_checks(
    files: DataFrame, accounts: DataFrame, donated_packs: DataFrame | None
) -> DataFrame:
    """Combine each file's extension validation result with authorization and hash checks.

    Unauthorized uploads have their hash set to null and get no additional missing-hash error.
    """
    is_authorized = col("is_authorized")
    rejection_reason = when(~is_authorized, NOT_AUTHORIZED_ERROR).when(
        isnull("hash"), MISSING_HASH_ERROR
    )
    is_valid = col("is_valid") & is_authorized & isnotnull("hash")
    return authorize_files(files, accounts, donated_packs).withColumns(
        {
            "is_valid": is_valid,
            "is_valid_err": when(
                ~is_valid, concat_ws("", "is_valid_err", rejection_reason)
            ),
            "hash": when(is_authorized, col("hash")),
            "hashtype": when(is_authorized & isnotnull("hash"), col("hashtype")),
        }
    )


def validate_hashed_files(
    hashed_files: DataFrame,
    accounts: DataFrame,
    donated_packs: DataFrame | None,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate ``hash_deliveries`` output as if against new manifests, which omit hidden files."""
    manifest_cols = {
        "hash": when(is_hashable(), col("hash")),
        "hashtype": lit(rules.hashtype("bin")),
    }
    return apply_auth_and_hash_checks(
        hashed_files.withColumns(manifest_cols), accounts, donated_packs
    )


def validate_files(
    files: DataFrame,
    manifest: DataFrame,
    accounts: DataFrame,
    donated_packs: DataFrame | None,
) -> DataFrame:
    """Fully validate ``list_delivered_files`` output, using the hashes in ``manifest``."""
    return apply_auth_and_hash_checks(
        attach_hashes(files, manifest), accounts, donated_packs
    )


def assign_file_ids(files: DataFrame) -> DataFrame:
    """Add ``fid``, a 1-based row number per user, ordered by pack, content type and name."""
    order_by = ["pack_id", "ctype", "fname", "fpath"]
    return apply_ordered_window(files, ["username"], order_by, fid=position())


def file_report_step1(
    entries: DataFrame,
    jurisdictions: DataFrame,
    user: str | None = None,
    is_valid: bool | None = None,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Report extension validation per delivered file, optionally filtered by user or result."""
    detail_cols = ("isdir", "size", "ext", "is_valid", "is_valid_err")
    files = list_delivered_files(entries, jurisdictions, user, rules)
    return _build_file_report(
        assign_file_ids(files.select(*_REPORT_BASE_COLUMNS, *detail_cols)),
        detail_cols,
        is_valid,
    )


def file_report_step2(
    entries: DataFrame,
    jurisdictions: DataFrame,
    accounts: DataFrame,
    donated_packs: DataFrame | None,
    user: str | None = None,
    is_valid: bool | None = None,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Report full validation per delivered file, optionally filtered by user or result."""
    files = file_report_step1(entries, jurisdictions, user, rules=rules)
    manifest = read_manifests(filter_user_entries(entries, user, rules), rules)
    validated = validate_files(files, manifest, accounts, donated_packs)
    return _build_file_report(
        validated, ("is_valid", "hash", "hashtype", "is_valid_err"), is_valid
    )


def build_pack_report(packs: DataFrame, donated_packs: DataFrame) -> DataFrame:
    """Return the folders of registered packs, joined with their donation details."""
    return packs.join(donated_packs, "pack_id").select(
        *packs.columns, "donor_id", "user_resp", "accepted_date"
    )


def count_rejections_by_user(files: DataFrame) -> DataFrame:
    """Count each uploader's valid files and rejections by reason in ``validate_files`` output."""
    rejection_reasons = {
        "n_extension": UNKNOWN_EXTENSION_ERROR,
        "n_unauthorized": NOT_AUTHORIZED_ERROR,
        "n_no_hash": MISSING_HASH_ERROR,
    }
    errors = col("is_valid_err")
    return (
        files.groupBy("username")
        .agg(
            count_distinct("pack_id").alias("n_packs"),
            count("*").alias("n_files"),
            count_if("is_valid").alias("n_valid"),
            *[
                count_if(errors.contains(message)).alias(name)
                for name, message in rejection_reasons.items()
            ],
            expr("sum(if(is_valid OR isdir, 0, size)) AS refused_bytes"),
        )
        .selectExpr("*", "n_valid / n_files AS valid_share")
    )


def _build_file_report(
    files: DataFrame, detail_cols: tuple[str, ...], is_valid: bool | None
) -> DataFrame:
    # File ids are assigned before filtering, so they are stable across filtered reports.
    report = files.select(*_REPORT_BASE_COLUMNS, "fid", *detail_cols)
    return report if is_valid is None else report.filter(col("is_valid") == is_valid)
