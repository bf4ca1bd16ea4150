"""Parse the CSV sheets in which each country's team records its donors and donated packs.

``downloads`` has one row per fetch of a file: ``download_id``, ``path``, ``fetched_at`` and the
full ``body``. Each path is fetched repeatedly, and a fetch can fail or return an empty body.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from packhouse.functions.csv_text import Field, parse_records
from packhouse.skew import (
    lead_measure,
    last_row_per_key,
    bloom_prefilter,
    apply_ordered_window,
    lag_measure,
)

PACK_SHEET_SUFFIX = "-donatedPack.csv"
PACK_FIELDS = (
    Field("pack_id", "bigint", "bad_pack_id", required=True),
    Field("donor_id", "bigint", "bad_donor_id"),
    Field("user_resp"),
    Field("accepted_date", "date", "bad_date"),
)
PACK_DETAIL_COLUMNS = ("donor_id", "user_resp", "accepted_date")

DONOR_SHEET_SUFFIX = "-donor.csv"
DONOR_FIELDS = (
    Field("donor_id", "bigint", "bad_donor_id", required=True),
    Field("scope_label"),
    Field("vat_id"),
    Field("legal_name"),
    Field("url"),
)

# When records share a key, the last one in this sort order is kept.
RECENCY_ORDER = ("fetched_at", "download_id", "record_no")


def filter_usable_downloads(downloads: DataFrame, suffix: str = "") -> DataFrame:
    """Return the downloads with a non-empty body whose path ends in ``suffix``."""
    return downloads.filter(col("path").endswith(suffix) & (col("body") != ""))


def get_latest_downloads(downloads: DataFrame, suffix: str = "") -> DataFrame:
    """Return the latest usable download of each path that ends in ``suffix``."""
    usable = filter_usable_downloads(downloads, suffix)
    latest_ids = _get_latest_download_ids(usable)
    # The Bloom filter drops the bodies of older downloads at scan time.
    return bloom_prefilter(usable, latest_ids, ["download_id"]).join(
        latest_ids, "download_id", "left_semi"
    )


def parse_pack_records(downloads: DataFrame) -> DataFrame:
    """Parse all pack sheets in ``downloads`` into typed records, each with a ``status``."""
    return parse_records(
        filter_usable_downloads(downloads, PACK_SHEET_SUFFIX), "body", PACK_FIELDS
    )


def parse_current_pack_records(downloads: DataFrame) -> DataFrame:
    """Parse the latest version of each pack sheet into typed records."""
    return parse_pack_records(get_latest_downloads(downloads, PACK_SHEET_SUFFIX))


def parse_current_donor_records(downloads: DataFrame) -> DataFrame:
    """Parse the latest version of each donor sheet into typed records."""
    return parse_records(
        get_latest_downloads(downloads, DONOR_SHEET_SUFFIX), "body", DONOR_FIELDS
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their location, raw text and rejection reason."""
    return records.filter("status != 'ok'").selectExpr(
        "download_id", "path", "record_no", "record", "status AS reason"
    )


def collect_pack_sheets(downloads: DataFrame) -> DataFrame:
    """Return the records of every version of every pack sheet, with provenance and parse status."""
    latest_ids = _get_latest_download_ids(
        filter_usable_downloads(downloads, PACK_SHEET_SUFFIX)
    )
    flagged = downloads.join(
        latest_ids.withColumn("is_current", lit(True)), "download_id", "left"
    )
    return parse_pack_records(flagged.fillna({"is_current": False})).select(
        "download_id",
        "record_no",
        "path",
        "fetched_at",
        "is_current",
        "status",
        "pack_id",
        *PACK_DETAIL_COLUMNS,
    )


def get_latest_packs(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each pack."""
    valid_records = records.filter("status = 'ok'").select(
        "pack_id", *PACK_DETAIL_COLUMNS, *RECENCY_ORDER
    )
    return last_row_per_key(valid_records, ["pack_id"], RECENCY_ORDER)


def get_latest_donors(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each donor, with the donor's count of valid records."""
    details = struct("scope_label", "vat_id", "legal_name", "url", "download_id")
    return (
        records.filter("status = 'ok'")
        .groupBy("donor_id")
        .agg(
            max_by(details, struct(*RECENCY_ORDER)).alias("latest"),
            count("*").alias("n_records"),
        )
        .select("donor_id", "latest.*", "n_records")
    )


def upsert_registry(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``current``; both have one row per key, and nothing is deleted.

    ``change`` records the outcome for each row: ``inserted``, ``updated``, ``unchanged``, or
    ``kept`` if the key is absent from ``incoming``.
    """
    values = struct(*[name for name in current.columns if name not in keys])
    return (
        current.select(*keys, values.alias("old"))
        .join(incoming.select(*keys, values.alias("new")), list(keys), "full")
        .selectExpr(
            *keys,
            "coalesce(new, old) AS merged",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'kept'
                    WHEN old <=> new THEN 'unchanged'
                    ELSE 'updated' END AS change""",
        )
        .select(*keys, "merged.*", "change")
    )


def diff_pack_sheet_versions(downloads: DataFrame) -> DataFrame:
    """Return the packs added, removed or changed between consecutive versions of each sheet."""
    versions = filter_usable_downloads(downloads, PACK_SHEET_SUFFIX).drop("body")
    version_pairs = (
        apply_ordered_window(
            versions,
            ["path"],
            ["fetched_at", "download_id"],
            previous_download_id=lag_measure("download_id"),
        )
        .filter("previous_download_id IS NOT NULL")
        .select("download_id", "previous_download_id")
    )
    snapshots = (
        parse_pack_records(downloads)
        .filter("status = 'ok'")
        .groupBy("download_id", "pack_id")
        .agg(max_by(struct(*PACK_DETAIL_COLUMNS), "record_no"))
    )
    before = snapshots.toDF("previous_download_id", "pack_id", "old").join(
        version_pairs, "previous_download_id"
    )
    after = snapshots.toDF("download_id", "pack_id", "new").join(
        version_pairs, "download_id"
    )
    join_keys = ["download_id", "pack_id", "previous_download_id"]
    return (
        before.join(after, join_keys, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            *[
                f"{side}.{name} AS {side}_{name}"
                for name in PACK_DETAIL_COLUMNS
                for side in ("old", "new")
            ],
        )
    )


def build_pack_responsibility_history(downloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``user_resp`` per pack: no gaps, last period open-ended."""
    states = (
        parse_pack_records(downloads)
        .filter("status = 'ok'")
        .groupBy("pack_id", col("fetched_at").alias("valid_from"))
        .agg(
            max_by(struct("user_resp"), struct("download_id", "record_no")).alias(
                "state"
            )
        )
    )
    window_args = (["pack_id"], ["valid_from"])
    changes = apply_ordered_window(
        states, *window_args, before=lag_measure("state")
    ).filter("NOT state <=> before")
    return apply_ordered_window(
        changes, *window_args, valid_to=lead_measure("valid_from")
    ).select("pack_id", "valid_from", "valid_to", "state.user_resp")


def _get_latest_download_ids(usable_downloads: DataFrame) -> DataFrame:
    latest = F.max(struct("fetched_at", "download_id"))
    return (
        usable_downloads.groupBy("path")
        .agg(latest["download_id"].alias("download_id"))
        .drop("path")
    )
