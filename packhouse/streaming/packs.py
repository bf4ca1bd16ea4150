"""Apply pack sheets as they are downloaded, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from packhouse import schemas
from packhouse.operators import sheets
from packhouse.plans.workspace import Workspace
from packhouse.runtime import run_concurrently, materialize
from packhouse.sources.versioned import VersionedTable
from packhouse.streaming.feeds import Feed


def get_applied_records_table(workspace: Workspace) -> VersionedTable:
    """Return the table of each pack's latest sheet record, with its download and record number."""
    schema = f"{schemas.DONATED_PACKS}, fetched_at timestamp, download_id bigint, record_no bigint"
    return workspace.table("applied_pack_records", schema, keys=["pack_id"])


def get_rejected_records_table(workspace: Workspace) -> VersionedTable:
    """Return the table of malformed records from all received sheets, with rejection reasons."""
    schema = "download_id bigint, path string, record_no bigint, record string, reason string"
    return workspace.table(
        "rejected_streamed_records", schema, keys=["download_id", "record_no"]
    )


def start_pack_refresh(workspace: Workspace, feed: Feed) -> StreamingQuery:
    """Upsert the latest valid record seen for each pack into the pack table."""
    applied_table = get_applied_records_table(workspace)
    rejected_table = get_rejected_records_table(workspace)

    def upsert_packs(downloads_df: DataFrame, batch: str) -> None:
        records_df = materialize(sheets.parse_pack_records(downloads_df))
        recency = struct(*sheets.RECENCY_ORDER)
        applied_recency_df = applied_table.read().select(
            "pack_id", recency.alias("held")
        )
        candidates_df = sheets.get_latest_packs(records_df).join(
            applied_recency_df, "pack_id", "left"
        )
        updates_df = candidates_df.filter(isnull("held") | (recency > col("held")))
        run_concurrently(
            workspace.spark,
            lambda: workspace.donated_packs.upsert(
                applied_table.upsert(updates_df, batch), batch
            ),
            lambda: rejected_table.upsert(
                sheets.get_malformed_records(records_df), batch
            ),
        )

    downloads_df = feed.read(workspace.spark, schemas.CSV_DOWNLOADS)
    return feed.start(workspace, "pack_refresh", downloads_df, upsert_packs)
