"""Refresh the donor and pack tables from the downloaded sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from packhouse.operators import sheets
from packhouse.plans.workspace import Workspace
from packhouse.runtime import run_concurrently, materialize


def refresh_packs(workspace: Workspace, downloads: DataFrame) -> DataFrame:
    """Upsert the current pack sheets into the pack table; return it with each row's ``change``.

    Malformed records are written to the ``rejected_pack_records`` table.
    """
    records = materialize(sheets.parse_current_pack_records(downloads))
    packs_table = workspace.donated_packs
    merged = sheets.upsert_registry(
        packs_table.read(), sheets.get_latest_packs(records), ["pack_id"]
    )
    run_concurrently(
        workspace.spark,
        lambda: packs_table.replace(merged),
        lambda: workspace.table("rejected_pack_records").replace(
            sheets.get_malformed_records(records)
        ),
    )
    return merged


def load_donors(workspace: Workspace, downloads: DataFrame) -> DataFrame:
    """Rebuild the ``donors`` table from the current donor sheets and return it.

    Malformed records are written to the ``rejected_donor_records`` table.
    """
    records = materialize(sheets.parse_current_donor_records(downloads))
    donors, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.table("donors").replace(sheets.get_latest_donors(records)),
        lambda: workspace.table("rejected_donor_records").replace(
            sheets.get_malformed_records(records)
        ),
    )
    return donors


def rebuild_pack_sheets(workspace: Workspace, downloads: DataFrame) -> DataFrame:
    """Rebuild the ``pack_sheets`` table from all versions of all pack sheets and return it."""
    return workspace.table("pack_sheets").replace(sheets.collect_pack_sheets(downloads))


def rebuild_pack_responsibility(
    workspace: Workspace, downloads: DataFrame
) -> DataFrame:
    """Rebuild and return ``pack_responsibility``, the history of each pack's responsible user."""
    history = sheets.build_pack_responsibility_history(downloads)
    return workspace.table("pack_responsibility").replace(history)
