"""Upload activity tables, updated incrementally with each micro-batch.

Each job deduplicates redelivered events and writes only what a batch changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from packhouse import schemas
from packhouse.functions.times import add_duration, time_bucket, utc_day
from packhouse.operators.holdings import with_country
from packhouse.plans.workspace import Workspace
from packhouse.runtime import ScratchTable
from packhouse.skew import lookup, bloom_prefilter
from packhouse.sources.versioned import VersionedTable
from packhouse.streaming.feeds import Feed

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

_SLOT_KEY = ["username", "slot"]
_DAILY_COUNT_COLUMNS = ("n_uploads", "n_bytes", "n_unhashed", "n_late")


def get_daily_uploads_table(workspace: Workspace) -> VersionedTable:
    """Return the table of upload, byte, unhashed and late counts per UTC day and country."""
    counts_ddl = ", ".join(f"{name} bigint" for name in _DAILY_COUNT_COLUMNS)
    return workspace.table(
        "daily_uploads", f"day date, jurisd_base_id bigint, {counts_ddl}"
    )


def start_daily_uploads(workspace: Workspace, feed: Feed) -> StreamingQuery:
    """Aggregate each batch into ``daily_uploads``, counting late events on their upload day.

    The table has one row per day and country regardless of event volume, so it is overwritten.
    """
    totals_table = get_daily_uploads_table(workspace)

    def update_totals(events_df: DataFrame, batch: str) -> None:
        counts_df = events_df.groupBy(
            utc_day("uploaded_at").alias("day"), "jurisd_osm_id"
        ).agg(
            expr("count(*) AS n_uploads"),
            expr("coalesce(sum(size), 0) AS n_bytes"),
            expr("count_if(is_unhashed) AS n_unhashed"),
            count_if(
                col("received_at") > add_duration("uploaded_at", LATENESS_THRESHOLD)
            ).alias("n_late"),
        )
        delta_df = with_country(counts_df, workspace.jurisdictions.read()).drop(
            "jurisd_osm_id"
        )
        totals_df = (
            totals_table.read()
            .unionByName(delta_df)
            .groupBy("day", "jurisd_base_id")
            .agg(*[F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS])
        )
        totals_table.replace(totals_df, batch)

    columns = (
        "uploaded_at",
        "received_at",
        "jurisd_osm_id",
        "size",
        "hash IS NULL AS is_unhashed",
    )
    events_df = _read_deduplicated_events(workspace, feed, *columns)
    return feed.start(workspace, "daily_uploads", events_df, update_totals)


def get_current_files_table(workspace: Workspace) -> VersionedTable:
    """Return the table of each path's latest upload, first upload time and upload count."""
    schema = """
        fpath string, fname string, event_id bigint, uploaded_at timestamp, size bigint,
        hash string, first_uploaded_at timestamp, n_uploads bigint
    """
    return workspace.table("current_files", schema, keys=["fpath", "fname"])


def start_current_files(workspace: Workspace, feed: Feed) -> StreamingQuery:
    """Upsert the paths updated by each batch into ``current_files``."""
    inventory_df = (
        _read_deduplicated_events(
            workspace, feed, "fpath", "fname", "uploaded_at", "size", "hash"
        )
        .groupBy("fpath", "fname")
        .agg(
            expr("max(struct(uploaded_at, event_id, size, hash)) AS latest"),
            expr("min(uploaded_at) AS first_uploaded_at"),
            expr("count(*) AS n_uploads"),
        )
        .select("*", "latest.*")
    )
    return feed.start(
        workspace,
        "current_files",
        inventory_df,
        get_current_files_table(workspace).upsert,
    )


def get_deliveries_table(workspace: Workspace) -> VersionedTable:
    """Return the table of deliveries: per-user upload sessions separated by inactivity gaps."""
    schema = """
        username string, started_at timestamp, ended_at timestamp,
        n_uploads bigint, n_packs bigint, n_bytes bigint
    """
    return workspace.table("deliveries", schema, keys=["username", "started_at"])


def start_deliveries(
    workspace: Workspace, feed: Feed, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize events into ``deliveries`` regardless of arrival order.

    A user's events within one time slot of length ``gap`` always belong to the same session, so
    the stream only aggregates per user, slot and pack. Sessions in or adjacent to a changed slot
    are rebuilt from those aggregates, which means a late event can merge two sessions.
    ``gap`` must not change after the first run.
    """
    schema = """
        username string, slot bigint, pack_id bigint,
        started_at timestamp, ended_at timestamp, n_uploads bigint, n_bytes bigint
    """
    slots_table = workspace.table("upload_slots", schema, keys=[*_SLOT_KEY, "pack_id"])
    deliveries_table = get_deliveries_table(workspace)

    def rebuild_sessions(updates_df: DataFrame, batch: str) -> None:
        changed_keys_df = (
            slots_table.upsert(updates_df, batch).select(*_SLOT_KEY).distinct()
        )
        sessions_df = deliveries_table.read(
            lambda df: bloom_prefilter(df, changed_keys_df, ["username"])
        )
        nearby_df = _explode_by_slot(sessions_df, gap, margin=1).join(
            changed_keys_df, _SLOT_KEY, "left_semi"
        )
        affected_df = ScratchTable(nearby_df.drop("slot").distinct()).rows
        rebuild_keys_df = changed_keys_df.union(
            _explode_by_slot(affected_df, gap).select(*_SLOT_KEY)
        ).distinct()
        slots_df = slots_table.read(
            lambda df: bloom_prefilter(df, rebuild_keys_df, _SLOT_KEY)
        )
        rebuilt_df = sessionize_slots(
            lookup(slots_df, rebuild_keys_df, _SLOT_KEY, "left_semi"), gap
        )
        deliveries_table.upsert(rebuilt_df, batch, removed=affected_df)

    slot_totals_df = (
        _read_deduplicated_events(
            workspace,
            feed,
            "lower(username) AS username",
            "uploaded_at",
            "pack_id",
            "size",
        )
        .groupBy("username", time_bucket("uploaded_at", gap).alias("slot"), "pack_id")
        .agg(
            expr("min(uploaded_at) AS started_at"),
            expr("max(uploaded_at) AS ended_at"),
            expr("count(*) AS n_uploads"),
            expr("coalesce(sum(size), 0) AS n_bytes"),
        )
    )
    return feed.start(workspace, "deliveries", slot_totals_df, rebuild_sessions)


def sessionize_slots(slots_df: DataFrame, gap: timedelta) -> DataFrame:
    """Build upload sessions from aggregates per user, slot and pack.

    Each window partition has one row per slot, so its size is bounded by the time range rather
    than by the user's upload volume.
    """
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    user_window = Window.partitionBy("username").orderBy("slot")
    is_new_session = col("started_at") > add_duration(
        lag("ended_at").over(user_window), gap
    )
    session_ids_df = (
        slots_df.groupBy("username", "slot")
        .agg(*time_bounds)
        .withColumn("follows_a_pause", is_new_session)
        .select(
            "username",
            "slot",
            count_if("follows_a_pause").over(user_window).alias("delivery"),
        )
    )
    return (
        lookup(slots_df, session_ids_df, ["username", "slot"], "inner")
        .groupBy("username", "delivery")
        .agg(
            *time_bounds,
            F.sum("n_uploads").alias("n_uploads"),
            count_distinct("pack_id").alias("n_packs"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .drop("delivery")
    )


def _explode_by_slot(
    sessions_df: DataFrame, gap: timedelta, margin: int = 0
) -> DataFrame:
    """Explode each session into one row per slot it spans, plus ``margin`` slots at each end."""
    first_slot = time_bucket("started_at", gap) - margin
    last_slot = time_bucket("ended_at", gap) + margin
    return sessions_df.select(
        "username",
        "started_at",
        "ended_at",
        explode(sequence(first_slot, last_slot)).alias("slot"),
    )


def _read_deduplicated_events(
    workspace: Workspace, feed: Feed, *columns: str
) -> DataFrame:
    events_df = feed.read(workspace.spark, schemas.UPLOAD_EVENTS)
    return events_df.selectExpr("event_id", *columns).dropDuplicates(["event_id"])
