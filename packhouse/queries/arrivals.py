"""Queries on the event feeds. Streaming queries replay their table and return the final state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from packhouse.operators import arrivals
from packhouse.plans import models
from packhouse.plans.workspace import Workspace
from packhouse.sources.tables import Source, Tables
from packhouse.streaming import activity, intake, packs
from packhouse.streaming.feeds import Feed


def stream_register_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Run the streaming intake and return the newly registered origins."""
    workspace = _backfill(spark, source, intake.start_intake)
    return intake.read_streamed_origins(workspace).select(
        "fhash",
        "id",
        "event_id",
        "jurisd_osm_id",
        "pack_id",
        "ctype",
        "fmeta.fpath",
        "fname",
        "is_valid",
        "is_open",
    )


def stream_file_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each upload on arrival and return the validation results."""
    workspace = _backfill(spark, source, intake.start_file_verdicts)
    accepted = intake.get_accepted_uploads_table(workspace)
    rejected = intake.get_rejected_uploads_table(workspace)
    results = accepted.read().unionByName(rejected.read())
    return results.select("event_id", "username", "hash", "is_valid", "is_valid_err")


def stream_daily_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate upload counts and volumes by day and country."""
    return activity.get_daily_uploads_table(
        _backfill(spark, source, activity.start_daily_uploads)
    ).read()


def stream_delivery_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Group each user's uploads into delivery sessions."""
    return activity.get_deliveries_table(
        _backfill(spark, source, activity.start_deliveries)
    ).read()


def stream_current_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest upload for each path."""
    return activity.get_current_files_table(
        _backfill(spark, source, activity.start_current_files)
    ).read()


def stream_refresh_packs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pack table after applying every downloaded sheet."""
    workspace = _backfill(spark, source, packs.start_pack_refresh, "csv_downloads")
    pack_downloads = (
        packs.get_applied_records_table(workspace)
        .read()
        .select("pack_id", "download_id")
    )
    return workspace.donated_packs.read().join(pack_downloads, "pack_id", "left")


def approx_distinct_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of uploaded contents per day, per month and overall."""
    return arrivals.approx_distinct_contents(Tables.of(spark, source).upload_events)


def approx_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate upload size quantiles per extension."""
    return arrivals.approx_size_quantiles(Tables.of(spark, source).upload_events)


def approx_frequent_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequently uploaded contents, such as templates and licences."""
    return arrivals.frequent_contents(Tables.of(spark, source).upload_events)


def learn_size_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find uploads that appear truncated or oversized for their extension."""
    workspace = Workspace.trial(spark, source)
    return models.train_size_outlier_model(workspace, workspace.inputs.upload_events)


def _backfill(
    spark: SparkSession,
    source: Source,
    start: Callable[[Workspace, Feed], StreamingQuery],
    table: str = "upload_events",
) -> Workspace:
    workspace = Workspace.trial(spark, source)
    start(workspace, Feed.replaying(workspace.inputs, table)).awaitTermination()
    return workspace
