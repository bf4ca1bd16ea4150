"""Command-line interface. Run with ``python -m packhouse <command>`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from packhouse import queries
from packhouse.operators.store_checks import EMBARGO_PERIOD
from packhouse.plans import donations, intake, jurisdictions, models, staging, upkeep
from packhouse.plans.workspace import Workspace
from packhouse.rules import StagingRules
from packhouse.runtime import (
    CHECKPOINT_CLEANUP_CONF,
    create_local_session,
    scratch_scope,
)
from packhouse.sources.csv_files import collect_registry_csvs, export_origin_csv
from packhouse.sources.manifest_files import export_manifests
from packhouse.sources.tables import Tables
from packhouse.streaming import activity, packs
from packhouse.streaming import intake as streaming_intake
from packhouse.streaming.feeds import Feed

STREAMING_JOBS = {
    "intake": streaming_intake.start_intake,
    "verdicts": streaming_intake.start_file_verdicts,
    "daily-uploads": activity.start_daily_uploads,
    "deliveries": activity.start_deliveries,
    "current-files": activity.start_current_files,
    "packs": packs.start_pack_refresh,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the requested command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "list":
        for name, query in queries.catalog().items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
        return
    if spark is None:
        cluster_builder = SparkSession.builder.config(map=CHECKPOINT_CLEANUP_CONF)
        spark = create_local_session() if args.local else cluster_builder.getOrCreate()
    with scratch_scope():
        if args.command == "query":
            _run_query(spark, args)
        else:
            args.job(Workspace(Tables(spark, args.tables), args.archive), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = queries.catalog()[args.name]
    filters = {"user": args.user, "is_valid": args.valid, "countries": args.countries}
    filters = {name: value for name, value in filters.items() if value is not None}
    unsupported_filters = sorted(
        set(filters) - set(inspect.signature(query).parameters)
    )
    if unsupported_filters:
        raise SystemExit(
            f"{args.name} cannot be filtered by {', '.join(unsupported_filters)}"
        )
    tables = Tables(spark, args.tables)
    if args.archive:
        tables = Workspace(tables, args.archive).current()
    result_df = query(spark, tables, **filters)
    if args.order_by:
        result_df = result_df.orderBy(*map(asc_nulls_last, args.order_by))
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)


def _run_intake(workspace: Workspace, args: argparse.Namespace) -> None:
    """Refresh packs, hash and validate uploads, archive new content and register it."""
    archived, registered = _build_intake_job(workspace, args).run(
        _read_downloads(workspace, args)
    )
    archived.copies.groupBy("action").count().show()
    print(f"{registered.origins.count()} origins registered")
    if args.out:
        _export_registry(workspace, args)


def _register_uploads(workspace: Workspace, args: argparse.Namespace) -> None:
    """Register uploads from their manifests, without hashing or copying the files."""
    registered = _build_intake_job(workspace, args).register_by_manifest()
    print(f"{registered.origins.count()} origins registered")


def _rebuild_history(workspace: Workspace, args: argparse.Namespace) -> None:
    """Rebuild the history tables of pack sheet versions and responsibility periods."""
    downloads_df = _read_downloads(workspace, args)
    records_df = donations.rebuild_pack_sheets(workspace, downloads_df)
    periods_df = donations.rebuild_pack_responsibility(workspace, downloads_df)
    print(
        f"{records_df.count()} records, {periods_df.count()} periods of responsibility"
    )


def _train_models(workspace: Workspace, _: argparse.Namespace) -> None:
    """Train and save the content type and file size outlier models."""
    models.train_content_type_model(workspace)
    outliers_df = models.train_size_outlier_model(
        workspace, workspace.inputs.upload_events
    )
    outliers_df.groupBy("direction").count().show()


def _stage_parcels(workspace: Workspace, args: argparse.Namespace) -> None:
    """Unpack and load all pending parcel deliveries."""
    staged = staging.stage_parcel_layers(
        workspace, _read_upload_entries(workspace, args), view=args.parcels
    )
    staged.failures.groupBy("reason").count().show()
    if args.out:
        staged.rows.write.parquet(args.out)


def _load_descriptor_layers(workspace: Workspace, _: argparse.Namespace) -> None:
    """Load the layers declared in pack descriptors from the content store."""
    loaded = staging.load_described_layers(workspace, workspace.inputs.pack_descriptors)
    loaded.failures.groupBy("reason").count().show()


def _publish(workspace: Workspace, args: argparse.Namespace) -> None:
    """Publish all parcels and addresses as persistent views and rebuild the address register."""
    staging.publish_parcels(workspace, args.parcels)
    staging.publish_csv_deliveries(workspace, args.addresses)
    print(
        f"{staging.build_address_register(workspace).count()} addresses in the register"
    )


def _run_sql(workspace: Workspace, args: argparse.Namespace) -> None:
    """Query the published views."""
    workspace.publications.attach()
    workspace.spark.sql(args.statement).show(truncate=60)


def _repair_store(workspace: Workspace, args: argparse.Namespace) -> None:
    """Restore missing or corrupt files in the content store."""
    repairs_df = upkeep.repair_content_store(
        workspace, _read_upload_entries(workspace, args)
    )
    repairs_df.groupBy("problem", "source_kind").count().show()


def _release_embargoed(workspace: Workspace, args: argparse.Namespace) -> None:
    """Move content whose embargo has expired to the permanent repository."""
    now = datetime.now(timezone.utc)
    embargo = timedelta(days=args.embargo_days)
    upkeep.release_from_quarantine(workspace, now, embargo).groupBy(
        "decision"
    ).count().show()


def _export_registry(workspace: Workspace, args: argparse.Namespace) -> None:
    """Export the registry as CSV, overwriting the previous export in the output directory."""
    exported_df = export_origin_csv(workspace.origins.read(), args.out)
    print(f"{exported_df.count()} origins exported to {args.out}")


def _write_manifests(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write the checksum manifests from the latest intake to files."""
    skipped_df = export_manifests(workspace.manifests.read(), args.out)
    print(f"{skipped_df.count()} manifests have paths that cannot be written")


def _load_jurisdictions(workspace: Workspace, args: argparse.Namespace) -> None:
    """Load countries and their downloaded subdivisions into the jurisdiction hierarchy."""
    jurisdictions.load_countries(
        workspace, args.country_list or workspace.inputs.countries
    )
    loaded_df = jurisdictions.load_subdivision_files(
        workspace, _read_downloads(workspace, args)
    )
    print(f"{loaded_df.filter('is_new').count()} subdivisions added")


def _prepare_trial(workspace: Workspace, args: argparse.Namespace) -> None:
    """Snapshot the hierarchy into a sandbox table that can be corrected before a trial load."""
    jurisdictions.snapshot_jurisdictions(workspace)
    if args.correct:
        sources = workspace.inputs.kb_statements, workspace.inputs.countries
        jurisdictions.correct_sandbox_table(workspace, *sources).groupBy(
            "state"
        ).count().show()


def _trial_load_statements(workspace: Workspace, args: argparse.Namespace) -> None:
    """Derive subdivisions from knowledge base statements and load them into the sandbox table."""
    if not args.keep_copy:
        jurisdictions.snapshot_jurisdictions(workspace)
    sources = workspace.inputs.kb_statements, workspace.inputs.countries
    loaded_df = jurisdictions.load_into_sandbox_table(
        workspace, *sources, args.countries
    )
    print(f"{loaded_df.filter('is_new').count()} subdivisions added to the trial copy")


def _stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    feed = Feed(args.feed, args.files_per_batch, args.interval)
    STREAMING_JOBS[args.stream](workspace, feed).awaitTermination()


def _build_intake_job(workspace: Workspace, args: argparse.Namespace) -> intake.Intake:
    staging_rules = StagingRules(load_parcels=args.load_parcels)
    return intake.Intake(
        workspace,
        _read_upload_entries(workspace, args, args.user),
        args.user,
        staging=staging_rules,
    )


def _read_upload_entries(
    workspace: Workspace, args: argparse.Namespace, user: str | None = None
) -> DataFrame:
    if args.uploads:
        return intake.list_uploads(workspace, args.uploads, user=user)
    return workspace.inputs.upload_entries


def _read_downloads(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    if args.sheets:
        return collect_registry_csvs(workspace.spark, args.sheets)
    return workspace.inputs.csv_downloads


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="packhouse")
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    tables, uploads, sheets, scope, view = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    view.add_argument(
        "--parcels", default=staging.PARCELS_VIEW, help="the name of the parcel view"
    )
    tables.add_argument("--tables", required=True, help="the folder of input tables")
    uploads.add_argument(
        "--uploads", help="a real upload tree, in place of upload_entries"
    )
    sheets.add_argument(
        "--sheets", help="a folder of CSV files, in place of csv_downloads"
    )
    scope.add_argument("--user", help="take only this user's uploads")
    scope.add_argument(
        "--load-parcels", action="store_true", help="also plan parcel load steps"
    )

    query_parser = subparsers.add_parser(
        "query", parents=[tables], help="Run a query; nothing is changed."
    )
    query_parser.add_argument("name", choices=queries.catalog(), metavar="NAME")
    query_parser.add_argument(
        "--archive", help="see the tables as this archive's jobs have left them"
    )
    query_parser.add_argument("--order-by", nargs="+", metavar="COLUMN")
    query_parser.add_argument("--user")
    query_parser.add_argument("--valid", action=argparse.BooleanOptionalAction)
    query_parser.add_argument("--countries", nargs="+")
    query_parser.add_argument(
        "--out", help="a new folder for the whole result, as Parquet"
    )

    def add_job(
        name: str, job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, parents=[tables, *parents], help=job.__doc__
        )
        job_parser.add_argument(
            "--archive", required=True, help="the folder that jobs write to"
        )
        job_parser.set_defaults(job=job)
        return job_parser

    intake_parser = add_job("intake", _run_intake, uploads, sheets, scope)
    intake_parser.add_argument(
        "--export", dest="out", metavar="FOLDER", help="then replace the CSV export"
    )
    add_job("register", _register_uploads, uploads, scope)
    add_job("history", _rebuild_history, sheets)
    add_job("learn", _train_models)
    add_job("stage", _stage_parcels, uploads, view).add_argument(
        "--out", help="a new folder for parcels"
    )
    add_job("load-described", _load_descriptor_layers)
    add_job("publish", _publish, view).add_argument(
        "--addresses", default=staging.ADDRESSES_VIEW
    )
    add_job("sql", _run_sql).add_argument("statement")
    add_job("repair", _repair_store, uploads)
    add_job("release", _release_embargoed).add_argument(
        "--embargo-days", type=int, default=EMBARGO_PERIOD.days
    )
    add_job("export", _export_registry).add_argument("--out", required=True)
    add_job("manifests", _write_manifests).add_argument("--out", required=True)
    add_job("jurisdictions", _load_jurisdictions, sheets).add_argument(
        "--country-list", metavar="CSV"
    )
    prepare_parser = add_job("prepare-trial", _prepare_trial)
    prepare_parser.add_argument(
        "--correct", action="store_true", help="add countries and update names"
    )
    trial_parser = add_job("try-statements", _trial_load_statements)
    trial_parser.add_argument("--countries", nargs="+")
    trial_parser.add_argument(
        "--keep-copy", action="store_true", help="load the trial copy as it stands"
    )
    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument("stream", choices=STREAMING_JOBS)
    stream_parser.add_argument("--feed", required=True)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser
