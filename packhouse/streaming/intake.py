"""Streaming intake: validate hashed file records as they arrive, and register new content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from packhouse import schemas
from packhouse.functions.names import join_path, build_store_name
from packhouse.operators import registry
from packhouse.operators.discovery import classify_files
from packhouse.operators.validation import apply_auth_and_hash_checks
from packhouse.plans.workspace import Workspace
from packhouse.rules import (
    DEFAULT_RULES,
    DEFAULT_STAGING_RULES,
    StagingRules,
    UploadRules,
)
from packhouse.runtime import run_concurrently
from packhouse.skew import lookup, first_row_per_key, bloom_prefilter
from packhouse.sources.versioned import VersionedTable
from packhouse.streaming.feeds import Feed

_FILE_RECORD_SCHEMA = """
    event_id bigint, username string, jurisdiction_osmid bigint, jurisdiction_label string,
    pack_id bigint, ctype string, fpath string, fname string, ext string, size bigint,
    modification timestamp, hash string, hashtype string
"""
_VALIDATION_RESULT_SCHEMA = (
    f"{_FILE_RECORD_SCHEMA}, is_valid boolean, is_valid_err string"
)
_PLANNED_COPY_SCHEMA = f"{_FILE_RECORD_SCHEMA}, source string, target string"

_DEDUP_ORDER = (*registry.DEDUP_ORDER, "event_id")


def validate_events(
    workspace: Workspace, events_df: DataFrame, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Validate events against the current accounts and packs, using the batch intake rules."""
    files_df = events_df.selectExpr(
        "* EXCEPT (username)",
        "lower(username) AS username",
        "jurisd_osm_id AS jurisdiction_osmid",
        "string(NULL) AS jurisdiction_label",
        "uploaded_at AS modification",
    ).withColumn("hashtype", lit(rules.hashtype("bin")))
    accounts_df = workspace.inputs.reloaded().auth_users
    return apply_auth_and_hash_checks(
        classify_files(files_df, rules), accounts_df, workspace.donated_packs.read()
    )


def get_accepted_uploads_table(workspace: Workspace) -> VersionedTable:
    """Return the table of valid records written by ``start_file_verdicts``."""
    return workspace.table("accepted_uploads", _VALIDATION_RESULT_SCHEMA)


def get_rejected_uploads_table(workspace: Workspace) -> VersionedTable:
    """Return the table of records rejected by ``start_file_verdicts``, with their errors."""
    return workspace.table("refused_uploads", _VALIDATION_RESULT_SCHEMA)


def start_file_verdicts(
    workspace: Workspace, feed: Feed, rules: UploadRules = DEFAULT_RULES
) -> StreamingQuery:
    """Validate each event once, and append it to the accepted or rejected uploads table."""

    def validate_and_route(events_df: DataFrame, batch: str) -> None:
        # Store the validation results first, so a replayed batch reuses the same results.
        validated_df = validate_events(workspace, events_df, rules)
        results_df = workspace.table(
            "upload_verdicts", _VALIDATION_RESULT_SCHEMA
        ).append(validated_df, batch)
        run_concurrently(
            workspace.spark,
            lambda: get_accepted_uploads_table(workspace).append(
                results_df.filter("is_valid"), batch
            ),
            lambda: get_rejected_uploads_table(workspace).append(
                results_df.filter("NOT is_valid"), batch
            ),
        )

    events_df = feed.read(workspace.spark, schemas.UPLOAD_EVENTS).dropDuplicates(
        ["event_id"]
    )
    return feed.start(workspace, "file_verdicts", events_df, validate_and_route)


def get_planned_copies_table(workspace: Workspace) -> VersionedTable:
    """Return the table mapping each store name that ``start_intake`` needs to its source event."""
    return workspace.table("planned_copies", _PLANNED_COPY_SCHEMA)


def start_intake(
    workspace: Workspace,
    feed: Feed,
    rules: UploadRules = DEFAULT_RULES,
    staging: StagingRules = DEFAULT_STAGING_RULES,
) -> StreamingQuery:
    """Register new, valid content exactly once, after recording it in ``planned_copies``.

    The registry serves as the deduplication state: redelivered events and late duplicates match an
    existing hash. Events carry no file content; a store repair executes the planned copies from
    the upload tree.
    """
    origins_table = workspace.origins
    copies_table = get_planned_copies_table(workspace)

    def filter_unregistered(files_df: DataFrame, hashes_df: DataFrame) -> DataFrame:
        # The registry is far larger than a batch, so prefilter it at scan time, before any shuffle.
        registered_df = bloom_prefilter(
            origins_table.read(), hashes_df.selectExpr("hash AS fhash"), ["fhash"]
        )
        return registry.filter_unregistered_files(files_df, registered_df)

    def register_batch(events_df: DataFrame, batch: str) -> None:
        version = origins_table.version()
        is_replay = copies_table.has_batch(batch)
        new_files_df = filter_unregistered(
            validate_events(workspace, events_df, rules), events_df
        )
        path_columns = {
            "source": join_path("fpath", "fname"),
            "target": build_store_name("hash", "ext"),
        }
        deduplicated_df = first_row_per_key(
            new_files_df.withColumns(path_columns), ["target"], _DEDUP_ORDER
        )
        copies_df = copies_table.append(deduplicated_df, batch)
        if is_replay:
            # Another job may have registered some of these files since the copies were planned.
            copies_df = filter_unregistered(
                copies_df.withColumn("is_valid", lit(True)), copies_df
            )
        new_origins_df = registry.build_new_origins(
            copies_df, origins_table.highest(), staging.database, _DEDUP_ORDER
        )
        origins_table.append(new_origins_df, batch, version)

    events_df = feed.read(workspace.spark, schemas.UPLOAD_EVENTS)
    return feed.start(workspace, "intake", events_df, register_batch)


def read_streamed_origins(workspace: Workspace) -> DataFrame:
    """Return the origins registered by ``start_intake``, each with its source ``event_id``."""
    events_df = (
        get_planned_copies_table(workspace)
        .read()
        .selectExpr("hash AS fhash", *_DEDUP_ORDER)
    )
    first_events_df = first_row_per_key(events_df, ["fhash"], _DEDUP_ORDER).select(
        "fhash", "event_id"
    )
    return lookup(workspace.origins.read(), first_events_df, "fhash", "inner")
