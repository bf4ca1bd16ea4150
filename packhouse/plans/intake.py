"""Intake pipeline: hash and validate uploads, archive new content, and register it exactly once.

Content is copied first, then registered, then planned for staging. Each step derives its pending
work from the existing state, so an interrupted run can be resumed by rerunning it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct

from packhouse.functions.names import build_store_name
from packhouse.operators import checksums, discovery, registry, validation
from packhouse.plans import donations
from packhouse.plans.staging import record_staging_steps
from packhouse.plans.workspace import Workspace
from packhouse.rules import (
    DEFAULT_RULES,
    DEFAULT_STAGING_RULES,
    StagingRules,
    UploadRules,
)
from packhouse.runtime import run_concurrently, materialize, materialize_and_count
from packhouse.sources.content import attach_bytes
from packhouse.sources.csv_files import export_origin_csv
from packhouse.sources.store import ContentStore
from packhouse.sources.tree import scan_tree

log = logging.getLogger(__name__)


class ArchiveResult(NamedTuple):
    """Result of archiving new content.

    ``files`` holds the first source file of each successful copy. ``copies`` has one row per
    required copy, with ``target``, ``hash``, ``size``, ``n_sources`` and an ``action``:
    ``written``, ``rewritten``, ``kept``, or the failure reason.
    """

    files: DataFrame
    copies: DataFrame


class RegistrationResult(NamedTuple):
    """The ``origins`` and staging ``steps`` added by a run, and the resulting open origin counts."""

    origins: DataFrame
    steps: DataFrame
    n_open_valid: int
    n_open_invalid: int


def list_uploads(
    workspace: Workspace,
    root: str,
    rules: UploadRules = DEFAULT_RULES,
    user: str | None = None,
) -> DataFrame:
    """List the directory tree at ``root``, mapped to ``rules.base``, or only ``user``'s home in it.

    The result can be passed as any ``entries`` argument; files are then read in place. A full
    listing is persisted to the ``upload_listing`` table.
    """
    if user is not None:
        return scan_tree(workspace.spark, root, rules.base, only_in=user.lower())
    return workspace.upload_listing.replace(
        scan_tree(workspace.spark, root, rules.base)
    )


@dataclass(frozen=True)
class Intake:
    """Intake job for the uploads in ``entries``, optionally restricted to ``user``."""

    workspace: Workspace
    entries: DataFrame
    user: str | None = None
    rules: UploadRules = DEFAULT_RULES
    staging: StagingRules = DEFAULT_STAGING_RULES

    def run(self, downloads: DataFrame) -> tuple[ArchiveResult, RegistrationResult]:
        """Refresh packs and donors from the downloaded sheets and run all intake steps."""
        hashed_files, _, _ = run_concurrently(
            self.workspace.spark,
            self.hash_uploads,
            lambda: donations.refresh_packs(self.workspace, downloads),
            lambda: donations.load_donors(self.workspace, downloads),
        )
        archive_result = self.archive(hashed_files, self.workspace.store)
        return archive_result, self.register(archive_result.files)

    def run_and_export(self, downloads: DataFrame, output_dir: str) -> DataFrame:
        """Call ``run``, overwrite the registry's CSV export in ``output_dir`` and read it back."""
        self.run(downloads)
        return export_origin_csv(self.workspace.origins.read(), output_dir)

    def hash_uploads(self) -> DataFrame:
        """Hash every delivered file and materialize the result for downstream steps."""
        jurisdictions = self.workspace.jurisdictions.read()
        return materialize(
            checksums.hash_deliveries(
                self.entries, jurisdictions, self.user, self.rules
            )
        )

    def write_manifests(self, hashed_files: DataFrame) -> DataFrame:
        """Regenerate the hashed folders' manifests, which are stored separately from uploads."""
        parts = checksums.build_manifest_parts(hashed_files, self.rules)
        table = self.workspace.manifests
        return table.replace(parts) if self.user is None else table.upsert(parts)

    def archive(self, hashed_files: DataFrame, store: ContentStore) -> ArchiveResult:
        """Write the manifests and copy valid, unregistered content to ``store``."""
        workspace = self.workspace
        validated = validation.validate_hashed_files(
            hashed_files,
            workspace.inputs.auth_users,
            workspace.donated_packs.read(),
            self.rules,
        )
        new_files = registry.filter_unregistered_files(
            validated, workspace.origins.read()
        )
        archive_result, _ = run_concurrently(
            workspace.spark,
            lambda: _copy_to_store(new_files, self.entries, store),
            lambda: self.write_manifests(hashed_files),
        )
        return archive_result

    def register(self, files: DataFrame) -> RegistrationResult:
        """Register new content from valid files, then plan staging for origins that lack it."""
        origins = self.workspace.origins
        version = origins.version()
        new_files = registry.filter_unregistered_files(files, origins.read())
        new_origins = registry.build_new_origins(
            new_files, origins.highest(), self.staging.database
        )
        appended = origins.append(new_origins, after=version)
        steps, counts = run_concurrently(
            self.workspace.spark,
            lambda: record_staging_steps(self.workspace, self.staging),
            registry.origin_summary(origins.read()).first,
        )
        log.info("%d origins are open and valid, %d open and defective", *counts)
        return RegistrationResult(appended, steps, *counts)

    def register_by_manifest(self) -> RegistrationResult:
        """Register files that are valid per the uploaded manifests, reading only the manifests."""
        workspace = self.workspace
        user = self.user
        rules = self.rules
        entries = discovery.filter_user_entries(self.entries, user, rules)
        files = validation.validate_files(
            discovery.list_delivered_files(
                entries, workspace.jurisdictions.read(), user, rules
            ),
            checksums.read_manifests(entries, rules),
            workspace.inputs.auth_users,
            workspace.donated_packs.read(),
        )
        return self.register(files)


def _copy_to_store(
    new_files: DataFrame, entries: DataFrame, store: ContentStore
) -> ArchiveResult:
    first_file = min_by(struct(*new_files.columns), struct(*registry.DEDUP_ORDER))
    targets = materialize(
        new_files.groupBy(build_store_name("hash", "ext").alias("target"), "hash").agg(
            first_file.alias("file"), count("*").alias("n_sources")
        )
    )
    existing, _ = materialize_and_count(
        store.inspect(targets.selectExpr("target AS name"))
    )
    copy_plan = targets.join(
        existing.selectExpr("name AS target", "struct(hash) AS held"), "target", "left"
    )
    to_copy = copy_plan.filter("NOT held.hash <=> hash").selectExpr(
        "target", "hash", "file.fpath AS parent", "file.fname AS name"
    )
    failures = store.put(attach_bytes(to_copy, entries, ["parent", "name"]))
    copy_results = copy_plan.join(failures, "target", "left")
    copies = copy_results.selectExpr(
        "target",
        "hash",
        """CASE WHEN failure IS NOT NULL THEN failure
                WHEN held IS NULL THEN 'written'
                WHEN held.hash = hash THEN 'kept'
                ELSE 'rewritten' END AS action""",
        "if(failure IS NULL, file.n_bytes, NULL) AS size",
        "n_sources",
    )
    return ArchiveResult(
        copy_results.filter("failure IS NULL").select("file.*"), copies
    )
