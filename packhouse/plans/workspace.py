"""Persistent job state, stored under a single root directory on shared storage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from packhouse import schemas
from packhouse.operators.registry import get_expected_copies
from packhouse.runtime import new_scratch_path
from packhouse.sources.publications import ViewCatalog
from packhouse.sources.store import ContentStore
from packhouse.sources.tables import Source, Tables
from packhouse.sources.versioned import VersionedTable

_SEEDED_TABLES = (
    "origins",
    "donated_packs",
    "jurisdictions",
    "staging_steps",
    "staged_features",
    "loaded_features",
)


@dataclass
class Workspace:
    """An archive whose initial state comes from ``inputs``, with changes written under ``root``.

    The inputs are read-only. If the registry, packs, hierarchy or store is missing from them,
    it starts out empty.
    """

    inputs: Tables
    root: str

    @classmethod
    def trial(cls, spark: SparkSession, source: Source) -> Workspace:
        """Create a workspace in a new scratch directory, for dry runs against ``source``."""
        return cls(Tables.of(spark, source), new_scratch_path(spark, "workspace"))

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def current(self) -> Tables:
        """Return the input tables with all job changes applied, for querying the live archive."""
        overrides = {name: getattr(self, name).read for name in _SEEDED_TABLES}
        overrides["store_files"] = self.store.files
        if self.upload_listing.live_folders():
            overrides["upload_entries"] = self.upload_listing.read
        return replace(self.inputs, substitutes=overrides)

    def copies_of(self, origins: DataFrame) -> DataFrame:
        """Return the store files needed for ``origins``. The result may include other files."""
        return self.store.files(needed=get_expected_copies(origins))

    def folder(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
        initial: DataFrame | None = None,
    ) -> VersionedTable:
        """Return a versioned table for job output, such as a report or rejected records."""
        return VersionedTable(
            self.spark, self.folder(f"tables/{name}"), schema, initial, keys
        )

    @cached_property
    def origins(self) -> VersionedTable:
        initial = self.inputs.if_present("origins")
        path = self.folder("tables/origins")
        return VersionedTable(
            self.spark, path, schemas.ORIGINS, initial, keys=["id"], rising="id"
        )

    @cached_property
    def donated_packs(self) -> VersionedTable:
        return self._continued("donated_packs", schemas.DONATED_PACKS, "pack_id")

    @cached_property
    def jurisdictions(self) -> VersionedTable:
        return self._continued("jurisdictions", schemas.JURISDICTIONS, "osm_id")

    @cached_property
    def upload_listing(self) -> VersionedTable:
        """The latest file listing of an upload directory on the filesystem."""
        return self.table("upload_listing")

    @cached_property
    def manifests(self) -> VersionedTable:
        return self.table("manifests", schemas.MANIFESTS, ["path"])

    @cached_property
    def staging_steps(self) -> VersionedTable:
        return self._continued(
            "staging_steps", schemas.STAGING_STEPS, "origin_id", "step_no"
        )

    @cached_property
    def staged_features(self) -> VersionedTable:
        """The layers in the archive's initial state."""
        return self._continued("staged_features", schemas.STAGED_FEATURES)

    @cached_property
    def loaded_features(self) -> VersionedTable:
        """The layers appended by the staging job."""
        return self._continued("loaded_features", schemas.STAGED_FEATURES)

    @cached_property
    def store(self) -> ContentStore:
        """The quarantine store, where the intake job writes new content."""
        return ContentStore(
            self.spark, self.folder("store"), self.inputs.if_present("store_files")
        )

    @cached_property
    def repository(self) -> ContentStore:
        """The permanent store for content whose embargo has expired."""
        return ContentStore(self.spark, self.folder("repository"))

    @cached_property
    def publications(self) -> ViewCatalog:
        """The catalog of views published for downstream consumers."""
        return ViewCatalog(self.spark, self.folder("published"))

    def _continued(self, name: str, schema: str, *keys: str) -> VersionedTable:
        return self.table(name, schema, keys, self.inputs.if_present(name))
