"""Lazy access to a directory of Parquet input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from packhouse import schemas
from packhouse.sources import filesystem


def _table(name: str, schema: str) -> cached_property[DataFrame]:
    def read_table(tables: Tables) -> DataFrame:
        if name in tables.substitutes:
            return tables.substitutes[name]()
        return tables.spark.read.schema(schema).parquet(tables.path(name))

    return cached_property(read_table)


@dataclass
class Tables:
    """Reads ``<folder>/<table>.parquet``, a file or directory, with the table's declared schema.

    ``substitutes`` maps table names to loader functions that override the Parquet source.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    upload_entries = _table("upload_entries", schemas.UPLOAD_ENTRIES)
    earlier_entries = _table("earlier_entries", schemas.EARLIER_ENTRIES)
    upload_events = _table("upload_events", schemas.UPLOAD_EVENTS)
    auth_users = _table("auth_users", schemas.AUTH_USERS)
    donated_packs = _table("donated_packs", schemas.DONATED_PACKS)
    origins = _table("origins", schemas.ORIGINS)
    store_files = _table("store_files", schemas.STORE_FILES)
    staged_features = _table("staged_features", schemas.STAGED_FEATURES)
    pack_descriptors = _table("pack_descriptors", schemas.PACK_DESCRIPTORS)
    csv_downloads = _table("csv_downloads", schemas.CSV_DOWNLOADS)
    countries = _table("countries", schemas.COUNTRIES)
    jurisdictions = _table("jurisdictions", schemas.JURISDICTIONS)
    kb_statements = _table("kb_statements", schemas.KB_STATEMENTS)

    # These two tables exist only after the staging job has run.
    staging_steps = _table("staging_steps", schemas.STAGING_STEPS)
    loaded_features = _table("loaded_features", schemas.STAGED_FEATURES)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Create a ``Tables`` from a directory path, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(spark, source)

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def if_present(self, name: str) -> DataFrame | None:
        """Return the named table, or ``None`` if it does not exist."""
        location = filesystem.locate(self.spark, self.path(name))
        is_present = name in self.substitutes or filesystem.exists(location)
        return getattr(self, name) if is_present else None

    def reloaded(self) -> Tables:
        """Return a copy that rereads the tables, so long-running jobs can pick up updates."""
        return replace(self)


Source = str | Tables
