"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is then committed by a small, numbered marker file that holds
the full table state. Readers only need the latest marker, a failed job leaves only an unreferenced
folder, and when two jobs try to commit the same version only one succeeds.
Committed folders are immutable, so a job can read a table and write to it in the same plan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from packhouse.runtime import empty_dataframe
from packhouse.sources import filesystem

# Number of folders in a tier that are compacted into one folder of the next tier. After n writes
# a table has O(log n) folders, and each row has been rewritten at most log n times.
FOLDERS_PER_TIER = 8


class _TablePart(NamedTuple):
    name: str
    mode: str
    tier: int = 0


class _TableState(NamedTuple):
    version: int = 0
    parts: Sequence[_TablePart] = ()
    # One (stream name, latest batch, batch folder) entry per stream that writes to the table.
    batches: Sequence[Sequence[str]] = ()
    highest: int | None = None


class VersionedTable:
    """A versioned table stored in ``folder``, initially empty or seeded with ``initial``.

    A write can identify its ``batch`` as ``<stream>-<number>``. A stream's latest batch is never
    written twice, so replaying it is idempotent. Every write returns its rows as stored. The
    high-water mark of the column named by ``rising`` is recorded in the commit marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        initial: DataFrame | None = None,
        keys: Sequence[str] = (),
        rising: str | None = None,
    ):
        self.spark = spark
        self.folder = filesystem.locate(spark, folder)
        self.schema = schema
        self.initial = initial
        self.keys = list(keys)
        self.rising = rising

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid listing the markers."""
        version, step = 0, 1
        while filesystem.exists(self._marker(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * filesystem.exists(self._marker(version + step))
        return version

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``prefilter`` can filter out unwanted keys at scan time, before upserts are applied.
        """
        parts = self._state().parts
        df = None if any(part.mode == "replace" for part in parts) else self.initial
        if base_parts := [part for part in parts if part.mode != "upsert"]:
            stored_df = self._scan(self._folders(base_parts), self.schema)
            df = stored_df if df is None else df.unionByName(stored_df)
        if df is None and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        df = empty_dataframe(self.spark, self.schema) if df is None else prefilter(df)
        if upsert_parts := [part for part in parts if part.mode == "upsert"]:
            changes_df = self._latest(prefilter(self._changes(upsert_parts)))
            join_condition = [df[key].eqNullSafe(changes_df[key]) for key in self.keys]
            upserted_df = changes_df.filter("NOT _removed").select(*df.columns)
            df = df.join(changes_df, join_condition, "left_anti").unionByName(
                upserted_df
            )
        return df

    def append(
        self, df: DataFrame, batch: str | None = None, after: int | None = None
    ) -> DataFrame:
        """Append ``df``. If ``after`` is given, the table must still be at that version."""
        return self._commit(df, "append", batch, after)

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._commit(df, "replace", batch)

    def upsert(
        self, df: DataFrame, batch: str | None = None, removed: DataFrame | None = None
    ) -> DataFrame:
        """Replace all rows whose keys appear in ``df`` or ``removed`` with the rows of ``df``.

        Only the changes are written.
        """
        if not (self.keys and self.schema):
            raise ValueError("upserts need a table with keys and a declared schema")
        return self._commit(df, "upsert", batch, None, removed)

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` is the latest committed batch of its stream."""
        return any(
            latest_batch == batch for _, latest_batch, _ in self._state().batches
        )

    def highest(self) -> int:
        """Return the high-water mark of the ``rising`` column, with a minimum of 0."""
        recorded = self._state().highest
        return (
            self.read().select(self._greatest(0)).first()[0]
            if recorded is None
            else recorded
        )

    def live_folders(self) -> list[str]:
        """Return the data folders referenced by the current version."""
        return self._folders(self._state().parts)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _scan(self, folders: list[str], schema: str | StructType | None) -> DataFrame:
        return self.spark.read.load(folders, "parquet", schema)

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        batch: str | None,
        after: int | None = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        if self.schema is not None:
            declared_schema = StructType.fromDDL(self.schema)
            df = df.select(*declared_schema.names).to(declared_schema)
        state, output_df = self._state(), df
        if mode == "upsert":
            output_df = df.withColumn("_removed", lit(False))
            if removed is not None:
                tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
                output_df = output_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            output_df = output_df.selectExpr("*", f"{state.version + 1}L AS _commit")

        part_name = next(
            (name for _, latest, name in state.batches if latest == batch), None
        )
        if part_name is None:
            part_name = self._publish(state, output_df, mode, batch, after)
        stored_df = self._scan([f"{self.folder}/{part_name}"], output_df.schema)
        return (
            stored_df.filter("NOT _removed").select(*df.columns)
            if mode == "upsert"
            else stored_df
        )

    def _publish(
        self,
        state: _TableState,
        df: DataFrame,
        mode: str,
        batch: str | None,
        after: int | None,
    ) -> str:
        observation, batches = Observation(), state.batches
        if self.rising:
            df = df.observe(observation, self._greatest(self.highest()))
        part = self._new_part(df, mode)
        if batch:
            stream_id = batch.rpartition("-")[0]
            other_batches = [entry for entry in batches if entry[0] != stream_id]
            batches = [*other_batches, (stream_id, batch, part.name)]
        parts = [part] if mode == "replace" else self._tidied(state.parts, part)
        high_water_mark = observation.get["highest"] if self.rising else None
        new_state = _TableState(state.version + 1, parts, batches, high_water_mark)
        is_stale = after not in (None, state.version)
        if is_stale or not filesystem.create_if_absent(
            self.spark, self._marker(new_state.version), json.dumps(new_state)
        ):
            raise RuntimeError(f"another job wrote to {self.folder} at the same time")
        return part.name

    def _new_part(self, df: DataFrame, mode: str, tier: int = 0) -> _TablePart:
        part = _TablePart(f"{mode}-{uuid.uuid4().hex}", mode, tier)
        self._write(df, *self._folders([part]))
        return part

    def _tidied(
        self, parts: Sequence[_TablePart], new_part: _TablePart
    ) -> list[_TablePart]:
        """Return ``parts`` plus ``new_part``, recursively compacting full tiers of its mode."""
        _, mode, tier = new_part
        tier_parts = [
            part
            for part in (*parts, new_part)
            if (part.mode, part.tier) == (mode, tier)
        ]
        if len(tier_parts) < FOLDERS_PER_TIER:
            return [*parts, new_part]
        if mode == "upsert":
            compacted_df = self._latest(self._changes(tier_parts))
        else:
            compacted_df = self._scan(self._folders(tier_parts), self.schema)
        other_parts = [part for part in parts if part not in tier_parts]
        return self._tidied(other_parts, self._new_part(compacted_df, mode, tier + 1))

    def _changes(self, upsert_parts: Sequence[_TablePart]) -> DataFrame:
        return self._scan(
            self._folders(upsert_parts),
            f"{self.schema}, _removed boolean, _commit bigint",
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        last_commit = F.max("_commit").over(Window.partitionBy(*self.keys))
        return (
            changes_df.withColumn("_last", last_commit)
            .filter("_commit = _last")
            .drop("_last")
        )

    def _greatest(self, lower_bound: int) -> Column:
        return greatest(F.max(self.rising), lit(lower_bound)).alias("highest")

    def _state(self) -> _TableState:
        if not (version := self.version()):
            return _TableState()
        with filesystem.open_file(self._marker(version)) as marker_file:
            state = _TableState(*json.load(marker_file))
        return state._replace(parts=[_TablePart(*part) for part in state.parts])

    def _marker(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _folders(self, parts: Sequence[_TablePart]) -> list[str]:
        return [f"{self.folder}/{part.name}" for part in parts]
