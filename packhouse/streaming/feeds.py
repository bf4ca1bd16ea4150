"""Read a folder of incoming Parquet files as a stream and process each micro-batch."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from packhouse.plans.workspace import Workspace
from packhouse.runtime import (
    materialize,
    empty_dataframe,
    scratch_scope,
    session_settings,
)
from packhouse.sources import filesystem
from packhouse.sources.tables import Tables

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# A query copies the session configuration on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source folder of Parquet files, with its batch size and trigger settings.

    Without an ``interval`` such as ``"1 minute"``, a job processes the available files and stops,
    which suits scheduled runs. The number of state partitions is fixed by the session's shuffle
    partition count on the job's first run.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def replaying(cls, tables: Tables, name: str, max_batches: int = 3) -> Feed:
        """Create a backfill feed that streams an input table in place, in up to ``max_batches``."""
        n_files = len(getattr(tables, name).inputFiles())
        # A streaming source path cannot be a single file, but it can be a glob that matches one.
        return cls(tables.path(f"{{{name}}}"), max(1, ceil(n_files / max_batches)))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given schema."""
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.folder))

    def start(
        self,
        workspace: Workspace,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each batch's new or updated rows.

        The query resumes from the checkpoint for ``name``. The handler's second argument identifies
        the batch; pass it to ``VersionedTable`` writes to make them idempotent on replay.
        """
        spark, checkpoint_dir = workspace.spark, workspace.folder(f"streams/{name}")
        may_be_replay = filesystem.exists(filesystem.locate(spark, checkpoint_dir))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                # A replay may skip its writes, but state only advances if the batch is evaluated.
                batch_df, may_be_replay = materialize(batch_df), False
            # Rebind to the main session: a stateful query's session disables adaptive query
            # execution, which is needed to split skewed join keys.
            batch_df = empty_dataframe(spark, batch_df.schema).union(batch_df)
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope():
                batch_handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        with _query_start_lock:
            settings = (
                {}
                if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
                else _ROCKSDB_STATE_STORE_CONF
            )
            with session_settings(spark, settings):
                return writer.start()
