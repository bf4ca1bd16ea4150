"""Utilities for Spark sessions, shared scratch storage and lineage truncation."""

from __future__ import annotations

import atexit
import contextvars
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this setting, Spark never deletes checkpoint files.
CHECKPOINT_CLEANUP_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": True}

_checkpoint_dir_lock = threading.Lock()
_scratch_scope: contextvars.ContextVar[list[ScratchTable]] = contextvars.ContextVar(
    "scratch tables"
)


def create_local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Create a local-mode SparkSession. On a cluster, use the cluster's session instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("packhouse")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config(map=CHECKPOINT_CLEANUP_CONF)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="packhouse-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """A DataFrame written to temporary Parquet files, with a count of rows matching a condition.

    Reading the files back gives the optimizer accurate size statistics. A checkpoint is cheaper
    but keeps the original plan's size estimate, which in a loop is squared by every join of every
    iteration.
    """

    def __init__(self, df: DataFrame, counting: str = "true"):
        self._spark = df.sparkSession
        observation = Observation()
        self.folder = new_scratch_path(self._spark, "pass")
        _scratch_scope.get([]).append(self)
        df.observe(observation, expr(f"count_if({counting}) AS n")).write.parquet(
            self.folder
        )
        self.rows = self._spark.read.schema(df.schema).parquet(self.folder)
        self.count: int = observation.get["n"]

    def release(self) -> None:
        """Delete the table's files. Anything derived from ``rows`` must already be written."""
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

    def replaced_by(self, df: DataFrame, counting: str = "true") -> ScratchTable:
        """Write ``df`` as the scratch table for the next iteration, then release this one."""
        next_table = ScratchTable(df, counting)
        self.release()
        return next_table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch tables of a job or micro-batch when it ends, even on failure."""
    tables: list[ScratchTable] = []
    token = _scratch_scope.set(tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for table in tables:
            table.release()


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> ScratchTable:
    """Write the result of ``build_df`` to a scratch table and release its intermediate tables."""
    outer_context = contextvars.copy_context()
    with scratch_scope():
        return outer_context.run(ScratchTable, build_df())


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` for the rest of the job and count the rows matching a SQL condition."""
    table = ScratchTable(df, condition)
    return table.rows, table.count


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism to use when row size does not reflect processing cost."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(partitions))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
