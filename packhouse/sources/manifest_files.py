"""Export checksum manifests as files compatible with ``sha256sum --check``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from packhouse.runtime import materialize
from packhouse.sources import filesystem


def export_manifests(parts_df: DataFrame, folder: str) -> DataFrame:
    """Write each manifest to its path under ``folder`` and return the paths rejected as invalid.

    A manifest's parts are streamed in order into a single file, so its size is not limited.
    """
    write_partition = partial(_write, filesystem.locate(parts_df.sparkSession, folder))
    sorted_df = parts_df.repartition("path").sortWithinPartitions("path", "part")
    return materialize(
        sorted_df.select("path", "text").mapInArrow(write_partition, "path string")
    )


def _write(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, parts in groupby(rows, itemgetter("path")):
        *dir_names, file_name = path.removeprefix("/").split("/")
        if all(map(filesystem.is_plain_name, [*dir_names, file_name])):
            output_dir = "/".join([root, *dir_names])
            filesystem.make_folder(output_dir)
            filesystem.write_atomic(
                f"{output_dir}/{file_name}", (part["text"].encode() for part in parts)
            )
        else:
            yield pa.record_batch({"path": [path]})
