"""Ways to run costly work exactly once per row, in the JVM or in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

BATCH_ROWS = 10_000
BATCH_BYTES = 32 << 20


def evaluate_once(value: Column) -> Column:
    """Select ``value`` so that filters further on use it rather than compute it again."""
    return explode(array(value))


def make_arrow_udf(
    convert: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that applies ``convert`` to whole Arrow arrays."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays):
        # Delivered coordinates may be infinite or undefined, which is for ``convert`` to judge.
        with np.errstate(all="ignore"):
            return convert(*arrays).cast(arrow_type)

    apply.__name__ = convert.__name__.lstrip("_")
    return arrow_udf(apply, spark_type)


def flat_map_rows(
    rows: DataFrame, expand: Callable[..., Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Replace each row by the tuples that ``expand(*row)`` yields.

    Results leave the task in batches of bounded size, however many come from one row, so a
    huge folder or archive is never held in memory.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(schema)
    blobs = [
        i for i, field in enumerate(layout) if field.type in (pa.binary(), pa.string())
    ]

    def pack(results: list[tuple]) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type) for values, field in zip(zip(*results), layout)
        ]
        return pa.record_batch(arrays, schema=layout)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, weight = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                for result in expand(*row):
                    pending.append(result)
                    for i in blobs:
                        weight += len(result[i] or b"")
                    if len(pending) >= BATCH_ROWS or weight >= BATCH_BYTES:
                        yield pack(pending)
                        pending, weight = [], 0
        if pending:
            yield pack(pending)

    return rows.mapInArrow(run, schema)
