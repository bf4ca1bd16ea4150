"""Lossless reading and writing of CSV files on shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    from_json,
    inline,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from packhouse import schemas
from packhouse.functions.csv_text import split_records
from packhouse.functions.names import extension, extension_in, join_path
from packhouse.functions.text import decode_utf8_lossy
from packhouse.sources import filesystem
from packhouse.sources.content import with_content
from packhouse.sources.csv_blocks import split_csv_into_blocks
from packhouse.sources.tree import scan_tree
from packhouse.sources.versioned import VersionedTable

_EXPORT_FILE_PATTERN = re.compile(r"origins-([0-9]+)\.csv")
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-")
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Override Spark's defaults, which escape with backslashes and trim whitespace on write.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: str | StructType, **options
) -> DataFrame:
    """Read CSV files that have a header, mapping columns to the schema by position.

    An unquoted empty field is read as null, and a quoted one as an empty string.
    """
    return (
        spark.read.schema(schema)
        .options(multiLine=True, **_strict_read_options(options))
        .csv(paths)
    )


def _strict_read_options(options: dict) -> dict:
    # Spark also reads any field equal to nullValue as null, so use a sentinel that matches no data.
    return (
        _DIALECT_OPTIONS | {"mode": "FAILFAST", "nullValue": uuid.uuid4().hex} | options
    )


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with a header to a new directory, partitioned by ``partition_by``.

    Nested columns are serialized as JSON.
    """
    df = df.withColumns(
        {
            name: to_json(name, _TIMESTAMP_OPTIONS)
            for name in _get_nested_types(df.schema)
        }
    )
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.options(
        **_DIALECT_OPTIONS, **_TIMESTAMP_OPTIONS, lineSep="\n"
    ).partitionBy(*partition_by).csv(folder)


def read_written_csv(
    spark: SparkSession, folder: str, schema: str, **options
) -> DataFrame:
    """Read the output of ``write_csv``, parsing nested columns from JSON."""
    declared_schema = StructType.fromDDL(schema)
    flat_schema = StructType()
    nested_types = _get_nested_types(declared_schema)
    for field in declared_schema:
        flat_schema.add(
            field.name, "string" if field.name in nested_types else field.dataType
        )
    df = read_csv(
        spark, folder, flat_schema, **_TIMESTAMP_OPTIONS, lineSep="\n", **options
    )
    parsed_cols = {
        name: from_json(name, dtype, _TIMESTAMP_OPTIONS)
        for name, dtype in nested_types.items()
    }
    return df.withColumns(parsed_cols).select(*flat_schema.names)


def _get_nested_types(schema: StructType) -> dict[str, DataType]:
    complex_types = (ArrayType, MapType, StructType)
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, complex_types)
    }


class CsvTable(VersionedTable):
    """A ``VersionedTable`` stored as CSV for non-Spark consumers, with nested columns as JSON.

    The output is partitioned by the ``partition_by`` columns, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema)
        self.split_by = list(partition_by)

    def _write(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder, self.split_by)

    def _scan(self, folders: list[str], schema: str | StructType | None) -> DataFrame:
        dfs = [read_written_csv(self.spark, folder, self.schema) for folder in folders]
        return reduce(DataFrame.unionByName, dfs)


def export_origin_csv(
    origins_df: DataFrame, folder: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Export the origin registry as CSV files in ``folder``, overwriting any previous export.

    File names are fixed, and each file is replaced atomically once all have been staged. The file
    count never decreases, so there are no stale files to delete. As long as the count is unchanged,
    each origin hashes to the same file, so even a concurrent reader sees it exactly once. Returns
    the export as read back from ``folder``.
    """
    spark = origins_df.sparkSession
    root = filesystem.locate(origins_df.sparkSession, folder)
    existing_matches = filter(
        None, map(_EXPORT_FILE_PATTERN.fullmatch, filesystem.names_in(root))
    )
    n_files = max(
        1,
        -(-origins_df.count() // rows_per_file),
        *[int(match[1]) + 1 for match in existing_matches],
    )
    columns = StructType.fromDDL(schemas.ORIGINS).names
    partition_id = pmod(F.hash("id"), lit(n_files))
    with filesystem.drafts_folder(root) as temp_dir:
        write_csv(
            origins_df.select(*columns).repartitionById(n_files, partition_id),
            f"{temp_dir}/rows",
        )
        part_matches = filter(
            None, map(_PART_FILE_PATTERN.match, filesystem.names_in(f"{temp_dir}/rows"))
        )
        part_files = {int(match[1]): match.string for match in part_matches}
        for file_index in range(n_files):
            target = f"{root}/origins-{file_index:05d}.csv"
            if file_index in part_files:
                filesystem.move(f"{temp_dir}/rows/{part_files[file_index]}", target)
            else:
                filesystem.write_atomic(
                    target, [f"{','.join(columns)}\n".encode()], temp_dir
                )
    return read_written_csv(
        spark, root, schemas.ORIGINS, pathGlobFilter="origins-*.csv"
    )


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the country list from a CSV file."""
    return read_csv(spark, path, schemas.COUNTRY_LIST)


def read_external_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[str, str]],
    block_bytes: int = filesystem.BLOCK_BYTES,
    **options,
) -> DataFrame:
    """Read a CSV file or directory like ``read_csv``, but split large files across tasks."""
    files_df = spark.read.format("binaryFile").load(str(path))
    blocks_df = split_csv_into_blocks(
        files_df.selectExpr("path", "path AS location"), "path", block_bytes
    )
    records_df = blocks_df.select(
        "records_before", posexplode(split_records(decode_utf8_lossy(col("content"))))
    )
    schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields)
    parsed_record = from_csv(
        "col", schema, _strict_read_options(options) | {"header": False}
    )
    return records_df.filter("records_before + pos > 0").select(
        inline(array(parsed_record))
    )


def register_external_csv_view(
    spark: SparkSession,
    folder: str,
    source_id: int,
    fields: Sequence[tuple[str, str]],
    subsource_id: int = 1,
    **options,
) -> str:
    """Register the CSV at ``<folder>/x<source_id>`` as a temporary view and return the view name.

    ``fields`` gives the schema as (name, type) pairs. The file is read on every query. The view is
    session-scoped; use ``ViewCatalog.publish_csv`` for a persistent one.
    """
    df = read_external_csv(
        spark, f"{str(folder).rstrip('/')}/x{source_id}", fields, **options
    )
    view_name = f"fdw{source_id}_{subsource_id}"
    df.createOrReplaceTempView(view_name)
    return view_name


def collect_registry_csvs(
    spark: SparkSession, folder: str, shown_as: str | None = None
) -> DataFrame:
    """Load the CSV files under ``folder``, such as per-country checkouts, as a downloads table.

    ``fetched_at`` is the file's modification time, and ``download_id`` is a hash of its path and
    that time.
    """
    files_df = scan_tree(spark, folder, shown_as).filter(
        ~col("isdir") & extension_in(extension("name"), "csv")
    )
    return with_content(
        files_df.select(join_path().alias("path"), "modification", "location")
    ).select(
        shiftrightunsigned(xxhash64("path", "modification"), 1).alias("download_id"),
        "path",
        col("modification").alias("fetched_at"),
        decode_utf8_lossy(col("content")).alias("body"),
    )
