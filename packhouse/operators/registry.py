"""Operators for the origin registry, which has one row per content hash accepted by the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from packhouse import schemas
from packhouse.functions.names import extension_in, join_path, build_store_name
from packhouse.skew import lookup, first_row_per_key

# Among files with the same hash, the first in this sort order is registered.
DEDUP_ORDER = ("pack_id", "fname", "fpath")

# New ids are assigned from this many interleaved buckets, which can be numbered in parallel.
ID_BUCKET_COUNT = 16_384


def filter_open_origins(origins: DataFrame, *extensions: str) -> DataFrame:
    """Return the valid origins that are still in quarantine, optionally filtered by extension."""
    origins = origins.filter("is_open AND is_valid")
    return (
        origins.filter(extension_in("fmeta.ext", *extensions))
        if extensions
        else origins
    )


def get_registered_hashes(origins: DataFrame) -> DataFrame:
    """Return each distinct registered ``hash``, with an ``is_known`` flag for outer joins."""
    hashes = origins.filter("fhash IS NOT NULL").select("fhash").distinct()
    return hashes.selectExpr("fhash AS hash", "true AS is_known")


def filter_unregistered_files(files: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the valid files whose hash matches no origin, regardless of the origin's flags."""
    return lookup(
        files.filter("is_valid"), get_registered_hashes(origins), "hash", "left_anti"
    )


def plan_copies(
    files: DataFrame, origins: DataFrame, store: str = "/store"
) -> DataFrame:
    """Return ``source``, ``target`` and ``hash`` for each file an intake would copy to the store."""
    return filter_unregistered_files(files, origins).select(
        join_path("fpath", "fname").alias("source"),
        join_path(lit(store.rstrip("/")), build_store_name("hash", "ext")).alias(
            "target"
        ),
        "hash",
    )


def to_origin_rows(files: DataFrame, staging_db: str) -> DataFrame:
    """Convert accepted files to open registry rows, without assigning an ``id``."""
    return files.select(
        col("jurisdiction_osmid").alias("jurisd_osm_id"),
        "pack_id",
        col("hash").alias("fhash"),
        "fname",
        "ctype",
        lit(True).alias("is_valid"),
        lit(True).alias("is_open"),
        struct(*StructType.fromDDL(schemas.FILE_METADATA).names).alias("fmeta"),
        struct(lit(staging_db).alias("staging_db")).alias("config"),
        lit(None).cast("array<string>").alias("kx_cmds"),
    )


def build_new_origins(
    new_files: DataFrame,
    last_id: int,
    staging_db: str,
    dedup_order: Sequence[str] = DEDUP_ORDER,
) -> DataFrame:
    """Build one new registry row per hash from the output of ``filter_unregistered_files``.

    Ids are unique, deterministic and greater than ``last_id``, but may have gaps.
    """
    origin_rows = to_origin_rows(
        first_row_per_key(new_files, ["hash"], dedup_order), staging_db
    )
    bucket = pmod(xxhash64("fhash"), lit(ID_BUCKET_COUNT))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy("fhash")).cast("bigint")
        - 1
    )
    numbered = origin_rows.withColumn("id", row_index * ID_BUCKET_COUNT + bucket + 1)
    return numbered.select((col("id") + last_id).alias("id"), *origin_rows.columns)


def origin_summary(origins: DataFrame) -> DataFrame:
    """Return a single row with the counts of valid and invalid open origins."""
    return origins.selectExpr(
        "count_if(is_open AND is_valid) AS n_open_valid",
        "count_if(is_open AND NOT is_valid) AS n_open_invalid",
    )


def get_expected_copies(origins: DataFrame) -> DataFrame:
    """Return origins with ``origin_id`` and the ``name`` of their stored copy (null if unknown)."""
    return origins.withColumnRenamed("id", "origin_id").withColumn(
        "name", build_store_name("fhash", "fmeta.ext")
    )
