"""Integrity checks that reconcile the content store with the registry.

``store_files`` has one row per stored file: its ``name`` and its bytes or their location.
Recorded sizes and names are not trusted; integrity is verified by hashing the content.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, sha2, when

from packhouse.functions.names import extract_hash, join_path
from packhouse.functions.times import add_duration
from packhouse.operators.registry import get_expected_copies, get_registered_hashes
from packhouse.runtime import materialize
from packhouse.skew import (
    group_sum,
    lookup,
    first_row_per_key,
    bloom_prefilter,
    apply_ordered_window,
    position,
)
from packhouse.sources.content import get_byte_columns, hash_files

DAMAGED_STATUSES = ("missing", "unreadable", "corrupt")
EMBARGO_PERIOD = timedelta(days=180)


def audit_content_store(origins: DataFrame, hashed_store_files: DataFrame) -> DataFrame:
    """Return a status for each file name expected by an origin or in ``hashed_store_files``."""
    expected = first_row_per_key(
        get_expected_copies(origins)
        .filter("name IS NOT NULL")
        .select("name", "origin_id", "fhash"),
        ["name"],
        ["origin_id"],
    )
    actual = hashed_store_files.selectExpr(
        "name", "hash AS actual_hash", "true AS is_stored"
    )
    joined = expected.join(actual, "name", "full").withColumn(
        "hash", extract_hash("name")
    )
    return lookup(joined, get_registered_hashes(origins), "hash").selectExpr(
        "name",
        "origin_id",
        "actual_hash",
        """CASE WHEN is_stored IS NULL THEN 'missing'
                WHEN origin_id IS NULL AND is_known THEN 'spare_copy'
                WHEN origin_id IS NULL THEN 'unregistered'
                WHEN actual_hash IS NULL THEN 'unreadable'
                WHEN actual_hash != fhash THEN 'corrupt'
                ELSE 'ok' END AS status""",
    )


def list_recovery_sources(store_files: DataFrame, entries: DataFrame) -> DataFrame:
    """List candidate files for restoring a lost copy: ``source_kind``, ``source`` and bytes."""
    store_sources = store_files.selectExpr(
        "'store' AS source_kind", "name AS source", *get_byte_columns(store_files)
    )
    upload_sources = entries.filter("NOT isdir").select(
        lit("upload").alias("source_kind"),
        join_path().alias("source"),
        *get_byte_columns(entries),
    )
    return store_sources.unionByName(upload_sources, allowMissingColumns=True)


def plan_repairs(origins: DataFrame, sources: DataFrame) -> DataFrame:
    """Match each missing or damaged copy to the first recovery source with the expected hash.

    ``sources`` comes from ``list_recovery_sources``. Store files take priority over uploads.
    ``source_kind`` is ``lost`` if no source matches.
    """
    hashed_store_files = materialize(
        hash_files(sources.filter("source_kind = 'store'"))
    )
    damaged = materialize(
        audit_content_store(
            origins, hashed_store_files.withColumnRenamed("source", "name")
        )
        .filter(col("status").isin(*DAMAGED_STATUSES))
        .join(origins.selectExpr("id AS origin_id", "fhash AS hash"), "origin_id")
        .selectExpr("name", "origin_id", "status AS problem", "hash")
    )
    hashed_sources = hashed_store_files.unionByName(
        hash_files(sources.filter("source_kind != 'store'"))
    )
    candidates = bloom_prefilter(hashed_sources, damaged, ["hash"])
    preferred_sources = first_row_per_key(
        candidates, ["hash"], ["source_kind", "source"]
    )
    return lookup(damaged, preferred_sources, "hash").fillna({"source_kind": "lost"})


def evaluate_quarantine_release(
    origins: DataFrame,
    store_files: DataFrame,
    now: datetime,
    embargo: timedelta = EMBARGO_PERIOD,
) -> DataFrame:
    """Decide whether each open origin can be released from quarantine as of ``now``.

    The embargo period starts when the origin's copy was stored.
    """
    quarantined = get_expected_copies(origins.filter("is_open"))
    copies = hash_files(bloom_prefilter(store_files, quarantined, ["name"])).select(
        "name", "hash", add_duration("stored_at", embargo).alias("embargo_end")
    )
    decision = (
        when(expr("is_valid IS NOT TRUE"), "invalid")
        .when(expr("(hash = fhash) IS NOT TRUE"), "no_intact_copy")
        .when(col("embargo_end") > now, "embargo")
        .otherwise("release")
    )
    return quarantined.join(copies, "name", "left").select(
        "origin_id", "embargo_end", decision.alias("decision"), "name", "hash"
    )


def spot_check_store(
    origins: DataFrame, store_files: DataFrame, seed: str, sample_interval: int = 20
) -> DataFrame:
    """Verify a stratified sample: one in ``sample_interval`` origins per pack, at least one.

    The sample is deterministic given ``seed`` and the origin ids. Only sampled files are hashed.
    """
    candidates = (
        get_expected_copies(origins)
        .filter("name IS NOT NULL")
        .select("origin_id", "pack_id", "name", "fhash")
        .withColumn("ticket", sha2(concat(lit(f"{seed}:"), "origin_id"), 256))
    )
    ranked = apply_ordered_window(
        candidates,
        ["pack_id"],
        ["ticket"],
        place=position(),
        group_size=group_sum(lit(1)),
    )
    sample = materialize(
        ranked.filter((col("place") - 1) * sample_interval < col("group_size"))
    )
    copies = hash_files(bloom_prefilter(store_files, sample, ["name"])).selectExpr(
        "name", "hash", "true AS is_stored"
    )
    return sample.join(copies, "name", "left").selectExpr(
        "origin_id",
        "pack_id",
        "group_size",
        """CASE WHEN is_stored IS NULL THEN 'missing'
                WHEN hash = fhash THEN 'ok'
                ELSE 'damaged' END AS status""",
    )
