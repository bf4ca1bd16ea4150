"""Uniqueness and referential integrity checks for archive tables, which no database enforces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from packhouse.operators.staging import LOADED_COMMAND_COUNT
from packhouse.runtime import ScratchTable
from packhouse.skew import lookup


def audit_registry_links(
    origins: DataFrame,
    donated_packs: DataFrame,
    jurisdictions: DataFrame,
    accounts: DataFrame,
    donors: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Return ``entity``, ``id`` and ``problem`` for each origin, pack or loaded layer violation.

    A null foreign key counts as unknown. Violations are reported, not repaired.
    """
    layers = ScratchTable(
        features.groupBy("origin_id").agg(
            expr("count(DISTINCT gid) < count(*) AS gid_repeated")
        )
    ).rows
    duplicate_hashes = (
        origins.groupBy("fhash").count().filter("count > 1").select("fhash")
    )
    origin_violations = _collect_violations(
        "origin",
        _with_match_flags(
            origins,
            fhash=duplicate_hashes,
            pack_id=donated_packs.select("pack_id"),
            jurisd_osm_id=jurisdictions.select("osm_id"),
            id=layers.select("origin_id"),
        ),
        no_hash="fhash IS NULL",
        hash_repeated="fhash_found",
        unknown_pack="NOT pack_id_found",
        unknown_jurisdiction="NOT jurisd_osm_id_found",
        no_features=f"size(kx_cmds) = {LOADED_COMMAND_COUNT} AND NOT id_found",
    )
    pack_violations = _collect_violations(
        "pack",
        _with_match_flags(
            donated_packs.withColumnRenamed("pack_id", "id"),
            donor_id=donors.select("donor_id"),
            user_resp=accounts.select("username"),
        ),
        unknown_donor="NOT donor_id_found",
        unknown_user="NOT user_resp_found",
    )
    layer_violations = _collect_violations(
        "layer",
        _with_match_flags(
            layers.withColumnRenamed("origin_id", "id"), id=origins.select("id")
        ),
        unknown_origin="NOT id_found",
        gid_repeated="gid_repeated",
    )
    return origin_violations.union(pack_violations).union(layer_violations)


def _with_match_flags(df: DataFrame, **distinct_values: DataFrame) -> DataFrame:
    """Add a ``<column>_found`` flag per column, true if its value is in the given DataFrame."""
    for name, values in distinct_values.items():
        flagged_keys = values.toDF(name).withColumn(f"{name}_found", lit(True))
        df = lookup(df, flagged_keys, name).fillna({f"{name}_found": False})
    return df


def _collect_violations(entity: str, df: DataFrame, **conditions: str) -> DataFrame:
    violations = array(
        *[when(expr(condition), name) for name, condition in conditions.items()]
    )
    return df.select(
        lit(entity).alias("entity"),
        "id",
        explode(array_compact(violations)).alias("problem"),
    )
