"""Staging: plan how registered files are unpacked and loaded, and publish the result.

Progress is tracked in a steps table. Origins may also have a legacy command list, ``kx_cmds``,
whose entries count as completed steps and are never executed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from packhouse.functions.names import extension_in, join_path, stem
from packhouse.operators.registry import filter_open_origins
from packhouse.rules import DEFAULT_STAGING_RULES, PARCELS_CONTENT_TYPE, StagingRules
from packhouse.skew import lookup, apply_ordered_window, position
from packhouse.sources.content import attach_bytes

# The length of ``kx_cmds`` once an origin is planned, and once its layer is loaded as well.
PLANNED_COMMAND_COUNT = 3
LOADED_COMMAND_COUNT = 4

_STEP_KEY = ["origin_id", "step_no"]


def plan_staging(
    origins: DataFrame, steps: DataFrame, rules: StagingRules = DEFAULT_STAGING_RULES
) -> DataFrame:
    """Return the steps required by open, valid origins that are not yet in ``steps``.

    An unplanned origin gets a work folder (``prepare``) and, if it is a zip, an ``unzip`` step.
    With ``rules.load_parcels``, a parcel delivery that is not loaded yet gets a ``load`` step.
    """
    is_unplanned = isnull("kx_cmds")
    is_pending_load = is_unplanned | (size("kx_cmds") == PLANNED_COMMAND_COUNT)
    work_folder = concat(lit(f"{rules.work_dir.rstrip('/')}/orig"), "id")
    upload_path = join_path(coalesce("fmeta.fpath", lit("")), "fname")
    required_steps = [
        when(is_unplanned, _build_step_struct(1, "prepare", lit(None), work_folder)),
        when(
            is_unplanned & extension_in("fmeta.ext", "zip"),
            _build_step_struct(2, "unzip", upload_path, work_folder),
        ),
    ]
    if rules.load_parcels:
        shapefile = concat(stem("fname"), lit(".shp"))
        layer_name = concat(lit("t"), "id", lit("_01"))
        load_step = _build_step_struct(3, "load", shapefile, layer_name, rules.srid)
        required_steps.append(
            when(is_pending_load & (col("ctype") == PARCELS_CONTENT_TYPE), load_step)
        )
    planned_steps = filter_open_origins(origins).select(
        inline(array_compact(array(*required_steps)))
    )
    return planned_steps.join(steps, _STEP_KEY, "left_anti")


def build_staging_worklist(
    origins: DataFrame, steps: DataFrame | None = None
) -> DataFrame:
    """List open, valid origins in run order, with one line per step in the ``steps`` column.

    An origin's recorded commands come first, then its rows in the ``steps`` table, if given.
    """
    worklist = filter_open_origins(origins).selectExpr(
        "id AS origin_id", "kx_cmds AS lines"
    )
    if steps is not None:
        line = concat_ws(" ", "action", "source", lit("->"), "target").alias("line")
        planned_lines = steps.groupBy("origin_id").agg(
            sort_array(collect_list(struct("step_no", line)))["line"].alias("planned")
        )
        worklist = worklist.join(planned_lines, "origin_id", "left").selectExpr(
            "origin_id", "coalesce(concat(lines, planned), lines, planned) AS lines"
        )
    formatted = worklist.filter("lines IS NOT NULL").select(
        "origin_id",
        expr("size(array_remove(array_compact(lines), '')) AS n_steps"),
        array_join("lines", "\n").alias("steps"),
    )
    return apply_ordered_window(
        formatted, [], ["origin_id"], run_order=position()
    ).select("origin_id", "run_order", "n_steps", "steps")


def get_zip_uploads(origins: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``origin_id``, ``fname`` and the current bytes of each open, valid zip upload."""
    zip_origins = filter_open_origins(origins, "zip")
    upload_paths = zip_origins.selectExpr(
        "id AS origin_id", "fmeta.fpath AS parent", "fname AS name"
    )
    uploads = attach_bytes(
        upload_paths, entries.filter("NOT isdir"), ["parent", "name"]
    )
    return uploads.drop("parent").withColumnRenamed("name", "fname")


def get_non_zip_origins(origins: DataFrame) -> DataFrame:
    """Return ``origin_id`` and ``reason`` for non-zip origins, which cannot contain a shapefile."""
    non_zip_origins = origins.filter(~extension_in("fmeta.ext", "zip"))
    return non_zip_origins.selectExpr("id AS origin_id", "'not_a_zip' AS reason")


def get_origins_pending_load(
    origins: DataFrame, steps: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Return the open, valid origins that have a load step but no features in ``loaded`` yet."""
    ids_to_load = steps.filter("action = 'load'").selectExpr("origin_id AS id")
    loaded_ids = loaded.selectExpr("origin_id AS id").distinct()
    return (
        filter_open_origins(origins)
        .join(ids_to_load, "id", "left_semi")
        .join(loaded_ids, "id", "left_anti")
    )


def get_staged_parcels(
    features: DataFrame, origins: DataFrame, loaded: DataFrame | None = None
) -> DataFrame:
    """Return the layer rows of all open, valid parcel origins, including duplicates.

    A layer in ``features`` is included only if its origin's ``kx_cmds`` mark it as loaded. Layers
    in ``loaded`` were appended in full by the staging job and need no such check.
    """
    parcel_origins = filter_open_origins(origins).filter(
        col("ctype") == PARCELS_CONTENT_TYPE
    )
    parcel_origins = parcel_origins.selectExpr("id AS origin_id", "kx_cmds")
    legacy_origins = parcel_origins.filter(size("kx_cmds") == LOADED_COMMAND_COUNT)
    legacy_features = lookup(features, legacy_origins, "origin_id", "left_semi")
    if loaded is None:
        return legacy_features
    return legacy_features.unionByName(
        lookup(loaded, parcel_origins, "origin_id", "left_semi")
    )


def union_staged_parcels(
    features: DataFrame, origins: DataFrame, loaded: DataFrame | None = None
) -> DataFrame:
    """Deduplicate ``get_staged_parcels`` into one layer, with the origin id as ``gid_prefix``."""
    parcels = get_staged_parcels(features, origins, loaded)
    return parcels.distinct().withColumnRenamed("origin_id", "gid_prefix")


def _build_step_struct(
    step_no: int, action: str, source: Column, target: Column, srid: int | None = None
) -> Column:
    return struct(
        col("id").alias("origin_id"),
        lit(step_no).alias("step_no"),
        lit(action).alias("action"),
        source.cast("string").alias("source"),
        target.alias("target"),
        lit(srid).cast("int").alias("srid"),
    )
