"""Profiling and novelty reports for loaded layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from packhouse.functions.geometry import polygon_measures


def profile_layers(features: DataFrame) -> DataFrame:
    """Compute each layer's counts, extent and area; all but ``n_rows`` use deduplicated rows."""
    distinct_rows = features.groupBy(*features.columns).count()
    return (
        distinct_rows.select(
            "origin_id",
            "count",
            isnull("geom").alias("is_null"),
            polygon_measures("geom").alias("shape"),
        )
        .groupBy("origin_id")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("count(*) AS n_features"),
            expr("count_if(is_null) AS n_null"),
            expr("count_if(NOT is_null AND shape IS NULL) AS n_unsound"),
            expr("coalesce(sum(shape.n_vertices), 0) AS n_vertices"),
            expr("min(shape.min_x) AS min_x"),
            expr("min(shape.min_y) AS min_y"),
            expr("max(shape.max_x) AS max_x"),
            expr("max(shape.max_y) AS max_y"),
            expr("coalesce(sum(shape.area), 0) AS total_area"),
        )
    )


def compute_layer_novelty(features: DataFrame) -> DataFrame:
    """Count each layer's shapes that are new, or that confirm or conflict with earlier layers.

    A repeated shape is confirmed if an earlier layer has it with one of the same addresses. No
    pairwise layer comparison is needed, only the earliest layer per shape and per (shape, address),
    so the cost is linear: a parcel in a million layers costs a million rows.
    """
    occurrences = (
        features.filter("geom IS NOT NULL")
        .selectExpr(
            "origin_id",
            "concat(unhex(sha2(geom, 256)), binary(string(srid))) AS shape",
            "lower(trim(street)) AS street",
            "lower(trim(num)) AS num",
        )
        .distinct()
    )
    min_origin_id = F.min("origin_id").alias("origin_id")
    first_by_address = occurrences.groupBy("shape", "street", "num").agg(min_origin_id)
    first_by_shape = first_by_address.groupBy("shape").agg(min_origin_id)

    # Confirmed addresses are a layer's addresses for a shape minus those first seen in that layer.
    partial_counts = (
        occurrences.selectExpr(
            "origin_id", "shape", "1 AS n_repeated", "false AS is_new"
        )
        .union(first_by_address.selectExpr("origin_id", "shape", "-1", "false"))
        .union(first_by_shape.selectExpr("origin_id", "shape", "0", "true"))
    )
    return (
        partial_counts.groupBy("origin_id", "shape")
        .agg(
            expr("sum(n_repeated) > 0 AS is_confirmed"),
            expr("bool_or(is_new) AS is_new"),
        )
        .groupBy("origin_id")
        .agg(
            expr("count(*) AS n_shapes"),
            expr("count_if(is_new) AS n_new"),
            expr("count_if(is_confirmed) AS n_confirmed"),
            expr("count_if(NOT is_new AND NOT is_confirmed) AS n_conflicting"),
        )
        .selectExpr("*", "n_new / n_shapes AS new_share")
    )
