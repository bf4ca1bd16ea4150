"""Detect overlaps between parcels with different geometries.

Identical geometries are deduplicated into one *shape*, so duplicates do not cause join fan-out.
Candidate pairs come from a hierarchical grid index with one level per shape size. Their intersection
area is then summed over pairs of trapezoids, using a closed-form formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from packhouse.functions.evaluation import evaluate_once
from packhouse.functions.geometry import polygon_measures, polygon_trapezoids
from packhouse.operators.spatial import grid_cell, grid_level
from packhouse.runtime import ScratchTable
from packhouse.skew import lookup

MIN_OVERLAP_AREA = 0.01

_VERTICES_PER_STRIP = 12
_EXTENT_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def compute_parcel_overlaps(
    parcels: DataFrame, min_area: float = MIN_OVERLAP_AREA
) -> DataFrame:
    """Compute ``n_overlaps``, ``n_same_layer`` and ``max_overlap_area`` for each parcel.

    A parcel is keyed by ``origin_id`` and ``gid`` and uses its minimum valid ``geom`` value. Two
    parcels overlap if their geometries differ and the intersection area, excluding holes, exceeds
    ``min_area``.
    """
    valid_parcels = parcels.filter(polygon_measures("geom").isNotNull())
    unique_parcels = valid_parcels.groupBy("origin_id", "gid").agg(
        F.min("geom").alias("geom")
    )
    parcels = ScratchTable(
        unique_parcels.withColumn("shape", unhex(sha2("geom", 256)))
    ).rows
    shapes = ScratchTable(
        parcels.dropDuplicates(["shape"])
        .select("shape", "geom", inline(array(polygon_measures("geom"))))
        .select(
            "shape",
            "n_vertices",
            *_EXTENT_COLUMNS,
            polygon_trapezoids("geom").alias("ground"),
        )
    )
    overlaps = shapes.replaced_by(
        _compute_intersection_areas(_find_candidate_pairs(shapes.rows), shapes.rows)
        .filter(col("area") > min_area)
        .selectExpr("stack(2, a, b, b, a) AS (shape, other)", "area")
    ).rows

    layer_counts = parcels.groupBy("shape", "origin_id").count()
    other_layer_counts = layer_counts.withColumnRenamed("shape", "other")
    shape_counts = other_layer_counts.groupBy("other").agg(
        F.sum("count").alias("count")
    )
    overlap_stats = (
        lookup(overlaps, shape_counts, "other", "inner")
        .groupBy("shape")
        .agg(
            F.sum("count").alias("n_overlaps"), F.max("area").alias("max_overlap_area")
        )
    )
    layer_overlaps = lookup(overlaps, layer_counts.drop("count"), "shape", "inner")
    same_layer_counts = (
        lookup(layer_overlaps, other_layer_counts, ["other", "origin_id"], "inner")
        .groupBy("shape", "origin_id")
        .agg(F.sum("count").alias("n_same_layer"))
    )
    metric_columns = ["n_overlaps", "n_same_layer", "max_overlap_area"]
    metrics = lookup(
        lookup(parcels, overlap_stats, "shape"),
        same_layer_counts,
        ["shape", "origin_id"],
    )
    return metrics.select("origin_id", "gid", *metric_columns).fillna(0, metric_columns)


def _find_candidate_pairs(shapes: DataFrame) -> DataFrame:
    """Return shape pairs ``a`` and ``b`` whose bounding boxes overlap, with the boxes' intersection.

    Each shape is indexed at the grid level for its size and probes that level and all coarser ones,
    touching at most four cells per level. To avoid duplicates, a pair is emitted only in the cell
    that contains the minimum corner of the intersection.
    """
    span = expr("greatest(max_x - min_x, max_y - min_y)")
    boxes = shapes.filter(span < float("inf")).select(
        "shape", "n_vertices", *_EXTENT_COLUMNS, grid_level(span).alias("own")
    )
    # Safe to collect: the range of a double allows only a few hundred levels.
    levels = lit([row.own for row in boxes.select("own").distinct().collect()]).cast(
        "array<int>"
    )

    def explode_cells(df: DataFrame, alias: str) -> DataFrame:
        for axis in "xy":
            cells = sequence(
                *[grid_cell(f"{bound}_{axis}", "level") for bound in ("min", "max")]
            )
            df = df.withColumn(f"cell_{axis}", explode(cells))
        return df.select(
            "level", "cell_x", "cell_y", struct("own", *boxes.columns[:-1]).alias(alias)
        )

    indexed = explode_cells(boxes.withColumn("level", col("own")), "b")
    probes = explode_cells(
        boxes.withColumn("level", explode(levels)).filter("level >= own"), "a"
    )
    intersection_bounds = {
        name: (greatest if name.startswith("min") else least)(f"a.{name}", f"b.{name}")
        for name in _EXTENT_COLUMNS
    }
    is_corner = [
        col(f"cell_{axis}") == grid_cell(f"min_{axis}", "level") for axis in "xy"
    ]
    return (
        probes.join(indexed, ["level", "cell_x", "cell_y"])
        .withColumns(intersection_bounds)
        .filter(
            expr("min_x < max_x AND min_y < max_y AND a < b")
            & is_corner[0]
            & is_corner[1]
        )
        .selectExpr(
            f"least(a.n_vertices, b.n_vertices) div {_VERTICES_PER_STRIP} + 1 AS n_strips",
            "a.shape AS a",
            "b.shape AS b",
            *_EXTENT_COLUMNS,
        )
    )


def _compute_intersection_areas(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute each pair's intersection area, summed over vertical strips of its shared extent.

    Shapes with more vertices get more strips, which limits the comparisons per trapezoid and
    spreads the work across tasks.
    """

    def strip_index(x: Column) -> Column:
        clamped = least(greatest(x, "min_x"), "max_x")
        fraction = (clamped - col("min_x")) / expr("max_x - min_x")
        return least(floor(fraction * col("n_strips")), col("n_strips") - 1)

    def explode_trapezoids(side: str, alias: str) -> DataFrame:
        trapezoids = shapes.select(
            col("shape").alias(side), explode("ground").alias(alias)
        )
        strips = sequence(
            strip_index(col(f"{alias}.x1")), strip_index(col(f"{alias}.x2"))
        )
        return (
            lookup(pairs, trapezoids, side, "inner")
            .filter(f"{alias}.x1 < max_x AND {alias}.x2 > min_x")
            .withColumn("strip", explode(strips))
        )

    def edge_height(alias: str, edge: str, x: str) -> Column:
        fraction = f"({x} - {alias}.x1) / ({alias}.x2 - {alias}.x1)"
        return expr(
            f"{alias}.{edge}1 - min_y + {fraction} * ({alias}.{edge}2 - {alias}.{edge}1)"
        )

    def mean_distance(p_edge: str, q_edge: str) -> Column:
        dy1, dy2 = (
            edge_height("p", p_edge, x) - edge_height("q", q_edge, x)
            for x in ("x1", "x2")
        )
        total = F.abs(dy1) + F.abs(dy2)
        return (
            when(dy1 * dy2 >= 0, total).otherwise((dy1 * dy1 + dy2 * dy2) / total) / 2
        )

    # Interval overlap = (distances between opposite endpoints - those between matching ones) / 2.
    opposite_dist = mean_distance("high", "low") + mean_distance("low", "high")
    matching_dist = mean_distance("high", "high") + mean_distance("low", "low")
    return (
        explode_trapezoids("a", "p")
        .join(
            explode_trapezoids("b", "q").select("a", "b", "strip", "q"),
            ["a", "b", "strip"],
        )
        .selectExpr("*", "greatest(p.x1, q.x1) AS x1", "least(p.x2, q.x2) AS x2")
        .filter(expr("x1 < x2") & (col("strip") == strip_index(col("x1"))))
        .select(
            "a",
            "b",
            evaluate_once((opposite_dist - matching_dist) / 2 * expr("x2 - x1")).alias(
                "area"
            ),
        )
        .groupBy("a", "b")
        .agg(F.sum("area").alias("area"))
    )
