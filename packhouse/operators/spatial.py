"""Point-in-polygon join of points to parcels, using a hierarchical grid index.

Each ring is indexed in a grid whose cells are about its own size, so it touches at most four. A
ring with many vertices is also split into horizontal bands, which spreads the points inside it
across tasks and limits the number of edges that each point is tested against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from packhouse.functions.evaluation import evaluate_once
from packhouse.functions.geometry import polygon_rings
from packhouse.runtime import materialize
from packhouse.skew import lookup, set_fingerprint

# Cells at level n are 4 ** n units wide, so the range of a double allows only a few hundred levels.
_CELL_GROWTH_FACTOR = 4.0
_MIN_CELL_SIZE = 2.0**-16
# Rings with more vertices than this are split into bands about _EDGES_PER_BAND average edges high.
_MAX_UNSPLIT_VERTICES = 64
_EDGES_PER_BAND = 8

_PARCEL_KEY = ["origin_id", "gid"]
_GRID_LEVEL_COLUMNS = ["level_x", "level_y"]


def join_points_to_parcels(points: DataFrame, parcels: DataFrame) -> DataFrame:
    """Join each row with non-null ``x`` and ``y`` to the parcels that cover it, boundary included.

    A parcel is keyed by ``origin_id`` and ``gid`` and has one or more ``geom`` rows; invalid
    geometries never match. ``n_parcels`` counts the covering parcels. ``parcel_origin_id`` is the
    latest layer among them and ``parcel_gid`` is the lowest covering ``gid`` in that layer.

    Points and parcels are deduplicated before matching, so duplicates do not cause join fan-out.
    """
    points = materialize(points.filter("x IS NOT NULL AND y IS NOT NULL"))
    rings = materialize(_explode_rings_with_levels(_deduplicate_parcels(parcels)))
    matches = (
        _join_points_to_rings(points.select("x", "y").distinct(), rings)
        .groupBy("x", "y", *_PARCEL_KEY, "n_copies", "digest", "polygon_no")
        .agg(expr("bool_or(is_on_ring) OR max(ring_no) = 0 AS covers"))
        .filter("covers")
        .dropDuplicates(["x", "y", *_PARCEL_KEY, "n_copies"])
        .groupBy("x", "y")
        .agg(F.sum("n_copies").alias("n_parcels"), _preferred_parcel().alias("parcel"))
    )
    return lookup(points, matches, ["x", "y"]).selectExpr(
        *points.columns,
        "coalesce(n_parcels, 0) AS n_parcels",
        "parcel.origin_id AS parcel_origin_id",
        "parcel.gid AS parcel_gid",
    )


def grid_level(size: Column) -> Column:
    """Return the finest level with cells at least ``size`` wide. Requires the extent columns."""
    # Bound the cell size from below so that cell indices stay within the precision of a double.
    precision_limit = (
        greatest(*map(F.abs, ("min_x", "max_x", "min_y", "max_y"))) / 2**40
    )
    return ceil(
        log(_CELL_GROWTH_FACTOR, greatest(size, precision_limit, lit(_MIN_CELL_SIZE)))
    ).cast("int")


def grid_cell(coordinate: Column | str, level: Column | str) -> Column:
    """Return the index of the cell that contains ``coordinate`` at the given grid level."""
    return floor(try_divide(coordinate, F.pow(lit(_CELL_GROWTH_FACTOR), level)))


def _preferred_parcel() -> Column:
    return max_by(struct(*_PARCEL_KEY), struct("origin_id", bitwise_not("gid")))


def _deduplicate_parcels(parcels: DataFrame) -> DataFrame:
    """Keep the preferred parcel per distinct set of geometries, with the count as ``n_copies``."""
    geometries = (
        parcels.filter("geom IS NOT NULL").select(*_PARCEL_KEY, "geom").distinct()
    )
    geometries = geometries.withColumn("digest", sha2("geom", 256))
    unique_parcels = (
        geometries.groupBy(*_PARCEL_KEY)
        .agg(set_fingerprint("digest").alias("kind"))
        .groupBy("kind")
        .agg(count("*").alias("n_copies"), _preferred_parcel().alias("parcel"))
        .select("parcel.*", "n_copies")
    )
    return geometries.join(unique_parcels, _PARCEL_KEY)


def _explode_rings_with_levels(parcels: DataFrame) -> DataFrame:
    span = expr("greatest(max_x - min_x, max_y - min_y)")
    n_vertices = F.size("points") / 2
    total_edge_height = aggregate(
        _edge_start_indices(),
        lit(0.0),
        lambda acc, i: acc + F.abs(_edge_coordinates(i)[3] - _edge_coordinates(i)[1]),
    )
    band_height = when(
        n_vertices > _MAX_UNSPLIT_VERTICES,
        _EDGES_PER_BAND * total_edge_height / n_vertices,
    )
    return (
        parcels.select(
            *_PARCEL_KEY, "n_copies", "digest", inline(polygon_rings("geom"))
        )
        .filter(span < float("inf"))
        .withColumns(
            {
                "level_x": grid_level(span),
                "level_y": grid_level(least(band_height, span)),
            }
        )
    )


def _join_points_to_rings(points: DataFrame, rings: DataFrame) -> DataFrame:
    """Join each point to the rings that cover it; ``is_on_ring`` flags points on the boundary."""
    grid_levels = [
        list(row) for row in rings.select(*_GRID_LEVEL_COLUMNS).distinct().collect()
    ]
    ring_parts = rings.filter("level_y = level_x").withColumn(
        "cell_y", _explode_cell_range("min_y", "max_y", "y")
    )
    if any(level_y < level_x for level_x, level_y in grid_levels):
        ring_parts = ring_parts.unionByName(
            _split_rings_into_bands(rings.filter("level_y < level_x"))
        )
    probes = (
        points.withColumn("grid", explode(lit(grid_levels).cast("array<array<int>>")))
        .selectExpr("x", "y", "grid[0] AS level_x", "grid[1] AS level_y")
        .withColumns({"cell_x": _cell_index("x", "x"), "cell_y": _cell_index("y", "y")})
    )
    return (
        ring_parts.withColumn("cell_x", _explode_cell_range("min_x", "max_x", "x"))
        .join(probes, [*_GRID_LEVEL_COLUMNS, "cell_x", "cell_y"])
        .filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .withColumn("side", evaluate_once(_point_in_ring_sign(col("x"), col("y"))))
        .filter("side >= 0")
        .withColumn("is_on_ring", col("side") == 0)
    )


def _split_rings_into_bands(rings: DataFrame) -> DataFrame:
    """Return one row per ring and band, keeping only the edges that intersect the band.

    Where edges are dropped, the segment that joins their neighbours also lies outside the band,
    so the reduced ring gives the same result for points in the band.
    """
    ring_columns = [name for name in rings.columns if name != "points"]
    edges = transform(_edge_start_indices(), lambda i: array(*_edge_coordinates(i)))
    y1, y2 = col("edge")[1], col("edge")[3]
    sorted_edges = sort_array(collect_list(struct("edge_no", "edge")))
    return (
        rings.select(*ring_columns, posexplode(edges).alias("edge_no", "edge"))
        .withColumn("cell_y", _explode_cell_range(least(y1, y2), greatest(y1, y2), "y"))
        .groupBy(*ring_columns, "cell_y")
        .agg(flatten(sorted_edges["edge"]).alias("points"))
    )


def _cell_index(coordinate: Column | str, axis: str) -> Column:
    return grid_cell(coordinate, f"level_{axis}")


def _explode_cell_range(low: Column | str, high: Column | str, axis: str) -> Column:
    return explode(sequence(_cell_index(low, axis), _cell_index(high, axis)))


def _edge_start_indices() -> Column:
    return expr("sequence(0, size(points) - 4, 2)")


def _edge_coordinates(start: Column) -> list[Column]:
    """Return ``x1``, ``y1``, ``x2`` and ``y2`` of the edge at index ``start`` of ``points``."""
    points = col("points")
    return [points[start + offset] for offset in range(4)]


def _point_in_ring_sign(x: Column, y: Column) -> Column:
    """Return 1 if the point is inside the ring, -1 if it is outside and 0 if it is on the boundary.

    Uses ray casting: each edge crossed to the right of the point flips the sign.
    """

    def update_sign(sign: Column, i: Column) -> Column:
        x1, y1, x2, y2 = _edge_coordinates(i)
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        return (
            when(~y.between(least(y1, y2), greatest(y1, y2)), sign)
            .when((cross_product == 0) & x.between(least(x1, x2), greatest(x1, x2)), 0)
            .when(((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1)), -sign)
            .otherwise(sign)
        )

    return aggregate(_edge_start_indices(), lit(-1), update_sign)
