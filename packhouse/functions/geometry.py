"""Planar geometry column functions, vectorized over the buffers of each Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    repeat,
)

from packhouse.functions import ragged, trapezoids, wkb
from packhouse.functions.evaluation import make_arrow_udf

GEOJSON_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

# 2-D shape types from the ESRI Shapefile Technical Description (1998).
NULL_SHAPE = 0
POINT_SHAPE = 1
LINE_SHAPE = 3
POLYGON_SHAPE = 5

_SHAPE_HEADER_BYTES = 44
_EXTENT_SCHEMA = "min_x double, min_y double, max_x double, max_y double"


def point_to_wkb(x: Column | str, y: Column | str) -> Column:
    """Encode coordinates as a WKB Point; null if either coordinate is null."""
    position = array(array(array(array(x, y))))
    return make_arrow_udf(_positions_to_wkb, "binary")(lit(wkb.POINT), position)


def shape_to_wkb(shape: Column | str) -> Column:
    """Convert a shapefile record to a WKB Point, MultiLineString or MultiPolygon.

    Returns null if the record is malformed.
    """
    return make_arrow_udf(_shapes_to_wkb, "binary")(shape)


def geojson_to_wkb(geometry_type: Column, coordinates: Column) -> Column:
    """Convert a GeoJSON type and its coordinates (JSON text) to 2-D WKB; null if malformed."""
    type_code = array_position(lit(list(GEOJSON_TYPES)), geometry_type).cast("int")
    # Pad every type to MultiPolygon nesting depth so one schema parses them all in the JVM.
    padding = get(lit([3, 2, 1, 2, 1, 0]), type_code - 1)
    padded_json = concat(
        repeat(lit("["), padding), coordinates, repeat(lit("]"), padding)
    )
    positions = from_json(padded_json, "array<array<array<array<double>>>>")
    return make_arrow_udf(_positions_to_wkb, "binary")(type_code, positions)


def polygon_rings(geom: Column | str) -> Column:
    """Return the rings of a valid MultiPolygon with their indices and extents; otherwise null.

    Ring 0 of each polygon is its exterior ring, and the remaining rings are holes.
    """
    ring_schema = f"polygon_no int, ring_no int, {_EXTENT_SCHEMA}, points array<double>"
    return make_arrow_udf(_polygon_rings, f"array<struct<{ring_schema}>>")(geom)


def polygon_measures(geom: Column | str) -> Column:
    """Return the vertex count, extent and area (minus holes) of a valid MultiPolygon, else null."""
    return make_arrow_udf(
        _polygon_measures, f"n_vertices bigint, {_EXTENT_SCHEMA}, area double"
    )(geom)


def polygon_trapezoids(geom: Column | str) -> Column:
    """Decompose a valid MultiPolygon into non-overlapping trapezoids; otherwise an empty array.

    Each trapezoid has vertical sides at ``x1`` and ``x2``, spanning from a ``low`` to a ``high`` y.
    """
    trapezoid_schema = (
        "x1 double, x2 double, low1 double, low2 double, high1 double, high2 double"
    )
    return make_arrow_udf(_polygon_trapezoids, f"array<struct<{trapezoid_schema}>>")(
        geom
    )


def _shapes_to_wkb(shapes: pa.Array) -> pa.Array:
    data, bounds = ragged.to_byte_buffer(shapes)
    data = np.append(data, np.zeros(_SHAPE_HEADER_BYTES, np.uint8))
    starts, lengths = bounds[:-1], np.diff(bounds)
    shape_type, n_rings, n_points = (
        wkb.read_numbers(data, starts + offset, "<u4").astype(int)
        for offset in (0, 36, 40)
    )
    is_point = shape_type == POINT_SHAPE
    n_rings[is_point] = n_points[is_point] = 1
    header_bytes = np.where(is_point, 4, _SHAPE_HEADER_BYTES + 4 * n_rings)
    is_valid = (lengths == header_bytes + wkb.POINT_BYTES * n_points) & (
        (n_rings > 0) | (n_points == 0)
    )

    # Each record stores the index of the first point of each of its rings.
    shape_bounds = ragged.bounds_of(n_rings * is_valid)
    shape_ids = ragged.segment_ids(shape_bounds)
    ring_no = np.arange(len(shape_ids)) - shape_bounds[shape_ids]
    ring_starts = wkb.read_numbers(
        data, starts[shape_ids] + _SHAPE_HEADER_BYTES + 4 * ring_no, "<u4"
    )
    ring_starts = ring_starts.astype(int) * ~is_point[shape_ids]
    ring_sizes = (
        np.where(
            ring_no + 1 == n_rings[shape_ids],
            n_points[shape_ids],
            np.roll(ring_starts, -1),
        )
        - ring_starts
    )
    is_valid[shape_ids[(ring_sizes <= 0) | (ring_no == 0) & (ring_starts != 0)]] = False
    ring_sizes *= is_valid[shape_ids]
    xy = wkb.read_points(
        data,
        (starts + header_bytes)[shape_ids] + wkb.POINT_BYTES * ring_starts,
        ring_sizes,
    )
    rings = wkb.Geometries(
        shape_bounds, np.arange(len(shape_ids) + 1), ragged.bounds_of(ring_sizes), xy
    )

    # The first ring and each clockwise ring start a new polygon; other rings are holes in the
    # preceding polygon.
    is_line = shape_type == LINE_SHAPE
    part_starts = np.flatnonzero(
        (ring_no == 0) | is_line[shape_ids] | (rings.signed_areas() < 0)
    )
    geometries = rings._replace(
        parts=np.searchsorted(part_starts, shape_bounds),
        rings=np.append(part_starts, len(shape_ids)),
    )
    kinds = np.select(
        [is_point, is_line], [wkb.POINT, wkb.MULTI_LINE_STRING], wkb.MULTI_POLYGON
    )
    return wkb.write(geometries, kinds, is_valid)


def _positions_to_wkb(kinds: pa.Array, items: pa.Array) -> pa.Array:
    kinds = kinds.fill_null(0).to_numpy()
    is_valid = kinds > 0
    geom_ids = np.arange(len(kinds))
    levels = []
    for _ in range(4):
        is_valid[geom_ids[np.array(items.is_null())]] = False
        sizes = items.value_lengths().fill_null(0).to_numpy()
        levels.append((geom_ids, sizes))
        geom_ids = np.repeat(geom_ids, sizes)
        items = items.flatten()
    is_valid[geom_ids[np.array(items.is_null())]] = False
    (
        (_, n_parts),
        (part_geom_ids, n_rings),
        (ring_geom_ids, n_points),
        (point_geom_ids, n_dims),
    ) = levels
    is_valid[point_geom_ids[n_dims < 2]] = False
    coords = np.append(items.to_numpy(zero_copy_only=False), [0, 0])
    xy = coords[ragged.bounds_of(n_dims)[:-1, None] + [0, 1]]

    def split_into_singletons(
        sizes: np.ndarray, should_split: np.ndarray
    ) -> np.ndarray:
        return np.repeat(
            np.where(should_split, 1, sizes), np.where(should_split, sizes, 1)
        )

    # Padding parses a MultiPoint as a single ring and a MultiLineString as a single part, so
    # split them into one part per point or line.
    geom_ring_bounds = ragged.bounds_of(n_rings)[ragged.bounds_of(n_parts)]
    is_multipoint = kinds == wkb.MULTI_POINT
    is_multiline = kinds == wkb.MULTI_LINE_STRING
    points_per_geom = np.diff(ragged.bounds_of(n_points)[geom_ring_bounds])
    n_parts = np.select(
        [is_multipoint, is_multiline],
        [points_per_geom, np.diff(geom_ring_bounds)],
        n_parts,
    )
    n_output_rings = np.where(is_multipoint[ring_geom_ids], n_points, 1)
    n_rings = ragged.segment_sum(n_output_rings, ragged.bounds_of(n_rings), int)
    n_rings = split_into_singletons(
        n_rings, (is_multipoint | is_multiline)[part_geom_ids]
    )
    n_points = split_into_singletons(n_points, is_multipoint[ring_geom_ids])
    geometries = wkb.Geometries(
        *map(ragged.bounds_of, (n_parts, n_rings, n_points)), xy
    )
    return wkb.write(geometries, kinds, is_valid)


def _positions_in_segments(bounds: np.ndarray) -> np.ndarray:
    return ragged.concat_ranges(np.zeros_like(bounds[1:]), np.diff(bounds))


def _build_struct_array(
    schema: str, columns: list, is_null: np.ndarray | None = None
) -> pa.Array:
    names = [field.split()[0] for field in schema.split(",")]
    mask = None if is_null is None else pa.array(is_null)
    return pa.StructArray.from_arrays(columns, names, mask=mask)


def _polygon_rings(geoms: pa.Array) -> pa.Array:
    polygons = wkb.read_valid_polygons(geoms)
    indices = [
        np.repeat(_positions_in_segments(polygons.parts), np.diff(polygons.rings)),
        _positions_in_segments(polygons.rings),
    ]
    points = ragged.to_list_array(polygons.xy.ravel(), 2 * polygons.points)
    columns = [*indices, *polygons.extents(polygons.points), points]
    rings = _build_struct_array(
        f"polygon_no, ring_no, {_EXTENT_SCHEMA}, points", columns
    )
    return ragged.to_list_array(
        rings, polygons.rings[polygons.parts], np.diff(polygons.parts) == 0
    )


def _polygon_measures(geoms: pa.Array) -> pa.Array:
    polygons = wkb.read_valid_polygons(geoms)
    ring_bounds = polygons.rings[polygons.parts]
    areas = np.abs(polygons.signed_areas()) * np.where(
        _positions_in_segments(polygons.rings) == 0, 1, -1
    )
    point_bounds = polygons.points[ring_bounds]
    columns = [
        np.diff(point_bounds),
        *polygons.extents(point_bounds),
        ragged.segment_sum(areas, ring_bounds),
    ]
    return _build_struct_array(
        f"n_vertices, {_EXTENT_SCHEMA}, area", columns, np.diff(polygons.parts) == 0
    )


def _polygon_trapezoids(geoms: pa.Array) -> pa.Array:
    columns, bounds = trapezoids.decompose(wkb.read_valid_polygons(geoms))
    return ragged.to_list_array(
        _build_struct_array("x1, x2, low1, low2, high1, high2", columns), bounds
    )
