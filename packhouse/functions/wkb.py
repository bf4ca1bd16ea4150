"""Vectorized reading and writing of 2D well-known binary (WKB) for Arrow batches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from packhouse.functions import ragged

# WKB geometry type codes. The code of a Multi* type is the code of its part type plus three.
POINT, LINE_STRING, POLYGON, MULTI_POINT, MULTI_LINE_STRING, MULTI_POLYGON = range(1, 7)

POINT_BYTES = 16
_HEADER_BYTES = 9


class Geometries(NamedTuple):
    """A batch of geometries stored as nested ragged arrays: geometry > part > ring > point.

    ``parts``, ``rings`` and ``points`` hold the offsets of each geometry, part and ring into the
    next level, and ``xy`` holds the coordinates. A line is stored as a part with one ring, and a
    point as a ring with one point.
    """

    parts: np.ndarray
    rings: np.ndarray
    points: np.ndarray
    xy: np.ndarray

    def signed_areas(self) -> np.ndarray:
        """Return the signed area of each ring, which is negative for clockwise rings."""
        # Coordinates are huge relative to a parcel, so translate each ring to its first point
        # to preserve precision.
        x, y = (self.xy - self.xy[np.repeat(self.points[:-1], np.diff(self.points))]).T
        cross_products = x * np.roll(y, -1) - np.roll(x, -1) * y
        cross_products[self.points[1:][np.diff(self.points) > 0] - 1] = 0
        return ragged.segment_sum(cross_products, self.points) / 2

    def extents(self, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the bounding box (min x, min y, max x, max y) of each range of points."""
        return [
            ragged.segment_reduce(reducer, self.xy[:, axis], offsets)
            for reducer in (np.minimum, np.maximum)
            for axis in (0, 1)
        ]


def read_numbers(
    data: np.ndarray, offsets: np.ndarray, dtype: str, is_big_endian=False
) -> np.ndarray:
    """Read one ``dtype`` value at each byte offset. Offsets do not need to be aligned."""
    size = np.dtype(dtype).itemsize
    if not len(offsets):
        return np.empty(0, dtype)
    values = sliding_window_view(data, size)[offsets].view(dtype).ravel()
    return (
        np.where(is_big_endian, values.byteswap(), values)
        if np.any(is_big_endian)
        else values
    )


def read_points(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, is_big_endian=False
) -> np.ndarray:
    """Read ``counts`` points from each byte offset in ``starts``, as rows of (x, y)."""
    offsets = np.repeat(starts, 2 * counts) + 8 * ragged.concat_ranges(
        np.zeros_like(counts), 2 * counts
    )
    needs_swap = np.repeat(np.broadcast_to(is_big_endian, len(counts)), 2 * counts)
    return read_numbers(data, offsets, "<f8", needs_swap).reshape(-1, 2)


def write(
    geometries: Geometries, type_codes: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    """Encode each geometry as little-endian WKB of the given type, or null if not ``is_valid``."""
    part_types = np.repeat((type_codes - 1) % 3 + 1, np.diff(geometries.parts))
    ring_types = np.repeat(part_types, np.diff(geometries.rings))
    separator = pa.scalar(b"", pa.large_binary())

    def encode_counts(offsets: np.ndarray, has_count: np.ndarray) -> pa.Array:
        counts = np.diff(offsets)[has_count].astype("<u4")
        return ragged.to_binary_array(counts, ragged.bounds_of(has_count))

    def encode_with_header(
        codes: np.ndarray, items: pa.Array, offsets: np.ndarray, has_count
    ) -> pa.Array:
        headers = np.zeros((len(codes), 5), np.uint8)
        headers[:, 0], headers[:, 1] = 1, codes
        return pc.binary_join_element_wise(
            ragged.to_binary_array(headers.ravel(), 5 * np.arange(len(codes) + 1)),
            encode_counts(offsets, has_count),
            pc.binary_join(ragged.to_list_array(items, offsets), separator),
            separator,
        )

    coordinates = ragged.to_binary_array(
        geometries.xy.astype("<f8").ravel(), 2 * geometries.points
    )
    counts = encode_counts(geometries.points, ring_types != POINT)
    rings = pc.binary_join_element_wise(counts, coordinates, separator)
    parts = encode_with_header(
        part_types, rings, geometries.rings, part_types == POLYGON
    )
    multi_wkb = encode_with_header(
        type_codes, parts, geometries.parts, type_codes > POLYGON
    )
    single_wkb = pc.binary_join(
        ragged.to_list_array(parts, geometries.parts), separator
    )
    return pc.if_else(
        pa.array(type_codes > POLYGON, mask=~is_valid), multi_wkb, single_wkb
    )


def read_valid_polygons(values: pa.Array) -> Geometries:
    """Parse MultiPolygons of either byte order. Invalid values and other types get no parts.

    A MultiPolygon is valid if it is not empty and every ring is closed, has at least four points
    and contains no infinite or NaN coordinates.
    """
    data, offsets = ragged.to_byte_buffer(values)
    is_valid, n_polygons, (geom_idx, polygon_idx, start, count, is_big_endian) = (
        _scan_headers(data, offsets)
    )
    xy = read_points(data, start, count, is_big_endian)
    points = ragged.bounds_of(count)
    is_closed = (xy[points[:-1]] == xy[points[1:] - 1]).all(axis=1)
    is_finite = ragged.segment_sum(~np.isfinite(xy).all(axis=1), points) == 0
    is_valid[geom_idx[~(is_closed & is_finite)]] = False
    is_valid &= np.bincount(geom_idx, minlength=len(values)) > 0

    ring_mask = is_valid[geom_idx]
    parts = ragged.bounds_of(n_polygons * is_valid)
    rings = ragged.bounds_of(
        np.bincount((parts[geom_idx] + polygon_idx)[ring_mask], minlength=parts[-1])
    )
    return Geometries(
        parts,
        rings,
        ragged.bounds_of(count[ring_mask]),
        xy[np.repeat(ring_mask, count)],
    )


def _scan_headers(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the headers of all WKB values in lockstep, skipping the coordinates.

    Returns a mask of well-formed values, the polygon count of each value, and for each ring its
    geometry index, polygon index, byte offset, point count and byte order.
    """
    cursors, ends = offsets[:-1].copy(), offsets[1:]
    is_well_formed = np.ones(len(ends), bool)
    is_big_endian = np.zeros(len(ends), bool)

    def filter_valid(rows: np.ndarray, condition: np.ndarray) -> np.ndarray:
        is_well_formed[rows[~condition]] = False
        return rows[condition]

    def read_uint32(rows: np.ndarray, offset: int) -> np.ndarray:
        return read_numbers(
            data, cursors[rows] + offset, "<u4", is_big_endian[rows]
        ).astype(int)

    def read_header(rows: np.ndarray, type_code: int, counts: np.ndarray) -> None:
        rows = filter_valid(rows, cursors[rows] + _HEADER_BYTES <= ends[rows])
        is_big_endian[rows] = data[cursors[rows]] == 0
        rows = filter_valid(
            rows, (data[cursors[rows]] <= 1) & (read_uint32(rows, 1) == type_code)
        )
        counts[rows] = read_uint32(rows, 5)
        cursors[rows] += _HEADER_BYTES

    n_polygons, n_started, rings_left = np.zeros((3, len(ends)), int)
    active = np.arange(len(ends))
    rings = [np.empty((5, 0), int)]
    read_header(active, MULTI_POLYGON, n_polygons)
    while len(active):
        polygon_rows = active[
            (rings_left[active] == 0) & (n_started[active] < n_polygons[active])
        ]
        read_header(polygon_rows, POLYGON, rings_left)
        n_started[polygon_rows] += 1

        rows = active[rings_left[active] > 0]
        rows = filter_valid(rows, cursors[rows] + 4 <= ends[rows])
        counts = read_uint32(rows, 0)
        has_valid_size = (counts >= 4) & (
            cursors[rows] + 4 + POINT_BYTES * counts <= ends[rows]
        )
        rows, counts = filter_valid(rows, has_valid_size), counts[has_valid_size]
        rings.append(
            np.array(
                [
                    rows,
                    n_started[rows] - 1,
                    cursors[rows] + 4,
                    counts,
                    is_big_endian[rows],
                ]
            )
        )
        cursors[rows] += 4 + POINT_BYTES * counts
        rings_left[rows] -= 1
        has_more = (rings_left[active] > 0) | (n_started[active] < n_polygons[active])
        active = active[is_well_formed[active] & has_more]

    ring_info = np.concatenate(rings, axis=1)
    return (
        is_well_formed & (cursors == ends),
        n_polygons,
        ring_info[:, np.argsort(ring_info[2])],
    )
