"""Trapezoidal decomposition of polygons, vectorized over a batch of geometries.

Vertical cuts through every vertex and edge intersection split a geometry into slabs, within which
the edges are ordered by y. The region between two adjacent edges is either fully covered or not
covered at all. This also holds for self-intersecting rings and overlapping polygons.
"""

from __future__ import annotations

import numpy as np

from packhouse.functions import ragged
from packhouse.functions.wkb import Geometries

# Relative tolerance: edges that cross by less than this fraction of |y| are treated as touching.
_ROUNDING_TOLERANCE = 1e-14


def decompose(polygons: Geometries) -> tuple[list[np.ndarray], np.ndarray]:
    """Split each geometry into non-overlapping trapezoids, returned with per-geometry offsets.

    Trapezoids are given as six arrays: left and right x, lower y at each x, and upper y at each x.
    """
    ring_ids = ragged.segment_ids(polygons.points)[:-1]
    starts, ends = polygons.xy[:-1], polygons.xy[1:]
    is_edge = (ring_ids == ragged.segment_ids(polygons.points)[1:]) & (
        starts[:, 0] != ends[:, 0]
    )
    is_leftward = (starts[:, 0] > ends[:, 0])[:, None]
    left, right = (
        np.where(is_leftward, *pair)[is_edge]
        for pair in ((ends, starts), (starts, ends))
    )
    ring_ids = ring_ids[is_edge]
    geom_ids = ragged.segment_ids(polygons.rings[polygons.parts])[ring_ids]

    # Complex numbers sort by real part first, so they act as composite (geometry, x) sort keys.
    left_keys = geom_ids + 1j * left[:, 0]
    right_keys = geom_ids + 1j * right[:, 0]
    cuts = np.union1d(left_keys, right_keys)
    while True:
        first_slab = np.searchsorted(cuts, left_keys)
        n_slabs = np.searchsorted(cuts, right_keys) - first_slab
        slab_ids = ragged.concat_ranges(first_slab, n_slabs)
        edge_ids = np.repeat(np.arange(len(ring_ids)), n_slabs)
        x = np.array([cuts.imag[slab_ids], cuts.imag[slab_ids + 1]])
        (x1, y1), (x2, y2) = left[edge_ids].T, right[edge_ids].T
        y = y1 + (x - x1) / (x2 - x1) * (y2 - y1)
        order = np.lexsort((y.sum(axis=0), slab_ids))
        slab_ids = slab_ids[order]
        edge_ids = edge_ids[order]
        x = x[:, order]
        y = y[:, order]

        gaps = np.diff(y)
        is_same_slab = slab_ids[:-1] == slab_ids[1:]
        crossings = np.flatnonzero(
            is_same_slab & (gaps < -_ROUNDING_TOLERANCE * np.abs(y[:, 1:])).any(axis=0)
        )
        fraction = np.abs(gaps[0, crossings]) / np.abs(gaps[:, crossings]).sum(axis=0)
        crossing_x = x[0, crossings] + fraction * (x[1, crossings] - x[0, crossings])
        refined_cuts = np.union1d(cuts, geom_ids[edge_ids[crossings]] + 1j * crossing_x)
        if len(refined_cuts) == len(cuts):
            break
        cuts = refined_cuts

    lower_edges = np.flatnonzero(
        _is_covered_above(polygons, slab_ids, ring_ids[edge_ids])[:-1] & is_same_slab
    )
    bounds = np.searchsorted(
        geom_ids[edge_ids[lower_edges]], np.arange(len(polygons.parts))
    )
    return [*x[:, lower_edges], *y[:, lower_edges], *y[:, lower_edges + 1]], bounds


def _is_covered_above(
    polygons: Geometries, slab_ids: np.ndarray, ring_ids: np.ndarray
) -> np.ndarray:
    """For edges sorted by slab and y, check whether any polygon covers the region just above."""
    polygon_ids = ragged.segment_ids(polygons.rings)[ring_ids]
    # A ring crosses each slab an even number of times, alternating entry (+1) and exit (-1).
    crossing_signs = np.empty(len(ring_ids), int)
    crossing_signs[np.lexsort((ring_ids, slab_ids))] = 1 - 2 * (
        np.arange(len(ring_ids)) % 2
    )
    # With weight 1 for the exterior ring and 2 for each hole, a polygon covers the regions where
    # its running sum is 1.
    polygon_order = np.lexsort((polygon_ids, slab_ids))
    weights = np.where(ring_ids == polygons.rings[polygon_ids], 1, 2)
    is_covered = np.cumsum((crossing_signs * weights)[polygon_order]) == 1
    coverage_deltas = np.empty(len(ring_ids), int)
    coverage_deltas[polygon_order] = np.diff(is_covered.astype(int), prepend=0)
    return np.cumsum(coverage_deltas) > 0
