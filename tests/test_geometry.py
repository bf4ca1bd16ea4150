"""Compare batch geometry codecs with per-value references. Corrupt geometries are synthetic."""

import json
import random
import struct

import pytest
from pyspark.sql.functions import col

from packhouse.functions import geometry
from tests import brute_force
from tests.geodata import build_shp, encode_wkb
from tests.support import collect_rows


def apply_column_function(spark, function, values, data_type="binary"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"id int, value {data_type}"
    ).coalesce(2)
    rows = collect_rows(
        df.select("id", function(col("value")).alias("result")).orderBy("id")
    )
    return [row["result"] for row in rows]


def make_random_ring(rng):
    vertices = [
        (rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(rng.randint(2, 7))
    ]
    return [*vertices, vertices[rng.random() < 0.05]]


def test_polygon_measures_handles_both_byte_orders_and_invalid_wkb(spark):
    rng = random.Random(12)
    values = [None, b"", b"\x01"]
    for _ in range(400):
        polygons = [
            [make_random_ring(rng) for _ in range(rng.randrange(3))]
            for _ in range(rng.randrange(4))
        ]
        wkb = encode_wkb("MultiPolygon", polygons, rng.choice("<>"))
        offset = rng.randrange(min(len(wkb), 22))
        corrupted = [wkb[:-1], wkb + b"\0", wkb[:offset] + b"\xff" + wkb[offset + 1 :]]
        values.append(rng.choice([wkb] * 6 + corrupted))

    for value, measures in zip(
        values, apply_column_function(spark, geometry.polygon_measures, values)
    ):
        rings = [
            pair
            for polygon in brute_force.parse_valid_polygons(value or b"")
            for pair in enumerate(polygon)
        ]
        assert bool(measures) == bool(rings)
        if rings:
            xs, ys = zip(*(point for _, points in rings for point in points))
            area = sum(
                abs(brute_force.signed_area(points)) * (-1 if ring_index else 1)
                for ring_index, points in rings
            )
            assert list(measures.values()) == [
                len(xs),
                min(xs),
                min(ys),
                max(xs),
                max(ys),
                area,
            ]


def test_shape_to_wkb_converts_mixed_types_in_one_batch(spark):
    rng = random.Random(13)
    files = [build_shp(1, [(1.5, -2.0)])] * 3
    files += [
        build_shp(shape_type, [[make_random_ring(rng) for _ in range(n)]])
        for shape_type in (3, 5)
        for n in [0, 1, 2, 5] * 9
    ]
    rng.shuffle(files)
    records = [file[108:] for file in files]
    two_rings = build_shp(5, [[make_random_ring(rng), make_random_ring(rng)]])[108:]
    malformed = [None, records[0][:-1], two_rings[:44] + b"\1" + two_rings[45:]]
    malformed += [
        two_rings[:48] + bad_byte + two_rings[49:] for bad_byte in (b"\0", b"\xff")
    ]
    expected = [None] * len(malformed) + [
        next(brute_force.read_shp_geometries(file)) for file in files
    ]
    assert (
        apply_column_function(spark, geometry.shape_to_wkb, malformed + records)
        == expected
    )


@pytest.mark.parametrize("names", [geometry.GEOJSON_TYPES, ["Unknown"]])
def test_geojson_to_wkb_converts_mixed_types_in_one_batch(spark, names):
    rng = random.Random(14)

    def make_coordinates(depth):
        if depth == 0:
            return [rng.random() for _ in range(rng.choice([2, 3] * 9 + [1]))]
        return [
            make_coordinates(depth - 1) if rng.random() < 0.97 else None
            for _ in range(rng.randrange(4))
        ]

    def try_encode_wkb(geometry_type, coordinates):
        try:
            return encode_wkb(geometry_type, coordinates)
        except (TypeError, ValueError, struct.error):
            return None

    cases = [
        (name, make_coordinates(depth))
        for name, depth in zip(names, (0, 1, 2, 1, 2, 3))
        for _ in range(50)
    ]
    rng.shuffle(cases)
    actual = apply_column_function(
        spark,
        lambda pair: geometry.geojson_to_wkb(pair[0], pair[1]),
        [[name, json.dumps(coordinates)] for name, coordinates in cases],
        "array<string>",
    )
    assert actual == [try_encode_wkb(*case) for case in cases]
