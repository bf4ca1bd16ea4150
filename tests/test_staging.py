"""Tests for extracting and loading deliveries. All corrupt archives here are synthetic."""

import json
import random

import pytest

from packhouse.operators import other_formats, overlaps, spatial
from packhouse.plans import intake, staging
from packhouse.queries import layers
from packhouse.sources.content import hash_files
from packhouse.sources.filesystem import BLOCK_BYTES
from packhouse.sources.publications import ViewCatalog
from tests import brute_force
from tests.geodata import encode_multipolygon, build_parcel_zip, make_square, build_zip
from tests.support import make_origin, collect_rows, sha256, make_store_file


def test_staging_loads_each_layer_once_and_retries_failures(
    spark, make_workspace, tmp_path
):
    names = {1: "a.zip", 2: "b.zip", 3: "c.zip", 4: "d.rar"}
    workspace = make_workspace(
        origins=[
            make_origin(i, b"", f"/home/{name}", ctype="lotes")
            for i, name in names.items()
        ]
    )
    home = tmp_path / "home"
    home.mkdir()
    polygon_with_hole = [make_square(0, 0, 9), make_square(1, 1, 2)[::-1]]
    (home / "a.zip").write_bytes(
        build_parcel_zip("a", [[*polygon_with_hole, make_square(20, 0, 1)]])
    )
    (home / "b.zip").write_bytes(build_parcel_zip("b", [None])[:-40])

    first_run = staging.stage_parcel_layers(
        workspace, intake.list_uploads(workspace, home)
    )
    expected_row = (
        1,
        1,
        encode_multipolygon(polygon_with_hole, [make_square(20, 0, 1)]),
        31983,
        "r0",
        "Rua A",
        "1",
        1.5,
    )
    assert collect_rows(first_run.rows, "*") == [expected_row]
    assert collect_rows(first_run.failures, "*") == [
        (2, "bad_zip"),
        (3, "no_source"),
        (4, "not_a_zip"),
    ]

    (home / "b.zip").write_bytes(build_parcel_zip("b", [None]))
    second_run = staging.stage_parcel_layers(
        workspace, intake.list_uploads(workspace, home)
    )
    assert collect_rows(second_run.failures, "origin_id") == [(3,), (4,)]
    assert collect_rows(workspace.loaded_features.read(), "origin_id") == [(1,), (2,)]
    assert collect_rows(
        workspace.publications.read(staging.PARCELS_VIEW), "gid_prefix"
    ) == [(1,), (2,)]

    profiles_df = layers.layer_profiles(spark, workspace.current())
    assert collect_rows(profiles_df, "origin_id", "total_area") == [(1, 78.0), (2, 0.0)]

    worklist_df = layers.staging_worklist(spark, workspace.current())
    expected_steps = "prepare -> /srv/staging/orig4\nload d.shp -> t4_01"
    assert collect_rows(worklist_df, "*")[-1] == (4, 4, 2, expected_steps)


def test_large_archive_is_streamed_and_extracted_in_blocks(make_workspace, tmp_path):
    large_content = random.Random(10).randbytes(BLOCK_BYTES * 5 // 2)
    archives = {
        "a.zip": build_zip([("x/large", large_content), ("empty", b"")]),
        "b.zip": b"no zip",
    }
    (tmp_path / "home").mkdir()
    for name, data in archives.items():
        (tmp_path / "home" / name).write_bytes(data)
    workspace = make_workspace(
        origins=[
            make_origin(i, b"", f"/home/{name}") for i, name in enumerate(archives)
        ]
    )
    entries_df = intake.list_uploads(workspace, tmp_path / "home")
    hashed_rows = collect_rows(hash_files(entries_df), "name", "hash", "n_bytes")
    assert hashed_rows == [
        (name, sha256(data), len(data)) for name, data in archives.items()
    ]

    blocks_df, failures_df = staging.unzip_archives(workspace, entries_df)
    rows = collect_rows(blocks_df, "member", "block_no", "size", "sha256", "content")
    assert [row[:4] for row in rows] == [
        ("empty", 0, 0, sha256(b"")),
        ("large", 0, None, None),
        ("large", 1, None, None),
        ("large", 2, len(large_content), sha256(large_content)),
    ]
    assert b"".join(row[4] for row in rows) == large_content
    assert collect_rows(failures_df, "*") == [(1, "bad_zip")]


def test_geojson_load_reports_failure_reasons(make_workspace):
    contents = [b'{"features": []}', b"<html>", b"altered", b"absent"]
    workspace = make_workspace(
        origins=[make_origin(i, data, "/a.geojson") for i, data in enumerate(contents)],
        store_files=[make_store_file(data, "geojson") for data in contents[:2]]
        + [make_store_file(contents[2], "geojson", content=contents[0])],
    )
    failures_df = staging.load_geojson(workspace).failures
    assert collect_rows(failures_df, "*") == [
        (1, "not_a_collection"),
        (2, "corrupt_copy"),
        (3, "no_copy"),
    ]


def test_only_valid_addresses_are_published(make_workspace):
    csv_bytes = b"header\n1,Rua A,007,,1.5,-2,\n2,short\n"
    workspace = make_workspace(
        origins=[make_origin(1, csv_bytes, "/a.csv", ctype="enderecos")],
        store_files=[make_store_file(csv_bytes, "csv")],
    )
    records_df = staging.publish_csv_deliveries(workspace)
    assert collect_rows(records_df, "status") == [("field_count",), ("ok",)]
    published_df = workspace.publications.read(staging.ADDRESSES_VIEW)
    assert collect_rows(published_df, "house_number", "x", "y") == [("007", 1.5, -2.0)]


def test_other_formats_are_profiled_best_effort(make_workspace):
    kml = b"""<kml><Folder><Placemark id="a"/><k:Placemark></k:Placemark></Folder><Folder/>
        <!-- <Placemark> --><![CDATA[<Folder>]]><Placemarks/></kml>"""
    files = [
        (
            "kmz",
            build_zip(
                [
                    ("doc.kml", kml),
                    ("more/B.KML", b"<Placemark/>"),
                    ("icon.png", b"<Folder>"),
                ]
            ),
        ),
        ("kmz", build_zip([("icon.png", b"")])),
        ("kmz", build_zip([("doc.kml", kml)])[:-30]),
        ("DWG", b"AC1027\0"),
        ("rar", b"Rar!\x1a\x07\x01\0"),
        ("pbf", b"<html>"),
    ]
    inputs = make_workspace(
        origins=[
            make_origin(i, data, f"/a.{ext}")
            for i, (ext, data) in enumerate([*files, ("rar", b"gone")])
        ],
        store_files=[make_store_file(data, ext) for ext, data in files],
    ).inputs
    profiles_df = other_formats.profile_other_formats(
        inputs.origins, inputs.store_files
    )
    assert collect_rows(
        profiles_df, "origin_id", "status", "version", "n_layers", "n_features"
    ) == [
        (0, "ok", None, 3, 3),
        (1, "no_kml", None, None, None),
        (2, "bad_zip", None, None, None),
        (3, "not_decoded", "AC1027", None, None),
        (4, "not_decoded", "RAR5", None, None),
        (5, "wrong_format", None, None, None),
        (6, "no_copy", None, None, None),
    ]


def test_point_in_polygon_join_matches_brute_force_for_varied_parcels(spark):
    rng = random.Random(9)
    shapes = []
    for _ in range(60):
        x, y, max_offset = (
            rng.randint(-20, 20),
            rng.randint(-20, 20),
            rng.choice([1, 4, 16, 10**7]),
        )
        vertices = [
            (
                x + rng.randint(-max_offset, max_offset),
                y + rng.randint(-max_offset, max_offset),
            )
            for _ in range(5)
        ]
        shapes.append([[*vertices, vertices[0]]])
    parcels = [
        (rng.randrange(4), rng.randrange(-15, 15), rng.choice(shapes))
        for _ in range(120)
    ]
    for gid in range(3):
        # A random-walk polygon with a hole and enough short edges to be split into bands.
        exterior = [(0, 0)]
        for _ in range(300):
            x, y = exterior[-1]
            exterior.append((x + rng.randint(-4, 4), y + rng.choice([-0.5, 0, 0.5])))
        parcels.append((9, gid, [[*exterior, (0, 0)], make_square(-2, -2, 4)]))
    points = [(rng.randint(-40, 40) / 2, rng.randint(-20, 20) / 2) for _ in range(200)]

    expected = []
    for x, y in points:
        matches = {
            (layer, gid)
            for layer, gid, rings in parcels
            if brute_force.covers_point(rings, x, y)
        }
        best_match = min(
            matches, key=lambda parcel: (-parcel[0], parcel[1]), default=(None, None)
        )
        expected.append((x, y, len(matches), *best_match))
    matched_df = spatial.join_points_to_parcels(
        spark.createDataFrame(points, "x double, y double"),
        spark.createDataFrame(
            [(layer, gid, encode_multipolygon(rings)) for layer, gid, rings in parcels],
            "origin_id long, gid long, geom binary",
        ),
    )
    assert collect_rows(matched_df, "*") == sorted(expected)


def test_overlap_area_is_exact_for_self_intersecting_and_overlapping_polygons(spark):
    rng = random.Random(11)

    def make_random_ring(max_offset):
        vertices = [
            (rng.randint(-max_offset, max_offset), rng.randint(-max_offset, max_offset))
            for _ in range(4)
        ]
        return [*vertices, vertices[0]]

    shapes = [
        [[make_random_ring(max_offset), make_random_ring(3)], [make_random_ring(4)]]
        for max_offset in (2, 5, 9, 70, 900)
    ]
    shapes += [[[make_square(2000, 0, 1)]], [[make_square(2001, 0, 1)]], shapes[0]]
    parcels = [
        (gid % 2, gid, encode_multipolygon(*shape)) for gid, shape in enumerate(shapes)
    ]
    overlaps_df = overlaps.compute_parcel_overlaps(
        spark.createDataFrame(parcels, "origin_id long, gid long, geom binary")
    )
    for gid, *metrics in collect_rows(
        overlaps_df, "gid", "n_overlaps", "n_same_layer", "max_overlap_area"
    ):
        areas = [
            brute_force.compute_intersection_area(shapes[gid], other)
            * (other != shapes[gid])
            for other in shapes
        ]
        overlap_layers = [
            other_gid % 2 for other_gid, area in enumerate(areas) if area > 0.01
        ]
        assert metrics == [
            len(overlap_layers),
            overlap_layers.count(gid % 2),
            pytest.approx(max(areas)),
        ]


def test_descriptor_layers_load_once_and_failures_are_retried(spark, make_workspace):
    zips = [build_parcel_zip("a", [[make_square(0, 0, side)]]) for side in (1, 2)]
    files = [{"p": p, "file": f"{sha256(data)}.zip"} for p, data in enumerate(zips)]
    body = json.dumps(
        {"files": files, "layers": {f"l{p}": {"file": p} for p in range(3)}}
    )
    workspace = make_workspace(
        origins=[make_origin(i, data) for i, data in enumerate(zips)],
        store_files=[make_store_file(zips[0], "zip")],
        pack_descriptors=[{"doc_id": 1, "pack_id": 1, "body": body}],
    )
    first_run = staging.load_described_layers(
        workspace, workspace.inputs.pack_descriptors
    )
    assert collect_rows(first_run.failures, "layer", "reason") == [
        ("l1", "no_source"),
        ("l2", "no_file"),
    ]

    restored_files = [(files[1]["file"], sha256(zips[1]), zips[1])]
    workspace.store.put(
        spark.createDataFrame(
            restored_files, "target string, hash string, content binary"
        )
    )
    second_run = staging.load_described_layers(
        workspace, workspace.inputs.pack_descriptors
    )
    assert collect_rows(second_run.rows, "layer", "gid") == [("l0", 1), ("l1", 1)]


def test_published_views_are_replaced_by_name_and_persist_across_sessions(
    spark, tmp_path
):
    catalog = ViewCatalog(spark, tmp_path / "published")
    catalog.publish("Parcels", spark.range(5))
    catalog.publish("nothing", spark.range(0))
    catalog.publish("parcels", spark.range(7, 9))
    (tmp_path / "streets.csv").write_text("name\nold\n")
    catalog.publish_csv("streets", tmp_path / "streets.csv", [("street", "string")])
    (tmp_path / "streets.csv").write_text("name\nnew\n")
    with pytest.raises(ValueError, match="plain SQL name"):
        catalog.publish("../elsewhere", spark.range(1))

    new_session = spark.newSession()
    assert ViewCatalog(new_session, tmp_path / "published").attach() == [
        "nothing",
        "parcels",
        "streets",
    ]
    union_query = (
        "SELECT string(id) FROM (TABLE parcels UNION TABLE nothing) UNION TABLE streets"
    )
    assert collect_rows(new_session.sql(union_query), "*") == [("7",), ("8",), ("new",)]
