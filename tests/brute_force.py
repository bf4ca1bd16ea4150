"""Brute-force, in-memory reference implementations of queries that cannot be expressed in SQL."""

import io
import json
import re
import struct
import zipfile
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

from packhouse.queries import plain_sql
from tests.geodata import encode_wkb
from tests.support import read_table, run_sql, sha256


def iter_accepted_origins(folder, ext):
    for row in read_table(folder, "origins"):
        has_extension = ((row["fmeta"] or {}).get("ext") or "").lower() == ext
        if row["is_open"] and row["is_valid"] and has_extension:
            yield row


def bundles(folder):
    """Yield (origin, status, members, features) for each accepted zip archive."""
    uploads = {
        (entry["parent"], entry["name"]): entry["content"]
        for entry in read_table(folder, "upload_entries")
        if not entry["isdir"]
    }
    for row in iter_accepted_origins(folder, "zip"):
        content = uploads.get((row["fmeta"]["fpath"], row["fname"]))
        row["stem"] = row["fname"].rpartition(".")[0] or row["fname"]
        yield row, *read_shapefile_bundle(content, row["stem"])


def read_shapefile_bundle(content, stem):
    if content is None:
        return "no_source", {}, []
    members = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            if not info.is_dir():
                members.setdefault(info.filename.split("/")[-1], archive.read(info))
    except (zipfile.BadZipFile, zlib.error):
        return "bad_zip", {}, []
    for ext in ("shp", "dbf"):
        if f"{stem}.{ext}" not in members:
            return f"no_{ext}", members, []
    shp = members[f"{stem}.shp"]
    dbf = members[f"{stem}.dbf"]
    try:
        if struct.unpack("<i", shp[32:36])[0] not in (1, 3, 5):
            return "unsupported_shape", members, []
        features = list(
            zip(read_shp_geometries(shp), read_dbf_records(dbf), strict=True)
        )
    except (ValueError, struct.error):
        return "bad_records", members, []
    return "ok", members, [(geom, record) for geom, record in features if record]


def read_shp_geometries(shp):
    offset = 100
    while offset < len(shp):
        (shape_type,) = struct.unpack_from("<i", shp, offset + 8)
        if shape_type == 0:
            yield None
        elif shape_type == 1:
            yield encode_wkb("Point", struct.unpack_from("<2d", shp, offset + 12))
        else:
            n_parts, n_points = struct.unpack_from("<2i", shp, offset + 44)
            part_starts = struct.unpack_from(f"<{n_parts}i", shp, offset + 52)
            points_offset = offset + 52 + 4 * n_parts
            points = [
                struct.unpack_from("<2d", shp, points_offset + 16 * i)
                for i in range(n_points)
            ]
            parts = [
                points[start:end] for start, end in pairwise([*part_starts, n_points])
            ]
            polygons = []
            for ring in parts:
                if not polygons or signed_area(ring) < 0:
                    polygons.append([])
                polygons[-1].append(ring)
            yield (
                encode_wkb("MultiLineString", parts)
                if shape_type == 3
                else encode_wkb("MultiPolygon", polygons)
            )
        offset += 8 + 2 * struct.unpack_from(">i", shp, offset + 4)[0]


def read_dbf_records(dbf):
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    for i in range(n_records):
        record = io.BytesIO(
            struct.unpack_from(f"{record_size}s", dbf, header_size + i * record_size)[0]
        )
        if record.read(1) == b"*":
            yield None
            continue
        fields = {
            dbf[pos : pos + 11]
            .rstrip(b"\0")
            .decode(): record.read(dbf[pos + 16])
            .decode()
            .strip(" ")
            for pos in range(32, header_size - 1, 32)
        }
        values = {
            name: fields.get(name.upper()) or None
            for name in ("ref", "street", "num", "area")
        }
        yield values | {"area": values["area"] and float(values["area"])}


def signed_area(ring):
    exact_points = [(Fraction(x), Fraction(y)) for x, y in [*ring, ring[0]]]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(exact_points)) / 2


def parse_valid_polygons(geom):
    stream = io.BytesIO(geom)

    def read_values(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_header(expected_type):
        byte_order = "><"[read_values("B")[0]]
        geom_type, count = read_values(f"{byte_order}2I")
        if geom_type != expected_type:
            raise struct.error
        return byte_order, range(count)

    try:
        polygons = []
        for _ in read_header(6)[1]:
            byte_order, ring_indices = read_header(3)
            polygons.append(
                [
                    [
                        read_values(f"{byte_order}2d")
                        for _ in range(*read_values(f"{byte_order}I"))
                    ]
                    for _ in ring_indices
                ]
            )
    except (struct.error, IndexError):
        return []
    is_valid = all(
        len(ring) >= 4 and ring[0] == ring[-1] for rings in polygons for ring in rings
    )
    return polygons if is_valid and not stream.read() else []


def covers_point(rings, x, y):
    x, y, inside = Fraction(x), Fraction(y), []
    for ring in rings:
        crossings = 0
        for (x1, y1), (x2, y2) in pairwise(
            [tuple(map(Fraction, point)) for point in ring]
        ):
            in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
                y1, y2
            )
            if in_bbox and (x - x1) * (y2 - y1) == (y - y1) * (x2 - x1):
                return True
            crossings += (x1 > x) != (x2 > x) and y1 + (x - x1) * (y2 - y1) / (
                x2 - x1
            ) > y
        inside.append(crossings % 2)
    return inside[0] and not any(inside[1:])


def unzip_archives(folder):
    return [
        {
            "origin_id": row["id"],
            "member": name,
            "size": len(data),
            "sha256": sha256(data),
        }
        for row, _, members, _ in bundles(folder)
        for name, data in members.items()
    ]


def check_shapefile_bundles(folder):
    return [
        {
            "origin_id": row["id"],
            "status": status,
            "n_members": len(members),
            "n_features": len(features),
            "has_shx": f"{row['stem']}.shx" in members,
            "has_prj": f"{row['stem']}.prj" in members,
        }
        for row, status, members, features in bundles(folder)
    ]


def load_shapefile_features(folder, key="origin_id", wanted=lambda row: True):
    return [
        {key: row["id"], "gid": gid, "geom_hex": geom and geom.hex(), "srid": 31983}
        | record
        for row, _, _, features in bundles(folder)
        if wanted(row)
        for gid, (geom, record) in enumerate(features, 1)
    ]


def stage_parcel_layers(folder):
    def is_pending(row):
        return row["ctype"] == "lotes" and (
            row["kx_cmds"] is None or len(row["kx_cmds"]) == 3
        )

    staged_rows = run_sql(folder, plain_sql.statement("union_staged_parcels"))
    return staged_rows + load_shapefile_features(folder, "gid_prefix", is_pending)


def load_geojson_features(folder):
    store = {
        file["name"]: file["content"] for file in read_table(folder, "store_files")
    }
    rows = []
    for row in iter_accepted_origins(folder, "geojson"):
        content = store.get(f"{row['fhash']}.{row['fmeta']['ext']}")
        if content is None or sha256(content) != row["fhash"]:
            continue
        rows += [
            {"origin_id": row["id"]} | feature
            for feature in read_feature_collection(content)
        ]
    return rows


def read_feature_collection(content):
    try:
        features = json.loads(content.decode())["features"]
    except (ValueError, KeyError, TypeError):
        return
    for gid, feature in enumerate(features if isinstance(features, list) else [], 1):
        geometry = (feature or {}).get("geometry") or {}
        try:
            geom_hex = encode_wkb(geometry["type"], geometry["coordinates"]).hex()
        except (KeyError, TypeError, ValueError, struct.error):
            geom_hex = None
        ref = ((feature or {}).get("properties") or {}).get("ref")
        geom_type = geometry.get("type")
        yield {
            "gid": gid,
            "geom_type": geom_type,
            "geom_hex": geom_hex,
            "srid": 31983,
            "ref": ref,
        }


def load_described_layers(folder):
    store = {
        file["name"]: file["content"] for file in read_table(folder, "store_files")
    }
    origins = {row["id"]: row for row in read_table(folder, "origins")}
    descriptors = {
        row["doc_id"]: row["body"] for row in read_table(folder, "pack_descriptors")
    }
    layers = [
        layer
        for layer in run_sql(folder, plain_sql.statement("descriptor_layer_sources"))
        if layer["status"] == "ok"
        and sha256(store.get(layer["file"]) or b"")
        == origins[layer["origin_id"]]["fhash"]
    ]
    address_origins = [
        origins[layer["origin_id"]]
        | {
            "id": i,
            "is_open": True,
            "ctype": "enderecos",
            "fmeta": {"ext": layer["file"][65:]},
        }
        for i, layer in enumerate(layers)
    ]
    features = defaultdict(list)
    for row in run_sql(
        folder, plain_sql.statement("load_address_csvs"), origins=address_origins
    ):
        if row["status"] == "ok":
            point = (
                None
                if None in (row["x"], row["y"])
                else encode_wkb("Point", (row["x"], row["y"]))
            )
            features[row["origin_id"]].append(
                (row["record_no"], point and point.hex(), None)
            )

    rows = []
    for i, layer in enumerate(layers):
        name, origin_id = layer["file"], layer["origin_id"]
        if name.lower().endswith(".zip"):
            stem = re.sub(r"\.[^.]+$", "", origins[origin_id]["fname"])
            shp_features = read_shapefile_bundle(store[name], stem)[2]
            features[i] = [
                (gid, geom and geom.hex(), record["ref"])
                for gid, (geom, record) in enumerate(shp_features, 1)
            ]
        elif name.lower().endswith(".geojson"):
            features[i] = [
                (f["gid"], f["geom_hex"], f["ref"])
                for f in read_feature_collection(store[name])
            ]
        srid = json.loads(descriptors[layer["doc_id"]])["layers"][layer["layer"]].get(
            "srid"
        )
        srid = srid if type(srid) is int and -(2**31) <= srid < 2**31 else 31983
        rows += [
            {
                "doc_id": layer["doc_id"],
                "layer": layer["layer"],
                "gid": gid,
                "origin_id": origin_id,
            }
            | {"geom_hex": geom_hex, "srid": srid, "ref": ref}
            for gid, geom_hex, ref in features[i]
        ]
    return rows


def layer_profiles(folder):
    layers = defaultdict(Counter)
    for row in read_table(folder, "staged_features"):
        layers[row["origin_id"]][row["geom"], tuple(row.values())] += 1
    profiles = []
    for origin_id, row_counts in layers.items():
        shapes = [
            parse_valid_polygons(geom) for geom, _ in row_counts if geom is not None
        ]
        indexed_rings = [
            pair for shape in shapes for polygon in shape for pair in enumerate(polygon)
        ]
        xs, ys = (
            [point[axis] for _, ring in indexed_rings for point in ring]
            for axis in (0, 1)
        )
        profiles.append(
            {
                "origin_id": origin_id,
                "n_rows": row_counts.total(),
                "n_features": len(row_counts),
                "n_null": len(row_counts) - len(shapes),
                "n_unsound": shapes.count([]),
                "n_vertices": len(xs),
                "min_x": min(xs, default=None),
                "min_y": min(ys, default=None),
                "max_x": max(xs, default=None),
                "max_y": max(ys, default=None),
                "total_area": float(
                    sum(
                        abs(signed_area(ring)) * (-1 if i else 1)
                        for i, ring in indexed_rings
                    )
                ),
            }
        )
    return profiles


def addresses_in_parcels(folder):
    parcels = []
    for row in run_sql(folder, plain_sql.statement("union_staged_parcels")):
        if row["geom_hex"] is not None and row["srid"] == 31983:
            for rings in parse_valid_polygons(bytes.fromhex(row["geom_hex"])):
                xs, ys = zip(*(point for ring in rings for point in ring))
                parcels.append((min(xs), max(xs), min(ys), max(ys), rings, row))
    rows = []
    for address in run_sql(folder, plain_sql.statement("load_address_csvs")):
        x, y = address["x"], address["y"]
        if x is None or y is None:
            continue
        matches = {
            (row["gid_prefix"], row["gid"])
            for x1, x2, y1, y2, rings, row in parcels
            if x1 <= x <= x2 and y1 <= y <= y2 and covers_point(rings, x, y)
        }
        best_match = min(
            matches, key=lambda parcel: (-parcel[0], parcel[1]), default=(None, None)
        )
        rows.append(
            {"origin_id": address["origin_id"], "record_no": address["record_no"]}
            | {
                "n_parcels": len(matches),
                "parcel_origin_id": best_match[0],
                "parcel_gid": best_match[1],
            }
        )
    return rows


def read_valid_parcels(folder):
    """Yield (row, polygons, bounding box) for each valid parcel."""
    for row in run_sql(folder, plain_sql.statement("union_staged_parcels")):
        polygons = parse_valid_polygons(bytes.fromhex(row["geom_hex"] or ""))
        points = [point for rings in polygons for ring in rings for point in ring]
        if points and row["srid"] == 31983:
            xs, ys = zip(*points)
            yield row, polygons, (min(xs), min(ys), max(xs), max(ys))


def compute_intersection_area(*shapes):
    """Compute the intersection area by trapezoidal decomposition, using exact arithmetic.

    Splits the plane at every vertex and edge crossing, then tests one point per trapezoid.
    """
    edges = [
        (x1, x2, (y2 - y1) / (x2 - x1), y1 - x1 * (y2 - y1) / (x2 - x1))
        for ring in (
            ring for polygons in shapes for rings in polygons for ring in rings
        )
        for (x1, y1), (x2, y2) in map(
            sorted, pairwise([tuple(map(Fraction, p)) for p in ring])
        )
        if x1 < x2
    ]
    slab_bounds = {x for edge in edges for x in edge[:2]}
    for e1, e2 in combinations(edges, 2):
        x = e1[0] if e1[2] == e2[2] else (e2[3] - e1[3]) / (e1[2] - e2[2])
        if max(e1[0], e2[0]) < x < min(e1[1], e2[1]):
            slab_bounds.add(x)
    area = 0
    for left, right in pairwise(sorted(slab_bounds)):
        x = (left + right) / 2
        edge_ys = sorted(
            {slope * x + intercept for x1, x2, slope, intercept in edges if x1 < x < x2}
        )
        for low, high in pairwise(edge_ys):
            y = (low + high) / 2
            if all(
                any(rings and covers_point(rings, x, y) for rings in polygons)
                for polygons in shapes
            ):
                area += (right - left) * (high - low)
    return float(area)


def overlapping_parcels(folder):
    sorted_parcels = sorted(
        read_valid_parcels(folder), key=lambda parcel: parcel[0]["geom_hex"]
    )
    parcels = {
        (row["gid_prefix"], row["gid"]): (bbox, row["geom_hex"], polygons)
        for row, polygons, bbox in reversed(sorted_parcels)
    }
    overlaps = defaultdict(list)
    keys_by_min_x = sorted(parcels, key=lambda key: parcels[key][0])
    for i, a in enumerate(keys_by_min_x):
        bbox, geom_hex, polygons = parcels[a]
        for b in keys_by_min_x[i + 1 :]:
            other_bbox, other_hex, other_polygons = parcels[b]
            if other_bbox[0] >= bbox[2]:
                break
            if (
                geom_hex != other_hex
                and other_bbox[1] < bbox[3]
                and bbox[1] < other_bbox[3]
            ):
                if (area := compute_intersection_area(polygons, other_polygons)) > 0.01:
                    overlaps[a].append((b[0], area))
                    overlaps[b].append((a[0], area))
    return [
        {
            "gid_prefix": layer,
            "gid": gid,
            "n_overlaps": len(overlaps[layer, gid]),
            "n_same_layer": sum(
                other_layer == layer for other_layer, _ in overlaps[layer, gid]
            ),
            "max_overlap_area": max(
                (area for _, area in overlaps[layer, gid]), default=0.0
            ),
        }
        for layer, gid in parcels
    ]


def build_address_register(folder):
    candidates = [
        (
            (1, str(row["surveyed"] or ""), row["origin_id"], row["record_no"]),
            row | {"source": "point"},
        )
        for row in run_sql(folder, plain_sql.statement("load_address_csvs"))
        if None not in (row["x"], row["y"])
    ]
    for row, _, (x1, y1, x2, y2) in read_valid_parcels(folder):
        row |= {
            "x": (x1 + x2) / 2,
            "y": (y1 + y2) / 2,
            "source": "parcel",
            "postcode": None,
        }
        row |= {"origin_id": row["gid_prefix"], "house_number": row["num"]}
        candidates.append(((0, row["origin_id"], row["gid"], row["x"], row["y"]), row))

    jurisd_by_origin = {
        row["id"]: row["jurisd_osm_id"] for row in read_table(folder, "origins")
    }
    rows_by_address = defaultdict(list)
    for _, row in sorted(candidates, key=lambda candidate: candidate[0]):
        street, house_number = (
            re.sub(" +", " ", row[name] or "").strip(" ").lower()
            for name in ("street", "house_number")
        )
        if (
            street
            and house_number not in ("", "s/n")
            and jurisd_by_origin[row["origin_id"]] is not None
        ):
            rows_by_address[
                jurisd_by_origin[row["origin_id"]], street, house_number
            ].append(row)
    return [
        dict(zip(("jurisd_osm_id", "street", "house_number"), address))
        | {"n_origins": len({row["origin_id"] for row in rows})}
        | {
            name: rows[-1][name]
            for name in ("source", "origin_id", "x", "y", "postcode")
        }
        for address, rows in rows_by_address.items()
    ]


def load_into_corrected_copy(folder):
    jurisdictions = {
        row["osm_id"]: row | {"state": "kept"}
        for row in read_table(folder, "jurisdictions")
    }
    for row in run_sql(folder, plain_sql.statement("load_countries")):
        jurisdictions.setdefault(row["osm_id"], row | {"state": "country_added"})
    for row in run_sql(folder, plain_sql.statement("subdivision_drift")):
        if row["field"] in ("name", "name_en"):
            jurisdictions[row["osm_id"]] |= {
                row["field"]: row["source_value"],
                "state": "corrected",
            }
    load_sql = plain_sql.statement("load_jurisdictions_from_statements")
    columns = "osm_id jurisd_base_id abbrev isolabel_ext name name_en wikidata_id"
    columns += " admin_level parent_id"
    return [
        {column: row[column] for column in columns.split()}
        | {
            "state": (
                "loaded" if row["is_new"] else jurisdictions[row["osm_id"]]["state"]
            )
        }
        for row in run_sql(folder, load_sql, jurisdictions=list(jurisdictions.values()))
    ]


QUERIES = {
    query.__name__: query
    for query in (
        unzip_archives,
        check_shapefile_bundles,
        load_shapefile_features,
        stage_parcel_layers,
        load_geojson_features,
        layer_profiles,
        addresses_in_parcels,
        overlapping_parcels,
        build_address_register,
        load_described_layers,
        load_into_corrected_copy,
    )
}
