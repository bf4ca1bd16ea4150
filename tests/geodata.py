"""Builders for small zip archives, shapefiles and geometries used as test data."""

import io
import struct
import warnings
import zipfile

PARCEL_FIELDS = (
    ("REF", "C", 12),
    ("STREET", "C", 28),
    ("NUM", "C", 6),
    ("AREA", "N", 10),
)


def make_square(x, y, side):
    """Return a clockwise square ring. Reverse it to get a hole."""
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a zip archive from (name, content) pairs, preserving their order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def build_shp(shape_type, shapes):
    """Build a .shp file. Each shape is an (x, y) point, a list of parts, or ``None`` (null shape)."""
    body = b""
    for record_no, shape in enumerate(shapes, 1):
        if shape is None:
            content = struct.pack("<i", 0)
        elif isinstance(shape, tuple):
            content = struct.pack("<i2d", shape_type, *shape)
        else:
            part_starts = [sum(map(len, shape[:i])) for i in range(len(shape))]
            points = [point for part in shape for point in part]
            content = struct.pack(
                f"<i32x2i{len(part_starts)}i",
                shape_type,
                len(shape),
                len(points),
                *part_starts,
            )
            content += b"".join(struct.pack("<2d", *point) for point in points)
        body += struct.pack(">2i", record_no, len(content) // 2) + content
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2)
    return header + struct.pack("<2i64x", 1000, shape_type) + body


def build_dbf(records, fields=PARCEL_FIELDS, deleted=(), encoding="utf-8"):
    record_size = 1 + sum(size for _, _, size in fields)
    data = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), record_size
    )
    for name, field_type, size in fields:
        data += struct.pack("<11sc4xB15x", name.encode(), field_type.encode(), size)
    data += b"\r"
    for i, record in enumerate(records):
        data += b"*" if i in deleted else b" "
        data += b"".join(
            value.encode(encoding).ljust(field[2])
            for value, field in zip(record, fields)
        )
    return data + b"\x1a"


def build_parcel_zip(name, shapes):
    """Build a valid zipped polygon shapefile with parcel refs r0, r1, ..."""
    records = [(f"r{i}", "Rua A", "1", "1.5") for i in range(len(shapes))]
    return build_zip(
        [(f"{name}.shp", build_shp(5, shapes)), (f"{name}.dbf", build_dbf(records))]
    )


def encode_wkb(geom_type, coordinates, order="<"):
    """Encode a geometry as WKB from its GeoJSON type name and nested coordinates."""
    type_names = [
        "Point",
        "LineString",
        "Polygon",
        "MultiPoint",
        "MultiLineString",
        "MultiPolygon",
    ]

    def encode_sequence(items):
        return struct.pack(f"{order}I", len(items)) + b"".join(items)

    def encode_point(position):
        return struct.pack(f"{order}2d", *position[:2])

    def encode_line(positions):
        return encode_sequence([encode_point(position) for position in positions])

    if geom_type.startswith("Multi"):
        body = encode_sequence(
            [encode_wkb(geom_type[5:], part, order) for part in coordinates]
        )
    elif geom_type == "Polygon":
        body = encode_sequence([encode_line(ring) for ring in coordinates])
    else:
        body = (
            encode_line(coordinates)
            if geom_type == "LineString"
            else encode_point(coordinates)
        )
    return (
        struct.pack(f"{order}BI", order == "<", type_names.index(geom_type) + 1) + body
    )


def encode_multipolygon(*polygons):
    return encode_wkb("MultiPolygon", polygons)
