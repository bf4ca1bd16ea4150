"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted files and text.
"""

import json
import zipfile
from datetime import date, timedelta

from tests.geodata import (
    build_dbf,
    encode_multipolygon,
    build_shp,
    make_square,
    encode_wkb,
    build_zip,
)
from tests.support import (
    DEFAULT_TIMESTAMP,
    make_download,
    make_event,
    make_upload_entries,
    make_origin,
    sha256,
    make_store_file,
    utc,
)

PACK_DIR = "/home/ana/_inbox/BR-SP/_pk001"
BIG_ID = 2**40
LOAD_STEPS = ["mkdir", "cd", "unzip", "load"]
ENTITY_URI_PREFIX = "http://kb.example/entity/Q"


def build_zip_archives():
    records = [
        ("a", " Rua Á ", "", "12.50"),
        ("b", "", "7", ""),
        ("c", "x", "8", "1e2"),
    ]
    shapes = [
        [make_square(0, 0, 10), make_square(2, 2, 2)[::-1], make_square(20, 0, 5)],
        None,
        [make_square(0, 0, 1)[::-1]],
    ]
    shp = build_shp(5, shapes)
    dbf = build_dbf(records)
    layers = {
        "sound": (shp, dbf),
        "deleted": (shp, build_dbf(records, deleted={0})),
        "points": (
            build_shp(1, [(1.5, -2.0)]),
            build_dbf([("z", "r")], [("ZONE", "C", 2), ("REF", "C", 4)]),
        ),
        "lines": (
            build_shp(3, [[[(0, 0), (1, 1)], [(2, 2), (3, 3), (4, 5)]]]),
            build_dbf(records[:1]),
        ),
        "void": (build_shp(5, []), build_dbf([])),
        "solid": (build_shp(11, [(1.0, 2.0)]), build_dbf(records[:1])),
        "short": (shp, build_dbf(records[:2])),
        "long": (build_shp(5, shapes[:1]), dbf),
        "latin": (shp, build_dbf(records, encoding="latin-1")),
        "cut_shp": (shp[:-9], dbf),
        "cut_dbf": (shp, dbf[:-20]),
        "wordy": (shp, build_dbf([*records[:2], ("c", "x", "8", "much")])),
    }
    archives = {
        name: build_zip(
            [
                (f"in/{name}.shp", shp_bytes),
                (f"in/{name}.dbf", dbf_bytes),
                (f"{name}.prj", b""),
            ]
        )
        for name, (shp_bytes, dbf_bytes) in layers.items()
    }
    members_with_duplicate = [
        ("a/", b""),
        ("a/v1.2.shp", shp),
        ("a/v1.2.dbf", dbf),
        ("old/v1.2.dbf", b"x"),
        ("v1.2.shx", b""),
    ]
    uncompressed_zip = build_zip(
        [("a/crc.txt", b"fine"), ("b/crc.txt", b"intact")], zipfile.ZIP_STORED
    )
    return archives | {
        "v1.2": build_zip(members_with_duplicate),
        "crc": uncompressed_zip.replace(b"intact", b"broken"),
        "upper": build_zip(
            [("upper.SHP", shp), ("upper.dbf", dbf), ("ñ.zip", archives["sound"])]
        ),
        "lonely": build_zip([("lonely.shp", shp)]),
        "cut": archives["sound"][:-30],
        "none": build_zip([]),
        "zero": b"",
        "unreadable": None,
    }


ADDRESSES_CSV = (
    '\ufeffany header\r\n\r\n1,"Rua ""A"", 1\r\nfundos",007,"",1,1,2024-02-29\r\n'
    "2,on edge,,,10,5,\n3,in hole,,,3,3,\n4,on hole,,,2,3,\n5,corner,,,0,0,\n\n"
    "6,far,,,-0.5,900.25,\n7,same,,,1,1,\n8,no y,,,1,,\n9,bad,,,1e3,1,\n10,bad,,,1.,1,\n"
    "+11,bad,,,1,1,\n12,bad,,,1,1,2023-02-29\n13,short\n14,wide,,,1,1,,\n,,,,,,\n"
    '"",quoted,,,1,1,\n15,slope,,,105,105,\n16,beyond slope,,,104,105,\n17,nowhere,,,-5000,-0,'
).encode()

GEOJSON = json.dumps(
    {
        "features": [
            {
                "geometry": {"coordinates": [1, 2.5, 99], "type": "Point"},
                "properties": {"ref": "é\n"},
            },
            {
                "geometry": {
                    "type": "MultiPolygon",
                    "coordinates": [[make_square(0.1, 1e-7, 3)]],
                }
            },
            {"geometry": {"type": "MultiPoint", "coordinates": []}, "properties": None},
            {
                "geometry": {
                    "type": "MultiLineString",
                    "coordinates": [[[0, 0], [-0.0, 1e21]]],
                }
            },
            {"geometry": {"type": "LineString", "coordinates": [1, 2]}},
            {"geometry": {"type": "Point", "coordinates": ["1", "2"]}},
            {"geometry": {"type": "GeometryCollection", "geometries": []}},
            {"geometry": None, "properties": {"ref": ""}},
            None,
        ]
    }
).encode()

TEXT_FILES = {
    "a.csv": ADDRESSES_CSV,
    "latin.CSV": "h\n1,São,,,1,1,\n".encode("latin-1"),
    "a.GeoJSON": GEOJSON,
    "cut.geojson": GEOJSON[:-1],
    "trailing.geojson": GEOJSON + b" x",
    "listed.geojson": b"[" + GEOJSON + b"]",
    "nolist.geojson": b'{"features": {"geometry": null}}',
    "quotes.geojson": b"{'features': [{}]}",
}


def upload_entries():
    manifest = (
        f"{sha256(b'roads')} *roads.csv\r\n{sha256(b'roads').upper()}  roads.csv\n\n indented *x\n"
        f"{sha256(b'')}  empty.json\nbb *two words.PDF\naa  two words.PDF\nalone\ncc *\n"
        f"dd  a *star.csv\nee *gone.csv\n{sha256(b'notes')} *notes.txt\n"
        "ff *.hidden.csv\ngg\t*locked.zip"
    )
    files = {
        f"{PACK_DIR}/sha256sum.txt": manifest.encode(),
        f"{PACK_DIR}/roads.csv": b"roads",
        f"{PACK_DIR}/roads.CSV": b"roads",
        f"{PACK_DIR}/empty.json": b"",
        f"{PACK_DIR}/two words.PDF": b"%PDF-1.4",
        f"{PACK_DIR}/a *star.csv": b"\xef\xbb\xbf A ;\xe9;c,d\r\n1",
        f"{PACK_DIR}/notes.txt": b"notes",
        f"{PACK_DIR}/noext": b"1",
        f"{PACK_DIR}/dot.": b"2",
        f"{PACK_DIR}/.hidden.csv": b"\nsecond line",
        f"{PACK_DIR}/.zip": b"3",
        f"{PACK_DIR}/line.zip\n": b"4",
        f"{PACK_DIR}/kelvin.\u212amz": b"5",
        f"{PACK_DIR}/locked.zip": None,
        f"{PACK_DIR}/README.md": b"6",
        f"{PACK_DIR}/readme.md": b"7",
        f"{PACK_DIR}/\U0001f600.pbf": b"123456OSMHeader",
        f"{PACK_DIR}/\uffee.rar": b"<html>",
        f"{PACK_DIR}/std/roads.csv": b"half written",
        f"{PACK_DIR}/lotes/deep.zip/z.csv": b"8",
        f"{PACK_DIR}/_pk2/inner.gz": b"\x1f\x8b kept",
        f"{PACK_DIR}/README.txt/inside.dwg": b"AC1027",
        "/home/ana/BR/_pk9/a.csv": b"lost and found",
        "/home/bo/_inbox": b"a file, not an inbox",
        "/home/bo/BR/_pk3/x.csv": b"9",
        "/home/bo/BR/_pk12x/a.csv": b"10",
        "/home/bo/BR/_pk7": b"11",
        f"/home/bo/BR/_pk{2**63}/a.csv": b"12",
        "/home/bo/ZZ/_pk5/a.csv": b"13",
        "/home/Cy/BR/_pk6/a.csv": b"14",
        "/home/stray/BR/_pk4/y.txt": b"15",
        "/home/loose.txt": b"16",
    }
    files |= {
        f"{PACK_DIR}/lotes/{name}.zip": content
        for name, content in build_zip_archives().items()
    }
    letters_by_pack = {
        2: "abcde",
        20: "abcde",
        21: "abcde",
        22: "abc",
        23: "abcxyz",
        24: "ab",
        BIG_ID: "z",
    }
    for pack_id, letters in letters_by_pack.items():
        files |= {
            f"/home/bo/BR/_pk{pack_id}/{letter}.pdf": letter.encode()
            for letter in letters
        }
    misspelled_labels = [
        "br_sp",
        " BR ",
        "BR-S",
        "BR-SPP",
        "BR-XP",
        "BR-SÃO",
        "B",
        "BR-PS",
    ]
    folders = [f"/home/bo/{name}" for name in misspelled_labels] + [
        "/home/bo/BR/_pk0",
        "/home/bo/BR-SP/_pk2/only/dir",
    ]
    entries = make_upload_entries(files, folders)
    orphan_entry = {
        "parent": "/home/nobody/BR/_pk1",
        "name": "a.csv",
        "isdir": False,
        "size": 5,
    }
    late_entry = {
        "parent": PACK_DIR,
        "name": "late.tar.gz",
        "isdir": False,
        "size": 4,
        "content": b"late",
    }
    return entries + [
        orphan_entry | {"modification": DEFAULT_TIMESTAMP},
        late_entry | {"modification": utc(2024, 6, 1)},
    ]


def origins():
    rows = [
        make_origin(
            100 + i,
            b"was %d" % i,
            f"{PACK_DIR}/lotes/{name}.zip",
            ctype="lotes",
            jurisd_osm_id=2,
        )
        for i, name in enumerate([*build_zip_archives(), "missing", "deep"])
    ]
    rows[1]["kx_cmds"] = ["mkdir", None, ""]
    rows[2]["ctype"] = "Lotes"
    rows += [
        make_origin(
            200 + i,
            content,
            f"/gone/{name}",
            ctype="enderecos",
            jurisd_osm_id=3,
            pack_id=2,
        )
        for i, (name, content) in enumerate(TEXT_FILES.items())
    ]
    after_month_boundary = utc(2023, 12, 1) + timedelta(microseconds=1)
    return rows + [
        make_origin(
            -5, b"a", '/x/a "b",\\\r\n c\r .pdf', kx_cmds=[], config={"staging_db": ""}
        ),
        make_origin(1, b"a", "/x/a.pdf", is_valid=None, jurisd_osm_id=99, pack_id=None),
        make_origin(
            2, b"a", "/x/a.pdf", is_valid=False, jurisd_osm_id=99, pack_id=None
        ),
        make_origin(
            3,
            None,
            "/x/a.pdf",
            is_open=None,
            jurisd_osm_id=99,
            pack_id=None,
            fmeta=None,
        ),
        make_origin(
            4,
            b"lost and found",
            "/x/lost.csv",
            jurisd_osm_id=11,
            modification=after_month_boundary,
        ),
        make_origin(
            5,
            b"b",
            "/home/bo/BR/_pk2/b.pdf",
            jurisd_osm_id=12,
            pack_id=2,
            fname="",
            ctype=" ",
        ),
        make_origin(6, b"c", "/home/bo/BR/_pk2/c.pdf", jurisd_osm_id=1, pack_id=77),
        make_origin(10, b"layer", ctype="lotes", kx_cmds=LOAD_STEPS, jurisd_osm_id=10),
        make_origin(
            11, b"layer 2", ctype="lotes", kx_cmds=LOAD_STEPS, jurisd_osm_id=10
        ),
        make_origin(12, b"layer 3", ctype="lotes", kx_cmds=LOAD_STEPS, is_open=False),
        make_origin(13, b"rar", "/x/.rar", ctype="lotes", kx_cmds=LOAD_STEPS[:3]),
        make_origin(14, b"odd", ctype="lotes", kx_cmds=LOAD_STEPS * 2),
    ]


def store_files():
    embargo_cutoff = utc(2025, 1, 1) - timedelta(days=180)
    return [
        make_store_file(content, name.rpartition(".")[2])
        for name, content in TEXT_FILES.items()
    ] + [
        make_store_file(b"a", "pdf", stored_at=embargo_cutoff),
        make_store_file(b"a", "PDF"),
        make_store_file(
            b"b", "pdf", stored_at=embargo_cutoff + timedelta(microseconds=1)
        ),
        make_store_file(b"c", "pdf", content=b"altered"),
        make_store_file(b"layer", "zip", content=None),
        make_store_file(b"layer", "zip", name=".left.tmp"),
        make_store_file(b"half written", "csv", content=b"half"),
        make_store_file(b"\x1f\x8b kept", "gz"),
        make_store_file(b"AC1027", "dwg", content=None),
    ]


def staged_features():
    polygon_with_hole = encode_multipolygon(
        [make_square(0, 0, 10), make_square(2, 2, 2)]
    )
    features = [
        (10, 1, polygon_with_hole, " Rua A"),
        (10, 1, polygon_with_hole, " Rua A"),
        (10, 1, encode_multipolygon([make_square(0, 0, 1.5)]), None),
        (
            10,
            2,
            encode_multipolygon(
                [make_square(-1000, -1000, 3000)], [make_square(0, 0, 1)]
            ),
            None,
        ),
        (
            10,
            3,
            encode_multipolygon([[(100, 100), (110, 110), (110, 100), (100, 100)]]),
            "x",
        ),
        (10, 4, encode_multipolygon([make_square(0, 0, 5)[:-1]]), None),
        (10, 5, None, None),
        (11, 9, polygon_with_hole, "RUA a "),
        (11, 8, polygon_with_hole, "other"),
        (11, 7, encode_wkb("MultiPolygon", [[make_square(9, 4, 1)]], order=">"), None),
        (11, 6, encode_multipolygon([make_square(0, 0, 1.5)]), ""),
        (12, 1, polygon_with_hole, "other"),
        (99, 1, encode_multipolygon(), None),
        (99, 2, polygon_with_hole[:-3], None),
        (99, 3, encode_wkb("Polygon", [make_square(0, 0, 1)]), None),
        (99, 4, b"", None),
        (100, 1, polygon_with_hole, "left over from a stopped load"),
    ]
    rows = [
        dict(zip(("origin_id", "gid", "geom", "street"), row)) | {"srid": 31983}
        for row in features
    ]
    return rows + [{"origin_id": 11, "gid": 0, "geom": polygon_with_hole, "srid": 4326}]


def pack_descriptors():
    files = [
        {"p": 1, "file": f"{sha256(b'c')}.pdf"},
        {"p": 1, "file": "later"},
        {"p": 2},
        7,
        None,
    ]
    files += [
        {"p": 3, "file": sha256(b"layer")},
        {"p": 4, "file": f"{sha256(b'a')}.tar.gz"},
    ]
    layers = {"z": {"file": 1}, 'a."b"': {"file": 2}, "é": {"file": 3}, "": {"file": 4}}
    layers |= {"dangling": {"file": 9}, "bare": 5, "null": None, "text": {"file": "1"}}
    valid_json = json.dumps({"layers": layers, "files": files}, indent=1)
    bodies = [
        valid_json,
        valid_json[:-2],
        valid_json + "{}",
        f"[{valid_json}]",
        None,
        "",
        "null",
        "{}",
        "{'files': [{}]}",
    ]
    bodies += [
        '{"files": [], "layers": {}}',
        '{"files": {"p": 1}, "layers": {"a": {"file": 1}}}',
    ]
    bodies += [
        '\n {"files": [{"file": "\\u00e9\\n"}], "layers": ["a"]} ',
        '{"files": "[1]", "layers": "{}"}',
    ]
    file_names = [file["name"] for file in store_files()]
    srids = [4326, "4326", 4326.5, 2**31, None]
    layers = {
        f"layer {i}": {"file": i // 2, "srid": srids[i % 5]}
        for i in range(2 * len(file_names))
    }
    files = [{"p": p, "file": name} for p, name in enumerate(file_names)]
    loadable_descriptor = {
        "doc_id": -1,
        "pack_id": 2,
        "body": json.dumps({"files": files, "layers": layers}),
    }
    return [loadable_descriptor] + [
        {"doc_id": i, "pack_id": 1, "body": body} for i, body in enumerate(bodies)
    ]


def csv_downloads():
    packs_path = "/feeds/a/br-donatedPack.csv"
    packs_csv_v1 = "h\n1,5,ana,2020-01-01\n2,5,cy,\n2,5,bo,\n30,,,\n"
    packs_csv_v1 += "x,1,a,\n,1,a,\n3,-1,a,\n3,1,a,2020-1-1\n3,1\n"
    packs_csv_v2 = (
        f'\ufeff\r\nh\r\n1,5,ana,2020-01-01\r\n2,6,"bo",\r\n{BIG_ID},7,bo,\r\n'
    )
    packs_csv_v2 += '31,"",a,\r\n32,1,"",'
    wikidata_csv = (
        f'h\nBR-SE,{ENTITY_URI_PREFIX}7,en,,018,,+0+3\nbr-x,{ENTITY_URI_PREFIX}8,"a,\nb","",n/a,7002,+593 2'
        f'\n,{ENTITY_URI_PREFIX}9,,,"",7002,'
        f"\nBR-A,{ENTITY_URI_PREFIX}x,a,b,,,\nBR-B,{ENTITY_URI_PREFIX}10,a,b,,-1,\nBR-SP,{ENTITY_URI_PREFIX}11,a,b,,2,{2**31}\nshort\n"
    )
    return [
        make_download(9, packs_path, packs_csv_v1, utc(2024, 1, 1)),
        make_download(3, packs_path, "header only", utc(2024, 2, 1)),
        make_download(4, packs_path, packs_csv_v2, utc(2024, 2, 1)),
        make_download(5, packs_path, "", utc(2024, 3, 1)),
        make_download(6, packs_path, None, utc(2024, 4, 1)),
        make_download(
            7,
            "/feeds/b/cl-donatedPack.csv",
            "h\n1,5,,\n30,1,ana,0001-01-01",
            utc(2024, 1, 15),
        ),
        make_download(
            10,
            "/feeds/a/br-donor.csv",
            'h\n5,a,b,"x\r\n""y""",\n5,, ,"",u\nx,a,b,c,d\n6,a\n007,,,z,',
        ),
        make_download(11, "/feeds/a/wdquery-BR.csv", wikidata_csv),
        make_download(
            12, "/feeds/a/wdquery-NA.csv", f"h\nNA-Ä,{ENTITY_URI_PREFIX}12,a,b,,,\n"
        ),
        make_download(
            13, "/feeds/a/wdquery-ZZ.csv", f"h\nZZ-A,{ENTITY_URI_PREFIX}13,a,b,,,\n"
        ),
        make_download(14, "/feeds/a/old-wdquery-BR.csv", wikidata_csv),
    ]


def jurisdictions():
    columns = (
        "osm_id",
        "parent_id",
        "admin_level",
        "isolabel_ext",
        "jurisd_base_id",
        "wikidata_id",
    )
    rows = [
        (1, 1, 2, "BR", 76, 155),
        (50, None, 2, "BR", 77, None),
        (2, 1, 4, "BR-SP", 76, 20),
        (3, 2, 8, "BR-São", 76, 20),
        (4, 2, None, None, None, None),
        (-21, 1, 4, "BR-SQ", 76, 21),
        (-9, 3, 2, "NA", 516, None),
        (6, -9, 8, "NA-A", 516, None),
        (7, 404, 8, "lost", 76, None),
        (8, None, None, "top", 76, None),
        (10, 11, 8, "c1", 5, None),
        (11, 12, 4, "c2", 5, None),
        (12, 10, 8, "c3", 5, None),
        (13, 12, 8, "below", 5, None),
        (14, 14, 8, "self", 5, None),
    ]
    rows += [
        (1000 + i, 999 + i if i else 4, 8, f"chain{i}", 76, None) for i in range(20)
    ]
    return [dict(zip(columns, row)) | {"abbrev": row[3], "name": "es"} for row in rows]


def kb_statements():
    text = """
        Q20 P300 BR-SP; Q20 P300 BR-XX; Q20 P300 BR-SP; Q20 P17 Q155; Q20 P17 Q1030; Q20 P17 Q4
        Q20 label en en; Q20 label es es; Q20 label otro es; Q20 P402 9; Q20 P402 1000000
        Q20 P9 007
        Q21 P300 BR-SQ; Q21 P17 Q155; Q21 label en en; Q21 label es es; Q21 P402 -1; Q21 P402 5
        Q22 P300 A; Q22 P17 Q155; Q22 label x en-gb; Q22 label x; Q23 P300 A; Q23 P17 Q298
        Q23 label a,"b" en; Q23 label c es; Q23 P473 +56; Q20 P131 Q1; Q24 P300 B
        Q1 P131 Q2; Q1 P131 Q3; Q2 P131 Q22; Q3 P131 Q23; Q3 P131 Q1; Q4 P131 Q1; Q4 P131 Q1
        Q5 P131 Q6; Q6 P131 Q5; Q7 P131 Q404; Q8 P131 Q8; Q8 P131 Q4; Q9 P131 Q5; Q9 P131 Q7
        Q10 P131 Q8; Q10 P131 Q11; Q11 P131 Q12; Q12 P131 Q13; Q13 P131 Q14; Q14 P131 Q24
        Q15 P131 Q11; Q15 P131 Q3
    """
    statements = [
        statement.split() for statement in text.strip().replace("\n", ";").split(";")
    ]
    rows = [
        dict(zip(("subject", "predicate", "object", "lang"), fields))
        for fields in statements
    ]
    return rows + [
        {"subject": "Q20", "predicate": "label", "object": label, "lang": lang}
        for label, lang in (("", "es"), (" a\r\nb\\", "en"))
    ]


def upload_events():
    midnight = utc(2025, 2, 1)
    minute = timedelta(minutes=1)
    rows = [
        make_event(1, midnight - minute, fname="same.csv", hash="h", size=None),
        make_event(
            2, midnight + 59 * minute, fname="same.csv", username="ANA", hash=None
        ),
        make_event(
            3,
            midnight + 89 * minute + timedelta(microseconds=1),
            fname="a.zip\n",
            pack_id=2,
        ),
        make_event(
            4, midnight, username="bo", pack_id=2, hash=sha256(b"a"), jurisd_osm_id=404
        ),
        make_event(
            5,
            midnight,
            username="stray",
            pack_id=4,
            fname="noext",
            received_at=midnight + 60 * minute,
        ),
        make_event(
            6,
            midnight + 29 * minute,
            fname="same.csv",
            hash="h",
            received_at=utc(2026, 1, 1),
        ),
        make_event(
            7, midnight, username="bo", pack_id=2, fname="b.PDF", hash="h", size=-1
        ),
    ]
    sizes = [0, *range(1000, 1022), 2**36]
    rows += [
        make_event(100 + i, utc(1969, 12, 31, i), size=size)
        for i, size in enumerate(sizes)
    ]
    return rows[:5] + rows[7:] + rows[:7]


def earlier_entries():
    overrides = [
        {},
        {"size": 77},
        {"modification": DEFAULT_TIMESTAMP.replace(microsecond=1)},
        {"isdir": True},
        {"isdir": False},
    ]
    rows = [
        entry | overrides[i % 6]
        for i, entry in enumerate(upload_entries())
        if i % 6 < 5
    ]
    return rows + [
        entry | {"name": entry["name"].upper() + " "}
        for entry in upload_entries()[5::6]
    ]


def tables():
    countries = [
        ("BR", 1, 155, "ACTIVE", "P9"),
        ("NA", -9, 1030, "backlog", None),
        ("CL", 60, 298, "PREPARING", "P473"),
    ]
    packs = [(1, 5, "ana", date(2020, 1, 1)), (2, 5, "bo", None), (3, 7, "ana", None)]
    packs += [
        (4, 8, "stray", None),
        (20, None, "bo", None),
        (21, 9, "Bo", None),
        (40, 9, None, None),
    ]
    return {
        "upload_entries": upload_entries(),
        "earlier_entries": earlier_entries(),
        "upload_events": upload_events(),
        "auth_users": [
            {"username": name} for name in ("ana", "bo", "cy", "ghost", "loose.txt")
        ],
        "donated_packs": [
            dict(zip(("pack_id", "donor_id", "user_resp", "accepted_date"), row))
            for row in packs
        ],
        "origins": origins(),
        "store_files": store_files(),
        "staged_features": staged_features(),
        "pack_descriptors": pack_descriptors(),
        "csv_downloads": csv_downloads(),
        "countries": [
            dict(
                zip(
                    ("abbrev", "osm_id", "wikidata_id", "status_dataset", "local_prop"),
                    row,
                )
            )
            | {"jurisd_base_id": 1, "name": "ناميبيا", "name_en": "a, b"}
            for row in countries
        ],
        "jurisdictions": jurisdictions(),
        "kb_statements": kb_statements(),
    }
