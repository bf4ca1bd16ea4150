"""Tests for CSV, manifest and strict value parsing. All malformed text here is synthetic."""

import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from packhouse.functions.csv_text import parse_records
from packhouse.functions.text import parse_as, decode_utf8_lossy
from packhouse.operators import checksums, subdivisions
from tests.support import make_upload_entries, collect_rows, sha256


def test_csv_records_round_trip(spark):
    rng = random.Random(6)

    def random_value():
        return rng.choice(
            [None, "".join(rng.choices('a ,"\r\n\\$é \U0001f600', k=rng.randrange(5)))]
        )

    def encode_field(value):
        needs_quotes = value is not None and (
            not value or set(value) & set(',"\r\n') or rng.random() < 0.2
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    files, expected = [], []
    for file_id in range(200):
        records = [
            (random_value(), random_value(), random_value())
            for _ in range(rng.randrange(1, 6))
        ]
        lines = [",".join(map(encode_field, record)) for record in records]
        line_ending = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        files.append(
            (
                file_id,
                rng.choice(["", "\ufeff", line_ending])
                + line_ending.join(lines)
                + rng.choice(["", line_ending]),
            )
        )
        expected += [
            (file_id, n, "ok", *record) for n, record in enumerate(records) if n
        ]

    df = spark.createDataFrame(files, "id int, body string")
    parsed_df = parse_records(df, "body", [(name, "string") for name in "abc"])
    assert (
        collect_rows(parsed_df, "id", "record_no", "status", "a", "b", "c") == expected
    )


def test_csv_parser_handles_large_fields_and_unclosed_or_stray_quotes(spark):
    large_field = 'x"\n,' * 200_000
    body = (
        'h\n5" pipe,a\rb\n1,"' + large_field.replace('"', '""') + '"\n2,"cut, short\n3'
    )
    df = spark.createDataFrame([(body,)], "body string")
    parsed_df = parse_records(df, "body", [("a", "string"), ("b", "string")])
    assert collect_rows(parsed_df, "record_no", "a", "b") == [
        (1, '5" pipe', "a\rb"),
        (2, "1", large_field),
        (3, "2", "cut, short\n3"),
    ]


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            {"0" * 30 + "7": 7, "2147483647": 2**31 - 1},
            ["2147483648", "-1", "+1", " 1", "1\n", "١", ""],
        ),
        ("double", {"-0.5": -0.5, "12": 12.0}, ["1.", ".5", "1e3", "NaN", "1,5", "1d"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
    ],
)
def test_parse_as_returns_null_unless_format_is_strictly_valid(
    spark, sql_type, good, bad
):
    df = spark.createDataFrame([(text,) for text in [*good, *bad]], "text string")
    parsed_df = df.withColumn("value", parse_as(col("text"), sql_type))
    assert dict(collect_rows(parsed_df, "*")) == good | dict.fromkeys(bad)


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    rng = random.Random(7)
    samples = [
        bytes(rng.choices(b"a\x80\xa0\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xff", k=6))
        for _ in range(500)
    ]
    df = spark.createDataFrame([(sample,) for sample in samples], "content binary")
    for content, text in collect_rows(
        df.withColumn("text", decode_utf8_lossy(col("content"))), "*"
    ):
        assert text == content.decode(errors="replace")


def test_parses_manifest_lines(make_workspace):
    manifest = (
        b"aa *x.zip\nbb  y.csv\ncc *a b.csv \r\ndd\n\n ee *z\nff  \xe9\r\r\n\r\ngg * *"
    )
    workspace = make_workspace(
        upload_entries=make_upload_entries({"/home/d/sha256sum.txt": manifest})
    )
    entries_df = workspace.inputs.upload_entries
    assert collect_rows(
        checksums.read_manifests(entries_df), "line_no", "hash", "hashtype", "file"
    ) == [
        (1, "aa", "sha256sum-bin", "x.zip"),
        (2, "bb", "sha256sum-text", "y.csv"),
        (3, "cc", "sha256sum-bin", "a b.csv "),
        (4, "dd", "sha256sum-text", None),
        (7, "ff", "sha256sum-text", "\ufffd\r"),
        (9, "gg", "sha256sum-bin", " *"),
    ]


def test_large_directory_manifest_is_built_in_ordered_parts(spark):
    names = sorted(f"{sha256(bytes([i]))[:6]}.csv" for i in range(25))
    rows = [("/big", name, False, "h") for name in [*names, ".hidden.csv", "noext"]]
    hashed_df = spark.createDataFrame(
        [*rows, ("/bare", "dir.zip", True, None)],
        "fpath string, fname string, isdir boolean, hash string",
    )
    parts_df = checksums.build_manifest_parts(hashed_df, lines_per_part=10)
    assert collect_rows(parts_df, "part", "n_files") == [
        (0, 0),
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert collect_rows(checksums.build_manifests(parts_df), "*") == [
        ("/bare/sha256sum.txt", 0, ""),
        ("/big/sha256sum.txt", 25, "".join(f"h *{name}\n" for name in names)),
    ]


def test_subdivision_ids_fall_back_to_the_item_number(make_workspace, spark):
    country = {
        "osm_id": 108089,
        "jurisd_base_id": 218,
        "abbrev": "EC",
        "admin_level": 2,
    }
    jurisdictions_df = make_workspace(jurisdictions=[country]).inputs.jurisdictions
    feed_df = spark.createDataFrame(
        [
            ("EC-SE", 1124125, None, None, None),
            ("EC-T", 504252, "018", 7001, "+03"),
            ("EC-ZZ", 9, "n/a", 7002, "+593 2"),
        ],
        "code string, number long, local_id string, osmid_min long, ldc string",
    ).selectExpr(
        "*",
        f"concat('{subdivisions.ENTITY_PREFIX}Q', number) AS item",
        "'EC' AS country",
        "'English' AS label_en",
        "string(NULL) AS label_es",
    )
    validated_df = subdivisions.validate_feed(feed_df, jurisdictions_df)
    columns = ("osm_id", "jurisd_local_id", "lexlabel", "ddd", "name", "parent_id")
    assert collect_rows(
        subdivisions.normalize_subdivisions(validated_df), *columns
    ) == [
        (-1124125, 1124125, "se", None, "English", 108089),
        (7001, 18, "t", 3, "English", 108089),
        (7002, 9, "zz", None, "English", 108089),
    ]
    with pytest.raises(PySparkException, match="not a number: n/a"):
        subdivisions.normalize_subdivisions(validated_df, strict=True).collect()
