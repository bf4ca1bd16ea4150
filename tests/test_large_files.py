"""Tests for reading CSV and JSON files in blocks, with records that span block boundaries."""

import io
import json
import random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from packhouse.functions.csv_text import parse_records
from packhouse.operators import loading
from packhouse.sources import csv_files
from packhouse.sources.csv_blocks import split_csv_into_blocks
from packhouse.sources.json_lists import iter_list_items
from tests.support import collect_rows, sha256

FIELDS = [("a", "string"), ("b", "string")]


@pytest.mark.parametrize("block_bytes", [1, 7, 64])
def test_block_parsing_matches_whole_file_parsing(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    tokens = ["x", "é", ",", ",", '"', '""', "\n", "\n", "\r\n", "\r", "\N{BOM}"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(60)]
    for file_id, text in enumerate(texts):
        (tmp_path / str(file_id)).write_bytes(text.encode())
    files_df = spark.createDataFrame(
        [
            (file_id, str(tmp_path / str(file_id)), text)
            for file_id, text in enumerate(texts)
        ],
        "id int, location string, text string",
    )
    blocks_df = split_csv_into_blocks(files_df, "id", block_bytes).withColumn(
        "content", expr("string(content)")
    )
    columns = ("id", "record_no", "record", "status", "a", "b")
    records_df = parse_records(blocks_df, "content", FIELDS, col("records_before"))
    assert collect_rows(records_df, *columns) == collect_rows(
        parse_records(files_df, "text", FIELDS), *columns
    )


def test_external_csv_is_read_in_multiple_partitions(spark, tmp_path):
    rows = [
        (-number, f'line\n{number},"quoted"\r\n' * (number % 4))
        for number in range(200)
    ]
    lines = [
        '{},"{}"\n'.format(number, text.replace('"', '""')) for number, text in rows
    ]
    (tmp_path / "large file.csv").write_bytes(
        "".join(['"head\ner",b\n', *lines]).encode()
    )
    fields = [("number", "int"), ("text", "string")]
    df = csv_files.read_external_csv(
        spark, tmp_path / "large file.csv", fields, block_bytes=100
    )
    assert collect_rows(df, "*") == sorted(rows)
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_invalid_utf8_byte_rejects_entire_on_disk_csv(spark, tmp_path):
    data = b"h\n" + b"a,b\n" * 5 + b"\xff"
    (tmp_path / "a.csv").write_bytes(data)
    copies_df = spark.createDataFrame(
        [(1, sha256(data), str(tmp_path / "a.csv"))],
        "origin_id int, fhash string, location string",
    )
    assert set(
        collect_rows(split_csv_into_blocks(copies_df, "origin_id", 4), "is_utf8")
    ) == {(False,)}
    assert loading.parse_csv_copies(copies_df, FIELDS).isEmpty()


@pytest.mark.parametrize("block_size", [1, 5, 40, 10_000])
def test_list_items_are_read_across_block_boundaries(block_size):
    items = [
        {"features": ['é\\"' * 30, 1e-7]},
        12345678901234567890123,
        None,
        "]}",
        [[], {}],
        True,
    ]
    for dump_options in ({}, {"indent": 30, "ensure_ascii": False}):
        text = json.dumps(
            {"before": {"features": [0]}, "features": items, "after": 1.5},
            **dump_options,
        )
        raw_items = iter_list_items(io.BytesIO(text.encode()), "features", block_size)
        assert list(map(json.loads, raw_items)) == items


# These documents are intentionally invalid.
@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"{}",
        b'{"features": [1]',
        b'{"features": [1,]}',
        b'{"features": [1 2]}',
        b'{"features": [NaN]}',
        b'{"features": ["\xff"]}',
        b'{"features": ["cut',
        b'{"features": [], 1: 2}',
        b'{"features": []} {}',
    ],
)
def test_iter_list_items_rejects_invalid_documents(data):
    with pytest.raises(ValueError):
        list(iter_list_items(io.BytesIO(data), "features", 4))
