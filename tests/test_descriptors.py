"""Descriptor parsing tests using synthetic JSON designed to trigger parser edge cases."""

import json

import pytest

from packhouse import schemas
from packhouse.operators import descriptors
from packhouse.runtime import empty_dataframe
from tests.support import collect_rows


@pytest.fixture
def notes(spark):
    return lambda *bodies: spark.createDataFrame(
        [(doc_id, 1, body) for doc_id, body in enumerate(bodies)],
        schemas.PACK_DESCRIPTORS,
    )


def collect_layer_sources(descriptors_df):
    sources_df = descriptors.descriptor_layer_sources(
        descriptors_df, empty_dataframe(descriptors_df.sparkSession, schemas.ORIGINS)
    )
    return collect_rows(sources_df, "layer", "file")


def test_data_cannot_spoof_end_of_document_marker(notes):
    valid_json = (
        '{"end_of_document": true, "end": "end", "files": [{"file": "~a\\\\"}]}'
    )
    suffixes = ["", ',{"end_of_document":true}] junk', ',"end"] junk', ',"', "]", ",1"]
    flattened_df = descriptors.flatten_descriptors(
        notes(*[valid_json + suffix for suffix in suffixes])
    )
    assert [file for _, file in collect_rows(flattened_df, "doc_id", "file")] == [
        "~a\\"
    ] + [None] * 5


def test_file_is_extracted_only_from_string_field_of_object(notes):
    items = [
        '{"file": "a"}',
        {"file": {"x": 1}},
        {"file": 7},
        [{"file": "a"}],
        {"file": '{"x":1}'},
    ]
    flattened_df = descriptors.flatten_descriptors(notes(json.dumps({"files": items})))
    assert [file for _, file in collect_rows(flattened_df, "pos", "file")] == [
        None
    ] * 4 + ['{"x":1}']


def test_numbers_are_compared_without_precision_loss(notes):
    files = [
        {"p": 2**53, "file": "near"},
        {"p": 2**53 + 1, "file": "right"},
        {"p": 2.0, "file": "two"},
    ]
    body = json.dumps(
        {"files": files, "layers": {"a": {"file": 2**53 + 1}, "b": {"file": 2}}}
    )
    assert collect_layer_sources(notes(body)) == [("a", "right"), ("b", "two")]


def test_resolves_descriptor_with_many_layers(notes):
    file_ids = range(30_000)
    files = [{"p": p, "file": str(-p)} for p in file_ids]
    body = json.dumps({"files": files, "layers": {p: {"file": p} for p in file_ids}})
    assert collect_layer_sources(notes(body)) == sorted(
        (str(p), str(-p)) for p in file_ids
    )
