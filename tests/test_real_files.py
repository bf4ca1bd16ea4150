"""Check that queries return the same results whether file content is in a table or on disk."""

import os
from pathlib import Path

import pytest

from packhouse.plans.intake import list_uploads
from packhouse.plans.workspace import Workspace
from packhouse.queries import catalog, plain_sql
from packhouse.sources.tables import Tables
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    make_upload_entries,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def both_forms(spark, tmp_path_factory):
    """Return a tables directory and an equivalent archive with uploads and half the store on disk."""
    root = tmp_path_factory.mktemp("forms")
    tables = awkward.tables()
    tables["upload_entries"] = [
        entry
        for entry in tables["upload_entries"]
        if entry["isdir"] or entry.get("content")
    ]
    nested_files = {
        "/home/deep/_inbox/BR/_pk77/lotes/2023/only_copy.zip": b"never archived",
        "/home/deep/_inbox/BR/_pk78/a/b/c/d/e/moved.csv": awkward.ADDRESSES_CSV,
    }
    tables["upload_entries"] += make_upload_entries(nested_files)
    tables["upload_entries"] = [
        entry | {"size": len(entry.get("content") or b""), "owner_name": None}
        for entry in tables["upload_entries"]
    ]
    for entry in sorted(tables["upload_entries"], key=lambda entry: entry["parent"]):
        path = Path(f"{root}{entry['parent']}/{entry['name']}")
        if entry["isdir"]:
            path.mkdir(parents=True)
        else:
            path.write_bytes(entry["content"])
            os.utime(
                path, ns=(0, round(entry["modification"].timestamp() * 1e6) * 1000)
            )

    on_disk_files = [file for file in tables["store_files"][::2] if file["content"]]
    (root / "archive/store").mkdir(parents=True)
    for file in on_disk_files:
        (root / "archive/store" / file["name"]).write_bytes(file["content"])
    in_table_files = [
        file for file in tables["store_files"] if file not in on_disk_files
    ]
    input_dir = write_tables(
        root / "rest", **tables | {"upload_entries": [], "store_files": in_table_files}
    )
    workspace = Workspace(Tables(spark, input_dir), root / "archive")
    list_uploads(workspace, root / "home")
    return write_tables(root / "whole", **tables), workspace.current()


@pytest.mark.parametrize(
    "name",
    [
        "check_file_signatures",
        "csv_header_census",
        "verify_declared_hashes",
        "uploads_since_registration",
        "unreached_uploads",
        "clearable_pack_folders",
        "folder_usage",
        "audit_content_store",
        "load_described_layers",
        "repair_content_store",
        "resume_stopped_intake",
        "spot_check_store",
        "load_address_csvs",
        "load_geojson_features",
        "check_shapefile_bundles",
    ],
)
def test_on_disk_files_match_table_backed_results(spark, both_forms, name):
    tables_dir, archive = both_forms
    if name in brute_force.QUERIES:
        expected = brute_force.QUERIES[name](tables_dir)
    else:
        expected = run_sql(tables_dir, plain_sql.statement(name))
    for row in expected:
        # Filesystem listings do not include file owners.
        row.pop("owner_name", None)
    assert_same_rows(collect_rows(catalog()[name](spark, archive)), expected)
