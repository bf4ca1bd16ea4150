"""Test helpers for building small input tables and comparing results."""

import hashlib
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packhouse import schemas

TABLES = (
    "upload_entries",
    "earlier_entries",
    "upload_events",
    "auth_users",
    "donated_packs",
    "origins",
    "store_files",
    "staged_features",
    "pack_descriptors",
    "csv_downloads",
    "countries",
    "jurisdictions",
    "kb_statements",
)


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


DEFAULT_TIMESTAMP = utc(2024, 3, 1, 12)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def write_tables(folder, **rows_by_table):
    """Write all input tables from lists of dicts. Omitted columns are null, omitted tables empty."""
    Path(folder).mkdir(parents=True)
    for name in TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, rows_by_table.pop(name, []))
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def write_table(path, name, rows):
    pq.write_table(_to_arrow_table(name, rows), path)


def _to_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(getattr(schemas, name.upper())))
    return pa.Table.from_pylist(rows, schema)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_upload_entries(files, folders=()):
    """Build upload entries for ``files`` (path: content), ``folders`` and their ancestor folders."""
    entries = {}
    for path in [*files, *folders]:
        parts = path.split("/")
        for depth in range(3, len(parts) + 1):
            is_file = depth == len(parts) and path in files
            content = files[path] if is_file else None
            entries["/".join(parts[:depth])] = {
                "parent": "/".join(parts[: depth - 1]),
                "name": parts[depth - 1],
                "isdir": not is_file,
                "size": len(content or b"") if is_file else 4096,
                "modification": DEFAULT_TIMESTAMP,
                "content": content,
            }
    return list(entries.values())


def make_origin(origin_id, content=None, path="/home/ana/BR/_pk1/a.zip", **overrides):
    """Build an open, valid origin row for a file with the given content and upload path."""
    fpath, _, fname = path.rpartition("/")
    fmeta = {
        "fpath": fpath,
        "ext": fname.rpartition(".")[2],
        "size": None if content is None else len(content),
        "modification": overrides.pop("modification", DEFAULT_TIMESTAMP),
    }
    return {
        "id": origin_id,
        "pack_id": 1,
        "fhash": None if content is None else sha256(content),
        "fname": fname,
        "ctype": "std",
        "is_valid": True,
        "is_open": True,
        "fmeta": fmeta,
    } | overrides


def make_store_file(original_bytes, ext, **overrides):
    """Build the content-addressed ``store_files`` row for ``original_bytes``."""
    name = f"{sha256(original_bytes)}.{ext}"
    return {
        "name": name,
        "size": len(original_bytes),
        "stored_at": DEFAULT_TIMESTAMP,
        "content": original_bytes,
    } | overrides


def make_download(download_id, path, body, fetched_at=DEFAULT_TIMESTAMP):
    return {
        "download_id": download_id,
        "path": path,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_event(event_id, uploaded_at=DEFAULT_TIMESTAMP, **overrides):
    return {
        "event_id": event_id,
        "uploaded_at": uploaded_at,
        "received_at": uploaded_at,
        "username": "ana",
        "jurisd_osm_id": 1,
        "pack_id": 1,
        "ctype": "std",
        "fpath": "/home/ana/BR/_pk1",
        "fname": f"file{event_id}.csv",
        "size": 10,
        "hash": f"hash{event_id}",
    } | overrides


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of dicts, or as sorted tuples of ``columns`` if given."""
    if not columns:
        return df.toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def read_files_recursively(folder):
    """Return a mapping of file name to bytes for every file under ``folder``."""
    return {
        path.name: path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(folder, sql, **table_overrides):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        for name, rows in table_overrides.items():
            connection.register(name, _to_arrow_table(name, rows))
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with the same column order and approximate floats."""
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert list(actual_row) == list(expected_row)
        assert all(map(_values_match, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def _sort_key(values):
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in values
    ]
