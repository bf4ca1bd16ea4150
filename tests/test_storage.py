"""Tests for versioned tables, CSV files, directory scans and the content store."""

import csv
import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs as arrow_fs
from pyspark.errors import PySparkException

from packhouse import runtime, skew
from packhouse.sources import content, csv_files, filesystem, tree, versioned
from packhouse.sources.store import ContentStore
from packhouse.sources.tree import scan_tree
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    make_origin,
    collect_rows,
    sha256,
    utc,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v string").coalesce(1)


@pytest.fixture
def table(spark, tmp_path, pairs):
    return versioned.VersionedTable(
        spark, tmp_path / "t", "k int, v string", pairs((1, "initial")), ["k"]
    )


def test_table_keeps_initial_rows_until_replaced(table, pairs):
    table.append(pairs((2, "added")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 2"))
    table.append(pairs((3, "later")))
    assert collect_rows(snapshot_df, "k") == [(1,), (2,)]
    assert collect_rows(table.read(), "k") == [(2,), (3,)]


def test_failed_write_leaves_table_unchanged(table, pairs):
    with pytest.raises(PySparkException):
        table.replace(
            pairs((2, "a"), (3, "b")).selectExpr(
                "k", "if(k = 3, raise_error('stop'), v) AS v"
            )
        )
    assert collect_rows(table.read(), "*") == [(1, "initial")]


def test_writes_are_idempotent_per_batch_id(table, pairs):
    table.append(pairs((2, "first")), batch="a-1")
    table.replace(table.read(), batch="b-1")
    assert collect_rows(table.append(pairs((2, "again")), batch="a-1"), "v") == [
        ("first",)
    ]
    assert collect_rows(table.read(), "*") == [(1, "initial"), (2, "first")]


def test_exactly_one_concurrent_create_if_absent_succeeds(spark, tmp_path):
    marker = tmp_path / "commits/1"
    with ThreadPoolExecutor(16) as pool:
        created = list(
            pool.map(
                lambda n: filesystem.create_if_absent(spark, str(marker), str(n)),
                range(64),
            )
        )
    assert created.count(True) == 1
    assert read_files_recursively(tmp_path) == {"1": str(created.index(True)).encode()}


def test_append_based_on_stale_version_is_rejected(table, pairs):
    version = table.version()
    table.append(pairs((2, "meanwhile")))
    with pytest.raises(RuntimeError, match="another job"):
        table.append(pairs((2, "outdated")), after=version)


def test_compaction_bounds_folder_count_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 3)
    monkeypatch.delattr(filesystem, "names_in")
    table = versioned.VersionedTable(spark, tmp_path / "t", "id bigint", rising="id")
    table.replace(spark.range(100))
    (base_folder,) = table.live_folders()
    for row_id in range(100, 127):
        table.append(spark.range(row_id, row_id + 1, 1, 1), batch=f"stream-{row_id}")
        assert table.live_folders()[0] == base_folder and len(table.live_folders()) <= 7
    assert (table.version(), table.highest(), len(table.live_folders())) == (28, 126, 2)
    assert collect_rows(table.read(), "id") == [(row_id,) for row_id in range(127)]
    assert max(map(len, read_files_recursively(tmp_path / "t/commits").values())) < 600


def test_scratch_tables_are_deleted_on_replacement_and_scope_exit(spark):
    with runtime.scratch_scope():
        original = runtime.ScratchTable(spark.range(3))
        (replacement,) = runtime.run_concurrently(
            spark, lambda: original.replaced_by(original.rows, "id > 0")
        )
        assert not filesystem.exists(original.folder)
        assert (replacement.count, replacement.rows.count()) == (2, 3)
    assert not filesystem.exists(replacement.folder)


def test_materialize_with_cleanup_keeps_only_the_result_until_scope_exit(spark):
    intermediate_tables = []

    def build_result():
        intermediate_tables.append(runtime.ScratchTable(spark.range(3)))
        return intermediate_tables[0].rows.filter("id > 0")

    with runtime.scratch_scope():
        result = runtime.materialize_with_cleanup(build_result)
        assert not filesystem.exists(intermediate_tables[0].folder)
        assert collect_rows(result.rows, "id") == [(1,), (2,)]
    assert not filesystem.exists(result.folder)


def test_write_conflict_rejects_the_later_commit(spark, table, pairs, monkeypatch):
    def write_with_concurrent_commit(df, folder):
        df.write.parquet(folder)
        versioned.VersionedTable(spark, table.folder).append(pairs((2, "faster")))

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(pairs((2, "slower")))
    assert collect_rows(table.read(), "v") == [("faster",), ("initial",)]


def test_upserts_replace_all_rows_per_key_and_are_compacted(table, pairs, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    table.upsert(pairs((None, "a"), (2, "b"), (2, "c")))
    table.upsert(pairs((2, "d")))
    assert len(table.live_folders()) == 1
    table.upsert(pairs((None, "e"), (1, "f")))
    assert collect_rows(table.read(), "*") == [(1, "f"), (2, "d"), (None, "e")]
    table.upsert(pairs((2, "g")), removed=pairs((1, None), (2, None)))
    assert collect_rows(table.read(), "*") == [(2, "g"), (None, "e")]


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=len
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        runtime.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs://a/b/"})
        )
        == "hdfs://a/b"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_cluster_session({}))


def test_registry_csv_export_round_trips_losslessly(make_workspace, tmp_path):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('a ,"\r\n\t\\#\0é\ufeff\U0001f600', k=rng.randrange(5)))
        for _ in range(400)
    ]
    origins = [
        make_origin(
            i,
            b"",
            f"/{text}/x",
            fname=text,
            fhash=rng.choice([None, text]),
            kx_cmds=[text, None],
        )
        for i, text in enumerate([*texts, "null", "NA", "\\N", '""', "x" * 100_000])
    ]
    origins += [
        make_origin(-1, modification=utc(1500, 1, 2, 3, 4, 5, 678901)),
        make_origin(-2, fmeta={}, config={}),
    ]
    registry_df = make_workspace(origins=origins).origins.read()

    csv_files.export_origin_csv(registry_df.limit(1), tmp_path / "export")
    exported_df = csv_files.export_origin_csv(registry_df, tmp_path / "export")
    assert_same_rows(collect_rows(exported_df), collect_rows(registry_df))

    (file_uri,) = exported_df.filter("id < 0").inputFiles()
    with open(
        file_uri.removeprefix("file://"), newline="", encoding="utf-8"
    ) as csv_file:
        names = [record["fname"] for _, record in zip(texts, csv.DictReader(csv_file))]
    assert names == texts


def test_export_overwrites_previous_export_and_keeps_unrelated_files(
    make_workspace, tmp_path
):
    registry_df = make_workspace(
        origins=[make_origin(i) for i in range(20)]
    ).origins.read()
    (tmp_path / "export").mkdir()
    (tmp_path / "export/notes.txt").write_text("not ours")
    for df in (registry_df, registry_df, registry_df.filter("id = 3")):
        csv_files.export_origin_csv(df, tmp_path / "export", rows_per_file=5)
        texts = [file.read_text() for file in (tmp_path / "export").rglob("*.csv")]
        ids = [
            (int(row["id"]),)
            for text in texts
            for row in csv.DictReader(text.splitlines())
        ]
        assert (len(texts), sorted(ids)) == (4, collect_rows(df, "id"))
    assert (tmp_path / "export/notes.txt").read_text() == "not ours"


def test_registry_files_are_found_at_any_depth(spark, tmp_path):
    nested_dir = tmp_path.joinpath(*"abcdefghi")
    nested_dir.mkdir(parents=True)
    (nested_dir / "donors.csv").write_text("deep")
    assert collect_rows(csv_files.collect_registry_csvs(spark, tmp_path), "body") == [
        ("deep",)
    ]


def test_scan_flags_unreadable_directory_as_unlisted(spark, tmp_path, monkeypatch):
    def list_entries_or_deny(path, list_entries=tree._mounted_entries):
        if path.endswith("locked"):
            raise PermissionError(path)
        yield from list_entries(path)

    monkeypatch.setattr(tree, "_mounted_entries", list_entries_or_deny)
    (tmp_path / "locked/unseen").mkdir(parents=True)
    (tmp_path / "open").mkdir()
    entries = collect_rows(scan_tree(spark, tmp_path), "name", "is_unlisted")
    assert entries == [("locked", True), ("open", False)]


def test_external_csv_view_takes_schema_from_name_type_pairs(spark, tmp_path):
    (tmp_path / "x7").write_text('any,header\n1,"a ""b"""\n,""\n')
    view_name = csv_files.register_external_csv_view(
        spark, tmp_path, 7, [("gid", "int"), ("street", "string")], 2
    )
    assert view_name == "fdw7_2"
    assert collect_rows(spark.table(view_name), "gid", "street") == [
        (1, 'a "b"'),
        (None, ""),
    ]


def test_scan_lists_all_entries_without_following_symlinks(spark, tmp_path):
    root = tmp_path / "a tree"
    (root / "_pk1/.empty").mkdir(parents=True)
    (root / "_pk1/deep/deeper").mkdir(parents=True)
    names = ["_a", ".b", "c:[1]%20*", "d\n", "日本"]
    for size, name in enumerate(names):
        (root / "_pk1" / name).write_bytes(b"x" * size)
    os.utime(root / "_pk1/_a", (0, 86_400))
    (tmp_path / "outside").write_bytes(b"private")
    (root / "link.csv").symlink_to(tmp_path / "outside")
    (root / "loop").symlink_to(root)

    entries_df = content.hash_files(
        scan_tree(spark, root, "/home", max_depth=2).filter("NOT isdir")
    )
    assert collect_rows(entries_df, "parent", "name", "hash", "depth") == sorted(
        [
            ("/home/_pk1", name, sha256(b"x" * size), 2)
            for size, name in enumerate(names)
        ]
        + [("/home", "link.csv", None, 1), ("/home", "loop", None, 1)]
    )
    assert collect_rows(entries_df.filter("name = '_a'"), "size", "modification") == [
        (0, utc(1970, 1, 2))
    ]
    with pytest.raises(FileNotFoundError):
        scan_tree(spark, tmp_path / "absent")


def test_object_store_paths_preserve_special_characters(monkeypatch):
    mock_fs = arrow_fs._MockFileSystem()
    monkeypatch.setitem(filesystem._connections, "s3://bucket/", (mock_fs, "bucket"))
    filesystem.make_folder("s3a://bucket/a")
    filesystem.write_atomic("s3a://bucket/a/50% #1?.gz", [b"ab", b"c"])
    assert filesystem.names_in("s3a://bucket/a") == ["50% #1?.gz"]
    assert mock_fs.open_input_file("bucket/a/50% #1?.gz").read() == b"abc"


def test_store_rejects_unsafe_names_hash_mismatches_and_unreadable_sources(
    spark, tmp_path
):
    store = ContentStore(spark, tmp_path / "store")
    copies = [
        ("good.gz", sha256(b"a"), b"a"),
        ("empty.csv", sha256(b""), b""),
        ("changed.csv", sha256(b"a"), b"b"),
        ("unreadable.csv", sha256(b"a"), None),
        ("../escape.csv", sha256(b"a"), b"a"),
    ]
    failures_df = store.put(
        spark.createDataFrame(copies, "target string, hash string, content binary")
    )
    assert collect_rows(failures_df, "*") == [
        ("../escape.csv", "unsafe_name"),
        ("changed.csv", "source_changed"),
        ("unreadable.csv", "source_unreadable"),
    ]
    assert read_files_recursively(tmp_path) == {"good.gz": b"a", "empty.csv": b""}


def test_stored_files_are_sharded_and_shadow_top_level_duplicates(spark, tmp_path):
    store = ContentStore(spark, tmp_path / "store")
    contents_df = spark.range(40).selectExpr(
        "binary(string(id)) AS content", "sha2(content, 256) AS hash"
    )
    store.put(contents_df.selectExpr("*", "hash || '.csv' AS target"))
    assert len(list(Path(tmp_path / "store").iterdir())) > 30
    for name in (f"{sha256(b'7')}.csv", "stray.tmp"):
        (tmp_path / "store" / name).write_bytes(b"loose")
    hashed_df = content.hash_files(store.files())
    assert hashed_df.count() == 41
    assert collect_rows(hashed_df.filter("name != hash || '.csv'"), "name") == [
        ("stray.tmp",)
    ]


@pytest.mark.parametrize("n_words", [1, 1000])
def test_attach_bytes_is_exact_regardless_of_bloom_filter_size(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", n_words)
    files_df = spark.createDataFrame(
        [("a", b"1"), ("b", b"2")], "name string, content binary"
    )
    requested_df = spark.createDataFrame(
        [("a",), ("a",), ("c",), (None,)], "name string"
    )
    joined_df = content.attach_bytes(requested_df, files_df, ["name"])
    assert collect_rows(joined_df, "*") == [
        ("a", b"1"),
        ("a", b"1"),
        ("c", None),
        (None, None),
    ]
