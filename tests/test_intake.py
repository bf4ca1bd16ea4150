"""Intake and store maintenance tests on a small upload tree with hand-computed expected results."""

import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from packhouse import cli
from packhouse.operators import checksums, store_checks, validation
from packhouse.plans import intake, upkeep
from packhouse.plans.intake import Intake
from packhouse.queries import uploads
from packhouse.rules import (
    NOT_AUTHORIZED_ERROR,
    MISSING_HASH_ERROR,
    PARCEL_STAGING_RULES,
    UNKNOWN_EXTENSION_ERROR,
    UploadRules,
)
from packhouse.sources.content import hash_files
from packhouse.sources.manifest_files import export_manifests
from packhouse.sources.store import ContentStore
from packhouse.sources.tree import scan_tree
from tests.support import (
    make_download,
    read_files_recursively,
    make_upload_entries,
    make_origin,
    collect_rows,
    sha256,
    make_store_file,
)

PACK_DIR = "/home/ana/_inbox/BR-SP/_pk001"


def manifest(**contents):
    return "".join(
        f"{sha256(data)} *{name}\n" for name, data in contents.items()
    ).encode()


FILES = {
    f"{PACK_DIR}/roads.csv": b"roads",
    f"{PACK_DIR}/empty.json": b"",
    f"{PACK_DIR}/late.tar.gz": b"late",
    f"{PACK_DIR}/notes.txt": b"notes",
    f"{PACK_DIR}/README.md": b"about",
    f"{PACK_DIR}/sha256sum.txt": manifest(
        **{"roads.csv": b"roads", "empty.json": b"", "notes.txt": b"notes"}
    ),
    f"{PACK_DIR}/lotes/parcels.ZIP": b"parcels",
    f"{PACK_DIR}/lotes/sha256sum.txt": manifest(**{"parcels.ZIP": b"parcels"}),
    f"{PACK_DIR}/lotes/deep/z.csv": b"too deep",
    "/home/ana/BR/_pk9/a.csv": b"outside the inbox",
    "/home/bo/BR/_pk2/copy.json": b"roads",
    "/home/bo/BR/_pk2/sha256sum.txt": manifest(**{"copy.json": b"roads"}),
    "/home/bo/BR/_pk3/x.csv": b"someone else's pack",
    "/home/stray/BR/_pk4/y.txt": b"no account",
}
EXPECTED_VALIDATION_RESULTS = [
    ("ana", 1, "deep", UNKNOWN_EXTENSION_ERROR + MISSING_HASH_ERROR),
    ("ana", 2, "parcels.ZIP", None),
    ("ana", 3, "empty.json", None),
    ("ana", 4, "late.tar.gz", MISSING_HASH_ERROR),
    ("ana", 5, "notes.txt", UNKNOWN_EXTENSION_ERROR),
    ("ana", 6, "roads.csv", None),
    ("bo", 1, "copy.json", None),
    ("bo", 2, "x.csv", NOT_AUTHORIZED_ERROR),
    ("stray", 1, "y.txt", UNKNOWN_EXTENSION_ERROR + NOT_AUTHORIZED_ERROR),
]
EXPECTED_STORE_FILES = {
    f"{sha256(data)}.{ext}": data
    for data, ext in [
        (b"roads", "csv"),
        (b"roads", "json"),
        (b"", "json"),
        (b"late", "gz"),
        (b"parcels", "ZIP"),
    ]
}
EXPECTED_REGISTERED_FILES = [
    (name,)
    for name in ("a.zip", "empty.json", "late.tar.gz", "parcels.ZIP", "roads.csv")
]


@pytest.fixture
def workspace(make_workspace):
    pack_owners = {1: "ana", 2: "bo", 3: "ana", 4: "stray"}
    return make_workspace(
        upload_entries=make_upload_entries(FILES),
        auth_users=[{"username": name} for name in ("ana", "bo", "ghost")],
        donated_packs=[
            {"pack_id": pack_id, "user_resp": user}
            for pack_id, user in pack_owners.items()
        ],
        jurisdictions=[
            {"osm_id": 1, "isolabel_ext": "BR"},
            {"osm_id": 2, "isolabel_ext": "BR-SP"},
        ],
        origins=[make_origin(7)],
        csv_downloads=[
            make_download(
                1, "/feeds/a/br-donatedPack.csv", "header\n5,1,ana,\nfive,1,ana,\n"
            )
        ],
    )


@pytest.fixture
def real_tree(tmp_path):
    for path, data in FILES.items():
        file = tmp_path / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(data)
    return tmp_path / "home"


def collect_validation_results(workspace, entries_df, **options):
    inputs = workspace.inputs
    packs_df = options.pop("packs", inputs.donated_packs)
    report_df = validation.file_report_step2(
        entries_df, inputs.jurisdictions, inputs.auth_users, packs_df, **options
    )
    return collect_rows(report_df, "username", "fid", "fname", "is_valid_err")


def run(workspace):
    return Intake(workspace, workspace.inputs.upload_entries).run(
        workspace.inputs.csv_downloads
    )


def read_workspace_files(workspace, folder):
    return read_files_recursively(workspace.folder(folder))


def test_filtered_report_preserves_file_ids(workspace):
    invalid_rows = collect_validation_results(
        workspace, workspace.inputs.upload_entries, user="ANA", is_valid=False
    )
    assert invalid_rows == [
        row for row in EXPECTED_VALIDATION_RESULTS if row[0] == "ana" and row[3]
    ]


def test_authorization_requires_only_an_account_without_pack_table(workspace):
    results = collect_validation_results(
        workspace, workspace.inputs.upload_entries, user="bo", packs=None
    )
    assert results == [
        ("bo", 1, "copy.json", None),
        ("bo", 2, "x.csv", MISSING_HASH_ERROR),
    ]


def test_on_disk_tree_with_custom_base_path_produces_same_report(workspace, real_tree):
    rules = UploadRules(base="/srv/uploads/")
    entries_df = intake.list_uploads(workspace, real_tree, rules)
    assert (
        collect_validation_results(workspace, entries_df, rules=rules)
        == EXPECTED_VALIDATION_RESULTS
    )


def test_single_user_intake_skips_other_home_directories(workspace, real_tree):
    entries_df = intake.list_uploads(workspace, real_tree, user="Bo")
    assert entries_df.filter("depth > 1 AND parent NOT LIKE '/home/bo%'").isEmpty()
    _, registered = Intake(workspace, entries_df, user="Bo").run(
        workspace.inputs.csv_downloads
    )
    assert collect_rows(registered.origins, "fname") == [("copy.json",)]
    assert workspace.manifests.read().count() == 2


def test_intake_deduplicates_content_and_is_idempotent(workspace):
    _, first_run = run(workspace)
    assert read_workspace_files(workspace, "store") == EXPECTED_STORE_FILES
    assert collect_rows(workspace.origins.read(), "fname") == EXPECTED_REGISTERED_FILES
    assert (first_run.n_open_valid, first_run.n_open_invalid) == (5, 0)
    assert collect_rows(workspace.table("rejected_pack_records").read(), "reason") == [
        ("bad_pack_id",)
    ]

    manifests_df = workspace.manifests.read().selectExpr(
        "path AS parent",
        "'sha256sum.txt' AS name",
        "false AS isdir",
        "binary(text) AS content",
    )
    manifest_rows = collect_rows(
        checksums.read_manifests(manifests_df), "refpath", "file", "hash"
    )
    assert len(manifest_rows) == 8
    assert all(
        sha256(FILES[str(Path(path).with_name(name))]) == digest
        for path, name, digest in manifest_rows
    )

    archived, second_run = run(workspace)
    assert (
        archived.copies.isEmpty()
        and second_run.origins.isEmpty()
        and second_run.steps.isEmpty()
    )


@pytest.mark.parametrize(
    ("owner", "step", "actions"),
    [
        (ContentStore, "put", {"written"}),
        (Intake, "register", {"kept"}),
        (intake, "record_staging_steps", set()),
    ],
)
def test_intake_resumes_after_interruption_at_any_step(
    workspace, monkeypatch, owner, step, actions
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        run(workspace)
    archived, _ = run(workspace)
    assert {action for (action,) in collect_rows(archived.copies, "action")} == actions
    assert read_workspace_files(workspace, "store") == EXPECTED_STORE_FILES
    assert collect_rows(workspace.origins.read(), "fname") == EXPECTED_REGISTERED_FILES
    staging_actions = collect_rows(workspace.staging_steps.read(), "action")
    assert staging_actions == [("prepare",)] * 5 + [("unzip",)] * 2


def test_file_modified_after_hashing_is_not_registered(workspace, real_tree):
    job = Intake(workspace, intake.list_uploads(workspace, real_tree))
    hashed = job.hash_uploads()
    (real_tree / PACK_DIR.removeprefix("/home/") / "late.tar.gz").write_bytes(
        b"still uploading"
    )
    archived = job.archive(hashed, workspace.store)
    assert ("source_changed",) in collect_rows(archived.copies, "action")
    assert ("late.tar.gz",) not in collect_rows(archived.files, "fname")
    assert set(EXPECTED_STORE_FILES) - set(
        read_workspace_files(workspace, "store")
    ) == {f"{sha256(b'late')}.gz"}


def test_replaced_file_with_same_size_and_mtime_is_archived(workspace, real_tree):
    def run_intake():
        entries_df = intake.list_uploads(workspace, real_tree)
        return Intake(workspace, entries_df).run(workspace.inputs.csv_downloads)[1]

    run_intake()
    replaced_file = real_tree / "bo/BR/_pk2/copy.json"
    mtime_ns = replaced_file.stat().st_mtime_ns
    replaced_file.write_bytes(b"ROADS")
    os.utime(replaced_file, ns=(mtime_ns, mtime_ns))
    assert collect_rows(run_intake().origins, "fhash") == [(sha256(b"ROADS"),)]
    assert (
        read_workspace_files(workspace, "store")[f"{sha256(b'ROADS')}.json"] == b"ROADS"
    )
    assert (manifest(**{"copy.json": b"ROADS"}).decode(),) in collect_rows(
        workspace.manifests.read(), "text"
    )


def test_register_by_manifest_supports_incremental_per_user_runs(workspace):
    entries_df = workspace.inputs.upload_entries
    bo_result = Intake(
        workspace, entries_df, user="bo", staging=PARCEL_STAGING_RULES
    ).register_by_manifest()
    all_users_result = Intake(
        workspace, entries_df, staging=PARCEL_STAGING_RULES
    ).register_by_manifest()
    assert collect_rows(bo_result.origins, "fname") == [("copy.json",)]
    assert collect_rows(all_users_result.origins, "fname") == [
        ("empty.json",),
        ("parcels.ZIP",),
    ]
    assert min(collect_rows(all_users_result.origins, "id")) > max(
        collect_rows(bo_result.origins, "id")
    )
    assert collect_rows(all_users_result.steps, "action") == [
        ("load",),
        ("prepare",),
        ("prepare",),
        ("unzip",),
    ]


def test_cli_ingests_on_disk_tree(spark, workspace, real_tree, tmp_path, capsys):
    sheets_dir = tmp_path / "checkouts/br/data"
    sheets_dir.mkdir(parents=True)
    (sheets_dir / "br-donatedPack.csv").write_text("header\n3,1,bo,2024-01-01\n")
    path_args = ["--tables", workspace.inputs.folder, "--archive", workspace.root]
    cli.main(
        [
            "intake",
            *path_args,
            "--uploads",
            str(real_tree),
            "--sheets",
            str(tmp_path / "checkouts"),
        ],
        spark,
    )
    assert "5 origins registered" in capsys.readouterr().out
    assert (
        read_workspace_files(workspace, "store").items() > EXPECTED_STORE_FILES.items()
    )

    cli.main(["export", *path_args, "--out", str(tmp_path / "export")], spark)
    assert "x.csv" in (tmp_path / "export/origins-00000.csv").read_text()

    cli.main(["manifests", *path_args, "--out", str(tmp_path / "manifests")], spark)
    manifest_path = tmp_path / "manifests/home/bo/BR/_pk2/sha256sum.txt"
    assert manifest_path.read_bytes() == FILES["/home/bo/BR/_pk2/sha256sum.txt"]

    cli.main(
        ["query", "audit_content_store", *path_args, "--out", str(tmp_path / "audit")],
        spark,
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert collect_rows(audit_df, "status") == [("ok",)] * 5 + [("spare_copy",)]
    with pytest.raises(SystemExit, match="cannot be filtered by user"):
        cli.main(["query", "origin_summary", *path_args[:2], "--user", "ana"], spark)


def test_repair_restores_all_recoverable_copies(make_workspace):
    contents = [b"in the store", b"in a home", b"lost"]
    workspace = make_workspace(
        origins=[make_origin(i, data) for i, data in enumerate(contents)],
        store_files=[
            make_store_file(contents[0], "ZIP"),
            make_store_file(contents[1], "zip", content=b"cut"),
        ],
        upload_entries=make_upload_entries(
            {"/home/ana/renamed": contents[1], "/home/ana/too": contents[0]}
        ),
    )
    repairs_df = upkeep.repair_content_store(workspace, workspace.inputs.upload_entries)
    assert collect_rows(repairs_df, "origin_id", "source_kind", "size") == [
        (0, "store", 12),
        (1, "upload", 9),
        (2, "lost", None),
    ]
    audit_df = store_checks.audit_content_store(
        workspace.origins.read(), hash_files(workspace.store.files())
    )
    assert collect_rows(audit_df, "origin_id", "status") == [
        (0, "ok"),
        (1, "ok"),
        (2, "missing"),
        (None, "spare_copy"),
    ]


def test_release_copies_content_then_closes_origin(spark, make_workspace):
    workspace = make_workspace(
        origins=[
            make_origin(1, b"old"),
            make_origin(2, b"fresh"),
            make_origin(3, b"old", is_open=None),
        ],
        store_files=[make_store_file(b"old", "zip")],
    )
    recent_copy = (f"{sha256(b'fresh')}.zip", sha256(b"fresh"), b"fresh")
    workspace.store.put(
        spark.createDataFrame(
            [recent_copy], "target string, hash string, content binary"
        )
    )
    now = datetime.now(timezone.utc)

    initial_df = upkeep.release_from_quarantine(workspace, now)
    assert collect_rows(initial_df, "origin_id", "decision") == [
        (1, "release"),
        (2, "embargo"),
    ]
    assert collect_rows(workspace.origins.read(), "id", "is_open") == [
        (1, False),
        (2, True),
        (3, None),
    ]
    assert list(read_workspace_files(workspace, "repository").values()) == [b"old"]

    post_embargo_df = upkeep.release_from_quarantine(
        workspace, now + timedelta(days=181)
    )
    assert collect_rows(post_embargo_df, "origin_id", "decision") == [(2, "release")]
    assert sorted(read_workspace_files(workspace, "repository").values()) == [
        b"fresh",
        b"old",
    ]


def test_release_preserves_concurrently_registered_origins(make_workspace, monkeypatch):
    workspace = make_workspace(
        origins=[make_origin(1, b"old")], store_files=[make_store_file(b"old", "zip")]
    )
    original_put = workspace.repository.put

    def put_with_concurrent_intake(copies):
        workspace.origins.append(workspace.origins.read().replace(1, 2, "id"))
        return original_put(copies)

    monkeypatch.setattr(workspace.repository, "put", put_with_concurrent_intake)
    upkeep.release_from_quarantine(workspace, datetime.now(timezone.utc))
    assert collect_rows(workspace.origins.read(), "id", "is_open") == [
        (1, False),
        (2, True),
    ]


def test_release_reports_failed_copy_and_writes_only_closed_origins(
    spark, make_workspace
):
    workspace = make_workspace(
        origins=[
            make_origin(1, b"old"),
            make_origin(2, b"unnameable", "/a." + "x" * 200),
            make_origin(3),
        ],
        store_files=[
            make_store_file(b"old", "zip"),
            make_store_file(b"unnameable", "x" * 200),
        ],
    )
    decisions_df = upkeep.release_from_quarantine(workspace, datetime.now(timezone.utc))
    assert collect_rows(decisions_df, "origin_id", "decision")[:2] == [
        (1, "release"),
        (2, "copy_failed"),
    ]
    assert collect_rows(workspace.origins.read(), "id", "is_open") == [
        (1, False),
        (2, True),
        (3, True),
    ]
    assert collect_rows(
        spark.read.parquet(*workspace.origins.live_folders()), "id"
    ) == [(1,)]

    upkeep.release_from_quarantine(workspace, datetime.now(timezone.utc))
    assert workspace.origins.version() == 1


def test_pack_with_deeply_nested_file_or_unlisted_folder_is_not_deletable(
    spark, workspace, tmp_path
):
    packs_dir = tmp_path / "tree/bo/BR"
    (packs_dir / "_pk1/empty").mkdir(parents=True)
    (packs_dir / "_pk2/a/b/c/d/e/f").mkdir(parents=True)
    (packs_dir / "_pk2/a/b/c/d/e/f/only_copy.zip").write_bytes(b"never archived")
    os.makedirs(bytes(packs_dir) + b"/_pk3/not utf-8 \xff")
    intake.list_uploads(workspace, tmp_path / "tree")
    result_df = uploads.clearable_pack_folders(spark, workspace.current())
    assert collect_rows(result_df, "pack_id", "is_clearable") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_multipart_manifest_is_exported_as_single_file(spark, tmp_path):
    hashed_df = spark.range(checksums.LINES_PER_PART + 10).selectExpr(
        "'/pack' AS fpath",
        "id || '.csv' AS fname",
        "false AS isdir",
        "sha2(fname, 256) AS hash",
    )
    assert export_manifests(
        checksums.build_manifest_parts(hashed_df), tmp_path / "out"
    ).isEmpty()
    assert list(read_files_recursively(tmp_path / "out")) == ["sha256sum.txt"]
    lines_df = checksums.read_manifests(scan_tree(spark, tmp_path / "out"))
    ordered_entries = [
        line[1:] for line in collect_rows(lines_df, "line_no", "file", "hash")
    ]
    assert ordered_entries == collect_rows(hashed_df, "fname", "hash")
