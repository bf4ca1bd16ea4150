"""CLI tests, including an end-to-end archive lifecycle starting from user accounts only."""

from pathlib import Path

import pytest

from packhouse import cli
from packhouse.queries import catalog
from tests import awkward
from tests.geodata import build_parcel_zip, make_square
from tests.support import (
    make_event,
    read_files_recursively,
    collect_rows,
    sha256,
    write_table,
)

PARCELS_ZIP = build_parcel_zip(
    "quito", [[make_square(0, 0, 2)], [make_square(5, 5, 1)]]
)
FILES = {
    "countries.csv": b"header\nEC,1,218,Ecuador,Ecuador,736,593,ACTIVE\n",
    "sheets/ec/wdquery-EC.csv": b"header\nEC-P,http://kb.example/entity/Q5,en,es,17,2,\n",
    "sheets/ec/ec-donatedPack.csv": b"header\n1,1,ana,2024-01-01\n",
    "home/ana/EC-P/_pk1/lotes/quito.zip": PARCELS_ZIP,
}


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog())


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert all(
        f"| `{name}` | {query.__doc__}" in docs for name, query in catalog().items()
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "nonsense", "--tables", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (["register", "--user=ana"], "6 origins registered"),
        (["history"], "16 records, 8 periods"),
        (["learn"], "small"),
        (["try-statements", "--countries", "NA"], "1 subdivisions added"),
        (["prepare-trial", "--correct"], "country_added"),
        (["load-described"], "other_format"),
        (["publish", "--parcels=lots"], "addresses in the register"),
        (
            ["query", "reconcile_users", "--order-by", "name"],
            "no filesys_user for auth_user ghost",
        ),
    ],
)
def test_commands_print_expected_output(
    spark, make_workspace, capsys, command, printed
):
    workspace = make_workspace(**awkward.tables())
    cli.main(
        [*command, "--tables", workspace.inputs.folder, "--archive", workspace.root],
        spark,
    )
    assert printed in capsys.readouterr().out


def test_new_archive_end_to_end_intake_stage_repair_and_release(
    spark, tmp_path, capsys
):
    def run_cli(*command, **folders):
        folders |= {"tables": "tables", "archive": "archive"}
        options = [
            f"--{key.replace('_', '-')}={tmp_path / name}"
            for key, name in folders.items()
        ]
        cli.main([*command, *options], spark)

    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    for folder in ("tables", "feed"):
        (tmp_path / folder).mkdir()
    write_table(
        tmp_path / "tables/auth_users.parquet", "auth_users", [{"username": "ana"}]
    )

    run_cli("jurisdictions", sheets="sheets", country_list="countries.csv")
    run_cli("intake", uploads="home", sheets="sheets", export="export")
    assert (
        b"quito.zip" in read_files_recursively(tmp_path / "export")["origins-00000.csv"]
    )
    run_cli("stage", uploads="home", out="parcels")
    assert collect_rows(spark.read.parquet(str(tmp_path / "parcels")), "ref") == [
        ("r0",),
        ("r1",),
    ]
    run_cli("sql", "SELECT 'last is ' || max(ref) FROM vw0_union1")
    assert "last is r1" in capsys.readouterr().out

    (tmp_path / "home/ana/EC-P/_pk1/later.csv").write_bytes(b"later")
    write_table(
        tmp_path / "feed/1.parquet",
        "upload_events",
        [make_event(1, hash=sha256(b"later"))],
    )
    run_cli("stream", "intake", feed="feed")
    run_cli("repair", uploads="home")
    run_cli("release", "--embargo-days=0")
    assert set(read_files_recursively(tmp_path / "archive/repository").values()) == {
        PARCELS_ZIP,
        b"later",
    }
