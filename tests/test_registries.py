"""Tests for the pack, donor and jurisdiction table jobs and for persisted models."""

from pathlib import Path

import pytest

from packhouse.operators import arrivals, content_types, hierarchy
from packhouse.plans import donations, jurisdictions, models
from tests import awkward
from tests.support import make_origin, collect_rows


@pytest.fixture
def workspace(make_workspace):
    return make_workspace(**awkward.tables())


def test_pack_refresh_is_idempotent(workspace):
    first_run = donations.refresh_packs(workspace, workspace.inputs.csv_downloads)
    second_run = donations.refresh_packs(workspace, workspace.inputs.csv_downloads)
    assert collect_rows(first_run.drop("change"), "*") == collect_rows(
        workspace.donated_packs.read(), "*"
    )
    assert set(collect_rows(second_run, "change")) == {("kept",), ("unchanged",)}


def test_malformed_donor_records_are_quarantined_verbatim(workspace):
    donations.load_donors(workspace, workspace.inputs.csv_downloads)
    rejected_df = workspace.table("rejected_donor_records").read()
    assert collect_rows(rejected_df, "record", "reason") == [
        ("6,a", "field_count"),
        ("x,a,b,c,d", "bad_donor_id"),
    ]


def test_country_csv_load_is_idempotent(make_workspace, tmp_path):
    workspace = make_workspace()
    path = tmp_path / "countries.csv"
    path.write_text(
        'header\nNA,-195266,516,"Namibia, Republic of",ناميبيا,1030,,backlog\n', "utf-8"
    )
    for is_new in (True, False):
        loaded_df = jurisdictions.load_countries(workspace, path)
        assert collect_rows(loaded_df, "*") == [
            (
                -195266,
                516,
                "NA",
                "NA",
                "ناميبيا",
                "Namibia, Republic of",
                1030,
                2,
                None,
                is_new,
            )
        ]
    assert workspace.jurisdictions.read().count() == 1


def test_subdivision_load_is_idempotent_and_quarantines_invalid_records(workspace):
    first_run = jurisdictions.load_subdivision_files(
        workspace, workspace.inputs.csv_downloads
    )
    second_run = jurisdictions.load_subdivision_files(
        workspace, workspace.inputs.csv_downloads
    )
    assert collect_rows(first_run.filter("is_new"), "osm_id") == [
        (-12,),
        (-7,),
        (7002,),
    ]
    assert second_run.filter("is_new").isEmpty()
    reasons = collect_rows(workspace.table("rejected_subdivisions").read(), "reason")
    assert reasons == [
        ("bad_item",),
        ("bad_osm_id",),
        ("field_count",),
        ("unknown_country",),
    ]

    subtree_df = hierarchy.jurisdiction_subtree(
        workspace.jurisdictions.read(), ["NA", "ZZ"]
    )
    assert collect_rows(subtree_df, "osm_id") == [(-12,), (-9,), (6,)]


def test_dry_run_resets_state_and_does_not_modify_jurisdictions(workspace):
    inputs = workspace.inputs
    jurisdictions.dry_run_subdivision_load(
        workspace, inputs.kb_statements, inputs.countries
    )
    partitions = {
        path.name
        for path in Path(workspace.folder("subdivision_feed")).glob("*/country=*")
    }
    assert partitions == {"country=BR", "country=CL", "country=NA"}

    dry_run_df = jurisdictions.dry_run_subdivision_load(
        workspace, inputs.kb_statements, inputs.countries, only=["NA"]
    )
    assert collect_rows(dry_run_df.filter("is_new"), "osm_id", "parent_abbrev") == [
        (10**6, "NA")
    ]
    assert workspace.jurisdictions.live_folders() == []


def test_sandbox_load_preserves_manual_corrections(workspace):
    sources = workspace.inputs.kb_statements, workspace.inputs.countries
    with pytest.raises(FileNotFoundError):
        jurisdictions.load_into_sandbox_table(workspace, *sources)
    sandbox = jurisdictions.snapshot_jurisdictions(workspace)
    sandbox.upsert(
        sandbox.read()
        .filter("osm_id = 1")
        .selectExpr("* EXCEPT (info)", "'checked' AS info")
    )
    assert (
        not jurisdictions.load_into_sandbox_table(workspace, *sources)
        .filter("is_new")
        .isEmpty()
    )
    rerun_df = jurisdictions.load_into_sandbox_table(workspace, *sources)
    assert rerun_df.filter("is_new").isEmpty()
    assert collect_rows(rerun_df.filter("info = 'checked'"), "osm_id") == [(1,)]


def test_reloaded_classifier_matches_fitted_predictions(make_workspace):
    examples = [("docs", "termo"), ("vias", "ruas"), ("std", "ruas")] * 7
    workspace = make_workspace(
        origins=[
            make_origin(i, path=f"/{word}_{i}.zip", ctype=ctype)
            for i, (ctype, word) in enumerate(examples)
        ]
        + [make_origin(99, path="/", fmeta=None)]
    )
    predictions = models.train_content_type_model(workspace)
    assert set(collect_rows(predictions.filter("id < 99"), "actual", "predicted")) == {
        ("docs", "docs"),
        ("vias", "vias"),
        (None, "vias"),
    }
    unseen_df = content_types.split_examples(workspace.origins.read()).unseen
    reloaded_predictions = content_types.predict_content_types(
        models.load_content_type_model(workspace), unseen_df
    )
    assert collect_rows(reloaded_predictions, "*") == collect_rows(predictions, "*")


def test_single_class_training_data_always_predicts_that_class(make_workspace):
    workspace = make_workspace(
        origins=[make_origin(1, ctype="vias"), make_origin(2, b"", "/other.pdf")]
    )
    predictions = models.train_content_type_model(workspace)
    assert collect_rows(predictions, "predicted", "confidence") == [("vias", 1.0)]


def test_no_training_data_falls_back_to_uniform_prior(make_workspace):
    workspace = make_workspace(origins=[make_origin(1)])
    predictions = models.train_content_type_model(workspace)
    assert collect_rows(predictions, "role", "confidence") == [("untyped", 1 / 6)]
    assert models.load_content_type_model(workspace) is None


def test_reloaded_size_model_flags_outliers_in_new_uploads(spark, workspace):
    models.train_size_outlier_model(workspace, workspace.inputs.upload_events)
    new_uploads_df = spark.createDataFrame(
        [(1, "csv", 1010), (2, "csv", 5), (3, "new", 5)],
        "event_id long, ext string, size long",
    )
    outliers_df = arrivals.find_size_outliers(
        new_uploads_df, models.load_size_model(workspace)
    )
    assert collect_rows(outliers_df, "event_id", "direction") == [(2, "small")]
