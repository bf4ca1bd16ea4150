"""Physical plan assertions, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from packhouse.operators import registry
from packhouse.queries import catalog, common
from packhouse.runtime import session_settings
from packhouse.sources.tables import Tables

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield explain


@pytest.fixture
def all_plans_of(spark, data_dir, plan_of, monkeypatch):
    """Return a function that captures the plans of a query's result and its intermediate tables."""
    plans, dataframe_cls = [], type(spark.range(0))
    for name in ("observe", "checkpoint"):

        def capture_plan(df, *args, original_method=getattr(dataframe_cls, name)):
            plans.append(plan_of(df))
            return original_method(df, *args)

        monkeypatch.setattr(dataframe_cls, name, capture_plan)

    def collect_plans(name, **options):
        return plan_of(QUERIES[name](spark, data_dir, **options)) + "".join(plans)

    return collect_plans


@pytest.mark.parametrize(
    ("name", "table", "n_scans"),
    [
        ("discover_pack_folders", "upload_entries", 1),
        ("file_report_step1", "upload_entries", 2),
        ("unreached_uploads", "upload_entries", 2),
        ("file_report_step2", "upload_entries", 3),
        ("pack_delivery_status", "upload_entries", 3),
        ("subdivisions_from_statements", "kb_statements", 2),
    ],
)
def test_large_table_scan_counts(all_plans_of, name, table, n_scans):
    assert all_plans_of(name).count(f"{table}.parquet]") == n_scans


@pytest.mark.parametrize(
    "name",
    [
        "hash_uploads",
        "plan_store_copies",
        "check_file_signatures",
        "csv_header_census",
        "stale_manifest_folders",
        "audit_content_store",
    ],
)
def test_file_content_is_processed_in_jvm_and_never_shuffled(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_filter_on_hash_does_not_recompute_hash(spark, data_dir, plan_of):
    hashed_df = common.get_hashed_files(Tables(spark, data_dir))
    assert plan_of(hashed_df.filter("hash > 'a'")).count("sha2(") == 1


def test_register_by_manifest_reads_only_manifest_content(spark, data_dir, plan_of):
    tables = Tables(spark, data_dir)
    new_files_df = registry.filter_unregistered_files(
        common.get_validated_files(tables), tables.origins
    )
    plan = plan_of(registry.build_new_origins(new_files_df, 0, "staging"))
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*content:binary", plan
    )
    assert pushed_filters and all(
        "EqualTo(name,sha256sum.txt)" in pushed for pushed in pushed_filters
    )


def test_user_filter_is_pushed_down_to_every_upload_entries_scan(all_plans_of):
    plan = all_plans_of("pack_folder_report", user="Ana")
    pushed_filters = re.findall(r"upload_entries.parquet]\nPushedFilters: (.*)", plan)
    assert pushed_filters and all(
        "StringStartsWith(parent,/home/ana/)" in pushed for pushed in pushed_filters
    )


@pytest.mark.parametrize("name", ["read_manifests", "flatten_descriptors"])
def test_row_level_parsing_does_not_shuffle(spark, data_dir, plan_of, name):
    assert "Exchange" not in plan_of(QUERIES[name](spark, data_dir))
