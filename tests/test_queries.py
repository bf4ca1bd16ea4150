"""Check every query against independently computed results on realistic and edge-case tables."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from math import ceil, floor

import pytest

from packhouse.queries import catalog, plain_sql
from packhouse.rules import CONTENT_TYPES
from tests import awkward
from tests.support import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_sql,
    write_tables,
)

QUERIES = catalog()


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "realistic":
        return data_dir
    return write_tables(
        tmp_path_factory.mktemp("tables") / "awkward", **awkward.tables()
    )


@pytest.fixture(scope="module")
def result_of(request, spark, folder):
    """Yield a lookup of rows by query name, precomputed in a thread pool for the selected tests."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]

    def run_query(name):
        return collect_rows(QUERIES[name](spark, folder))

    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


def compute_expected_rows(folder, name):
    return run_sql(folder, plain_sql.statement(name))


def normalize_generated_ids(rows, folder):
    ids = [row.pop("id") for row in rows]
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(row["id"] for row in read_table(folder, "origins"))
    return rows


@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(plain_sql.names())))
def test_matches_reference_sql(result_of, folder, name):
    rows = result_of(name)
    assert rows
    assert_same_rows(rows, compute_expected_rows(folder, name))


@pytest.mark.parametrize("name", ["intake_run", "register_uploads"])
def test_new_origins_match_reference_sql_and_get_new_ids(result_of, folder, name):
    rows = normalize_generated_ids(result_of(name), folder)
    assert_same_rows(rows, compute_expected_rows(folder, f"{name}_without_ids"))


@pytest.mark.parametrize("name", ["intake_and_export"])
def test_export_after_intake_contains_existing_and_new_origins_once(
    result_of, folder, name
):
    rows = result_of(name)
    normalize_generated_ids([row for row in rows if row["old_id"] is None], folder)
    assert all(row.pop("id", None) == row["old_id"] for row in rows)
    assert_same_rows(
        rows, compute_expected_rows(folder, "exported_origins_without_new_ids")
    )


def test_stream_registers_one_event_per_new_hash(spark, folder):
    rows = normalize_generated_ids(
        collect_rows(QUERIES["stream_register_origins"](spark, folder)), folder
    )
    candidates = {
        row["event_id"]: row
        for row in compute_expected_rows(folder, "registrable_events")
    }
    assert sorted(row["fhash"] for row in rows) == sorted(
        {c["fhash"] for c in candidates.values()}
    )
    assert all(row == candidates[row["event_id"]] for row in rows)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    hashes_by_period = defaultdict(set)
    for row in read_table(folder, "upload_events"):
        day = row["uploaded_at"].date().isoformat()
        for period in (day, day[:7], "all") if row["hash"] is not None else ():
            hashes_by_period[period].add(row["hash"])
    estimates = dict(
        collect_rows(
            QUERIES["approx_distinct_contents"](spark, folder), "period", "n_contents"
        )
    )
    assert estimates == pytest.approx(
        {key: len(hashes) for key, hashes in hashes_by_period.items()}, 0.05, 2
    )


def test_approx_size_quantiles_are_within_rank_tolerance(spark, folder):
    sizes_by_ext = defaultdict(list)
    for row in compute_expected_rows(folder, "distinct_events"):
        if row["size"] is not None:
            sizes_by_ext[row["ext"]].append(row["size"])
    rows = collect_rows(QUERIES["approx_size_quantiles"](spark, folder))
    assert sorted(row["ext"] for row in rows) == sorted(sizes_by_ext)
    for row in rows:
        sorted_sizes = sorted(sizes_by_ext[row["ext"]])
        n = row["n_files"]
        assert (n, row["max_size"]) == (len(sorted_sizes), sorted_sizes[-1])
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                row[column]
                in sorted_sizes[
                    max(floor((q - 0.005) * n) - 1, 0) : ceil((q + 0.005) * n)
                ]
            )


def test_content_type_model_outperforms_majority_class_baseline(spark, data_dir):
    origins = read_table(data_dir, "origins")
    labeled_rows = [row for row in origins if row["ctype"] in CONTENT_TYPES]
    majority_class = Counter(
        row["ctype"] for row in labeled_rows if row["id"] % 5
    ).most_common(1)[0][0]
    expected_roles = [
        (row["id"], "holdout", row["ctype"])
        for row in labeled_rows
        if row["id"] % 5 == 0
    ]
    expected_roles += [
        (row["id"], "untyped", None) for row in origins if row["ctype"] == "std"
    ]

    predictions_df = QUERIES["learn_content_type"](spark, data_dir)
    assert collect_rows(predictions_df, "id", "role", "actual") == sorted(
        expected_roles
    )
    rows = collect_rows(predictions_df)
    assert all(
        row["predicted"] in CONTENT_TYPES and 0 <= row["confidence"] <= 1
        for row in rows
    )
    holdout_rows = [row for row in rows if row["actual"]]
    gain_over_baseline = sum(
        (row["predicted"] == row["actual"]) - (majority_class == row["actual"])
        for row in holdout_rows
    )
    assert gain_over_baseline / len(holdout_rows) >= 0.2
