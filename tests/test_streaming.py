"""Tests for streaming jobs under restarts, failed batches, duplicate events and late data."""

import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from packhouse.sources.tables import Tables
from packhouse.sources.versioned import VersionedTable
from packhouse.streaming import activity, intake, packs
from packhouse.streaming.feeds import Feed
from tests.support import (
    DEFAULT_TIMESTAMP,
    make_download,
    make_event,
    make_origin,
    collect_rows,
    utc,
    write_table,
)

MINUTE = timedelta(minutes=1)
OLD_TIMESTAMP = utc(2020, 1, 1).timestamp()

FIRST_BATCH = [
    make_event(1, fname="b.csv", hash="x"),
    make_event(
        2, DEFAULT_TIMESTAMP + 60 * MINUTE, fname="b.csv", hash="known", size=None
    ),
]
# Event 1 is redelivered. Event 3 arrives late, exactly one session gap from events 1 and 2.
SECOND_BATCH = [
    FIRST_BATCH[0],
    make_event(
        3,
        DEFAULT_TIMESTAMP + 30 * MINUTE,
        fname="b.csv",
        hash=None,
        received_at=utc(2026, 1, 1),
    ),
    make_event(
        4, DEFAULT_TIMESTAMP + 91 * MINUTE, fname="a.csv", hash="x", username="Ana"
    ),
    make_event(5, DEFAULT_TIMESTAMP + 91 * MINUTE, fname="c.csv", hash="y"),
]


@pytest.fixture
def workspace(make_workspace):
    return make_workspace(
        auth_users=[{"username": "ana"}],
        donated_packs=[
            {"pack_id": 1, "user_resp": "ana"},
            {"pack_id": 2, "user_resp": "bo"},
        ],
        origins=[make_origin(7, fhash="known")],
    )


@pytest.fixture
def run_with_a_crash(workspace, tmp_path, monkeypatch):
    """Return a function that runs a streaming job on two batches with an injected failure.

    The second batch has a backdated file, fails after one commit and is retried. Both
    batches are then redelivered.
    """
    feed = Feed(tmp_path / "feed")
    feed.folder.mkdir()
    original_commit = VersionedTable._commit
    commit_counter = count()

    def commit_then_crash(table, *args):
        if next(commit_counter) == 0:
            original_commit(table, *args)
        raise InterruptedError

    def run(
        start_query, table_name="upload_events", batches=(FIRST_BATCH, SECOND_BATCH)
    ):
        write_table(feed.folder / "1.parquet", table_name, batches[0])
        start_query(workspace, feed).awaitTermination()
        write_table(feed.folder / "2.parquet", table_name, batches[1])
        os.utime(feed.folder / "2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "_commit", commit_then_crash)
            start_query(workspace, feed).awaitTermination()
        start_query(workspace, feed).awaitTermination()
        write_table(feed.folder / "3.parquet", table_name, batches[0] + batches[1])
        start_query(workspace, feed).awaitTermination()

    return run


def test_intake_deduplicates_by_content_hash(workspace, run_with_a_crash):
    run_with_a_crash(intake.start_intake)
    assert collect_rows(
        intake.read_streamed_origins(workspace), "fhash", "event_id"
    ) == [("x", 1), ("y", 5)]
    origin_rows = collect_rows(workspace.origins.read(), "id", "fhash")
    assert [fhash for _, fhash in origin_rows] == ["known", "x", "y"]
    assert collect_rows(
        intake.get_planned_copies_table(workspace).read(), "target"
    ) == [("x.csv",), ("y.csv",)]


def test_each_event_is_accepted_or_rejected_exactly_once(workspace, run_with_a_crash):
    run_with_a_crash(intake.start_file_verdicts)
    accepted_df = intake.get_accepted_uploads_table(workspace).read()
    assert collect_rows(accepted_df, "event_id") == [(1,), (2,), (4,), (5,)]
    assert collect_rows(
        intake.get_rejected_uploads_table(workspace).read(), "event_id"
    ) == [(3,)]


def test_daily_totals_count_each_event_once(workspace, run_with_a_crash):
    run_with_a_crash(activity.start_daily_uploads)
    assert collect_rows(activity.get_daily_uploads_table(workspace).read(), "*") == [
        (DEFAULT_TIMESTAMP.date(), None, 5, 40, 1, 1)
    ]


def test_late_upload_does_not_overwrite_newer_upload(workspace, run_with_a_crash):
    run_with_a_crash(activity.start_current_files)
    current_files = collect_rows(
        activity.get_current_files_table(workspace).read(),
        "fname",
        "event_id",
        "size",
        "n_uploads",
    )
    assert current_files == [
        ("a.csv", 4, 10, 1),
        ("b.csv", 2, None, 3),
        ("c.csv", 5, 10, 1),
    ]


def test_late_event_merges_two_delivery_sessions(workspace, run_with_a_crash):
    run_with_a_crash(activity.start_deliveries)
    assert collect_rows(activity.get_deliveries_table(workspace).read(), "*") == [
        ("ana", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP + 60 * MINUTE, 3, 1, 20),
        (
            "ana",
            DEFAULT_TIMESTAMP + 91 * MINUTE,
            DEFAULT_TIMESTAMP + 91 * MINUTE,
            2,
            1,
            20,
        ),
    ]


def test_older_download_does_not_overwrite_newer_pack_records(
    workspace, run_with_a_crash
):
    path = "/feeds/a/br-donatedPack.csv"
    newer = make_download(1, path, "header\n1,,,\n", utc(2024, 2, 1))
    older = make_download(2, path, "header\n1,5,old,\n3,5,cy,\nbad\n", utc(2024, 1, 1))
    run_with_a_crash(packs.start_pack_refresh, "csv_downloads", ([newer], [older]))
    responsible_users = collect_rows(
        workspace.donated_packs.read(), "pack_id", "user_resp"
    )
    assert responsible_users == [(1, None), (2, "bo"), (3, "cy")]
    applied_records = collect_rows(
        packs.get_applied_records_table(workspace).read(), "pack_id", "download_id"
    )
    assert applied_records == [(1, 1), (3, 2)]
    assert collect_rows(
        packs.get_rejected_records_table(workspace).read(), "record"
    ) == [("bad",)]


@pytest.mark.parametrize(("n_files", "batch_sizes"), [(1, [6]), (6, [2, 2, 2])])
def test_table_is_replayed_in_place(spark, workspace, tmp_path, n_files, batch_sizes):
    table_dir = tmp_path / "upload_events.parquet"
    table_dir.mkdir()
    for i in range(n_files):
        write_table(
            table_dir / f"{i}.parquet",
            "upload_events",
            (FIRST_BATCH + SECOND_BATCH)[i::n_files],
        )
    feed = Feed.replaying(Tables(spark, tmp_path), "upload_events")
    assert feed.folder.startswith(str(tmp_path))

    query = activity.start_daily_uploads(workspace, feed)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == batch_sizes


def test_batch_rewrites_only_adjacent_delivery_sessions(spark, workspace, tmp_path):
    feed = Feed(tmp_path / "feed")
    table = activity.get_deliveries_table(workspace)
    feed.folder.mkdir()
    minutes_per_batch = [[0, 200, 250, 275, 310, 600], [229]]
    for batch_index, minutes in enumerate(minutes_per_batch):
        events = [
            make_event(minute, DEFAULT_TIMESTAMP + minute * MINUTE)
            for minute in minutes
        ]
        write_table(feed.folder / f"{batch_index}.parquet", "upload_events", events)
        activity.start_deliveries(workspace, feed).awaitTermination()

    def get_upload_counts_by_start_minute(df):
        return {
            (start - DEFAULT_TIMESTAMP) / MINUTE: n
            for start, n in collect_rows(df, "started_at", "n_uploads")
        }

    assert get_upload_counts_by_start_minute(table.read()) == {
        0: 1,
        200: 4,
        310: 1,
        600: 1,
    }
    assert set(
        get_upload_counts_by_start_minute(spark.read.parquet(table.live_folders()[-1]))
    ) == {200, 250}


def test_replayed_batch_skips_hashes_registered_during_downtime(
    workspace, tmp_path, monkeypatch
):
    feed = Feed(tmp_path / "feed")
    feed.folder.mkdir()
    write_table(feed.folder / "1.parquet", "upload_events", SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(workspace.origins, "append", None)
        intake.start_intake(workspace, feed).awaitTermination()
    workspace.origins.append(
        workspace.origins.read().replace(7, 8, "id").replace("known", "x")
    )
    intake.start_intake(workspace, feed).awaitTermination()
    assert collect_rows(workspace.origins.read(), "fhash") == [
        ("known",),
        ("x",),
        ("y",),
    ]
