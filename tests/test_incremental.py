"""Tests that daily aggregates and streaming analytics count each row exactly once, however it was written."""

import shutil
from pathlib import Path

import pytest

from fleetgauge.operators.analytics import documents, aggregate_datapoints
from fleetgauge.periods import DAY, HOUR
from fleetgauge.plans import archive
from fleetgauge.plans.copies import clone_store
from fleetgauge.plans.daily import refresh_daily
from fleetgauge.plans.export import export_analytics, export_store
from fleetgauge.plans.restore import restore_store
from fleetgauge.sources.feeds import follow_table
from fleetgauge.sources.store import read_store
from fleetgauge.streaming.runner import Progress
from fleetgauge.streaming.series import analyze_live
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint, write_rows


@pytest.fixture
def store(tmp_path):
    return f"{tmp_path}/store"


def make_presence_point(point_id, epoch=5, value="UP", **overrides):
    return make_datapoint(point_id, epoch, value, "presence", **overrides)


def restore(spark, store, rows):
    export_store(spark, make_df(spark, rows), f"{store}-export")
    restore_store(spark, f"{store}-export", store, f"{store}-bad")


def clean_up_store(spark, store):
    """Delete superseded files and directories from the test's store, as an administrator would."""
    for path in (
        Path(uri.removeprefix("file:"))
        for uri in archive.superseded_folders(spark, store)
    ):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()


def test_counts_future_dated_tied_cloned_and_restored_rows(spark, store, tmp_path):
    batches = [
        [make_presence_point(1), make_presence_point(2, stored_ms=900 * DAY)],
        [
            make_presence_point(3, stored_ms=900 * DAY),
            make_presence_point(-4, stored_ms=0),
        ],
        [],
    ]
    for rows, total in zip(batches, [2, 4, 5], strict=True):
        if rows:
            clone_store(spark, make_df(spark, rows), store)
        else:
            restore(spark, store, [make_presence_point(1), make_presence_point(99)])
        assert_rows_equal(
            refresh_daily(spark, store, f"{tmp_path}/daily").select("points"),
            [(total,)],
        )
        live = analyze_live(
            follow_table(spark, store),
            f"{tmp_path}/live",
            Progress(f"{tmp_path}/progress"),
        )
        assert_rows_equal(live.result().select("accumulators"), [([("UP", total)],)])
    assert_rows_equal(
        export_analytics(spark, f"{tmp_path}/live", f"{tmp_path}/out"), live.read()
    )


def test_daily_refresh_includes_new_parquet_files_and_rows_from_compacted_batches(
    spark, store, tmp_path
):
    def assert_daily_count(expected):
        assert_rows_equal(
            refresh_daily(spark, store, f"{tmp_path}/daily").select("points"),
            [(expected,)],
        )

    for point_id in (1, 2):
        write_rows(
            tmp_path / "store" / f"{point_id}.parquet", [make_presence_point(point_id)]
        )
        assert_daily_count(point_id)
    clone_store(spark, make_df(spark, [make_presence_point(3)]), store)
    archive.compact_store(spark, store)
    clean_up_store(spark, store)
    assert_daily_count(3)


def test_new_streaming_job_bootstraps_from_current_store_contents(
    spark, store, tmp_path
):
    progress = Progress(f"{tmp_path}/progress")

    def assert_stream_matches_batch():
        live = analyze_live(
            follow_table(spark, store, checkpoint=progress.checkpoint),
            f"{tmp_path}/live",
            progress,
        )
        assert_rows_equal(
            live.result(), documents(aggregate_datapoints(read_store(spark, store)))
        )

    clone_store(
        spark,
        make_df(
            spark,
            [
                make_presence_point(1, -DAY, "old"),
                make_presence_point(2, 5, "boundary"),
                make_presence_point(3, DAY, "wrong"),
            ],
        ),
        store,
    )
    archive.compact_store(spark, store)
    clean_up_store(spark, store)
    archive.apply_retention(spark, store, f"{tmp_path}/archive", HOUR, 1)
    restore(
        spark,
        store,
        [make_presence_point(3, DAY, "mended"), make_presence_point(4, DAY, "back")],
    )
    with pytest.raises(ValueError, match="checkpoint"):
        follow_table(spark, store)
    assert_stream_matches_batch()
    clone_store(spark, make_df(spark, [make_presence_point(5, DAY, "new")]), store)
    archive.compact_store(spark, store)
    assert_stream_matches_batch()
