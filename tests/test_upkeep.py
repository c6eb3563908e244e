"""Tests for store cloning, deduplication, retention and compaction."""

import pytest

from fleetgauge.periods import DAY, HOUR
from fleetgauge.plans import archive, copies
from fleetgauge.plans.ingest import load_logs
from fleetgauge.plans.restore import restore_store
from fleetgauge.sinks.tables import ConcurrentWriteError
from fleetgauge.sources.store import read_store, store_table
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint, write_files, write_rows
from tests.stopping import simulate_interrupted_runs

POINTS = [
    make_datapoint(key, epoch, "-80")
    for key, epoch in enumerate([None, -1, 0, 0, DAY, DAY + 1, 2 * DAY])
]


def test_overlapping_clones_store_each_key_once_and_preserve_existing_rows(
    spark, tmp_path
):
    existing_rows = [
        make_datapoint(5, -9, "changed here"),
        make_datapoint(99, 0, "other"),
    ]
    write_rows(tmp_path / "target" / "old.parquet", existing_rows)
    for as_of in (9 * DAY, DAY + HOUR, HOUR - 1):
        target_df = copies.clone_store(
            spark, make_df(spark, POINTS), f"{tmp_path}/target", as_of, 1
        )
    assert_rows_equal(target_df, [*existing_rows, *POINTS[2:5], POINTS[6]])


def test_deduplication_keeps_all_fields_of_earliest_stored_row(spark, tmp_path):
    earliest_row = make_datapoint(
        9,
        None,
        None,
        date=None,
        feed_id="first",
        from_date=POINTS[1]["date"],
        stored_ms=-1,
    )
    deduplicated_df = copies.write_deduplicated(
        spark,
        make_df(spark, [make_datapoint(1, None, None), earliest_row]),
        f"{tmp_path}/out",
    )
    assert_rows_equal(deduplicated_df, [{**earliest_row, "copies": 2}])


def test_interrupted_retention_does_not_lose_or_duplicate_rows(spark, tmp_path):
    def run_retention(work_dir):
        return archive.apply_retention(
            spark, f"{work_dir}/store", f"{work_dir}/archive", DAY + HOUR, 1
        )

    for work_dir in simulate_interrupted_runs(
        tmp_path,
        run_retention,
        lambda work_dir: write_rows(work_dir / "store" / "old.parquet", POINTS),
    ):
        assert_rows_equal(read_store(spark, f"{work_dir}/store"), POINTS)
        assert_rows_equal(run_retention(work_dir), [POINTS[0], *POINTS[5:]])
        assert_rows_equal(
            archive.read_archive(spark, f"{work_dir}/archive").drop("day_start"),
            POINTS[1:5],
        )


def test_retention_does_not_overwrite_concurrent_load(spark, tmp_path, monkeypatch):
    store_path = f"{tmp_path}/store"
    new_row = make_datapoint(50, 3 * DAY, "new")
    copies.clone_store(spark, make_df(spark, POINTS), store_path)
    monkeypatch.setattr(
        archive,
        "_add_to_archive",
        lambda *_: copies.clone_store(spark, make_df(spark, [new_row]), store_path),
    )
    with pytest.raises(ConcurrentWriteError):
        archive.apply_retention(spark, store_path, f"{tmp_path}/archive", DAY + HOUR, 1)
    assert_rows_equal(read_store(spark, store_path), [*POINTS, new_row])


def test_archive_day_partition_accepts_late_rows_and_is_directly_readable(
    spark, tmp_path
):
    store_path = f"{tmp_path}/store"
    archive_path = f"{tmp_path}/archive"
    late_row = make_datapoint(50, 7, "late")
    for rows in (POINTS, [late_row]):
        copies.clone_store(spark, make_df(spark, rows), store_path)
        archive.apply_retention(spark, store_path, archive_path, DAY + HOUR, 1)
    expected = [{**row, "file_name": None} for row in (*POINTS[2:4], late_row)]
    assert_rows_equal(
        spark.read.parquet(f"{archive_path}/day_start=0").drop("run"), expected
    )


def test_archived_keys_are_not_reused(spark, tmp_path):
    store_path = f"{tmp_path}/store"
    archive_path = f"{tmp_path}/archive"
    for value in ("-80", "-90"):
        landing_dir = write_files(
            tmp_path / f"drop{value}", {"status.csv": [f"ch;a;x;x;{value}|0"]}
        )
        load_logs(spark, landing_dir, store_path, f"{tmp_path}/bad")
        assert archive.apply_retention(
            spark, store_path, archive_path, HOUR, 1
        ).isEmpty()
        archive.compact_store(spark, store_path)
    archived_values = dict(
        archive.read_archive(spark, archive_path).select("point_id", "value").collect()
    )
    assert [archived_values[key] for key in sorted(archived_values)] == ["-80", "-90"]


def test_compacted_store_does_not_read_superseded_folders(spark, tmp_path):
    store_path = f"{tmp_path}/store"
    for rows in (POINTS[:3], POINTS[3:]):
        copies.clone_store(spark, make_df(spark, rows), store_path)
    assert archive.superseded_folders(spark, store_path) == []
    compacted_df = archive.compact_store(spark, store_path)
    superseded_folders = archive.superseded_folders(spark, store_path)
    assert_rows_equal(compacted_df, POINTS)
    assert len(superseded_folders) == 2
    assert not any(
        folder.rpartition("/")[2] in file
        for folder in superseded_folders
        for file in compacted_df.inputFiles()
    )


def test_rewrites_preserve_source_file_name(spark, tmp_path):
    store_path = f"{tmp_path}/store"
    archive_path = f"{tmp_path}/archive"
    landing_dir = write_files(
        tmp_path / "drop", {"status.csv": ["ch;a;x;x;-80|0", "ch;a;x;x;-90|1"]}
    )
    point_id = (
        load_logs(spark, landing_dir, store_path, f"{tmp_path}/bad")
        .datapoints.filter("date.epoch = 1")
        .first()
        .point_id
    )
    restore_store(
        spark,
        write_files(tmp_path / "export", {"part": [f'{{"_id":{point_id}}}']}),
        store_path,
        f"{tmp_path}/worse",
    )
    archive.compact_store(spark, store_path)
    archive.apply_retention(spark, store_path, archive_path, HOUR, 1)
    assert_rows_equal(
        store_table(spark, store_path).read().select("value", "file_name"),
        [(None, "status.csv")],
    )
    assert_rows_equal(
        spark.read.parquet(archive_path).select("value", "file_name"),
        [("-80", "status.csv")],
    )


@pytest.mark.parametrize(
    "job",
    [
        copies.clone_store,
        copies.write_deduplicated,
        copies.write_with_calendar,
        copies.write_with_repaired_clocks,
    ],
    ids=lambda job: job.__name__,
)
def test_copy_jobs_include_file_name_only_when_present_in_source(spark, tmp_path, job):
    landing_dir = write_files(tmp_path / "drop", {"status.csv": ["ch;a;x;x;-80|0"]})
    load_logs(spark, landing_dir, f"{tmp_path}/store", f"{tmp_path}/bad")
    job(spark, f"{tmp_path}/store", f"{tmp_path}/copy")
    assert_rows_equal(
        job(spark, f"{tmp_path}/copy", f"{tmp_path}/second").select("file_name"),
        [("status.csv",)],
    )
    assert (
        "file_name"
        not in job(
            spark, write_rows(tmp_path / "plain.parquet", POINTS), f"{tmp_path}/other"
        ).columns
    )


def test_restored_row_replaces_archived_version_across_day_partitions(spark, tmp_path):
    restored_rows = [
        make_datapoint(2, 0, "-70"),
        make_datapoint(4, -5, "moved"),
        POINTS[1],
    ]

    def run_retention(work_dir):
        archive.apply_retention(
            spark, f"{work_dir}/store", f"{work_dir}/archive", DAY + HOUR, 1
        )

    def seed_store_and_archive(work_dir):
        copies.clone_store(spark, make_df(spark, POINTS), f"{work_dir}/store")
        run_retention(work_dir)
        copies.clone_store(spark, make_df(spark, restored_rows), f"{work_dir}/store")

    for work_dir in simulate_interrupted_runs(
        tmp_path, run_retention, seed_store_and_archive
    ):
        run_retention(work_dir)
        assert_rows_equal(
            archive.read_archive(spark, f"{work_dir}/archive").drop("day_start"),
            [*restored_rows, POINTS[3]],
        )
        assert_rows_equal(
            read_store(spark, f"{work_dir}/store"), [POINTS[0], *POINTS[5:]]
        )


def test_deduplication_sorts_only_candidate_duplicates(
    spark, tmp_path, monkeypatch, as_if_huge
):
    original_keep_least = copies.keep_least
    sorted_row_counts = []

    def spy_keep_least(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_keep_least(df, *args, **kwargs)

    monkeypatch.setattr(copies, "keep_least", spy_keep_least)
    unique_rows = [make_datapoint(key, key, "-80") for key in range(50)]
    duplicate_rows = [
        make_datapoint(key, None, None, stored_ms=-key) for key in range(100, 200)
    ]
    # Spark's hash functions skip nulls, so these two distinct rows have the same hash.
    colliding_rows = [
        make_datapoint(200, 0, "-80", stream="x", device=None),
        make_datapoint(201, 0, "-80", stream=None, device="x"),
    ]
    deduplicated_df = copies.write_deduplicated(
        spark,
        make_df(spark, unique_rows + duplicate_rows + colliding_rows),
        f"{tmp_path}/kept",
    )
    assert_rows_equal(
        deduplicated_df.select("point_id", "copies"),
        [*((key, 1) for key in (*range(50), 200, 201)), (199, 100)],
    )
    assert sorted_row_counts == [len(duplicate_rows + colliding_rows)]
