"""Tests for ingesting log directories from disk. Devices and malformed lines are synthetic."""

import gzip
import os

import pytest

from fleetgauge.operators import joins
from fleetgauge.operators.log_lines import file_census
from fleetgauge.plans import ingest
from fleetgauge.plans.chain import run_chain
from fleetgauge.queries import loading
from fleetgauge.queries.dataset import FIRST_RUN_AT
from fleetgauge.sinks.quarantine import log_quarantine
from fleetgauge.sources.feeds import follow_lines
from fleetgauge.sources.store import read_analytics, read_store
from fleetgauge.sources.text import list_files, read_lines
from tests.comparing import assert_rows_equal
from tests.making import make_datapoint, write_files, write_rows, write_tables
from tests.stopping import fail_first_task_attempt, simulate_interrupted_runs

LOGS = {
    "status 1+1 año%20.csv": [
        "ch;a;x;x; -71.5|10",
        "ch;a;x;x; -71.5|10",
        "ch;a;x;x;n/a|11",
        "ch;a;x;x;n/a| 1",
        "",
    ],
    "presence.csv.bak": ["ch;a;x;x;x;UP|+12|more;extra", "ch;a;x;x;UP|13"],
    "inventory_manufacturer.csv": [";;;;|model|-14", "ch;a;x;x;ACME|15"],
    "battery.csv": ["ch;a;x;x;50|16"],
    "presence/status.csv": ["ch;a;x;x;-1|17"],
    "status.CSV": ["ch;a;x;x;-2|18"],
    "status_gprs_session.csv": ["ch;a;x;x;-3|19"],
}
ACCEPTED = [("ch", "a", "coverage", 10, " -71.5")] * 2 + [
    ("ch", "a", "presence", 12, "UP"),
    ("", "", "manufacturer", -14, ""),
]
REJECTED = [
    ("status 1+1 año%20.csv", "ch;a;x;x;n/a|11", "bad_value"),
    ("status 1+1 año%20.csv", "ch;a;x;x;n/a| 1", "bad_epoch"),
    ("status 1+1 año%20.csv", "", "missing_payload"),
    ("presence.csv.bak", "ch;a;x;x;UP|13", "missing_payload"),
    ("inventory_manufacturer.csv", "ch;a;x;x;ACME|15", "bad_epoch"),
    ("battery.csv", "ch;a;x;x;50|16", "undefined_stream"),
]


@pytest.fixture
def drop(tmp_path):
    return write_files(tmp_path / "status drop", LOGS)


def select_datapoint_columns(datapoints):
    return datapoints.select(
        "channel_id", "device_id", "datastream_id", "date.epoch", "value"
    )


def assert_loaded(spark, work_dir, accepted):
    store_df = read_store(spark, f"{work_dir}/store")
    assert_rows_equal(select_datapoint_columns(store_df), accepted)
    assert store_df.select("point_id").dropna().distinct().count() == len(accepted)
    assert_rows_equal(log_quarantine(spark, f"{work_dir}/bad").read(), REJECTED)


def test_every_log_line_is_either_stored_or_quarantined(spark, drop, tmp_path):
    loaded = ingest.load_logs(
        spark, drop, f"{tmp_path}/store", f"{tmp_path}/bad", organization="it's ours"
    )
    assert_loaded(spark, tmp_path, ACCEPTED)
    row = loaded.datapoints.filter("value = 'UP'").first()
    assert (row.organization_id, row.feed_id, row.from_date, row.date) == (
        "it's ours",
        None,
        None,
        (12, *[0.0] * 11),
    )


def test_task_retries_do_not_duplicate_lines(spark, drop, tmp_path):
    ingest.load_logs(
        spark,
        fail_first_task_attempt(read_lines(spark, drop)),
        f"{tmp_path}/store",
        f"{tmp_path}/bad",
    )
    assert_loaded(spark, tmp_path, ACCEPTED)


def test_missing_drop_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.load_logs(
            spark, f"{tmp_path}/typo", f"{tmp_path}/store", f"{tmp_path}/bad"
        )


@pytest.mark.parametrize("reader", [read_lines, list_files, follow_lines])
def test_rejects_hidden_log_files_that_spark_would_skip(spark, tmp_path, reader):
    allowed_names = ["status.csv", "_SUCCESS", ".other.csv.crc", "_gprs_session.csv"]
    reader(spark, write_files(tmp_path, dict.fromkeys(allowed_names, [])))
    with pytest.raises(ValueError, match=r": \.csv, \.status\.csv, _status\.csv$"):
        reader(
            spark,
            write_files(
                tmp_path,
                dict.fromkeys(
                    ["_status.csv", ".status.csv", ".csv"], ["ch;a;x;x;-80|1"]
                ),
            ),
        )


def test_loads_file_with_colon_in_name(spark, tmp_path):
    drop = write_files(tmp_path / "drop", {"status_10:00.csv": ["ch;a;x;x;-80|1"]})
    ledger = ingest.load_new_logs(
        spark, drop, f"{tmp_path}/store", f"{tmp_path}/bad", f"{tmp_path}/ledger"
    )
    assert_rows_equal(ledger.select("file_name"), [("status_10:00.csv",)])
    assert_rows_equal(
        select_datapoint_columns(read_store(spark, f"{tmp_path}/store")),
        [("ch", "a", "coverage", 1, "-80")],
    )


def test_file_line_counts_use_relative_paths(spark, drop):
    file_stats = file_census(read_lines(spark, drop))
    assert_rows_equal(
        file_stats.select("file_name", "lines"),
        [(name, len(lines)) for name, lines in LOGS.items()],
    )


def test_named_load_is_restartable_and_preserves_existing_rows(spark, drop, tmp_path):
    def seed_store(work_dir):
        write_rows(work_dir / "store" / "old.parquet", [make_datapoint(1, 5, "-80")])

    def load(work_dir):
        ingest.load_logs(
            spark, drop, f"{work_dir}/store", f"{work_dir}/bad", run_name="monday"
        )

    for work_dir in simulate_interrupted_runs(tmp_path, load, seed_store):
        load(work_dir)
        assert_loaded(spark, work_dir, [*ACCEPTED, ("ch", "a", "coverage", 5, "-80")])


def test_file_arriving_between_interruption_and_restart_is_loaded_once(spark, tmp_path):
    def load(work_dir):
        return ingest.load_new_logs(
            spark,
            f"{work_dir}/drop",
            f"{work_dir}/store",
            f"{work_dir}/bad",
            f"{work_dir}/ledger",
        )

    for work_dir in simulate_interrupted_runs(
        tmp_path, load, lambda work_dir: write_files(work_dir / "drop", LOGS)
    ):
        write_files(work_dir / "drop", {"location.csv": ["ch;b;x;x;1,2|20"]})
        assert load(work_dir).count() == 5
        assert_loaded(spark, work_dir, [*ACCEPTED, ("ch", "b", "location", 20, "1,2")])


def test_non_log_and_already_loaded_files_are_not_opened(spark, tmp_path, monkeypatch):
    def load():
        paths = (f"{tmp_path}/{name}" for name in ("drop", "store", "bad", "ledger"))
        return ingest.load_new_logs(spark, *paths).count()

    # The fake gzip files contain plain text, so reading either would fail the job.
    monkeypatch.setattr(joins, "MAX_FILTER_VALUES", 0)
    write_files(tmp_path / "drop", {"backup.gz": ["no archive"]})
    old_file = tmp_path / "drop" / "status.csv.gz"
    old_file.write_bytes(gzip.compress(b"ch;a;x;x;-80|1"))
    assert load() == 1
    old_file.write_text("no archive")
    os.utime(old_file, (1000, 1000))
    write_files(tmp_path / "drop", {"status.csv": ["ch;a;x;x;-90|2"]})
    assert load() == 2
    assert_rows_equal(
        read_store(spark, f"{tmp_path}/store").select("value"), [("-80",), ("-90",)]
    )


def test_empty_run_still_consumes_a_run_number(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        log_lines=[{"file_name": "status.csv", "landed_ms": FIRST_RUN_AT, "line": ""}],
    )
    assert_rows_equal(
        loading.ingest_new_files(spark, folder), [("status.csv", 2, 0, 1)]
    )


def test_merge_is_idempotent_and_inserts_only_missing_rows(spark, drop, tmp_path):
    def seed_store(work_dir):
        existing_rows = [
            make_datapoint(1, 12, "UP", "presence"),
            make_datapoint(2, 12, "UP", "presence"),
            make_datapoint(3, 10, "-71.5"),
        ]
        write_rows(work_dir / "store" / "old.parquet", existing_rows)

    def merge(work_dir):
        return ingest.merge_logs(
            spark, drop, f"{work_dir}/store", f"{work_dir}/bad", organization="org"
        )

    for work_dir in simulate_interrupted_runs(tmp_path, merge, seed_store):
        merge(work_dir)
        assert merge(work_dir).datapoints.isEmpty()
        assert_loaded(
            spark,
            work_dir,
            [*ACCEPTED[1:], ACCEPTED[2], ("ch", "a", "coverage", 10, "-71.5")],
        )


def test_pipeline_produces_same_documents_after_any_interruption(spark, drop, tmp_path):
    def run_pipeline(work_dir):
        run_chain(spark, drop, str(work_dir), as_of=3_600_000, hours=1)

    for work_dir in simulate_interrupted_runs(tmp_path, run_pipeline):
        mtimes = {path: path.stat().st_mtime_ns for path in work_dir.rglob("part-*")}
        run_pipeline(work_dir)
        assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
        assert_rows_equal(
            read_analytics(spark, f"{work_dir}/analytics").select(
                "datastream_id", "stats", "accumulators"
            ),
            [
                ("coverage", (2, -71.5, 0.0, -71.5, -71.5), None),
                ("presence", None, [("UP", 1)]),
            ],
        )


def test_pipeline_does_not_reload_old_files_for_later_window(spark, tmp_path):
    for run_number in (1, 2):
        drop = write_files(
            tmp_path / "drop", {f"status_{run_number}.csv": ["ch;a;x;x;-80|10"]}
        )
        documents = run_chain(
            spark, drop, f"{tmp_path}/work", as_of=run_number, hours=1
        )
        assert_rows_equal(documents.select("stats.count"), [(run_number,)])


def test_pipeline_rerun_for_same_window_loads_new_files(spark, tmp_path):
    for run_number in (1, 2):
        drop = write_files(
            tmp_path / "drop",
            {f"status_{run_number}.csv": [f"ch;device{run_number};x;x;-80|10"]},
        )
        assert (
            run_chain(spark, drop, f"{tmp_path}/work", as_of=0, hours=1).count()
            == run_number
        )
