"""Live jobs give the result of one batch, however their input is cut up and wherever they stop."""

import gzip
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.periods import HOUR, MINUTE
from fleetgauge.plans.archive import compact_store
from fleetgauge.plans.copies import clone_store
from fleetgauge.queries import live
from fleetgauge.schema import DATAPOINT_SCHEMA
from fleetgauge.sinks.quarantine import log_quarantine
from fleetgauge.sources.feeds import follow_lines, follow_table
from fleetgauge.streaming import coverage, movement, series, sessions
from fleetgauge.streaming.runner import Progress
from tests.comparing import assert_rows_equal
from tests.making import (
    TABLE_SCHEMAS,
    make_df,
    make_edge_case_tables,
    make_datapoint,
    connect_duckdb,
    write_files,
    write_rows,
)
from tests.stopping import stopped_after

# Query -> its SQL, and whether it publishes through the library's tables, where a test can stop it.
JOBS = {
    live.stream_ingest_logs: (live.STREAM_INGEST_LOGS_SQL, True),
    live.stream_export_json: (live.STREAM_EXPORT_JSON_SQL, False),
    live.stream_dedupe: (live.DISTINCT_DATAPOINTS_SQL, False),
    live.stream_analytics: (live.STREAM_ANALYTICS_SQL, True),
    live.stream_last_value: (live.STREAM_LAST_VALUE_SQL, True),
    live.stream_sliding_coverage: (live.STREAM_SLIDING_COVERAGE_SQL, True),
    live.stream_closed_hours: (live.STREAM_CLOSED_HOURS_SQL, True),
    live.stream_coverage_alerts: (live.STREAM_COVERAGE_ALERTS_SQL, True),
    live.stream_activity_sessions: (live.STREAM_ACTIVITY_SESSIONS_SQL, True),
    live.stream_down_after_weak: (live.STREAM_DOWN_AFTER_WEAK_SQL, True),
}


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_batches_order_and_stops_do_not_change_the_result(
    spark, hostile_folder, tmp_path, monkeypatch, query
):
    (statement, can_be_stopped), tables = JOBS[query], make_edge_case_tables(seed=1)
    monkeypatch.setattr(
        live, "scratch_folder", lambda spark, purpose: f"{tmp_path}/work"
    )
    write_rows(
        tmp_path / "past_analytics.parquet",
        tables["past_analytics"],
        TABLE_SCHEMAS["past_analytics"],
    )

    def deliver(part):
        for name in ("datapoints", "log_lines"):
            rows = random.Random(8).sample(tables[name], len(tables[name]))
            write_rows(
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
                rows[part::3],
                TABLE_SCHEMAS[name],
            )

    def run(**stop):
        if not can_be_stopped:
            query(spark, str(tmp_path))
            return
        with pytest.raises(StreamingQueryException, match="Stopped"), stopped_after(
            0, **stop
        ):
            query(spark, str(tmp_path))

    # The first batch stops before it has published anything, and the second just after.
    deliver(0)
    run()
    query(spark, str(tmp_path))
    deliver(1)
    run(finish_next=True)
    deliver(2)
    expected = connect_duckdb(hostile_folder).sql(statement).to_arrow_table()
    assert_rows_equal(
        query(spark, str(tmp_path)).select(expected.column_names), expected.to_pylist()
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [live.stream_analytics, live.stream_activity_sessions, live.stream_down_after_weak],
    ids=lambda query: query.__name__,
)
def test_a_job_that_reads_its_own_tables_survives_compactions(
    spark, hostile_folder, tmp_path, monkeypatch, query
):
    rows = make_edge_case_tables(seed=1)["datapoints"]
    for part in range(4):
        write_rows(tmp_path / "store" / f"{part}.parquet", rows[part::4])
    monkeypatch.setattr("fleetgauge.sinks.tables.MAX_PENDING_UPSERTS", 1)
    monkeypatch.setattr(
        live, "scratch_folder", lambda spark, purpose: f"{tmp_path}/work"
    )
    monkeypatch.setattr(
        live,
        "feed",
        lambda spark, folder: follow_table(spark, folder, files_per_batch=1),
    )
    expected = connect_duckdb(hostile_folder).sql(JOBS[query][0]).to_arrow_table()
    assert_rows_equal(query(spark, f"{tmp_path}/store"), expected.to_pylist())
    assert len(list(tmp_path.glob("work/target/*.replace.*"))) == 2


def test_a_late_report_merges_the_sessions_that_it_bridges(spark, tmp_path):
    def arrive(*minutes):
        rows = [make_datapoint(minute, minute * MINUTE, "x") for minute in minutes]
        clone_store(spark, make_df(spark, rows), f"{tmp_path}/store")
        feed = follow_table(spark, f"{tmp_path}/store")
        found = sessions.track_sessions(
            feed, f"{tmp_path}/out", Progress(f"{tmp_path}/progress")
        ).result()
        return sorted(
            (row.start_epoch // MINUTE, row.end_epoch // MINUTE, row.points)
            for row in found.collect()
        )

    assert arrive(10, 70, 101) == [(10, 10, 1), (70, 70, 1), (101, 101, 1)]
    assert arrive(0, 40) == [(0, 70, 4), (101, 101, 1)]


def test_late_readings_go_to_the_side_table_whole(spark, tmp_path):
    rows = [
        make_datapoint(1, 5, "-80", stored_ms=3 * HOUR - 1),
        make_datapoint(2, 5, "-90", stored_ms=3 * HOUR, feed_id="feed"),
    ]
    feed = follow_table(spark, write_rows(tmp_path / "store.parquet", rows))
    job = coverage.publish_closed_hours(
        feed, f"{tmp_path}/out", f"{tmp_path}/late", Progress(f"{tmp_path}/progress")
    )
    assert_rows_equal(job.result(), [("org", "ch", 0, 1, -80.0, 1)])
    assert_rows_equal(
        spark.read.schema(DATAPOINT_SCHEMA).parquet(f"{tmp_path}/late"), rows[1:]
    )


def test_a_running_loader_picks_up_files_as_they_land(spark, tmp_path):
    # The second line is made-up damage.
    drop = write_files(tmp_path / "drop", {"status 1.csv": ["ch;a;x;x;-80|1", "ch;a"]})
    progress = Progress(f"{tmp_path}/progress", every="100 milliseconds")
    job = movement.load_logs_live(
        follow_lines(spark, drop), f"{tmp_path}/store", f"{tmp_path}/bad", progress
    )
    try:
        job.queries[0].processAllAvailable()
        write_files(tmp_path, {"location.csv": ["ch;a;x;x;1,2|2"]})
        (tmp_path / "location.csv").rename(Path(drop) / "location.csv")
        job.queries[0].processAllAvailable()
        # The first call may have seen the end of a look at the folder that began before the file landed.
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_rows_equal(
        job.read().select("file_name", "value"),
        [("status 1.csv", "-80"), ("location.csv", "1,2")],
    )
    assert job.read().select("point_id").distinct().count() == 2
    assert_rows_equal(
        log_quarantine(spark, f"{tmp_path}/bad").read(),
        [("status 1.csv", "ch;a", "missing_payload")],
    )


def test_a_stream_does_not_take_a_rewrite_of_the_store_for_new_rows(spark, tmp_path):
    store = f"{tmp_path}/store"
    for key in (1, 2):
        clone_store(spark, make_df(spark, [make_datapoint(key, key, "x")]), store)
        job = series.track_last_values(
            follow_table(spark, store),
            f"{tmp_path}/out",
            Progress(f"{tmp_path}/progress"),
        )
        assert_rows_equal(job.result().select("point_id", "points"), [(key, key)])
        compact_store(spark, store)


def test_a_live_export_takes_a_fraction_of_its_text(spark, tmp_path):
    source = write_rows(
        tmp_path / "source.parquet",
        [make_datapoint(key, key, "-80") for key in range(500)],
    )
    job = movement.export_live(
        follow_table(spark, source), f"{tmp_path}/out", Progress(f"{tmp_path}/progress")
    )
    assert job.result().count() == 500
    files = [part.read_bytes() for part in tmp_path.glob("out/day_start=0/part-*")]
    text = b"".join(map(gzip.decompress, files))
    assert sorted(json.loads(line)["_id"] for line in text.splitlines()) == list(
        range(500)
    )
    assert 10 * sum(map(len, files)) < len(text)
