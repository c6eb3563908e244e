"""Tests for the analytics jobs: output documents, reruns and failure recovery."""

import pytest

from fleetgauge.periods import DAY, HOUR
from fleetgauge.plans.analyze import analyze_datapoints, analyze_json_lines
from fleetgauge.plans.copies import clone_store
from fleetgauge.plans.daily import refresh_daily
from fleetgauge.plans.export import export_store
from fleetgauge.plans.keyed import insert_keyed, keyed_table, upsert_keyed
from fleetgauge.sources.store import read_analytics, read_store
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint, write_files, write_rows
from tests.stopping import simulate_interrupted_runs

SAMPLES = [("coverage", text) for text in ("8", "9.0", "10.0", None)]
SAMPLES += [("presence", text) for text in ("UP", "UP", "", None)] + [
    ("battery", "50"),
    (None, "nameless"),
]
POINTS = [
    make_datapoint(key, key, value, stream)
    for key, (stream, value) in enumerate(SAMPLES, start=1)
]
EXPECTED_DOCUMENTS = [
    ("coverage", (3, 9.0, 1.0, 10.0, 8.0), None),
    ("presence", None, [(None, 1), ("", 1), ("UP", 2)]),
    ("battery", None, [("50", 1)]),
]


@pytest.fixture
def store(tmp_path):
    return write_rows(tmp_path / "source.parquet", POINTS)


def select_analytic_columns(documents_df):
    return documents_df.select("datastream_id", "stats", "accumulators")


def test_reruns_are_idempotent_and_new_runs_append_with_higher_ids(
    spark, store, tmp_path
):
    def analyze(work_dir):
        return analyze_datapoints(spark, store, str(work_dir), HOUR, 1)

    for work_dir in simulate_interrupted_runs(tmp_path, analyze):
        analyze(work_dir)
        first_df, second_df = analyze(work_dir), analyze_datapoints(
            spark, store, str(work_dir), HOUR + 8, 1
        )
        assert_rows_equal(
            select_analytic_columns(read_analytics(spark, str(work_dir))),
            [*EXPECTED_DOCUMENTS, EXPECTED_DOCUMENTS[2]],
        )
        assert second_df.first().analytic_id > max(
            row.analytic_id for row in first_df.collect()
        )


def test_different_filters_on_same_files_create_separate_runs(spark, store, tmp_path):
    for stream in ("coverage", "presence"):
        analyze_datapoints(
            spark,
            read_store(spark, store).filter(f"datastream_id = '{stream}'"),
            f"{tmp_path}/out",
            0,
        )
    assert_rows_equal(
        select_analytic_columns(read_analytics(spark, f"{tmp_path}/out")),
        EXPECTED_DOCUMENTS[:2],
    )


def test_supports_custom_continuous_streams_and_lexicographic_min_max(
    spark, store, tmp_path
):
    options = {"continuous": ["coverage", "battery"], "text_extremes": True}
    documents_df = analyze_datapoints(spark, store, f"{tmp_path}/out", 0, **options)
    expected = [
        ("coverage", (3, 9.0, 1.0, 9.0, 10.0), None),
        ("battery", (1, 50.0, None, 50.0, 50.0), None),
    ]
    assert_rows_equal(
        select_analytic_columns(documents_df), [*expected, EXPECTED_DOCUMENTS[1]]
    )


def test_high_cardinality_histogram_is_not_truncated(spark, tmp_path):
    datapoints_df = make_df(
        spark,
        [make_datapoint(key, key, f"{key:05}", "location") for key in range(20_000)],
    )
    document = analyze_datapoints(spark, datapoints_df, f"{tmp_path}/out", 0).first()
    assert document.accumulators == [(f"{key:05}", 1) for key in range(20_000)]


@pytest.mark.parametrize("kind", ["table", "plain files", "export"])
def test_same_arguments_with_new_input_create_new_run(spark, tmp_path, kind):
    source = f"{tmp_path}/source"
    target = f"{tmp_path}/out"
    for run_number, device in enumerate("ab", start=1):
        rows = [make_datapoint(run_number, 5, "-80", device=device)]
        if kind == "table":
            clone_store(spark, make_df(spark, rows), source)
        elif kind == "plain files":
            write_rows(tmp_path / "source" / f"{device}.parquet", rows)
        else:
            write_files(
                tmp_path / "source" / "day",
                {device: [f'{{"datastreamId":"x","deviceId":"{device}"}}']},
            )
        for _ in ("run", "restart"):
            if kind == "export":
                documents_df = analyze_json_lines(
                    spark, source, target, f"{tmp_path}/bad"
                ).documents
            else:
                documents_df = analyze_datapoints(spark, source, target, HOUR, 1)
            assert documents_df.count() == run_number
    assert read_analytics(spark, target).count() == 3


def test_export_analytics_match_store_analytics_despite_corrupt_lines(
    spark, store, tmp_path
):
    export_store(spark, store, f"{tmp_path}/export")
    # Add synthetic corrupt records: one truncated line and one empty line.
    write_files(
        tmp_path / "export", {"retry": ['{"datastreamId":"coverage","value":99', ""]}
    )

    def analyze(work_dir):
        return analyze_json_lines(
            spark, f"{tmp_path}/export", f"{work_dir}/out", f"{work_dir}/bad"
        )

    for work_dir in simulate_interrupted_runs(tmp_path, analyze):
        assert analyze(work_dir).corrupt_lines == 2
        assert_rows_equal(
            select_analytic_columns(read_analytics(spark, f"{work_dir}/out")),
            EXPECTED_DOCUMENTS,
        )
    windowed_result = analyze_json_lines(
        spark, f"{tmp_path}/export", f"{tmp_path}/out", f"{tmp_path}/bad", HOUR + 8, 1
    )
    assert_rows_equal(
        select_analytic_columns(windowed_result.documents), EXPECTED_DOCUMENTS[2:]
    )


def test_keyed_inserts_reject_existing_keys_and_report_all_streams(
    spark, store, tmp_path
):
    target = f"{tmp_path}/keyed"
    results = [
        insert_keyed(spark, store, target, lower_bound)
        for lower_bound in (100, 6, 0, 0)
    ]
    assert [(result.run, result.inserted, result.refused) for result in results] == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 1, 1),
        (4, 0, 2),
    ]
    assert_rows_equal(
        keyed_table(spark, target).read().select("_id", "count", "accumulators", "run"),
        [
            (("org", "ch", "a", "coverage"), 4, None, 3),
            (("org", "ch", "a", "presence"), None, [(None, 1), ("", 1)], 2),
        ],
    )
    skipped_by_stream = {
        "coverage": False,
        "presence": False,
        "battery": True,
        None: True,
    }
    assert_rows_equal(results[0].streams.drop("run"), skipped_by_stream.items())


def test_replaying_older_upsert_does_not_overwrite_newer_upsert(spark, store, tmp_path):
    for run_number, lower_bound in [(1, 0), (2, 7), (1, 0)]:
        documents_df = upsert_keyed(
            spark, store, f"{tmp_path}/keyed", run_number, lower_bound
        )
    expected = [("coverage", None, 1), ("presence", [(None, 1)], 2)]
    assert_rows_equal(
        documents_df.select("_id.datastream_id", "accumulators", "run"), expected
    )


def test_upsert_rejects_run_number_used_by_insert(spark, store, tmp_path):
    insert_keyed(spark, store, f"{tmp_path}/keyed", 6)
    with pytest.raises(ValueError, match="next free number is 2"):
        upsert_keyed(spark, store, f"{tmp_path}/keyed", run=1)


def test_late_datapoints_update_daily_aggregates_after_source_rows_are_removed(
    spark, tmp_path
):
    initial_rows = [
        make_datapoint(1, 5, "-80"),
        make_datapoint(2, 6, "-90"),
        make_datapoint(3, 7, "UP", "presence"),
        make_datapoint(4, -1, "-70"),
    ]
    late_rows = [
        make_datapoint(5, 8, "-100", stored_ms=DAY),
        make_datapoint(6, 9, "UP", "presence", stored_ms=DAY),
    ]

    def refresh(work_dir):
        return refresh_daily(spark, make_df(spark, late_rows), str(work_dir))

    for work_dir in simulate_interrupted_runs(
        tmp_path,
        refresh,
        lambda work_dir: refresh_daily(
            spark, make_df(spark, initial_rows), str(work_dir)
        ),
    ):
        refresh(work_dir)
        assert_rows_equal(
            refresh(work_dir).select(
                "day_start", "points", "avg", "distinct_values", "last_run"
            ),
            [(0, 3, -90.0, None, 2), (0, 2, None, 1, 2), (-DAY, 1, -70.0, None, 1)],
        )
