"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from fleetgauge.operators.analytics import documents, aggregate_datapoints
from fleetgauge.operators.json_lines import decode_lines
from fleetgauge.operators.log_lines import select_accepted_lines, parse_lines
from fleetgauge.periods import HOUR, Period
from fleetgauge.queries import coverage, dataset, geography, presence
from fleetgauge.reports import audit
from fleetgauge.reports.geography import coverage_map, stops
from tests.making import make_df, make_datapoint
from tests.measuring import count_shuffled_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_main_job_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, hostile_folder, plan_of
):
    plan = plan_of(
        documents(aggregate_datapoints(dataset.window(spark, hostile_folder)))
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert f"GreaterThan(date.epoch,{dataset.WINDOW_LOWER_BOUND})" in plan
    assert "date:struct<epoch:bigint>" in plan and "feed_id" not in plan
    assert (
        "partial_count" in plan.rpartition("Exchange")[2]
        and "SortAggregate" not in plan
    )


def test_log_lines_are_parsed_without_shuffle_or_python_udf(
    spark, hostile_folder, plan_of
):
    plan = plan_of(
        select_accepted_lines(parse_lines(dataset.log_lines(spark, hostile_folder)))
    )
    assert "StringContains(file_name,.csv)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_on_decoded_columns_does_not_decode_twice(
    spark, hostile_folder, plan_of
):
    decoded = decode_lines(dataset.export_lines(spark, hostile_folder))
    assert (
        plan_of(decoded.filter("point_id IS NOT NULL AND NOT corrupt")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        presence.presence_outages,
        presence.daily_availability,
        coverage.coverage_resample,
        geography.daily_distance,
    ],
    ids=lambda query: query.__name__,
)
def test_no_window_partition_spans_full_device_history(
    spark, hostile_folder, plan_of, query
):
    df = query(spark, hostile_folder)
    df.collect()
    plan = plan_of(df).partition("Initial Plan")[0]
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe.*\n((?:.*\n)*?.*Exchange.*\n.*\n.*)",
        plan,
    )
    # Each window is either partitioned by time slice or receives only boundary rows with no neighbour in their slice.
    assert windows and all(
        "_slice" in keys or "Filter (isnull(" in child_plan
        for keys, child_plan in windows
    )
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(datastream_id," in plan
        and "LessThanOrEqual(date.epoch," in plan
    )


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        pytest.param(
            lambda df: audit.arrival_lag(df, dataset.PERIOD), 1, id="arrival_lag"
        ),
        pytest.param(audit.conflicts, 2, id="conflicts"),
        pytest.param(coverage_map, 1, id="coverage_map"),
    ],
)
def test_report_scan_count_on_large_store(
    spark, hostile_folder, as_if_huge, report, scans
):
    store_df = dataset.datapoints(spark, hostile_folder)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    report(store_df.mapInArrow(count_scans, store_df.schema)).collect()
    assert scan_count.value == scans


def test_arrival_lag_shuffles_unskewed_series_once(spark):
    rows = [
        make_datapoint(i, i * HOUR, "-80", device=f"d{i % 10}") for i in range(1000)
    ]
    shuffled = count_shuffled_rows(
        lambda: audit.arrival_lag(make_df(spark, rows), Period(0, 1000 * HOUR))
    )
    assert len(rows) <= shuffled < 1.2 * len(rows)


def test_arrival_lag_aggregates_duplicates_before_shuffle(spark, as_if_huge):
    rows = [make_datapoint(i, HOUR, "-80") for i in range(1000)]
    assert count_shuffled_rows(
        lambda: audit.arrival_lag(make_df(spark, rows), Period(0, HOUR))
    ) < 0.1 * len(rows)


def test_stops_shuffle_unskewed_positions_once_by_timestamp_and_once_by_device(spark):
    rows = [
        make_datapoint(i, i * HOUR, f"1,{i // 500}", "location", f"d{i % 10}")
        for i in range(1000)
    ]
    assert (
        2 * len(rows)
        <= count_shuffled_rows(lambda: stops(make_df(spark, rows)))
        < 2.2 * len(rows)
    )
