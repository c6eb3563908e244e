"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from fleetgauge.periods import DAY, Period
from fleetgauge.plans.sketches import add_device_sketches
from fleetgauge.queries import estimates
from fleetgauge.reports.estimates import active_devices_in
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint, connect_duckdb


@pytest.fixture(scope="module", params=["recorded", "hostile"])
def folder(request, data_root, hostile_folder):
    return str(data_root / "sf0.1") if request.param == "recorded" else hostile_folder


def index_by_key(rows):
    """Map each row's first two columns to its remaining columns."""
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_results(folder, sql):
    return index_by_key(connect_duckdb(folder).sql(sql).fetchall())


def test_active_device_counts_are_within_five_percent(spark, folder):
    approx = index_by_key(estimates.approx_active_devices(spark, folder).collect())
    exact = query_exact_results(folder, estimates.EXACT_ACTIVE_DEVICES_SQL)
    assert approx.keys() == exact.keys()
    for key, (point_count, *device_counts) in exact.items():
        assert approx[key] == (
            point_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in device_counts),
        )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    approx = index_by_key(estimates.approx_coverage_quantiles(spark, folder).collect())
    exact = query_exact_results(folder, estimates.SORTED_CHANNEL_READINGS_SQL)
    assert approx.keys() == exact.keys()
    for key, (readings,) in exact.items():
        count, *quantiles = approx[key]
        assert (
            count == len(readings)
            and readings[0]
            <= quantiles[0]
            <= quantiles[1]
            <= quantiles[2]
            <= readings[-1]
        )
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert bisect_left(readings, quantile) <= (probability + 0.01) * count + 1
            assert bisect_right(readings, quantile) >= (probability - 0.01) * count - 1


def test_finds_all_frequent_values_and_excludes_rare_values(spark, folder):
    approx = index_by_key(estimates.approx_frequent_values(spark, folder).collect())
    exact = query_exact_results(folder, estimates.EXACT_VALUE_FREQUENCIES_SQL)
    assert {
        key for key, (count, point_count) in exact.items() if count > 0.01 * point_count
    } <= approx.keys()
    for key, estimated in approx.items():
        count, point_count = exact[key]
        assert count >= 0.005 * point_count and estimated == (
            pytest.approx(count, abs=0.005 * point_count),
            point_count,
        )


def test_sketches_merge_across_runs_and_days(spark, tmp_path):
    for events in (
        [(0, "a"), (0, ""), (DAY, "a")],
        [(0, "a"), (DAY, "b"), (9 * DAY, "c")],
    ):
        datapoints_df = make_df(
            spark,
            [make_datapoint(1, epoch, "x", device=device) for epoch, device in events],
        )
        sketches_df = add_device_sketches(spark, datapoints_df, str(tmp_path))
    assert_rows_equal(
        sketches_df.select("day_start", "points"), [(0, 3), (DAY, 2), (9 * DAY, 1)]
    )
    assert_rows_equal(active_devices_in(sketches_df, Period(0, DAY)), [("org", 3)])
