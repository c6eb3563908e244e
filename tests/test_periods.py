"""Tests for time bounds and validation of their arguments."""

import math

import pytest

from fleetgauge.periods import (
    DAY,
    HOUR,
    Period,
    filter_after,
    trailing_bound,
    window_bound,
)
from tests.making import make_df, make_datapoint


def test_fractional_hours_give_an_exact_bound():
    assert trailing_bound(1296869399628, 234.5256) == 1296025107468
    assert trailing_bound(0, 1.1) == -3_960_000
    assert trailing_bound(0, 1e-9) == -1


@pytest.mark.parametrize("hours", [0, -1, math.nan, math.inf, "24", None, True, 1e30])
def test_rejects_invalid_hours(hours):
    with pytest.raises(ValueError, match="hours"):
        trailing_bound(0, hours)


@pytest.mark.parametrize("as_of", [None, 1.5, "now", True, 2**63])
def test_rejects_invalid_as_of(as_of):
    with pytest.raises(ValueError, match="as_of"):
        trailing_bound(as_of, 1)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="cannot end"):
        Period(2, 1)


def test_preset_windows_are_relative_to_period_end():
    assert Period(5, DAY).presets() == {
        "complete": 4,
        "day": 0,
        "hour": 23 * HOUR,
        "quarter_hour": DAY - HOUR // 4,
    }


def test_window_has_only_exclusive_lower_bound_and_period_is_inclusive(spark):
    df = make_df(
        spark,
        [
            make_datapoint(point_id, epoch, "1")
            for point_id, epoch in enumerate([None, 0, 1, HOUR, HOUR + 1])
        ],
    )

    def collect_point_ids(filtered_df):
        return sorted(row.point_id for row in filtered_df.collect())

    assert collect_point_ids(filter_after(df, window_bound(HOUR, 1))) == [2, 3, 4]
    assert collect_point_ids(filter_after(df, window_bound(None, None))) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert collect_point_ids(Period(0, HOUR).select(df)) == [1, 2, 3]
