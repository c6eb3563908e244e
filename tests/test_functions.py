"""Unit tests for column expressions."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from fleetgauge.functions import clock, geo, log_names, numbers
from fleetgauge.periods import DAY, HOUR


def evaluate(spark, column, inputs, data_type="string"):
    """Evaluate an expression over column ``x`` and return a mapping from input to result."""
    return dict(
        spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        .select("x", column)
        .collect()
    )


def test_to_decimal_parses_only_finite_decimal_strings(spark):
    expected = {
        "-87.5": -87.5,
        "  7 ": 7.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-9.3E1": -93.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "-88,5",
        "0x1p3",
        "1d",
        "\t1",
        "1\n",
        "1 1",
        "١",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, numbers.to_decimal("x"), expected) == expected


def test_to_integer_parses_only_ascii_integers_within_64_bits(spark):
    expected = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63 - 1): 2**63 - 1,
        "0" * 40 + "1": 1,
    }
    expected |= dict.fromkeys([str(2**63), " 1", "1.0", "1e3", "-", "", "١٢", None])
    assert evaluate(spark, numbers.to_integer("x"), expected) == expected


def test_epochs_floor_to_interval_including_before_1970(spark):
    epochs = [0, 1, -1, DAY, -DAY, -DAY - 1, 2**63 - 1]
    assert evaluate(spark, clock.floor_to_interval("x", DAY), epochs, "long") == {
        ms: ms // DAY * DAY for ms in epochs
    }
    epochs.append(-(2**63))
    assert evaluate(spark, clock.interval_index("x", DAY), epochs, "long") == {
        ms: ms // DAY for ms in epochs
    }


def test_calendar_fields_follow_the_iso_calendar_in_utc(spark):
    first, last = clock.CALENDAR_RANGE
    in_range = [
        first,
        last,
        -1,
        0,
        *range(1_293_000_000_123, 1_400_000_000_000, 29 * DAY + 3_723_000),
    ]
    dates = evaluate(
        spark, clock.calendar_date("x"), [*in_range, first - 1, last + 1, None], "long"
    )
    for epoch in in_range:
        date, expected = dates.pop(epoch), datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            milliseconds=epoch
        )
        assert (
            date.year,
            date.month,
            date.day,
            date.hour,
            date.minute,
            date.second,
        ) == expected.timetuple()[:6]
        assert (date.yearweek, date.weekday) == expected.isocalendar()[1:]
        assert (date.yearday, date.dstoffset) == (expected.timetuple().tm_yday, 0)
    assert all(date == (epoch, *[None] * 11) for epoch, date in dates.items())


def test_classifies_timestamp_errors(spark):
    stored = 1_296_000_000_000
    expected = {
        stored: None,
        stored + HOUR: None,
        stored - 30 * DAY: None,
        None: "missing",
        stored // 1000: "seconds",
    }
    expected |= {
        stored + HOUR + 1: "ahead",
        2**63 - 1: "ahead",
        -5: "reset",
        DAY: "reset",
    }
    expected |= {stored - 30 * DAY - 1: "behind", -(2**63): "behind"}
    assert (
        evaluate(spark, clock.clock_fault("x", f"{stored}L"), expected, "long")
        == expected
    )


def test_positions_require_valid_coordinates(spark):
    expected = dict.fromkeys(["40.4,-3.7", " 90 , 180 ", "-90,-180", "0,1e-3"], True)
    expected |= dict.fromkeys(
        ["0,0", "-0.0,0.0", "90.01,0", "0,181", "1", "1,2,3", "NaN,1", "1;2", ""], False
    )
    assert evaluate(spark, geo.is_valid_position("x"), expected) == expected


def test_distance_ranges_from_zero_to_half_earth_circumference(spark):
    actual = evaluate(
        spark, geo.distance_km("0", "0", "0", "x"), [0.0, 90.0, 180.0, None], "double"
    )
    assert actual == {
        0.0: 0.0,
        90.0: pytest.approx(math.pi * 3185.5),
        180.0: pytest.approx(math.pi * 6371),
        None: None,
    }


def test_only_top_level_csv_files_are_device_logs(spark):
    expected = {
        "a.csv": True,
        "a.csv.bak": True,
        "a.CSV": False,
        "old/a.csv": False,
        "GPRS_Session.csv": False,
    }
    assert evaluate(spark, log_names.is_device_log("x"), expected) == expected


def test_infer_stream_uses_rule_precedence_not_position_in_file_name(spark):
    expected = {
        "inventory_PRESENCE.csv": "presence",
        "icc_imsi_imei_inventory.csv": "imei",
        "inventory_icc_manufacturer.csv": "manufacturer",
        "inventory_firmware.csv": "firmware",
        "status_inventory.csv": "undefined",
        "location_status.csv": "coverage",
        "location.csv": "location",
        "imei.csv": "undefined",
    }
    assert evaluate(spark, log_names.infer_stream("x"), expected) == expected
