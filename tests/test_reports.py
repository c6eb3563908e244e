"""Test reports against hand-computed results, covering both sides of every threshold and tie-break."""

import math
import random

import pytest

from fleetgauge.learning.features import build_behaviour_features
from fleetgauge.operators.nearest import find_nearest_neighbours
from fleetgauge.periods import DAY, HOUR, MINUTE, Period
from fleetgauge.plans.copies import write_with_repaired_clocks
from fleetgauge.reports import audit, devices, geography, presence, signal
from fleetgauge.session import ROWS_PER_GROUP, SLICE_MS
from tests.comparing import assert_rows_equal
from tests.making import make_df, make_datapoint

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def store(spark):
    """Return a factory that builds a DataFrame from lists of datapoints, assigning point IDs in input order."""
    return lambda *series: make_df(
        spark, [{**row, "point_id": key} for key, row in enumerate(sum(series, []))]
    )


def make_series(stream, *samples, **overrides):
    return [
        make_datapoint(None, epoch, value, stream, **overrides)
        for epoch, value in samples
    ]


def test_incident_requires_three_devices_and_20_percent_of_channel_down(store):
    def make_channel(name, down_count, device_count):
        failing = [[(10 * (i + 1), "DOWN"), (50 + i, "UP")] for i in range(down_count)]
        timelines = failing + [[(90, "UP")]] * (device_count - down_count)
        return [
            make_series("presence", *samples, device=f"{name}{i}", channel_id=name)
            for i, samples in enumerate(timelines)
        ]

    df = store(
        *make_channel("fifth", 3, 15),
        *make_channel("less", 3, 16),
        *make_channel("two", 2, 2),
        *make_channel("four", 4, 5),
    )
    assert_rows_equal(
        presence.incidents(df, Period(0, 100)),
        [("org", "fifth", 30, 50, 3), ("org", "four", 30, 51, 4)],
    )


def test_presence_reports_compute_outages_reliability_availability_and_transitions(
    store,
):
    # The higher point ID breaks the tie at epoch 40. The report after the period is excluded.
    reports = [
        (0, "UP"),
        (10, "DOWN"),
        (15, "DOWN"),
        (30, "SLEEP"),
        (40, "DOWN"),
        (40, "UP"),
    ]
    reports += [(90, "DOWN"), (101, "UP")]
    df = store(
        make_series("presence", *reports),
        make_series("presence", (50, "UP"), device="b"),
    )
    period = Period(0, 100)
    assert_rows_equal(
        presence.outages(df, period), [("a", 10, 30, 20, 2), ("a", 90, None, 10, 1)]
    )
    assert_rows_equal(
        presence.reliability(df, period), [("org", "ch", 2, 2, 1, 120, 30, 60.0, 30.0)]
    )
    assert_rows_equal(
        presence.daily_availability(df, period),
        [("a", 0, 100, 60, 30, 0.7), ("b", 0, 50, 50, 0, 1.0)],
    )
    assert_rows_equal(
        presence.transitions(df, period, quick_below=20),
        [
            ("a", "UP", "DOWN", 2, 30.0, 1),
            ("a", "DOWN", "SLEEP", 1, 20.0, 0),
            ("a", "SLEEP", "UP", 1, 10.0, 1),
        ],
    )


def test_sim_swaps_skip_placeholders_and_track_reuse_of_old_sim(store):
    # The ICCIDs are synthetic. The higher point ID breaks the tie at epoch 5. The report after the period is excluded.
    iccids = [
        (1, "11"),
        (2, "000"),
        (3, "11"),
        (4, ""),
        (5, "99"),
        (5, "22"),
        (DAY, "33"),
        (2 * DAY + 1, "22"),
    ]
    others = [
        make_series("icc", (epoch, "11"), device=name)
        for name, epoch in [("clone", 3), ("c", DAY), ("b", DAY), ("", 4)]
    ]
    expected = [
        ("a", "11", "22", 3, 5, "b", DAY),
        ("a", "22", "33", 5, DAY, None, None),
    ]
    assert_rows_equal(
        devices.sim_swaps(
            store(make_series("icc", *iccids), *others), Period(0, 2 * DAY)
        ),
        expected,
    )


def test_delivery_completeness_uses_full_days_includes_empty_days_and_deduplicates(
    store,
):
    epochs = [
        5,
        DAY,
        DAY + 1,
        DAY + 2,
        2 * DAY - 1,
        *[2 * DAY] * 3,
        *range(4 * DAY, 4 * DAY + 6),
        5 * DAY,
    ]
    df = store(
        make_series("presence", *((epoch, "UP") for epoch in epochs)),
        make_series("imei", (4 * DAY, "1"), device="new"),
    )
    daily_stats = [(1, 4, 0.0), (2, 1, 0.75), (3, 0, 1.0), (4, 6, 0.0)]
    expected = [
        ("a", day * DAY, report_count, 4.0, loss_rate)
        for day, report_count, loss_rate in daily_stats
    ]
    assert_rows_equal(
        devices.delivery_completeness(df, Period(1, 5 * DAY)),
        [*expected, ("new", 4 * DAY, 1, 1.0, 0.0)],
    )
    assert_rows_equal(devices.delivery_completeness(df, Period(1, DAY)), [])


def test_channel_moves_ignore_missing_organization_or_channel(store):
    assignments = [
        (1, "org", "x"),
        (2, "org", "x"),
        (3, "org", ""),
        (4, None, "y"),
        (5, "org", "y"),
        (6, "org", "z"),
    ]
    assignments.append((6, "new", "y"))
    df = store(
        *(
            make_series("imei", (ts, "1"), organization_id=org, channel_id=channel)
            for ts, org, channel in assignments
        )
    )
    expected = [
        ("a", 2, 5, "org", "x", "org", "y"),
        ("a", 5, 6, "org", "y", "new", "y"),
    ]
    assert_rows_equal(devices.channel_moves(df, Period(0, 9)), expected)


def test_gaps_must_exceed_threshold_and_versions_are_valid_until_next_change(store):
    df = store(make_series("firmware", (0, "v1"), (10, "v1"), (21, "v2"), (25, "v1")))
    assert_rows_equal(
        devices.reporting_gaps(df, Period(0, 36), 10),
        [("a", 10, 21, 11, False), ("a", 25, 36, 11, True)],
    )
    versions = [(1, "v1", 0, 21, 2), (2, "v2", 21, 25, 1), (3, "v1", 25, None, 1)]
    assert_rows_equal(
        devices.inventory_history(df),
        [("a", "firmware", *version) for version in versions],
    )


def test_stuck_readings_require_eight_numerically_equal_values(store):
    values = (
        ["-93", "-93.0", "n/a", " -9.3e1"] + ["-93"] * 5 + ["-80"] * 7 + ["-70"] * 8
    )
    stuck_df = signal.stuck_readings(store(make_series("coverage", *enumerate(values))))
    assert_rows_equal(
        stuck_df, [("a", 0, 8, 8, -93.0, False), ("a", 16, 23, 8, -70.0, True)]
    )


def test_weak_signal_threshold_is_exclusive_and_time_weights_are_capped(store):
    values = ["-101", "-101", "-100", "-100.5", "-120", "-101"]
    df = store(
        make_series("coverage", *zip([0, 1, 2, 22, 23, 24], values, strict=True))
    )
    assert_rows_equal(signal.weak_episodes(df), [("a", 22, 24, 3, -120.0, True)])
    assert_rows_equal(
        signal.time_weighted(df, Period(0, 26), max_hold=10),
        [("a", 16, 6, -1624.5 / 16)],
    )


def test_position_jump_must_exceed_distance_and_speed_thresholds(store):
    fixes = [(0, "0,1"), (1, "0,1.008"), (HOUR + 1, "0,3.7"), (2 * HOUR + 1, "0,6.4")]
    jumps_df = geography.position_jumps(store(make_series("location", *fixes)))
    assert_rows_equal(
        jumps_df,
        [("a", HOUR + 1, 2 * HOUR + 1, 2.7 * KM_PER_DEGREE, 2.7 * KM_PER_DEGREE)],
    )


def test_clock_faults_are_classified_and_repaired(spark, store, tmp_path):
    now = 15_000 * DAY
    valid = [(now + HOUR, None, now + HOUR), (now - 30 * DAY, None, now - 30 * DAY)]
    invalid = {
        None: "missing",
        now + HOUR + 1: "ahead",
        now - 30 * DAY - 1: "behind",
        365 * DAY: "reset",
    }
    cases = [
        *valid,
        *((epoch, fault, now) for epoch, fault in invalid.items()),
        (now // 1000 - 5, "seconds", now - 5000),
    ]
    df = store(
        make_series("imei", *((epoch, "1") for epoch, _, _ in cases), stored_ms=now)
    )
    repaired_df = write_with_repaired_clocks(spark, df, f"{tmp_path}/out")
    assert_rows_equal(
        repaired_df.select("device_epoch", "clock_fault", "date.epoch"), cases
    )
    assert_rows_equal(
        audit.clock_faults(df),
        [("a", fault, 1, now, now) for _, fault, _ in cases if fault],
    )


def test_out_of_order_detection_only_compares_strictly_earlier_arrivals(store):
    arrivals = [
        (50, 100),
        (40, 100),
        (45, 110),
        (45, 110),
        (50, 110),
        (60, 110),
        (10, 120),
    ]
    df = store(
        *(
            make_series(None, (epoch, "x"), stored_ms=stored_ms)
            for epoch, stored_ms in arrivals
        )
    )
    assert_rows_equal(
        audit.arrival_lag(df, Period(0, 99), late_after=60),
        [("org", "ch", 7, 60, 110, 110, 3, 3)],
    )


@pytest.mark.parametrize("rows_per_group", [100, 4, 1])
def test_out_of_order_detection_handles_skew_nulls_and_duplicates(
    spark, configure, rows_per_group
):
    configure({ROWS_PER_GROUP: str(rows_per_group), SLICE_MS: "10"})
    # (device, stream) -> [(event time, ingestion time)]. A null ingestion time counts as the earliest arrival.
    arrivals = {
        ("a", None): [
            (50, 100),
            (40, 100),
            (45, 110),
            (45, 110),
            (50, 110),
            (60, 110),
            (10, 120),
            (None, 130),
        ],
        (None, "a"): [(5, 130), (4, 140)],
        ("", "a"): [(3, 150)],
        (None, None): [(30, None), (20, None), (25, 100), (30, 100)],
    }
    rows = [
        make_datapoint(
            1, epoch, None, stream, device, channel_id=None, stored_ms=stored_ms
        )
        for (device, stream), timestamps in arrivals.items()
        for epoch, stored_ms in timestamps
    ]
    result_df = audit.arrival_lag(make_df(spark, rows), Period(0, 99), late_after=100)
    assert_rows_equal(result_df, [("org", None, 14, 70, 2**63 - 1, 2**63 - 1, 6, 5)])


@pytest.mark.parametrize(
    ("slice_ms", "rows_per_group"),
    [(6 * HOUR, 1), (20 * MINUTE, 1), (20 * MINUTE, 100)],
)
def test_stop_radius_is_measured_from_first_fix_when_device_drifts(
    store, configure, slice_ms, rows_per_group
):
    configure({SLICE_MS: str(slice_ms), ROWS_PER_GROUP: str(rows_per_group)})
    # 0.001 degrees is 111 m. The second visit is 1 ms shorter than the minimum stop duration.
    epochs = [0, 30 * MINUTE, HOUR, 90 * MINUTE - 1, 2 * HOUR, 3 * HOUR, DAY]
    longitudes = ["1", "1.001", "1.002", "1.003", "1.004", "1.005", "1.003"]
    stops_df = geography.stops(
        store(
            make_series(
                "location",
                *zip(epochs, [f"0,{lon}" for lon in longitudes], strict=True),
            )
        )
    )
    second_stop = (
        "a",
        2 * HOUR,
        DAY,
        0.0,
        1.004,
        3,
        90 * MINUTE,
        0.003 * KM_PER_DEGREE,
    )
    assert_rows_equal(
        stops_df, [("a", 0, 30 * MINUTE, 0.0, 1.0, 2, None, None), second_stop]
    )


@pytest.mark.parametrize(
    ("rows_per_group", "batch_rows"), [(100, 1), (100, 3), (4, 100)]
)
def test_stop_detection_handles_skew_invalid_rows_and_duplicates(
    spark, configure, rows_per_group, batch_rows
):
    configure(
        {
            ROWS_PER_GROUP: str(rows_per_group),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    tracks = {
        "a": ["0,1", "0,1.001", "0,1.0015", "0,1.002", "0,1.003"],
        "": ["0,1.002", None, "0,0", "", "0,1.002"],
        "lone": ["0,1.002"],
        None: ["0,1", "0,1"],
    }
    rows = [
        make_datapoint(2, i * HOUR, fix, "location", name)
        for name, track in tracks.items()
        for i, fix in enumerate(track)
    ]
    ignored_rows = [
        make_datapoint(1, HOUR, "5,5", "location"),
        make_datapoint(3, None, "5,5", "location"),
    ]
    expected = [
        ("a", 0, 2 * HOUR, 0.0, 1.0, 3, None, None),
        ("a", 3 * HOUR, 4 * HOUR, 0.0, 1.002, 2, HOUR, 0.0005 * KM_PER_DEGREE),
        ("", 0, 4 * HOUR, 0.0, 1.002, 2, None, None),
    ]
    assert_rows_equal(
        geography.stops(make_df(spark, rows * 2 + ignored_rows)), expected
    )


def test_nearest_neighbours_match_brute_force_in_dense_sparse_and_antimeridian_regions(
    spark,
):
    rng = random.Random(5)
    centres = [
        (48.0, 11.0, 1e-5),
        (48.0, 11.0, 0),
        (0.0, 180.0, 0.01),
        (89.99, 0.0, 0.005),
        (0.0, 0.0, 80),
    ]
    coords = [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for lat, lon, spread in centres * 25
    ]
    points = [
        (key, lat, (lon + 180) % 360 - 180) for key, (lat, lon) in enumerate(coords)
    ]

    def haversine_m(point, other):
        lat, lon, other_lat, other_lon = map(math.radians, (*point[1:], *other[1:]))
        lon_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
        )
        return round(
            12_742_000
            * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
        )

    ranked = {
        point[0]: sorted(
            (haversine_m(point, other), other[0]) for other in points if other != point
        )
        for point in points
    }
    result_df = find_nearest_neighbours(
        spark.createDataFrame(points, "key long, lat double, lon double"), "key", 5
    )
    expected = [(key, *neighbour) for key in ranked for neighbour in ranked[key][:5]]
    assert_rows_equal(result_df.select("key", "metres", "neighbour.key"), expected)


def test_device_without_neighbours_has_empty_neighbour_list(store):
    df = store(
        make_series("location", (1, "1,2"), (2, "2,8")),
        make_series("coverage", (1, "-80")),
    )
    assert_rows_equal(
        geography.neighbour_comparison(df),
        [("a", 1.5, 5.0, -80.0, [], None, None, None)],
    )


def test_behaviour_features_include_manufacturer_and_firmware_rarity(store):
    fleet = {
        "a": ("acme", "v1"),
        "b": ("acme", "v1"),
        "c": ("acme", "v9"),
        "d": ("odd", "v1"),
    }
    streams = ("manufacturer", "firmware")
    df = store(
        *(
            make_series(stream, (1, value), device=name)
            for name in fleet
            for stream, value in zip(streams, fleet[name])
        )
    )
    features_df = build_behaviour_features(df, Period(0, 9)).select(
        "device_id", "manufacturer_rarity", "firmware_rarity"
    )
    frequencies = {"a": (3, 2), "b": (3, 2), "c": (3, 1), "d": (1, 1)}
    assert_rows_equal(
        features_df,
        [
            (name, *(math.log(4 / count) for count in counts))
            for name, counts in frequencies.items()
        ],
    )
