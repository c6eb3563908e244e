"""Test the time-sliced timeline operators against plain Python loops over full timelines."""

import random
from itertools import groupby

import pytest

from fleetgauge.operators import timeline
from fleetgauge.session import SLICE_MS
from tests.comparing import assert_rows_equal

KEYS = ["key"]
SLICE = 5000


@pytest.fixture(autouse=True)
def short_slices(configure):
    configure({SLICE_MS: str(SLICE)})


@pytest.fixture(scope="module")
def tracks():
    """Map each key to sorted (epoch, x) pairs: dense, sparse, constant and single-row series around slice boundaries."""
    rng = random.Random(3)
    boundary_epochs = [
        step * SLICE + offset
        for step in range(-4, 5)
        for offset in (-2, -1, 0, 1, 1000)
    ]
    series_specs = {
        "dense": (45, 3),
        "sparse": (6, 2),
        "constant": (30, 1),
        None: (20, 2),
        "lone": (1, 1),
    }
    return {
        key: [
            (epoch, rng.randrange(cardinality))
            for epoch in sorted(rng.sample(boundary_epochs, length))
        ]
        for key, (length, cardinality) in series_specs.items()
    }


@pytest.fixture(scope="module")
def rows(spark, tracks):
    records = [(key, *row) for key, track in tracks.items() for row in track]
    return spark.createDataFrame(
        random.Random(4).sample(records, len(records)),
        "key string, date_epoch long, x long",
    )


def iter_rows_with_context(tracks):
    """Yield each row with the preceding and following rows for the same key."""
    for key, track in tracks.items():
        for index, (epoch, x) in enumerate(track):
            yield (key, epoch, x), track[:index], track[index + 1 :]


def test_deduplicate_by_timestamp_keeps_highest_point_id(spark):
    df = spark.createDataFrame(
        [("a", 5, 2, "new"), ("a", 5, 1, "old")], ["key", "date_epoch", "point_id", "x"]
    )
    assert_rows_equal(
        timeline.deduplicate_by_timestamp(df, KEYS, ["x"]), [("a", 5, "new")]
    )


def test_lag_and_lead_span_empty_slices(rows, tracks):
    expected_previous = [
        (*row, before[-1][1] if before else None)
        for row, before, _ in iter_rows_with_context(tracks)
    ]
    assert_rows_equal(timeline.with_previous(rows, KEYS, ["x"]), expected_previous)
    expected_next = [
        (*row, after[0][1] if after else None)
        for row, _, after in iter_rows_with_context(tracks)
    ]
    assert_rows_equal(timeline.with_next(rows, KEYS, ["x"]), expected_next)


def test_running_total_accumulates_across_slices(rows, tracks):
    expected = [
        (*row, row[2] + sum(x for _, x in before))
        for row, before, _ in iter_rows_with_context(tracks)
    ]
    assert_rows_equal(
        timeline.with_running_aggregates(rows, KEYS, {"total": timeline.total("x")}),
        expected,
    )


def test_running_aggregate_can_exclude_current_row(rows, tracks):
    expected = [
        (*row, max((x for _, x in before), default=None))
        for row, before, _ in iter_rows_with_context(tracks)
    ]
    assert_rows_equal(
        timeline.with_running_aggregates(
            rows, KEYS, {"top": timeline.running_max("x")}, inclusive=False
        ),
        expected,
    )


def test_state_runs_are_merged_across_slices(rows, tracks):
    expected = []
    for key, track in tracks.items():
        runs = [list(run) for _, run in groupby(track, key=lambda row: row[1])]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]], strict=True):
            expected.append(
                (
                    key,
                    run[0][1],
                    run[0][0],
                    run[-1][0],
                    len(run),
                    *next_run[0],
                    -run[-1][0],
                )
            )
    result_df = timeline.find_state_runs(
        rows.selectExpr("*", "-date_epoch AS low"), KEYS, "x", least=["low"]
    )
    columns = (
        "key",
        "x",
        "first_epoch",
        "last_epoch",
        "length",
        "next_epoch",
        "next_state",
        "low",
    )
    assert_rows_equal(result_df.select(*columns), expected)


def test_min_length_filters_short_runs_without_aggregation(rows, tracks, capsys):
    runs = [
        (key, list(run))
        for key, track in tracks.items()
        for _, run in groupby(track, key=lambda row: row[1])
    ]
    result_df = timeline.find_state_runs(rows, KEYS, "x", min_length=3).select(
        "key", "first_epoch", "length"
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Sort [") == 2
    assert_rows_equal(
        result_df, [(key, run[0][0], len(run)) for key, run in runs if len(run) >= 3]
    )


def test_as_of_join_matches_latest_change_at_or_before_each_fact(spark, rows, tracks):
    facts = [
        (key, epoch) for key in [*tracks, "unknown"] for epoch, _ in tracks["dense"]
    ]
    expected = [
        (
            key,
            epoch,
            next((x for ts, x in reversed(tracks.get(key, [])) if ts <= epoch), None),
        )
        for key, epoch in facts
    ]
    facts_df = spark.createDataFrame(facts, "key string, date_epoch long")
    assert_rows_equal(timeline.as_of(facts_df, rows, KEYS, ["x"]), expected)


@pytest.mark.parametrize("width", [1, 1001, SLICE])
def test_rolling_windows_exclude_lower_bound(rows, tracks, width):
    expected = []
    for (key, epoch, x), before, _ in iter_rows_with_context(tracks):
        window_values = [x, *(value for ts, value in before if ts > epoch - width)]
        expected.append(
            (key, epoch, len(window_values), sum(window_values), min(window_values))
        )
    per_timestamp_df = rows.selectExpr(
        "key", "date_epoch", "1L AS count", "x AS total", "x AS least"
    )
    assert_rows_equal(
        timeline.with_rolling_aggregates(per_timestamp_df, KEYS, width), expected
    )
