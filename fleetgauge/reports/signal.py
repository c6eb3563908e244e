"""Per-device coverage time series: rolling statistics, resampling, time-weighted averages and episode detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import interval_index
from fleetgauge.operators import timeline
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    WEAK_DBM,
    filter_with_device_and_epoch,
    aggregate_readings,
    get_numeric_readings,
)
from fleetgauge.operators.joins import salted_join, salt_bitmask_sql
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import HOUR, Period


def trailing_stats(datapoints: DataFrame, width: int = HOUR) -> DataFrame:
    """Return each reading with its device's count, mean and minimum over a trailing window of ``width`` ms."""
    readings = get_numeric_readings(filter_with_device_and_epoch(datapoints))
    rolling_stats = timeline.with_rolling_aggregates(
        aggregate_readings(readings, shares=salt_bitmask_sql("point_id")),
        BY_DEVICE,
        width,
    )
    return salted_join(
        readings, rolling_stats, [*BY_DEVICE, "date_epoch"], "point_id"
    ).selectExpr(
        "point_id",
        *BY_DEVICE,
        "date_epoch",
        "reading",
        "count AS readings",
        "total / count AS avg",
        "least AS min",
    )


def resample(datapoints: DataFrame, period: Period, step: int = HOUR) -> DataFrame:
    """Resample each device's coverage at every multiple of ``step`` between its first and last reading.

    Values between readings are linearly interpolated; ``gap_ms`` is the time between those readings.
    """
    intervals = timeline.with_next(
        _deduplicate_readings(period.select(datapoints)),
        BY_DEVICE,
        ["date_epoch", "reading"],
    )
    tick_ranges = with_columns(
        intervals,
        first=interval_index("(date_epoch - 1)", step) + 1,
        last=interval_index("coalesce(next_date_epoch - 1, date_epoch)", step),
    )
    ticks = with_columns(
        tick_ranges.filter("first <= last"),
        tick=f"explode(sequence(first * {step}, last * {step}, {step}L))",
        gap="next_date_epoch - date_epoch",
    )
    interpolation_sql = (
        "reading + (next_reading - reading) * ((tick - date_epoch) / gap)"
    )
    return ticks.selectExpr(
        *BY_DEVICE,
        "tick",
        f"IF(tick = date_epoch, reading, {interpolation_sql}) AS reading",
        "IF(tick = date_epoch, 0, gap) AS gap_ms",
    )


def time_weighted(
    datapoints: DataFrame,
    period: Period,
    max_hold: int = 6 * HOUR,
    weak_below: float = WEAK_DBM,
) -> DataFrame:
    """Compute each device's time-weighted mean coverage, which avoids bias from bursts of readings.

    Each reading is weighted by the time until the next one, capped at ``max_hold`` ms and at the period's end.
    """
    intervals = timeline.with_next(
        _deduplicate_readings(period.select(datapoints)), BY_DEVICE, ["date_epoch"]
    )
    durations = with_columns(
        intervals,
        held=f"least(coalesce(next_date_epoch, {period.last}L) - date_epoch, {max_hold})",
        weak=F.col("reading") < weak_below,
    )
    return summarize(
        durations,
        BY_DEVICE,
        held_ms="sum(held)",
        weak_ms="sum(IF(weak, held, 0))",
        avg="try_divide(sum(reading * held), sum(held))",
    )


def weak_episodes(
    datapoints: DataFrame, weak_below: float = WEAK_DBM, min_readings: int = 3
) -> DataFrame:
    """Return runs of consecutive weak readings, flagged ``ongoing`` if the device hasn't recovered."""
    flagged = with_columns(
        _deduplicate_readings(datapoints), weak=F.col("reading") < weak_below
    )
    state_runs = timeline.find_state_runs(flagged, BY_DEVICE, "weak", least=["reading"])
    return state_runs.filter(
        F.col("weak") & (F.col("length") >= min_readings)
    ).selectExpr(
        *BY_DEVICE,
        "first_epoch AS start_epoch",
        "last_epoch AS end_epoch",
        "length AS readings",
        "reading AS min",
        "next_epoch IS NULL AS ongoing",
    )


def stuck_readings(datapoints: DataFrame, min_readings: int = 8) -> DataFrame:
    """Return runs of identical readings per device, which suggest a frozen modem because real signals fluctuate."""
    value_runs = timeline.find_state_runs(
        _deduplicate_readings(datapoints), BY_DEVICE, "reading", min_length=min_readings
    )
    return value_runs.selectExpr(
        *BY_DEVICE,
        "first_epoch AS start_epoch",
        "last_epoch AS end_epoch",
        "length AS readings",
        # Adding zero normalizes -0.0 to 0.0, as they are the same reading.
        "reading + 0 AS reading",
        "next_epoch IS NULL AS ongoing",
    )


def _deduplicate_readings(datapoints: DataFrame) -> DataFrame:
    return timeline.deduplicate_by_timestamp(
        get_numeric_readings(filter_with_device_and_epoch(datapoints)),
        BY_DEVICE,
        ["reading"],
    )
