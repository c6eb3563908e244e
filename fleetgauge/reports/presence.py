"""Outage and availability reports from the presence stream. Each state is valid until the device's next report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval, interval_index
from fleetgauge.operators import timeline
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    DOWN,
    UP,
    filter_with_device_and_epoch,
    aggregate_readings,
    get_numeric_readings,
    get_non_null_datapoints,
)
from fleetgauge.operators.joins import skew_aware_join, prefilter_by_keys
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, HOUR, MINUTE, Period
from fleetgauge.schema import CHANNEL_KEYS, DEVICE_KEYS, PRESENCE
from fleetgauge.session import reliable_checkpoint, run_concurrently


def outages(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return each run of ``DOWN`` reports. An ongoing outage has a null end and is measured to the period's end."""
    state_runs = timeline.find_state_runs(
        _get_presence_states(datapoints, period, ["down"]), BY_DEVICE, "down"
    )
    return state_runs.filter("down").selectExpr(
        *BY_DEVICE,
        "first_epoch AS start_epoch",
        "next_epoch AS end_epoch",
        f"coalesce(next_epoch, {period.last}L) - first_epoch AS duration_ms",
        "length AS reports",
    )


def daily_availability(datapoints: DataFrame, period: Period) -> DataFrame:
    """Compute time in a known state, uptime, downtime and availability (share not down) per device and UTC day."""
    states = timeline.with_next(
        _get_presence_states(datapoints, period, ["up", "down"]),
        BY_DEVICE,
        ["date_epoch"],
    )
    intervals = with_columns(states, until=f"coalesce(next_date_epoch, {period.last}L)")
    day_starts = F.sequence(
        floor_to_interval("date_epoch", DAY),
        floor_to_interval("until", DAY),
        F.lit(DAY),
    )
    daily_durations = with_columns(
        with_columns(intervals, day_start=F.explode(day_starts)),
        held=f"least(until, day_start + {DAY}) - greatest(date_epoch, day_start)",
    )
    return summarize(
        daily_durations.filter("held > 0"),
        [*BY_DEVICE, "day_start"],
        known_ms="sum(held)",
        up_ms="sum(IF(up, held, 0))",
        down_ms="sum(IF(down, held, 0))",
        availability="sum(IF(down, 0, held)) / sum(held)",
    )


def transitions(
    datapoints: DataFrame, period: Period, quick_below: int = 15 * MINUTE
) -> DataFrame:
    """Count transitions per device and state pair, with the mean dwell time in the previous state.

    ``quick`` counts transitions with a dwell time below ``quick_below`` ms. A high count indicates a flapping device.
    """
    state_runs = timeline.find_state_runs(
        _get_presence_states(datapoints, period, ["value"]), BY_DEVICE, "value"
    )
    state_changes = state_runs.filter("next_epoch IS NOT NULL").selectExpr(
        *BY_DEVICE,
        "value AS from_state",
        "next_state AS to_state",
        "next_epoch - first_epoch AS stay",
    )
    return summarize(
        state_changes,
        [*BY_DEVICE, "from_state", "to_state"],
        changes="count(*)",
        mean_stay_ms="avg(stay)",
        quick=F.count_if(F.col("stay") < quick_below),
    )


def reliability(datapoints: DataFrame, period: Period) -> DataFrame:
    """Compute the mean time between device failures (MTBF) and mean time to recovery (MTTR) per channel.

    Each metric divides the total time in a state, including ongoing runs, by the number of observed
    transitions out of that state. It is null if there were no such transitions.
    """
    state_runs = timeline.find_state_runs(
        _get_presence_states(datapoints, period, ["down"], DEVICE_KEYS),
        DEVICE_KEYS,
        "down",
    )
    totals = summarize(
        with_columns(
            state_runs, held=f"coalesce(next_epoch, {period.last}L) - first_epoch"
        ),
        CHANNEL_KEYS,
        devices="count_if(next_epoch IS NULL)",
        failures="count_if(next_state)",
        recoveries="count_if(NOT next_state)",
        working_ms="sum(IF(down, 0, held))",
        down_ms="sum(IF(down, held, 0))",
    )
    return with_columns(
        totals,
        mtbf_ms="try_divide(working_ms, failures)",
        mttr_ms="try_divide(down_ms, recoveries)",
    )


def peak_concurrent_outages(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return the peak number of concurrent device outages per channel and when it was first reached."""
    return summarize(
        _running_outage_counts(datapoints, period),
        CHANNEL_KEYS,
        devices="max(devices)",
        peak_down="max(level)",
        peak_epoch="IF(max(level) > 0, min_by(date_epoch, struct(-level, date_epoch)), NULL)",
    )


def incidents(
    datapoints: DataFrame, period: Period, min_percent: int = 20, min_devices: int = 3
) -> DataFrame:
    """Return intervals in which a channel had enough concurrent outages to suggest a network failure.

    ``min_percent`` is relative to all devices that reported presence in the channel during the period.
    An ongoing incident has a null end.
    """
    outage_counts = reliable_checkpoint(_running_outage_counts(datapoints, period))
    with_fleet_size = skew_aware_join(
        outage_counts,
        reliable_checkpoint(
            summarize(outage_counts, CHANNEL_KEYS, fleet="max(devices)")
        ),
        CHANNEL_KEYS,
        "date_epoch",
    )
    is_incident = (F.col("level") >= min_devices) & (
        F.col("level") * 100 >= F.col("fleet") * min_percent
    )
    flagged = with_columns(with_fleet_size, large=is_incident, depth="-level")
    state_runs = timeline.find_state_runs(
        flagged, CHANNEL_KEYS, "large", least=["depth"]
    )
    return state_runs.filter("large").selectExpr(
        *CHANNEL_KEYS,
        "first_epoch AS start_epoch",
        "next_epoch AS end_epoch",
        "-depth AS peak_down",
    )


def coverage_before_outages(
    datapoints: DataFrame, period: Period, width: int = HOUR
) -> DataFrame:
    """Return each outage with the device's coverage in the preceding ``width`` ms and its mean over the period."""
    readings = get_numeric_readings(
        filter_with_device_and_epoch(period.select(datapoints))
    )
    outage_starts, baselines = run_concurrently(
        datapoints.sparkSession,
        lambda: reliable_checkpoint(
            outages(datapoints, period).select(*BY_DEVICE, "start_epoch")
        ),
        lambda: reliable_checkpoint(
            summarize(readings, BY_DEVICE, usual_avg="avg(reading)")
        ),
    )
    window_ends = with_columns(outage_starts, date_epoch="start_epoch - 1")
    bucket = interval_index("date_epoch", width)
    lookback_buckets = with_columns(
        window_ends, block=F.explode(F.array(bucket - 1, bucket))
    )
    candidate_readings = prefilter_by_keys(
        with_columns(readings, block=bucket), lookback_buckets, [*BY_DEVICE, "block"]
    )
    rolling_stats = timeline.with_rolling_aggregates(
        aggregate_readings(candidate_readings).unionByName(
            window_ends, allowMissingColumns=True
        ),
        BY_DEVICE,
        width,
    )
    pre_outage_stats = rolling_stats.filter("start_epoch IS NOT NULL").selectExpr(
        *BY_DEVICE,
        "start_epoch",
        "count AS readings",
        "try_divide(total, count) AS avg",
        "least AS min",
    )
    return skew_aware_join(
        pre_outage_stats, baselines, BY_DEVICE, spread_by="start_epoch", how="left"
    )


def _running_outage_counts(datapoints: DataFrame, period: Period) -> DataFrame:
    """Return running counts of devices seen (``devices``) and down (``level``) at each state change in a channel."""
    states = timeline.with_previous(
        _get_presence_states(datapoints, period, ["down"], DEVICE_KEYS),
        DEVICE_KEYS,
        ["down"],
    )
    deltas = summarize(
        states.filter("NOT down <=> previous_down"),
        [*CHANNEL_KEYS, "date_epoch"],
        step="sum(int(down) - coalesce(int(previous_down), 0))",
        first_reports="count_if(previous_down IS NULL)",
    )
    running_aggs = {
        "level": timeline.total("step"),
        "devices": timeline.total("first_reports"),
    }
    return timeline.with_running_aggregates(deltas, CHANNEL_KEYS, running_aggs)


def _get_presence_states(
    datapoints: DataFrame,
    period: Period,
    columns: Sequence[str],
    keys: Sequence[str] = BY_DEVICE,
) -> DataFrame:
    """Return one presence report per key and timestamp, with ``columns`` chosen from ``value``, ``up`` and ``down``."""
    presence_reports = get_non_null_datapoints(
        filter_with_device_and_epoch(period.select(datapoints)), PRESENCE
    )
    return timeline.deduplicate_by_timestamp(
        with_columns(presence_reports, up=f"value = '{UP}'", down=f"value = '{DOWN}'"),
        keys,
        columns,
    )
