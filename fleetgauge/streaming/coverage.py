"""Streaming coverage monitoring.

Windows are computed with epoch arithmetic and have no watermark: a single clock running years ahead
would advance the watermark past all valid data. State holds one entry per channel and window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.datapoints import WEAK_DBM, get_numeric_readings
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import HOUR, MINUTE
from fleetgauge.reports.history import coverage_baselines
from fleetgauge.schema import (
    BIGINT,
    CHANNEL_KEYS,
    DATAPOINT_SCHEMA,
    DEVICE_KEYS,
    DOUBLE,
    STRING,
    build_schema,
)
from fleetgauge.session import reliable_checkpoint
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.tables import Table
from fleetgauge.streaming.runner import (
    LiveJob,
    Progress,
    append_rows,
    for_each_batch,
    materialize_aggregation,
)

ALERT_SCHEMA = build_schema(
    point_id=BIGINT,
    **dict.fromkeys(DEVICE_KEYS, STRING),
    date_epoch=BIGINT,
    reading=DOUBLE,
    past_avg=DOUBLE,
    z=DOUBLE,
)


def monitor_windows(
    feed: DataFrame,
    target: str,
    progress: Progress,
    width: int = HOUR,
    slide: int = 15 * MINUTE,
    weak_below: float = WEAK_DBM,
) -> LiveJob:
    """Maintain per-channel coverage metrics over sliding windows of ``width`` ms that start every ``slide`` ms."""
    if not 0 < slide <= width or width % slide:
        raise ValueError(
            f"the width ({width}) must be a positive multiple of the slide ({slide})"
        )
    exploded_df = with_columns(
        get_numeric_readings(feed.filter("date.epoch IS NOT NULL")),
        last_start=floor_to_interval("date_epoch", slide),
        earlier_by=f"explode(sequence(0L, {width - slide}L, {slide}L))",
    )
    group_keys = [*CHANNEL_KEYS, "window_start"]
    window_metrics_df = summarize(
        with_columns(exploded_df, window_start="try_subtract(last_start, earlier_by)"),
        group_keys,
        readings="count(*)",
        avg="avg(reading)",
        min="min(reading)",
        weak=F.count_if(F.col("reading") < weak_below),
    )
    return materialize_aggregation(window_metrics_df, group_keys, target, progress)


def publish_closed_hours(
    feed: DataFrame,
    target: str,
    late_target: str,
    progress: Progress,
    grace: int = 2 * HOUR,
) -> LiveJob:
    """Maintain hourly coverage metrics per channel, finalized ``grace`` ms after each hour ends.

    Readings stored after that only increment the late count and are written in full to ``late_target``.
    Lateness is derived from the row itself, so it is independent of replays and batch sizes.
    """
    require_disjoint_paths(feed.sparkSession, target=target, late_target=late_target)
    readings_df = with_columns(
        get_numeric_readings(feed.filter("date.epoch IS NOT NULL")),
        hour_start=floor_to_interval("date_epoch", HOUR),
    )
    flagged_df = with_columns(
        readings_df,
        is_late=f"coalesce(stored_ms >= try_add(hour_start, {HOUR + grace}L), false)",
    )
    group_keys = [*CHANNEL_KEYS, "hour_start"]
    hourly_metrics_df = summarize(
        flagged_df,
        group_keys,
        readings="count_if(NOT is_late)",
        avg="avg(IF(is_late, NULL, reading))",
        late="count_if(is_late)",
    )
    metrics_job = materialize_aggregation(
        hourly_metrics_df, group_keys, target, progress.part("hours")
    )
    try:
        late_job = append_rows(
            flagged_df.filter("is_late").select(*DATAPOINT_SCHEMA.names),
            late_target,
            progress.part("late"),
        )
    except Exception:
        metrics_job.stop()
        raise
    return LiveJob([*metrics_job.queries, *late_job.queries], metrics_job.read)


def raise_alerts(
    feed: DataFrame,
    analytics: DataFrame,
    target: str,
    progress: Progress,
    z_below: float = -3.0,
) -> LiveJob:
    """Append an alert for each reading whose z-score against its device's latest baseline is below ``z_below``.

    Baselines grow with the fleet, so they are computed once and joined rather than broadcast.
    """
    table = Table(feed.sparkSession, target, ALERT_SCHEMA)
    baselines_df = reliable_checkpoint(
        coverage_baselines(analytics).dropna(subset=["past_avg", "past_stddev"])
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        scored_df = with_columns(
            skew_aware_join(batch_df, baselines_df, DEVICE_KEYS, "point_id"),
            z="(reading - past_avg) / past_stddev",
        )
        # Prefilter so that most rows skip the slow decimal arithmetic in round().
        table.append(
            scored_df.filter(F.col("z") < z_below + 1e-6).filter(
                F.round("z", 6) < z_below
            ),
            batch_name,
        )

    readings_df = get_numeric_readings(feed).select(
        "point_id", *DEVICE_KEYS, "date_epoch", "reading"
    )
    return LiveJob([for_each_batch(readings_df, write_batch, progress)], table.read)
