"""Fleet-wide estimates from mergeable sketches, whose size is bounded regardless of a group's row count."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.datapoints import (
    filter_discrete_streams,
    filter_with_device_and_epoch,
    get_numeric_readings,
)
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, Period
from fleetgauge.reports.coverage import DEFAULT_PERCENTILES
from fleetgauge.schema import CHANNEL_KEYS

# 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def daily_device_sketches(datapoints: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of active devices per organization and UTC day."""
    return summarize(
        filter_with_device_and_epoch(datapoints),
        ["organization_id", floor_to_interval("date.epoch", DAY).alias("day_start")],
        points="count(*)",
        # Hash the ID first, because the sketch skips empty strings.
        sketch=f"hll_sketch_agg(xxhash64(device_id), {SKETCH_LG_CONFIG_K})",
    )


def active_devices(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate active devices per day and over a trailing window of ``days``, from ``daily_device_sketches``."""
    exploded_sketches = with_columns(sketches, age=f"explode(sequence(0L, {days - 1}))")
    window_counts = summarize(
        exploded_sketches,
        ["organization_id", F.expr(f"try_add(day_start, age * {DAY}) AS day_start")],
        points="max(IF(age = 0, points, NULL))",
        day_devices="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
        week_devices="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return with_columns(
        window_counts.filter("points IS NOT NULL"),
        week_devices="greatest(week_devices, day_devices)",
    )


def active_devices_in(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate active devices per organization over the days starting in ``period``, from ``daily_device_sketches``."""
    period_sketches = sketches.filter(
        F.col("day_start").between(period.first, period.last)
    )
    return summarize(
        period_sketches,
        ["organization_id"],
        devices="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def coverage_quantiles(
    datapoints: DataFrame,
    shares: Mapping[str, float] = DEFAULT_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate coverage percentiles per channel, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "reading", list(shares.values()), math.ceil(1 / rank_error)
    )
    channel_stats = summarize(
        get_numeric_readings(datapoints),
        CHANNEL_KEYS,
        readings="count(*)",
        estimates=estimates,
    )
    return with_columns(
        channel_stats,
        **{name: f"estimates[{index}]" for index, name in enumerate(shares)},
    ).drop("estimates")


def frequent_values(datapoints: DataFrame, share: float = 0.01) -> DataFrame:
    """Return each discrete stream's frequent values: all with a frequency above ``share``, none below ``share / 2``.

    The sketch tracks enough values to keep the frequency error below ``share / 8``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {share}")
    top_values = summarize(
        filter_discrete_streams(datapoints).filter("value IS NOT NULL"),
        ["datastream_id"],
        points="count(*)",
        top=f"approx_top_k(value, {math.ceil(2 / share)}, {math.ceil(30 / share)})",
    )
    candidates = top_values.select(
        "datastream_id", F.inline("top").alias("value", "estimate"), "points"
    )
    return candidates.filter(F.col("estimate") > F.col("points") * (0.75 * share))
