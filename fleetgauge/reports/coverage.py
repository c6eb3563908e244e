"""Statistics for coverage (signal strength in dBm).

The reports accept datapoints from any stream and select the coverage readings. Apply any time window
filter before calling them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.functions.numbers import to_decimal
from fleetgauge.operators import ranks
from fleetgauge.operators.datapoints import (
    BY_DEVICE,
    filter_streams,
    filter_with_device_and_epoch,
    get_numeric_readings,
)
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, HOUR, Period
from fleetgauge.schema import CHANNEL_KEYS, COVERAGE, DEVICE_KEYS
from fleetgauge.session import reliable_checkpoint

DEFAULT_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hourly(datapoints: DataFrame) -> DataFrame:
    """Downsample to one summary per device and hour, with the hour's first and last reading."""
    return summarize(
        get_numeric_readings(filter_with_device_and_epoch(datapoints)),
        ["device_id", floor_to_interval("date_epoch", HOUR).alias("hour_start")],
        readings="count(*)",
        avg="avg(reading)",
        max="max(reading)",
        min="min(reading)",
        first_reading="min_by(reading, struct(date_epoch, point_id))",
        last_reading="max_by(reading, struct(date_epoch, point_id))",
    )


def rollup(datapoints: DataFrame) -> DataFrame:
    """Roll up statistics by device, channel, organization and fleet. ``level`` identifies the aggregation level."""
    agg_exprs = (
        "CASE grouping_id() WHEN 0 THEN 'device' WHEN 1 THEN 'channel' WHEN 3 THEN 'organization'"
        " ELSE 'fleet' END AS level",
        "count(*) AS readings",
        "count(DISTINCT device) AS devices",
        "avg(reading) AS avg",
        "stddev_samp(reading) AS stddev",
        "max(reading) AS max",
        "min(reading) AS min",
    )
    rollup_df = (
        with_columns(get_numeric_readings(datapoints), device="device_id")
        .rollup(*DEVICE_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )
    return rollup_df.select(
        "level", *DEVICE_KEYS, "readings", "devices", "avg", "stddev", "max", "min"
    )


def text_extremes(datapoints: DataFrame) -> DataFrame:
    """Compare each device's lexicographic min and max with its numeric min and max.

    Legacy documents use lexicographic order, in which ``9.0`` sorts after ``10.0``. ``differs`` flags the
    devices for which the results disagree.
    """
    # String min/max requires a sort, so deduplicate first to keep it cheap.
    distinct_values_df = (
        filter_streams(datapoints, [COVERAGE]).select(*DEVICE_KEYS, "value").distinct()
    )
    min_max_df = summarize(
        with_columns(distinct_values_df, number=to_decimal("value")),
        DEVICE_KEYS,
        text_max=to_decimal(F.max("value")),
        text_min=to_decimal(F.min("value")),
        max="max(number)",
        min="min(number)",
    )
    return with_columns(
        min_max_df, differs="NOT (text_max <=> max AND text_min <=> min)"
    )


def percentiles(
    datapoints: DataFrame, shares: Mapping[str, float] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute exact percentiles per device. These are less sensitive to outliers than the mean."""
    readings_df = get_numeric_readings(
        datapoints.filter("device_id IS NOT NULL")
    ).select("point_id", *BY_DEVICE, "reading")
    return ranks.compute_percentiles(
        readings_df, BY_DEVICE, "reading", shares
    ).withColumnRenamed("n", "readings")


def outliers(datapoints: DataFrame, deviations: float = 5.0) -> DataFrame:
    """Return readings more than ``deviations`` median absolute deviations (MAD) from their device's median."""
    readings_df = get_numeric_readings(
        datapoints.filter("device_id IS NOT NULL")
    ).select("point_id", *BY_DEVICE, "date_epoch", "reading")
    counts_df = reliable_checkpoint(
        summarize(readings_df, [*BY_DEVICE, "reading"], copies="count(*)")
    )
    medians_df = reliable_checkpoint(
        ranks.compute_percentiles(
            counts_df, BY_DEVICE, "reading", {"median": 0.5}, "copies"
        ).drop("n")
    )
    with_median_df = skew_aware_join(
        counts_df, medians_df, BY_DEVICE, spread_by="reading"
    )
    mad_df = ranks.compute_percentiles(
        with_median_df,
        [*BY_DEVICE, "median"],
        "abs(reading - median)",
        {"mad": 0.5},
        "copies",
    )
    with_mad_df = skew_aware_join(
        readings_df,
        reliable_checkpoint(mad_df.filter("mad > 0").drop("n")),
        BY_DEVICE,
        spread_by="point_id",
    )
    outliers_df = with_mad_df.filter(
        F.expr("abs(reading - median)") > F.col("mad") * deviations
    )
    return with_columns(outliers_df, score="(reading - median) / mad")


def worst_devices(
    datapoints: DataFrame, places: int = 10, min_readings: int = 5
) -> DataFrame:
    """Return each channel's devices with the lowest mean, among those with at least ``min_readings`` readings."""
    readings_df = get_numeric_readings(datapoints.filter("device_id IS NOT NULL"))
    means_df = summarize(
        readings_df, DEVICE_KEYS, readings="count(*)", avg="avg(reading)"
    )
    # Round to six decimals so floating-point summation order doesn't break ties. Spark applies
    # the per-channel top-N limit within each task before the shuffle.
    rank_window = Window.partitionBy(*CHANNEL_KEYS).orderBy(
        F.round("avg", 6), "device_id"
    )
    ranked_df = with_columns(
        means_df.filter(F.col("readings") >= min_readings),
        place=F.row_number().over(rank_window),
    )
    return ranked_df.filter(F.col("place") <= places).select(
        *CHANNEL_KEYS, "place", "device_id", "readings", "avg"
    )


def trend(datapoints: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares linear regression to each device's readings in the period. The slope is in dBm per day."""
    readings_df = with_columns(
        get_numeric_readings(filter_with_device_and_epoch(period.select(datapoints))),
        days=f"(date_epoch - {period.first}L) / {DAY}",
    )
    regression_df = summarize(
        readings_df,
        ["device_id"],
        readings="count(*)",
        spans_time="min(date_epoch) < max(date_epoch)",
        constant="IF(min(reading) = max(reading), min(reading), NULL)",
        slope="regr_slope(reading, days)",
        intercept="regr_intercept(reading, days)",
        r2="regr_r2(reading, days)",
    )
    return regression_df.selectExpr(
        "device_id",
        "readings",
        "IF(spans_time, IF(constant IS NULL, slope, 0D), NULL) AS slope",
        "IF(spans_time, coalesce(constant, intercept), NULL) AS intercept",
        "IF(spans_time AND constant IS NULL, r2, NULL) AS r2",
    )
