"""Approximate queries based on sketches. The SQL computes the exact results for comparison."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import DAY, filter_after
from fleetgauge.plans.sketches import add_device_sketches
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import PRESETS, datapoints
from fleetgauge.reports import estimates
from fleetgauge.sinks.folders import scratch_folder


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate each organization's daily and trailing-week active devices."""
    filtered_df = filter_after(datapoints(spark, data_dir), PRESETS["complete"])
    return estimates.active_devices(
        add_device_sketches(spark, filtered_df, scratch_folder(spark, "sketches"))
    )


EXACT_ACTIVE_DEVICES_SQL = f"""
SELECT organization_id, (date_epoch // {DAY} + age) * {DAY} AS day_start, count(*) FILTER (age = 0) AS points,
    count(DISTINCT device_id) FILTER (age = 0) AS day_devices, count(DISTINCT device_id) AS week_devices
FROM (SELECT *, unnest(range(7)) AS age FROM {sql.POINTS} WHERE device_id IS NOT NULL AND {sql.SINCE_START})
GROUP BY ALL HAVING points > 0"""


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of coverage for each channel."""
    return estimates.coverage_quantiles(datapoints(spark, data_dir))


SORTED_CHANNEL_READINGS_SQL = f"""
SELECT {sql.CHANNEL_KEYS}, list(reading ORDER BY reading) AS readings FROM {sql.READINGS} GROUP BY ALL"""


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that occur in more than 1% of a discrete datastream's rows, with estimated counts."""
    return estimates.frequent_values(datapoints(spark, data_dir))


EXACT_VALUE_FREQUENCIES_SQL = f"""
SELECT datastream_id, value, count(*) AS count, sum(count(*)) OVER (PARTITION BY datastream_id)::BIGINT AS points
FROM datapoints WHERE value IS NOT NULL AND NOT {sql.IS_COVERAGE} GROUP BY datastream_id, value"""
