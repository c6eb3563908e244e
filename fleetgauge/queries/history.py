"""Queries on the documents written by previous analytics runs."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.copies import write_current_analytics
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import datapoints, past_analytics, table_path, window
from fleetgauge.reports import history
from fleetgauge.schema import SERIES_KEYS
from fleetgauge.sinks.folders import scratch_folder


def compact_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current document for each series and week to a new table and return a summary of each."""
    source_path = table_path(data_dir, "past_analytics")
    return write_current_analytics(
        spark, source_path, scratch_folder(spark, "current-analytics")
    ).selectExpr(
        *SERIES_KEYS,
        "period_end_ms",
        "analytic_id",
        "versions",
        "stats.count",
        "stats.avg",
        "array_size(accumulators) AS entries",
    )


COMPACT_ANALYTICS_SQL = f"""
SELECT {sql.SERIES_KEYS}, period_end_ms, analytic_id, versions, stats.count AS count, stats.avg AS avg,
    len(accumulators)::INT AS entries
FROM {sql.WEEKLY_DOCUMENTS}"""


def lifetime_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine stored weekly statistics and current readings into lifetime coverage statistics per device."""
    return history.lifetime_coverage(
        past_analytics(spark, data_dir), datapoints(spark, data_dir)
    )


LIFETIME_COVERAGE_STATS_SQL = f"""
WITH parts AS (
    SELECT {sql.DEVICE_KEYS}, 1 AS week, stats.count AS n, stats.avg AS mean,
        if(isfinite(stats.stddev), stats.stddev, 0) AS spread,
        if(isfinite(stats.max), stats.max, NULL) AS high, if(isfinite(stats.min), stats.min, NULL) AS low
    FROM {sql.WEEKLY_DOCUMENTS} WHERE {sql.IS_COVERAGE} AND stats.count > 0 AND isfinite(stats.avg)
    UNION ALL
    SELECT {sql.DEVICE_KEYS}, NULL, 1, reading, 0, reading, reading FROM {sql.READINGS}
)
SELECT {sql.DEVICE_KEYS}, count(week) AS weeks, sum(n)::BIGINT AS count, max(centre) AS avg,
    sqrt(sum((n - 1) * spread ** 2 + n * (mean - centre) ** 2) / nullif(sum(n) - 1, 0)) AS stddev,
    max(high) AS max, min(low) AS min
FROM (
    SELECT *, sum(n * mean) OVER device / sum(n) OVER device AS centre
    FROM parts WINDOW device AS (PARTITION BY {sql.DEVICE_KEYS}))
GROUP BY {sql.DEVICE_KEYS}"""


def lifetime_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine stored weekly counts and current datapoints into lifetime value counts per discrete series."""
    return history.lifetime_value_counts(
        past_analytics(spark, data_dir), datapoints(spark, data_dir)
    )


def _counts_sql(documents: str, datapoint_filter: str) -> str:
    return f"""(
    SELECT {sql.SERIES_KEYS}, name, sum(past)::BIGINT AS past_count, sum(fresh)::BIGINT AS new_count
    FROM (
        SELECT {sql.SERIES_KEYS}, entry.name AS name, entry.count AS past, 0 AS fresh
        FROM (SELECT *, unnest(accumulators) AS entry FROM {documents}) WHERE entry.count > 0
        UNION ALL
        SELECT {sql.SERIES_KEYS}, value, 0, 1 FROM {sql.POINTS} WHERE {datapoint_filter})
    WHERE NOT {sql.IS_COVERAGE} GROUP BY ALL)"""


LIFETIME_VALUE_COUNTS_SQL = f"""
SELECT *, past_count + new_count AS count FROM {_counts_sql(sql.WEEKLY_DOCUMENTS, "true")}"""


def coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's coverage in the trailing window with its latest stored statistics."""
    return history.coverage_drift(
        past_analytics(spark, data_dir), window(spark, data_dir)
    )


COVERAGE_DRIFT_SQL = f"""
SELECT coalesce(c.organization_id, b.organization_id) AS organization_id,
    coalesce(c.channel_id, b.channel_id) AS channel_id, coalesce(c.device_id, b.device_id) AS device_id,
    CASE WHEN analytic_id IS NULL THEN 'new' WHEN n IS NULL THEN 'gone' ELSE 'both' END AS status,
    coalesce(n, 0) AS readings, mean AS avg, if(isfinite(stats.avg), stats.avg, NULL) AS past_avg,
    mean - past_avg AS shift, if(isfinite(stats.stddev) AND stats.stddev > 0, shift / stats.stddev, NULL) AS z
FROM (
    SELECT {sql.DEVICE_KEYS}, count(*) AS n, avg(reading) AS mean
    FROM {sql.READINGS} WHERE {sql.IN_WINDOW} GROUP BY ALL) c
FULL JOIN (SELECT * FROM {sql.LATEST_DOCUMENTS} WHERE {sql.IS_COVERAGE}) b ON {sql.null_safe_join_condition(sql.DEVICE_KEYS, "c", "b")}"""


def histogram_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each discrete series' value distribution in the trailing window with its latest stored histogram."""
    return history.histogram_drift(
        past_analytics(spark, data_dir), window(spark, data_dir)
    )


HISTOGRAM_DRIFT_SQL = f"""
SELECT {sql.SERIES_KEYS}, points::BIGINT AS points, past_points::BIGINT AS past_points,
    sum(abs(new_count / points - past_count / past_points)) / 2 AS distance,
    count(*) FILTER (past_count = 0) AS new_values, count(*) FILTER (new_count = 0) AS gone_values
FROM (
    SELECT *, sum(new_count) OVER series AS points, sum(past_count) OVER series AS past_points
    FROM {_counts_sql(sql.LATEST_DOCUMENTS, sql.IN_WINDOW)} WINDOW series AS (PARTITION BY {sql.SERIES_KEYS}))
WHERE points > 0 AND past_points > 0 GROUP BY ALL"""
