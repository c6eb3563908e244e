"""Queries on signal coverage."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import DAY, HOUR
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import AS_OF, PERIOD, datapoints, window
from fleetgauge.reports import coverage, signal

_ALONG = "OVER (PARTITION BY device_id ORDER BY date_epoch)"


def coverage_text_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's lexicographic and numeric min and max coverage in the trailing window."""
    return coverage.text_extremes(window(spark, data_dir))


COVERAGE_TEXT_EXTREMES_SQL = f"""
SELECT *, text_max IS DISTINCT FROM max OR text_min IS DISTINCT FROM min AS differs
FROM (
    SELECT {sql.DEVICE_KEYS}, {sql.number("max(value)")} AS text_max, {sql.number("min(value)")} AS text_min,
        max(reading) AS max, min(reading) AS min
    FROM {sql.POINTS} WHERE {sql.IS_COVERAGE} AND {sql.IN_WINDOW} GROUP BY {sql.DEVICE_KEYS})"""


def coverage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage by device and hour."""
    return coverage.hourly(datapoints(spark, data_dir))


COVERAGE_HOURLY_SQL = f"""
SELECT device_id, {sql.floor_epoch("date_epoch", HOUR)} AS hour_start, count(*) AS readings,
    avg(reading) AS avg, max(reading) AS max, min(reading) AS min,
    first(reading ORDER BY date_epoch, point_id) AS first_reading,
    last(reading ORDER BY date_epoch, point_id) AS last_reading
FROM {sql.READINGS} WHERE {sql.HAS_DEVICE_AND_EPOCH} GROUP BY ALL"""


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage in the trailing window to the device, channel, organization and fleet levels."""
    return coverage.rollup(window(spark, data_dir))


COVERAGE_ROLLUP_SQL = f"""
SELECT ['device', 'channel', 'organization', 'fleet'][1 + bit_count(grouping({sql.DEVICE_KEYS}))] AS level,
    {sql.DEVICE_KEYS}, count(*) AS readings, count(DISTINCT device_id) AS devices,
    avg(reading) AS avg, stddev_samp(reading) AS stddev, max(reading) AS max, min(reading) AS min
FROM {sql.READINGS} WHERE {sql.IN_WINDOW} GROUP BY ROLLUP ({sql.DEVICE_KEYS}) HAVING count(*) > 0"""


def coverage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's exact 5th, 50th and 95th coverage percentiles."""
    return coverage.percentiles(datapoints(spark, data_dir))


COVERAGE_PERCENTILES_SQL = f"""
SELECT device_id, count(*) AS readings,
    quantile_cont(reading, 0.05) AS p05, quantile_cont(reading, 0.5) AS p50, quantile_cont(reading, 0.95) AS p95
FROM {sql.READINGS} WHERE device_id IS NOT NULL GROUP BY device_id"""


def coverage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's outlier readings using the median absolute deviation (MAD)."""
    return coverage.outliers(datapoints(spark, data_dir))


COVERAGE_OUTLIERS_SQL = f"""
SELECT *, (reading - median) / mad AS score
FROM (
    SELECT *, median(abs(reading - median)) OVER (PARTITION BY device_id) AS mad
    FROM (
        SELECT point_id, device_id, date_epoch, reading, median(reading) OVER (PARTITION BY device_id) AS median
        FROM {sql.READINGS} WHERE device_id IS NOT NULL))
WHERE mad > 0 AND abs(reading - median) > 5 * mad"""


def worst_coverage_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices per channel with the lowest mean coverage in the trailing window."""
    return coverage.worst_devices(window(spark, data_dir))


WORST_COVERAGE_DEVICES_SQL = f"""
SELECT {sql.CHANNEL_KEYS},
    row_number() OVER (PARTITION BY {sql.CHANNEL_KEYS} ORDER BY round(avg(reading), 6), device_id)::INT AS place,
    device_id, count(*) AS readings, avg(reading) AS avg
FROM {sql.READINGS} WHERE device_id IS NOT NULL AND {sql.IN_WINDOW}
GROUP BY {sql.DEVICE_KEYS} HAVING count(*) >= 5 QUALIFY place <= 10"""


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each device's coverage over the period."""
    return coverage.trend(datapoints(spark, data_dir), PERIOD)


COVERAGE_TREND_SQL = f"""
SELECT device_id, count(*) AS readings,
    CASE WHEN min(x) < max(x) THEN covar_pop(reading, x) / var_pop(x) END AS slope,
    avg(reading) - slope * avg(x) AS intercept,
    CASE WHEN min(x) < max(x) AND min(reading) < max(reading) THEN corr(reading, x) ** 2 END AS r2
FROM (
    SELECT *, (date_epoch - {PERIOD.first}) / {DAY} AS x
    FROM {sql.READINGS} WHERE device_id IS NOT NULL AND {sql.IN_PERIOD})
GROUP BY device_id"""


def coverage_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's rolling statistics over the trailing hour."""
    return signal.trailing_stats(datapoints(spark, data_dir))


COVERAGE_TRAILING_HOUR_SQL = f"""
SELECT point_id, device_id, date_epoch, reading,
    count(*) OVER recent AS readings, avg(reading) OVER recent AS avg, min(reading) OVER recent AS min
FROM {sql.READINGS} WHERE {sql.HAS_DEVICE_AND_EPOCH}
WINDOW recent AS (PARTITION BY device_id ORDER BY date_epoch::HUGEINT RANGE {HOUR - 1} PRECEDING)"""


def coverage_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's coverage to hourly intervals using linear interpolation."""
    return signal.resample(datapoints(spark, data_dir), PERIOD)


COVERAGE_RESAMPLE_SQL = f"""
WITH kept AS {sql.latest_per_timestamp(sql.READINGS, sql.IN_PERIOD)},
ticks AS (
    SELECT device_id,
        unnest(generate_series((min(date_epoch) + {HOUR - 1}) // {HOUR}, max(date_epoch) // {HOUR})) * {HOUR} AS tick
    FROM kept GROUP BY device_id
)
SELECT t.device_id, tick,
    b.reading + (a.reading - b.reading) * (tick - b.date_epoch) / greatest(a.date_epoch - b.date_epoch, 1) AS reading,
    a.date_epoch - b.date_epoch AS gap_ms
FROM ticks t
ASOF JOIN kept b ON t.device_id = b.device_id AND tick >= b.date_epoch
ASOF JOIN kept a ON t.device_id = a.device_id AND tick <= a.date_epoch"""


def coverage_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's time-weighted average coverage."""
    return signal.time_weighted(datapoints(spark, data_dir), PERIOD)


COVERAGE_TIME_WEIGHTED_SQL = f"""
SELECT device_id, sum(held)::BIGINT AS held_ms, sum(if(reading < -100, held, 0))::BIGINT AS weak_ms,
    sum(reading * held) / nullif(sum(held), 0) AS avg
FROM (
    SELECT *, least(lead(date_epoch) {_ALONG}, date_epoch + {6 * HOUR}, {AS_OF}) - date_epoch AS held
    FROM {sql.latest_per_timestamp(sql.READINGS, sql.IN_PERIOD)})
GROUP BY device_id"""


def weak_coverage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of at least three consecutive weak readings."""
    return signal.weak_episodes(datapoints(spark, data_dir))


WEAK_COVERAGE_EPISODES_SQL = f"""
SELECT device_id, min(date_epoch) AS start_epoch, max(date_epoch) AS end_epoch, count(*) AS readings,
    min(reading) AS min, bool_or(is_last) AS ongoing
FROM (
    SELECT *, sum((reading >= -100)::INT) {_ALONG} AS episode, lead(date_epoch) {_ALONG} IS NULL AS is_last
    FROM {sql.latest_per_timestamp(sql.READINGS, "true")})
WHERE reading < -100 GROUP BY device_id, episode HAVING count(*) >= 3"""


def stuck_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of at least eight consecutive identical readings."""
    return signal.stuck_readings(datapoints(spark, data_dir))


STUCK_COVERAGE_SQL = f"""
SELECT device_id, min(date_epoch) AS start_epoch, max(date_epoch) AS end_epoch, count(*) AS readings,
    reading, bool_or(is_last) AS ongoing
FROM (
    SELECT *, lead(date_epoch) {_ALONG} IS NULL AS is_last,
        row_number() {_ALONG} - row_number() OVER (PARTITION BY device_id, reading ORDER BY date_epoch) AS stretch
    FROM {sql.latest_per_timestamp(sql.READINGS, "true")})
GROUP BY device_id, reading, stretch HAVING count(*) >= 8"""
