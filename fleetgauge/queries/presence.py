"""Queries on outages and availability."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import DAY, HOUR
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import AS_OF, PERIOD, datapoints
from fleetgauge.reports import presence

_IS_REPORT = f"datastream_id = 'presence' AND value IS NOT NULL AND {sql.IN_PERIOD}"
_REPORTS = sql.latest_per_timestamp(sql.POINTS, _IS_REPORT)
_ALONG = "OVER (PARTITION BY device_id ORDER BY date_epoch)"
_CHANNEL_REPORTS = sql.latest_per_timestamp(sql.POINTS, _IS_REPORT, sql.DEVICE_KEYS)
_IN_CHANNEL = f"OVER (PARTITION BY {sql.DEVICE_KEYS} ORDER BY date_epoch)"


def presence_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of each device's outages."""
    return presence.outages(datapoints(spark, data_dir), PERIOD)


PRESENCE_OUTAGES_SQL = f"""
SELECT device_id, min(date_epoch) AS start_epoch, last(next_epoch ORDER BY date_epoch) AS end_epoch,
    coalesce(end_epoch, {AS_OF}) - start_epoch AS duration_ms, count(*) AS reports
FROM (
    SELECT *, sum((value <> 'DOWN')::INT) {_ALONG} AS outage, lead(date_epoch) {_ALONG} AS next_epoch
    FROM {_REPORTS})
WHERE value = 'DOWN' GROUP BY device_id, outage"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily uptime, downtime and availability for each device."""
    return presence.daily_availability(datapoints(spark, data_dir), PERIOD)


DAILY_AVAILABILITY_SQL = f"""
SELECT device_id, day_start, sum(held)::BIGINT AS known_ms, sum(if(value = 'UP', held, 0))::BIGINT AS up_ms,
    sum(if(value = 'DOWN', held, 0))::BIGINT AS down_ms, (known_ms - down_ms) / known_ms AS availability
FROM (
    SELECT *, least(ends, day_start + {DAY}) - greatest(date_epoch, day_start) AS held
    FROM (
        SELECT *, unnest(generate_series(date_epoch // {DAY}, ends // {DAY})) * {DAY} AS day_start
        FROM (SELECT *, lead(date_epoch, 1, {AS_OF}) {_ALONG} AS ends FROM {_REPORTS})))
GROUP BY device_id, day_start HAVING known_ms > 0"""


def presence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's state transitions, with the mean dwell time in the previous state."""
    return presence.transitions(datapoints(spark, data_dir), PERIOD)


PRESENCE_TRANSITIONS_SQL = f"""
SELECT device_id, from_state, value AS to_state, count(*) AS changes, avg(stay) AS mean_stay_ms,
    count(*) FILTER (stay < 900000) AS quick
FROM (
    SELECT *, lag(value) {_ALONG} AS from_state, date_epoch - lag(date_epoch) {_ALONG} AS stay
    FROM (SELECT * FROM {_REPORTS} QUALIFY value IS DISTINCT FROM lag(value) {_ALONG}))
WHERE from_state IS NOT NULL GROUP BY ALL"""


def peak_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's peak number of concurrent outages and when it was first reached."""
    return presence.peak_concurrent_outages(datapoints(spark, data_dir), PERIOD)


PEAK_CONCURRENT_OUTAGES_SQL = f"""
SELECT {sql.CHANNEL_KEYS}, count(DISTINCT device_id) AS devices, max(down)::BIGINT AS peak_down,
    if(peak_down > 0, first(date_epoch ORDER BY down DESC, date_epoch), NULL) AS peak_epoch
FROM (
    SELECT *, sum(step) OVER (PARTITION BY {sql.CHANNEL_KEYS} ORDER BY date_epoch) AS down
    FROM (
        SELECT *, (value = 'DOWN')::INT - lag((value = 'DOWN')::INT, 1, 0) {_IN_CHANNEL} AS step
        FROM {_CHANNEL_REPORTS}))
GROUP BY {sql.CHANNEL_KEYS}"""


def network_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which at least three devices, and at least 20% of a channel, were down at once."""
    return presence.incidents(datapoints(spark, data_dir), PERIOD)


NETWORK_INCIDENTS_SQL = f"""
WITH steps AS (
    SELECT *, (value = 'DOWN')::INT - lag((value = 'DOWN')::INT, 1, 0) {_IN_CHANNEL} AS step,
        (row_number() {_IN_CHANNEL} = 1)::INT AS joins
    FROM {_CHANNEL_REPORTS}
), levels AS (
    SELECT DISTINCT {sql.CHANNEL_KEYS}, date_epoch, sum(step) OVER so_far AS down,
        sum(step) OVER so_far >= greatest(3, sum(joins) OVER (PARTITION BY {sql.CHANNEL_KEYS}) / 5) AS large
    FROM steps WINDOW so_far AS (PARTITION BY {sql.CHANNEL_KEYS} ORDER BY date_epoch)
)
SELECT {sql.CHANNEL_KEYS}, min(date_epoch) AS start_epoch, last(next_epoch ORDER BY date_epoch) AS end_epoch,
    max(down)::BIGINT AS peak_down
FROM (
    SELECT *, sum((NOT large)::INT) OVER so_far AS incident, lead(date_epoch) OVER so_far AS next_epoch
    FROM levels WINDOW so_far AS (PARTITION BY {sql.CHANNEL_KEYS} ORDER BY date_epoch))
WHERE large GROUP BY {sql.CHANNEL_KEYS}, incident"""


def channel_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's mean time between failures (MTBF) and mean time to recovery (MTTR)."""
    return presence.reliability(datapoints(spark, data_dir), PERIOD)


CHANNEL_RELIABILITY_SQL = f"""
SELECT {sql.CHANNEL_KEYS}, count(DISTINCT device_id) AS devices,
    count(*) FILTER (value <> 'DOWN' AND next_value = 'DOWN') AS failures,
    count(*) FILTER (value = 'DOWN' AND next_value <> 'DOWN') AS recoveries,
    sum(if(value = 'DOWN', 0, held))::BIGINT AS working_ms, sum(if(value = 'DOWN', held, 0))::BIGINT AS down_ms,
    working_ms / nullif(failures, 0) AS mtbf_ms, down_ms / nullif(recoveries, 0) AS mttr_ms
FROM (
    SELECT *, lead(value) {_IN_CHANNEL} AS next_value, lead(date_epoch, 1, {AS_OF}) {_IN_CHANNEL} - date_epoch AS held
    FROM {_CHANNEL_REPORTS})
GROUP BY {sql.CHANNEL_KEYS}"""


def coverage_before_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage with coverage statistics for the preceding hour and the device's baseline average."""
    return presence.coverage_before_outages(datapoints(spark, data_dir), PERIOD)


COVERAGE_BEFORE_OUTAGE_SQL = f"""
WITH taken AS (SELECT * FROM {sql.READINGS} WHERE {sql.IN_PERIOD})
SELECT o.device_id, start_epoch, count(reading) AS readings, avg(reading) AS avg, min(reading) AS min,
    (SELECT avg(u.reading) FROM taken u WHERE u.device_id = o.device_id) AS usual_avg
FROM ({PRESENCE_OUTAGES_SQL}) o
LEFT JOIN taken r ON o.device_id = r.device_id AND date_epoch BETWEEN start_epoch - {HOUR} AND start_epoch - 1
GROUP BY o.device_id, start_epoch"""
