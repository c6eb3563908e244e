"""Queries on devices, their equipment and their identifiers."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import DAY, HOUR
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import AS_OF, PERIOD, datapoints
from fleetgauge.reports import devices

_IDENTIFIERS = f"""(
    SELECT * FROM {sql.POINTS} WHERE datastream_id IN ('imei', 'imsi', 'icc') AND device_id <> '' AND value <> '')"""


def device_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device with the latest value of each datastream."""
    return devices.register(datapoints(spark, data_dir), AS_OF)


_LATEST_VALUES = ", ".join(
    f"last(value ORDER BY date_epoch, point_id) FILTER (datastream_id = '{name}' AND value IS NOT NULL) AS {name}"
    for name in devices.REGISTER_STREAMS
)
DEVICE_CURRENT_STATE_SQL = f"""
SELECT device_id, last(organization_id ORDER BY date_epoch, point_id) AS organization_id,
    last(channel_id ORDER BY date_epoch, point_id) AS channel_id, max(date_epoch) AS last_epoch, {_LATEST_VALUES}
FROM {sql.POINTS} WHERE device_id IS NOT NULL AND date_epoch <= {AS_OF} GROUP BY device_id"""


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each device's modem, SIM, manufacturer and firmware."""
    return devices.inventory_history(datapoints(spark, data_dir))


_INVENTORY = sql.latest_per_timestamp(
    sql.POINTS,
    "datastream_id IN ('imei', 'imsi', 'icc', 'manufacturer', 'firmware') AND value IS NOT NULL",
    "device_id, datastream_id",
)
INVENTORY_HISTORY_SQL = f"""
SELECT device_id, datastream_id, version, value, min(date_epoch) AS valid_from,
    lead(min(date_epoch)) OVER (PARTITION BY device_id, datastream_id ORDER BY version) AS valid_to,
    count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY device_id, datastream_id ORDER BY date_epoch) AS version
    FROM (
        SELECT *, value IS DISTINCT FROM lag(value) OVER (
            PARTITION BY device_id, datastream_id ORDER BY date_epoch) AS changed
        FROM {_INVENTORY}))
GROUP BY device_id, datastream_id, version, value"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's reporting gaps longer than six hours."""
    return devices.reporting_gaps(datapoints(spark, data_dir), PERIOD)


REPORTING_GAPS_SQL = f"""
SELECT device_id, date_epoch AS start_epoch, coalesce(next_epoch, {AS_OF}) AS end_epoch,
    end_epoch - start_epoch AS gap_ms, next_epoch IS NULL AS ongoing
FROM (
    SELECT *, lead(date_epoch) OVER (PARTITION BY device_id ORDER BY date_epoch) AS next_epoch
    FROM {sql.POINTS} WHERE device_id IS NOT NULL AND {sql.IN_PERIOD})
WHERE gap_ms > {6 * HOUR}"""


def firmware_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices on each firmware version at the end of each day."""
    return devices.firmware_adoption(datapoints(spark, data_dir), PERIOD)


FIRMWARE_ADOPTION_SQL = f"""
SELECT day_start, firmware, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY day_start) AS share
FROM (
    SELECT day_start, device_id, last(value ORDER BY date_epoch, point_id) AS firmware
    FROM (
        SELECT *, unnest(generate_series(date_epoch // {DAY}, {AS_OF // DAY})) * {DAY} AS day_start
        FROM {sql.POINTS}
        WHERE datastream_id = 'firmware' AND device_id IS NOT NULL AND value IS NOT NULL AND {sql.IN_PERIOD})
    GROUP BY day_start, device_id)
GROUP BY day_start, firmware"""


def coverage_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage by the device's manufacturer and firmware as of each reading."""
    return devices.coverage_by_equipment(datapoints(spark, data_dir))


COVERAGE_BY_EQUIPMENT_SQL = f"""
SELECT m.value AS manufacturer, f.value AS firmware, count(*) AS readings, count(DISTINCT r.device_id) AS devices,
    avg(r.reading) AS avg, avg((r.reading < -100)::INT) AS weak_share
FROM (SELECT * FROM {sql.READINGS} WHERE {sql.HAS_DEVICE_AND_EPOCH}) r
ASOF LEFT JOIN {sql.latest_per_timestamp(sql.POINTS, "datastream_id = 'manufacturer' AND value IS NOT NULL")} m
    ON r.device_id = m.device_id AND r.date_epoch >= m.date_epoch
ASOF LEFT JOIN {sql.latest_per_timestamp(sql.POINTS, "datastream_id = 'firmware' AND value IS NOT NULL")} f
    ON r.device_id = f.device_id AND r.date_epoch >= f.date_epoch
GROUP BY ALL"""


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identifiers reported by multiple devices, whether cloned or reassigned."""
    return devices.shared_identifiers(datapoints(spark, data_dir), PERIOD)


SHARED_IDENTIFIERS_SQL = f"""
WITH spans AS (
    SELECT datastream_id, value, device_id, min(date_epoch) AS since, max(date_epoch) AS till
    FROM {_IDENTIFIERS} WHERE {sql.IN_PERIOD} GROUP BY ALL
)
SELECT datastream_id, value, count(DISTINCT device_id) AS devices, count(*) AS points,
    EXISTS (
        SELECT 1 FROM spans a JOIN spans b USING (datastream_id, value)
        WHERE a.datastream_id = i.datastream_id AND a.value = i.value
            AND a.device_id < b.device_id AND a.since <= b.till AND b.since <= a.till
    ) AS overlapping,
    last(device_id ORDER BY date_epoch, point_id) AS last_device
FROM {_IDENTIFIERS} i WHERE {sql.IN_PERIOD} GROUP BY datastream_id, value HAVING devices > 1"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into connected components linked by shared identifiers."""
    return devices.identity_clusters(datapoints(spark, data_dir))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT datastream_id, value, device_id FROM {_IDENTIFIERS} WHERE trim(value, '0') <> ''
), reachable(device_id, other) AS (
    SELECT device_id, device_id FROM holders
    UNION
    SELECT r.device_id, b.device_id
    FROM reachable r JOIN holders a ON r.other = a.device_id JOIN holders b USING (datastream_id, value)
)
SELECT device_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY device_id"""


def channel_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's channel changes during the period."""
    return devices.channel_moves(datapoints(spark, data_dir), PERIOD)


CHANNEL_MOVES_SQL = f"""
SELECT device_id, lag(date_epoch) OVER along AS left_epoch, date_epoch AS arrived_epoch,
    lag(organization_id) OVER along AS from_organization_id, lag(channel_id) OVER along AS from_channel_id,
    organization_id AS to_organization_id, channel_id AS to_channel_id
FROM {sql.latest_per_timestamp(sql.POINTS, f"{sql.IN_PERIOD} AND '' NOT IN ({sql.DEVICE_KEYS})")}
WINDOW along AS (PARTITION BY device_id ORDER BY date_epoch)
QUALIFY from_organization_id <> to_organization_id OR from_channel_id <> to_channel_id"""


def sim_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SIM swaps during the period, with the next device to report each old SIM."""
    return devices.sim_swaps(datapoints(spark, data_dir), PERIOD)


_CARDS = sql.latest_per_timestamp(
    _IDENTIFIERS,
    f"datastream_id = 'icc' AND trim(value, '0') <> '' AND {sql.IN_PERIOD}",
)
SIM_SWAPS_SQL = f"""
WITH swaps AS (
    SELECT device_id, value AS old_icc, lead(value) OVER along AS new_icc,
        date_epoch AS last_epoch, lead(date_epoch) OVER along AS swapped_epoch
    FROM {_CARDS} WINDOW along AS (PARTITION BY device_id ORDER BY date_epoch) QUALIFY new_icc <> old_icc
)
SELECT swaps.*, first(later.device_id ORDER BY later.date_epoch, later.device_id) AS next_device_id,
    min(later.date_epoch) AS next_epoch
FROM swaps LEFT JOIN {_CARDS} later ON later.value = old_icc AND later.date_epoch > last_epoch GROUP BY ALL"""


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's shortfall against its median daily report count for each full day of the period."""
    return devices.delivery_completeness(datapoints(spark, data_dir), PERIOD)


DELIVERY_COMPLETENESS_SQL = f"""
WITH days AS (
    SELECT day * {DAY} AS day_start FROM range({PERIOD.first // DAY}, {PERIOD.last // DAY + 1}) numbers(day)
    WHERE day_start >= {PERIOD.first} AND day_start + {DAY - 1} <= {PERIOD.last}
), daily AS (
    SELECT device_id, day_start, count(DISTINCT (datastream_id, date_epoch)) AS n
    FROM {sql.POINTS} JOIN days ON date_epoch BETWEEN day_start AND day_start + {DAY - 1}
    WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT device_id, day_start, coalesce(n, 0) AS reports, usual, greatest(1 - reports / usual, 0) AS missing_share
FROM (SELECT device_id, min(day_start) AS since, median(n) AS usual FROM daily GROUP BY ALL)
JOIN days ON day_start >= since LEFT JOIN daily USING (device_id, day_start)"""
