"""Queries on device movement and coverage by location."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import DAY, HOUR
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import PERIOD, datapoints
from fleetgauge.reports import geography


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance travelled by each device on each day of the period."""
    return geography.daily_distance(PERIOD.select(datapoints(spark, data_dir)))


_LEGS = f"""(
    SELECT *, lag(date_epoch) OVER track AS from_epoch, 2 * 6371 * asin(least(1, sqrt(coalesce(
        sin(radians(lat - lag(lat) OVER track) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lag(lat) OVER track)) * sin(radians(lon - lag(lon) OVER track) / 2) ** 2,
        0)))) AS leg
    FROM {sql.latest_per_timestamp(sql.POSITIONS, sql.IN_PERIOD)}
    WINDOW track AS (PARTITION BY device_id ORDER BY date_epoch))"""
DAILY_DISTANCE_SQL = f"""
SELECT device_id, {sql.floor_epoch("date_epoch", DAY)} AS day_start, count(*) AS positions,
    sum(leg) AS km, max(leg) AS longest_km
FROM {_LEGS} GROUP BY ALL"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position changes in the period that exceed both 1 km and 300 km/h."""
    return geography.position_jumps(PERIOD.select(datapoints(spark, data_dir)))


POSITION_JUMPS_SQL = f"""
SELECT device_id, from_epoch, date_epoch AS to_epoch, leg AS km, leg / ((date_epoch - from_epoch) / {HOUR}) AS kmh
FROM {_LEGS} WHERE km > 1 AND kmh > 300"""


def _haversine_km_sql(one: str, other: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({one}.lat - {other}.lat) / 2) ** 2
        + cos(radians({one}.lat)) * cos(radians({other}.lat)) * sin(radians({one}.lon - {other}.lon) / 2) ** 2)))"""


def device_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's stops (at least 30 minutes within 200 m) and the trips between them."""
    return geography.stops(PERIOD.select(datapoints(spark, data_dir)))


DEVICE_STOPS_SQL = f"""
WITH RECURSIVE track AS MATERIALIZED (
    SELECT device_id, date_epoch, lat, lon, row_number() OVER along AS step, sum(leg) OVER along AS odometer
    FROM {_LEGS} WINDOW along AS (PARTITION BY device_id ORDER BY date_epoch)
), walk AS (
    SELECT *, struct_pack(date_epoch, lat, lon) AS anchor FROM track WHERE step = 1
    UNION ALL
    SELECT t.*, if({_haversine_km_sql("t", "w.anchor")} <= 0.2, w.anchor, struct_pack(t.date_epoch, t.lat, t.lon))
    FROM walk w JOIN track t ON t.device_id = w.device_id AND t.step = w.step + 1
)
SELECT device_id, min(date_epoch) AS start_epoch, max(date_epoch) AS end_epoch,
    min(anchor.lat) AS latitude, min(anchor.lon) AS longitude, count(*) AS positions,
    min(date_epoch) - lag(max(date_epoch)) OVER logbook AS trip_ms,
    min(odometer) - lag(max(odometer)) OVER logbook AS trip_km
FROM walk GROUP BY device_id, anchor HAVING max(date_epoch) - min(date_epoch) >= {HOUR // 2}
WINDOW logbook AS (PARTITION BY device_id ORDER BY min(date_epoch))"""


def coverage_vs_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's coverage in the period with that of its five nearest neighbours."""
    return geography.neighbour_comparison(PERIOD.select(datapoints(spark, data_dir)))


COVERAGE_VS_NEIGHBOURS_SQL = f"""
WITH sites AS (
    FROM (SELECT device_id, median(lat) AS lat, median(lon) AS lon
        FROM {sql.POSITIONS} WHERE {sql.IN_PERIOD} GROUP BY 1)
    JOIN (SELECT device_id, avg(reading) AS avg FROM {sql.READINGS} WHERE {sql.IN_PERIOD} GROUP BY 1) USING (device_id)
), closest AS (
    SELECT a.device_id, b.device_id AS other, b.avg AS other_avg,
        round(1000 * {_haversine_km_sql("a", "b")})::BIGINT AS metres
    FROM sites a JOIN sites b ON a.device_id <> b.device_id
    QUALIFY row_number() OVER (PARTITION BY a.device_id ORDER BY metres, other) <= 5
)
SELECT device_id, lat AS latitude, lon AS longitude, avg,
    coalesce(list(other ORDER BY metres, other) FILTER (other IS NOT NULL), []) AS neighbours,
    max(metres) AS reach_m, avg(other_avg) AS neighbour_avg, avg - neighbour_avg AS shift
FROM sites LEFT JOIN closest USING (device_id) GROUP BY device_id, lat, lon, avg"""


def coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage on a grid of 64 cells per degree."""
    return geography.coverage_map(datapoints(spark, data_dir))


COVERAGE_MAP_SQL = f"""
SELECT floor(64 * lat)::INT AS cell_lat, floor(64 * lon)::INT AS cell_lon, count(*) AS readings,
    count(DISTINCT r.device_id) AS devices, avg(r.reading) AS avg, min(r.reading) AS min
FROM (SELECT * FROM {sql.READINGS} WHERE {sql.HAS_DEVICE_AND_EPOCH}) r
ASOF JOIN {sql.latest_per_timestamp(sql.POSITIONS, "true")} p
    ON r.device_id = p.device_id AND r.date_epoch >= p.date_epoch
GROUP BY ALL"""


def weak_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with weak coverage into zones."""
    return geography.weak_zones(coverage_map(spark, data_dir))


WEAK_COVERAGE_ZONES_SQL = f"""
WITH RECURSIVE poor AS (
    SELECT [cell_lat, cell_lon] AS cell FROM ({COVERAGE_MAP_SQL}) WHERE round(avg, 6) < -90
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM poor a JOIN poor b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reachable(cell, other) AS (
    SELECT cell, cell FROM poor
    UNION
    SELECT r.cell, t.neighbour FROM reachable r JOIN touching t ON r.other = t.cell
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, min(other)[1] AS zone_lat, min(other)[2] AS zone_lon,
    count(*) AS zone_cells
FROM reachable GROUP BY cell"""
