"""Queries that copy, clean, archive and audit the store."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, HOUR, trailing_bound
from fleetgauge.plans import copies
from fleetgauge.plans.archive import apply_retention, read_archive
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import (
    AS_OF,
    PERIOD,
    WINDOW_LOWER_BOUND,
    WINDOW_HOURS,
    datapoints,
    table_path,
)
from fleetgauge.reports import audit
from fleetgauge.schema import IDENTITY
from fleetgauge.sinks.folders import scratch_folder

RETENTION_HOURS = 168


def clone_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the trailing window into a new store twice to exercise idempotency, and return that store."""
    source_path = table_path(data_dir)
    target_path = scratch_folder(spark, "clone")
    copies.clone_store(spark, source_path, target_path, AS_OF, WINDOW_HOURS)
    return copies.clone_store(spark, source_path, target_path, AS_OF, WINDOW_HOURS)


CLONE_WINDOW_SQL = f"SELECT * FROM datapoints WHERE date.epoch > {WINDOW_LOWER_BOUND}"


def dedupe_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the store and return its datapoints."""
    deduplicated_df = copies.write_deduplicated(
        spark, table_path(data_dir), scratch_folder(spark, "deduplicated")
    )
    return with_date_epoch(deduplicated_df).select(
        "point_id", *IDENTITY, "stored_ms", "copies"
    )


DEDUPE_STORE_SQL = f"""
SELECT point_id, {sql.DEDUP_KEYS}, stored_ms, count(*) OVER (PARTITION BY {sql.DEDUP_KEYS}) AS copies
FROM {sql.POINTS}
QUALIFY row_number() OVER (PARTITION BY {sql.DEDUP_KEYS} ORDER BY stored_ms, point_id) = 1"""


def fill_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill calendar fields in a copy of the store and return each datapoint's date fields."""
    backfilled_df = copies.write_with_calendar(
        spark, table_path(data_dir), scratch_folder(spark, "calendar")
    )
    return backfilled_df.select("point_id", "date.*").withColumnRenamed(
        "epoch", "date_epoch"
    )


FILL_CALENDAR_FIELDS_SQL = f"""
SELECT point_id, date_epoch, year(t)::DOUBLE AS year, month(t)::DOUBLE AS month, day(t)::DOUBLE AS day,
    isodow(t)::DOUBLE AS weekday, dayofyear(t)::DOUBLE AS yearday, weekofyear(t)::DOUBLE AS yearweek,
    ceil((day(t) + isodow(date_trunc('month', t)) - 1) / 7) AS monthweek, (0 * year(t))::DOUBLE AS dstoffset,
    hour(t)::DOUBLE AS hour, minute(t)::DOUBLE AS minute, second(t)::DOUBLE AS second
FROM (
    SELECT *, epoch_ms(CASE WHEN date_epoch BETWEEN epoch_ms(TIMESTAMP '1900-01-01')
        AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999') THEN date_epoch END) AS t
    FROM {sql.POINTS})"""


def archive_old_datapoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-week retention to a copy of the store and count live and archived rows per stream and day."""
    work_dir = scratch_folder(spark, "retention")
    store_path = f"{work_dir}/store"
    archive_path = f"{work_dir}/archive"
    copies.clone_store(spark, table_path(data_dir), store_path)
    live_df = apply_retention(spark, store_path, archive_path, AS_OF, RETENTION_HOURS)
    tiers_df = with_columns(
        live_df, day_start=floor_to_interval("date.epoch", DAY), tier="'live'"
    ).unionByName(with_columns(read_archive(spark, archive_path), tier="'archive'"))
    return summarize(
        tiers_df,
        ["tier", "datastream_id", "day_start"],
        points="count(*)",
        min_point_id="min(point_id)",
        max_point_id="max(point_id)",
    )


ARCHIVE_OLD_DATAPOINTS_SQL = f"""
SELECT if(date_epoch <= {trailing_bound(AS_OF, RETENTION_HOURS)}, 'archive', 'live') AS tier, datastream_id,
    {sql.floor_epoch("date_epoch", DAY)} AS day_start,
    count(*) AS points, min(point_id) AS min_point_id, max(point_id) AS max_point_id
FROM {sql.POINTS} GROUP BY ALL"""


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's data quality issues by type and stream."""
    return audit.quality_report(datapoints(spark, data_dir), PERIOD)


STORE_QUALITY_REPORT_SQL = f"""
SELECT datastream_id, count(*) AS points,
    count(*) FILTER ((organization_id <> '' AND channel_id <> '' AND device_id <> '') IS NOT TRUE) AS missing_key,
    count(*) - count(date_epoch) AS missing_epoch,
    count(*) FILTER (NOT {sql.IN_PERIOD}) AS outside_period,
    count(*) FILTER (value IS NULL OR value = '') AS missing_value,
    count(*) FILTER ({sql.IS_COVERAGE} AND value <> '' AND reading IS NULL) AS not_numeric,
    count(*) - count(DISTINCT row({sql.DEDUP_KEYS})) AS repeats
FROM {sql.POINTS} GROUP BY datastream_id"""


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which a series has conflicting values."""
    return audit.conflicts(datapoints(spark, data_dir))


CONFLICTING_VALUES_SQL = f"""
SELECT {sql.SERIES_KEYS}, date_epoch, count(*) AS points, list_sort(list(DISTINCT value)) AS seen_values,
    last(value ORDER BY stored_ms, point_id) AS last_value
FROM {sql.POINTS} WHERE date_epoch IS NOT NULL AND value IS NOT NULL
GROUP BY ALL HAVING min(value) < max(value)"""


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion lag statistics and counts of late and out-of-order datapoints per channel."""
    return audit.arrival_lag(datapoints(spark, data_dir), PERIOD)


ARRIVAL_LAG_SQL = f"""
SELECT {sql.CHANNEL_KEYS}, count(*) AS points,
    list_sort(list(lag))[(count(*) + 1) // 2] AS median_ms,
    list_sort(list(lag))[(99 * count(*) + 99) // 100] AS p99_ms,
    max(lag) AS max_ms, count(*) FILTER (lag > 3600000) AS late,
    count(*) FILTER (reached > date_epoch) AS out_of_order
FROM (
    SELECT *, stored_ms - date_epoch AS lag, max(date_epoch) OVER (
        PARTITION BY {sql.SERIES_KEYS} ORDER BY stored_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM {sql.POINTS} WHERE {sql.IN_PERIOD})
GROUP BY {sql.CHANNEL_KEYS}"""


def repair_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct invalid timestamps in a copy of the store and return each datapoint's original and corrected epoch."""
    repaired_df = copies.write_with_repaired_clocks(
        spark, table_path(data_dir), scratch_folder(spark, "repaired")
    )
    return with_date_epoch(repaired_df).select(
        "point_id",
        "device_id",
        "stored_ms",
        "clock_fault",
        "device_epoch",
        "date_epoch",
    )


REPAIR_CLOCKS_SQL = f"""
SELECT point_id, device_id, stored_ms, clock_fault, date.epoch AS device_epoch,
    CASE WHEN clock_fault IS NULL THEN sent WHEN clock_fault = 'seconds' THEN sent * 1000 ELSE stored_ms END::BIGINT
        AS date_epoch
FROM (
    SELECT *, date.epoch::HUGEINT AS sent, CASE
        WHEN sent IS NULL THEN 'missing'
        WHEN stored_ms BETWEEN sent - {HOUR} AND sent + {30 * DAY} THEN NULL
        WHEN stored_ms BETWEEN sent * 1000 - {HOUR} AND sent * 1000 + {30 * DAY} THEN 'seconds'
        WHEN sent > stored_ms THEN 'ahead'
        WHEN abs(sent) <= {365 * DAY} THEN 'reset'
        ELSE 'behind' END AS clock_fault
    FROM datapoints)"""


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datapoints with timestamp errors by device and error type."""
    return audit.clock_faults(datapoints(spark, data_dir))


CLOCK_FAULTS_SQL = f"""
SELECT device_id, clock_fault AS fault, count(*) AS points,
    min(stored_ms) AS first_stored_ms, max(stored_ms) AS last_stored_ms
FROM ({REPAIR_CLOCKS_SQL}) WHERE clock_fault IS NOT NULL GROUP BY ALL"""
