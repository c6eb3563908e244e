"""Queries that run a streaming job until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.analytics import flatten_documents
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY, HOUR, MINUTE, filter_after
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import (
    AS_OF,
    PERIOD,
    PRESETS,
    feed,
    past_analytics,
    table_path,
)
from fleetgauge.schema import (
    BIGINT,
    BRIEF_DOCUMENT_SCHEMA,
    IDENTITY,
    LOG_LINE_SCHEMA,
    build_schema,
)
from fleetgauge.sinks.folders import scratch_folder
from fleetgauge.sinks.quarantine import log_quarantine
from fleetgauge.sources.feeds import follow_table
from fleetgauge.sources.text import read_json_export
from fleetgauge.streaming import correlation, coverage, movement, series, sessions
from fleetgauge.streaming.runner import Progress


def _allocate_job_paths(spark: SparkSession, purpose: str, *side_tables: str) -> tuple:
    """Return unused paths for a job's target and side tables, followed by its ``Progress``."""
    work_dir = scratch_folder(spark, purpose)
    return (
        *(f"{work_dir}/{name}" for name in ("target", *side_tables)),
        Progress(f"{work_dir}/checkpoint"),
    )


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logs as a stream and count each file's lines by outcome."""
    target_path, quarantine_path, progress = _allocate_job_paths(
        spark, "live-ingest", "quarantine"
    )
    lines_df = follow_table(spark, table_path(data_dir, "log_lines"), LOG_LINE_SCHEMA)
    loaded_df = movement.load_logs_live(
        lines_df, target_path, quarantine_path, progress
    ).result()
    accepted_summary_df = summarize(
        loaded_df,
        ["file_name", "datastream_id"],
        outcome="'accepted'",
        lines="count(*)",
        devices="count(DISTINCT device_id)",
        first_epoch="min(date.epoch)",
        last_epoch="max(date.epoch)",
    )
    rejected_df = with_columns(
        log_quarantine(spark, quarantine_path).read(), outcome="reason"
    )
    rejected_summary_df = summarize(
        rejected_df, ["file_name", "outcome"], lines="count(*)"
    )
    return rejected_summary_df.unionByName(
        accepted_summary_df, allowMissingColumns=True
    )


STREAM_INGEST_LOGS_SQL = f"""
SELECT file_name, 'accepted' AS outcome, count(*) AS lines, datastream_id, count(DISTINCT device_id) AS devices,
    min(date_epoch) AS first_epoch, max(date_epoch) AS last_epoch
FROM {sql.ACCEPTED_LINES} GROUP BY file_name, datastream_id
UNION ALL
SELECT file_name, reason, count(*), NULL, NULL, NULL, NULL
FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL GROUP BY file_name, reason"""


def stream_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the store to JSON Lines files partitioned by day and read them back."""
    target_path, progress = _allocate_job_paths(spark, "live-export")
    movement.export_live(feed(spark, data_dir), target_path, progress).wait()
    exported_df = read_json_export(
        spark, target_path, build_schema(BRIEF_DOCUMENT_SCHEMA, day_start=BIGINT)
    )
    return with_date_epoch(exported_df).select("point_id", "day_start", *IDENTITY)


STREAM_EXPORT_JSON_SQL = f"""
SELECT point_id, {sql.floor_epoch("stored_ms", DAY)} AS day_start, {sql.DEDUP_KEYS} FROM {sql.POINTS}"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication over the store and return the deduplicated datapoints."""
    deduplicated_df = movement.deduplicate_live(
        feed(spark, data_dir), *_allocate_job_paths(spark, "live-dedupe")
    ).result()
    return with_date_epoch(deduplicated_df).select(*IDENTITY, "point_id")


# Excludes point_id because any one of the duplicates may be retained.
DISTINCT_DATAPOINTS_SQL = f"SELECT DISTINCT {sql.DEDUP_KEYS} FROM {sql.POINTS}"


def stream_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming analytics and return the statistics or histogram for each series."""
    return flatten_documents(
        series.analyze_live(
            feed(spark, data_dir), *_allocate_job_paths(spark, "live-analytics")
        ).result()
    )


STREAM_ANALYTICS_SQL = sql.documents("datapoints")


def stream_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series, as tracked by the streaming job."""
    return series.track_last_values(
        feed(spark, data_dir), *_allocate_job_paths(spark, "last-values"), AS_OF
    ).result()


STREAM_LAST_VALUE_SQL = f"""
SELECT {sql.SERIES_KEYS}, point_id, date_epoch, value, count(*) OVER (PARTITION BY {sql.SERIES_KEYS}) AS points
FROM {sql.POINTS} WHERE datastream_id IS NOT NULL AND value IS NOT NULL AND date_epoch <= {AS_OF}
QUALIFY row_number() OVER (PARTITION BY {sql.SERIES_KEYS} ORDER BY date_epoch DESC, point_id DESC) = 1"""


def stream_sliding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's coverage over one-hour windows sliding every 15 minutes."""
    filtered_df = filter_after(feed(spark, data_dir), PRESETS["complete"])
    return coverage.monitor_windows(
        filtered_df, *_allocate_job_paths(spark, "sliding-coverage")
    ).result()


STREAM_SLIDING_COVERAGE_SQL = f"""
SELECT {sql.CHANNEL_KEYS}, window_start, count(*) AS readings, avg(reading) AS avg, min(reading) AS min,
    count(*) FILTER (reading < -100) AS weak
FROM (
    SELECT *, (date_epoch // {15 * MINUTE} - unnest([0, 1, 2, 3])) * {15 * MINUTE} AS window_start
    FROM {sql.READINGS} WHERE {sql.SINCE_START})
GROUP BY ALL"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel's hourly coverage, finalizing each window two hours after it ends."""
    filtered_df = filter_after(feed(spark, data_dir), PRESETS["complete"])
    return coverage.publish_closed_hours(
        filtered_df, *_allocate_job_paths(spark, "closed-hours", "late")
    ).result()


STREAM_CLOSED_HOURS_SQL = f"""
SELECT {sql.CHANNEL_KEYS}, hour_start, count(*) FILTER (on_time) AS readings, avg(reading) FILTER (on_time) AS avg,
    count(*) FILTER (NOT on_time) AS late
FROM (
    SELECT *, {sql.floor_epoch("date_epoch", HOUR)} AS hour_start, stored_ms < hour_start::HUGEINT + {3 * HOUR} AS on_time
    FROM {sql.READINGS} WHERE {sql.SINCE_START})
GROUP BY ALL"""


def stream_coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for readings more than three standard deviations below their series' stored mean."""
    analytics_df = past_analytics(spark, data_dir)
    return coverage.raise_alerts(
        feed(spark, data_dir), analytics_df, *_allocate_job_paths(spark, "alerts")
    ).result()


STREAM_COVERAGE_ALERTS_SQL = f"""
SELECT point_id, r.organization_id, r.channel_id, r.device_id, date_epoch, reading, stats.avg AS past_avg,
    (reading - stats.avg) / stats.stddev AS z
FROM {sql.READINGS} r JOIN {sql.LATEST_DOCUMENTS} b ON {sql.null_safe_join_condition(sql.SERIES_KEYS, "r", "b")}
WHERE isfinite(stats.avg) AND isfinite(stats.stddev) AND stats.stddev > 0 AND round(z, 6) < -3"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming sessionization and return each device's activity sessions."""
    filtered_df = filter_after(feed(spark, data_dir), PRESETS["complete"])
    return sessions.track_sessions(
        filtered_df, *_allocate_job_paths(spark, "sessions")
    ).result()


STREAM_ACTIVITY_SESSIONS_SQL = f"""
SELECT device_id, min(date_epoch) AS start_epoch, max(date_epoch) AS end_epoch, count(*) AS points
FROM (
    SELECT *, count(*) FILTER (pause > {30 * MINUTE}) OVER (PARTITION BY device_id ORDER BY date_epoch) AS number
    FROM (
        SELECT *, date_epoch - lag(date_epoch) OVER (PARTITION BY device_id ORDER BY date_epoch) AS pause
        FROM {sql.POINTS} WHERE device_id IS NOT NULL AND {sql.SINCE_START}))
GROUP BY device_id, number"""


def stream_down_after_weak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``DOWN`` reports that occur within 30 minutes after a weak reading from the same device."""
    filtered_df = PERIOD.select(feed(spark, data_dir))
    return correlation.match_down_after_weak(
        filtered_df, *_allocate_job_paths(spark, "down-after-weak")
    ).result()


STREAM_DOWN_AFTER_WEAK_SQL = f"""
WITH taken AS (SELECT * FROM {sql.POINTS} WHERE {sql.IN_PERIOD})
SELECT d.point_id, d.device_id, d.date_epoch AS down_epoch, max(w.date_epoch) AS weak_epoch
FROM taken d JOIN taken w
    ON d.device_id = w.device_id AND w.date_epoch BETWEEN d.date_epoch - {30 * MINUTE} AND d.date_epoch
WHERE d.datastream_id = 'presence' AND d.value = 'DOWN' AND w.reading < -100
GROUP BY ALL"""
