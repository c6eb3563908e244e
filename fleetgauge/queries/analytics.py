"""Queries for the append-only, keyed and daily variants of the per-series analytics."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.analytics import flatten_documents
from fleetgauge.periods import DAY
from fleetgauge.plans.analyze import analyze_datapoints, analyze_json_lines
from fleetgauge.plans.daily import refresh_daily
from fleetgauge.plans.keyed import insert_keyed, keyed_table, upsert_keyed
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import (
    AS_OF,
    FIRST_RUN_AT,
    PRESETS,
    WINDOW_LOWER_BOUND,
    WINDOW_HOURS,
    datapoints,
    export_lines,
    table_path,
    window,
)
from fleetgauge.reports import streams
from fleetgauge.sinks.folders import scratch_folder


def analyze_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write analytics for the trailing window to a new target, and return the flattened documents."""
    target = scratch_folder(spark, "analytics")
    return flatten_documents(
        analyze_datapoints(spark, table_path(data_dir), target, AS_OF, WINDOW_HOURS)
    )


ANALYZE_STORE_SQL = sql.documents(f"{sql.POINTS} WHERE {sql.IN_WINDOW}")


def analyze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write analytics for the exported lines to a new target, and return the flattened documents."""
    work_dir = scratch_folder(spark, "export-analytics")
    lines = export_lines(spark, data_dir)
    return flatten_documents(
        analyze_json_lines(
            spark, lines, f"{work_dir}/analytics", f"{work_dir}/corrupt", AS_OF
        ).documents
    )


ANALYZE_EXPORT_SQL = sql.documents(sql.DECODED_LINES)


def keyed_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert keyed documents for the full period into a new target, and return them."""
    target = scratch_folder(spark, "keyed")
    insert_keyed(spark, table_path(data_dir), target, PRESETS["complete"])
    return (
        keyed_table(spark, target)
        .read()
        .select("_id.*", "count", "avg", "max", "min", "accumulators")
    )


KEYED_ANALYTICS_SQL = f"""
SELECT * EXCLUDE (stddev)
FROM ({sql.documents(f"{sql.POINTS} WHERE {sql.SINCE_START} AND {sql.IS_KNOWN_STREAM}", count="count(*)")})"""


def keyed_insert_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert keyed documents for the last day, then for the full period, and return the stored statistics."""
    target = scratch_folder(spark, "keyed-rerun")
    for preset in ("day", "complete"):
        insert_keyed(spark, table_path(data_dir), target, PRESETS[preset])
    return _select_keyed_stats(keyed_table(spark, target).read())


def keyed_analytics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write keyed documents as of the previous day, upsert the last day's, and return the stored statistics."""
    target = scratch_folder(spark, "keyed-upsert")
    store = datapoints(spark, data_dir)
    upsert_keyed(
        spark,
        store.filter(f"stored_ms <= {PRESETS['day']}"),
        target,
        1,
        PRESETS["complete"],
    )
    return _select_keyed_stats(upsert_keyed(spark, store, target, 2, PRESETS["day"]))


def _select_keyed_stats(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "_id.*",
        "run",
        "coalesce(count, aggregate(accumulators.count, 0L, (total, n) -> total + n)) AS points",
        "avg",
        "bigint(array_size(accumulators)) AS distinct_values",
    )


def _two_runs_sql(first: str, second: str, run_agg_func: str) -> str:
    runs_sql = " UNION ALL ".join(
        f"""SELECT {sql.SERIES_KEYS}, {run} AS run, count(*) AS points, avg(reading) AS avg, {sql.DISTINCT_VALUES}
        FROM {sql.POINTS} WHERE {sql.IS_KNOWN_STREAM} AND {predicate} GROUP BY {sql.SERIES_KEYS}"""
        for run, predicate in ((1, first), (2, second))
    )
    return f"SELECT * FROM ({runs_sql}) QUALIFY run = {run_agg_func}(run) OVER (PARTITION BY {sql.SERIES_KEYS})"


KEYED_INSERT_RERUN_SQL = _two_runs_sql(sql.IN_LAST_DAY, sql.SINCE_START, "min")
KEYED_ANALYTICS_UPSERT_SQL = _two_runs_sql(
    f"{sql.SINCE_START} AND stored_ms <= {PRESETS['day']}", sql.IN_LAST_DAY, "max"
)


def daily_analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily aggregates in two incremental runs, and return them."""
    source = table_path(data_dir)
    target = scratch_folder(spark, "daily")
    refresh_daily(spark, source, target, stored_before=FIRST_RUN_AT)
    return refresh_daily(spark, source, target)


DAILY_ANALYTICS_REFRESH_SQL = f"""
SELECT {sql.SERIES_KEYS}, {sql.floor_epoch("date_epoch", DAY)} AS day_start, {sql.SUMMARY_AGGREGATES},
    if(max(stored_ms) < {FIRST_RUN_AT}, 1, 2) AS last_run
FROM {sql.POINTS} WHERE datastream_id IS NOT NULL AND date_epoch IS NOT NULL
GROUP BY {sql.SERIES_KEYS}, day_start"""


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streams in the store with their analytics classification and data volume."""
    return streams.catalog(datapoints(spark, data_dir), WINDOW_LOWER_BOUND)


STREAM_CATALOG_SQL = f"""
SELECT datastream_id, if({sql.IS_COVERAGE}, 'continuous', 'discrete') AS kind, {sql.IS_KNOWN_STREAM} AS known,
    count(*) AS points, count(*) FILTER ({sql.IN_WINDOW}) AS window_points, count(DISTINCT device_id) AS devices,
    min(date_epoch) AS first_epoch, max(date_epoch) AS last_epoch
FROM {sql.POINTS} WHERE datastream_id IS NOT NULL GROUP BY datastream_id"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value per discrete series in the trailing window."""
    return streams.value_counts(window(spark, data_dir))


VALUE_COUNTS_SQL = f"""
SELECT {sql.SERIES_KEYS}, value, count(*) AS count
FROM {sql.POINTS} WHERE {sql.IN_WINDOW} AND NOT {sql.IS_COVERAGE} GROUP BY ALL"""


def dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode and entropy of each discrete series in the trailing window."""
    return streams.dominant_values(window(spark, data_dir))


DOMINANT_VALUES_SQL = f"""
SELECT {sql.SERIES_KEYS}, sum(count)::BIGINT AS points, count(*) AS distinct_values,
    first(value ORDER BY count DESC, value) AS top_value, max(p) AS top_share, abs(sum(p * log2(p))) AS entropy
FROM (
    SELECT *, count / sum(count) OVER (PARTITION BY {sql.SERIES_KEYS}) AS p
    FROM ({VALUE_COUNTS_SQL}) WHERE value IS NOT NULL)
GROUP BY {sql.SERIES_KEYS}"""


def preset_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-series statistics for the full period and its last day, hour and 15 minutes."""
    return streams.window_stats(datapoints(spark, data_dir), PRESETS)


PRESET_WINDOW_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{preset}' AS preset, {sql.SERIES_KEYS}, {sql.SUMMARY_AGGREGATES}
    FROM {sql.POINTS} WHERE {sql.IS_KNOWN_STREAM} AND date_epoch > {lower_bound} GROUP BY {sql.SERIES_KEYS}"""
    for preset, lower_bound in PRESETS.items()
)


def compare_analytics_flavours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-series datapoint counts between the main and keyed analytics."""
    return streams.compare_flavours(
        datapoints(spark, data_dir), WINDOW_LOWER_BOUND, PRESETS["complete"]
    )


COMPARE_ANALYTICS_FLAVOURS_SQL = f"""
SELECT {sql.SERIES_KEYS}, max(main) AS main_count, max(keyed) AS keyed_count,
    CASE WHEN keyed_count IS NULL THEN 'only_main' WHEN main_count IS NULL THEN 'only_keyed'
        WHEN main_count = keyed_count THEN 'same' ELSE 'differs' END AS status
FROM (
    SELECT {sql.SERIES_KEYS}, if({sql.IS_COVERAGE}, count(value), count(*)) AS main, NULL AS keyed
    FROM {sql.POINTS} WHERE {sql.IN_WINDOW} AND datastream_id IS NOT NULL GROUP BY {sql.SERIES_KEYS}
    UNION ALL
    SELECT {sql.SERIES_KEYS}, NULL, count(*)
    FROM {sql.POINTS} WHERE {sql.SINCE_START} AND {sql.IS_KNOWN_STREAM} GROUP BY {sql.SERIES_KEYS})
GROUP BY {sql.SERIES_KEYS}"""
