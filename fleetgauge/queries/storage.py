"""Queries that partition the store by day, migrate it to other formats, and offboard an organization."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.json_lines import decode_lines
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.periods import DAY
from fleetgauge.plans.copies import clone_store, migrate_table
from fleetgauge.plans.offboard import offboard
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import (
    FIRST_RUN_AT,
    PRESETS,
    datapoints,
    export_lines,
    table_path,
)
from fleetgauge.schema import SERIES_KEYS
from fleetgauge.session import run_concurrently
from fleetgauge.sinks.folders import scratch_folder
from fleetgauge.sinks.formats import JSON, ORC
from fleetgauge.sources.store import read_store

DEPARTING_ORGANIZATION = "velmora_water"
# Window name -> exclusive (lower, upper) time bounds.
WINDOWS = {
    "all": (None, None),
    "trailing_day": (PRESETS["day"], None),
    "past_day": (FIRST_RUN_AT - DAY - 1, FIRST_RUN_AT),
}


def store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store in two batches and count datapoints per day and stream for three time windows."""
    store_path = scratch_folder(spark, "store")
    for batch_filter in (f"stored_ms < {FIRST_RUN_AT}", f"stored_ms >= {FIRST_RUN_AT}"):
        clone_store(spark, datapoints(spark, data_dir).filter(batch_filter), store_path)
    window_dfs = [
        with_columns(read_store(spark, store_path, *bounds), window_name=F.lit(name))
        for name, bounds in WINDOWS.items()
    ]
    return summarize(
        with_columns(
            reduce(DataFrame.union, window_dfs),
            day_start=floor_to_interval("date.epoch", DAY),
        ),
        ["window_name", "day_start", "datastream_id"],
        points="count(*)",
        devices="count(DISTINCT device_id)",
        first_epoch="min(date.epoch)",
        last_epoch="max(date.epoch)",
    )


STORE_BY_DAY_SQL = f"""
SELECT window_name, {sql.floor_epoch("date_epoch", DAY)} AS day_start, datastream_id, count(*) AS points,
    count(DISTINCT device_id) AS devices, min(date_epoch) AS first_epoch, max(date_epoch) AS last_epoch
FROM (
    SELECT 'all' AS window_name, * FROM {sql.POINTS}
    UNION ALL SELECT 'trailing_day', * FROM {sql.POINTS} WHERE {sql.IN_LAST_DAY}
    UNION ALL SELECT 'past_day', * FROM {sql.POINTS}
    WHERE date_epoch BETWEEN {FIRST_RUN_AT - DAY} AND {FIRST_RUN_AT - 1})
GROUP BY ALL"""


def migrate_store_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store and the analytics to ORC, then to JSON Lines, and read back every row."""
    work_dir = scratch_folder(spark, "formats")

    def migrate_and_read(table_name: str, key_column: str, *columns: str) -> DataFrame:
        source_path = table_path(data_dir, table_name)
        is_analytics = key_column == "analytic_id"
        migrate_table(
            spark,
            source_path,
            f"{work_dir}/{table_name}-orc",
            ORC,
            analytics=is_analytics,
        )
        migrated_df = migrate_table(
            spark,
            f"{work_dir}/{table_name}-orc",
            f"{work_dir}/{table_name}-json",
            JSON,
            analytics=is_analytics,
        )
        return migrated_df.select(
            F.lit(table_name).alias("table_name"),
            F.col(key_column).alias("row_id"),
            *SERIES_KEYS,
            *columns,
        )

    datapoints_df, analytics_df = run_concurrently(
        spark,
        lambda: migrate_and_read(
            "datapoints",
            "point_id",
            "feed_id",
            "date",
            "from_date",
            "value",
            "stored_ms",
        ),
        lambda: migrate_and_read(
            "past_analytics", "analytic_id", "period_end_ms", "stats.*", "accumulators"
        ),
    )
    return datapoints_df.unionByName(analytics_df, allowMissingColumns=True)


MIGRATE_STORE_FORMAT_SQL = f"""
SELECT 'datapoints' AS table_name, point_id AS row_id, {sql.SERIES_KEYS}, feed_id, date, from_date, value, stored_ms
FROM datapoints
UNION ALL BY NAME
SELECT 'past_analytics' AS table_name, analytic_id AS row_id, {sql.SERIES_KEYS}, period_end_ms, stats.*, accumulators
FROM past_analytics"""


def offboard_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offboard one organization from all three tables, then read back and count handed-over and retained records."""
    work_dir = scratch_folder(spark, "offboarding")
    store_path = table_path(data_dir)
    analytics_table = "past_analytics"
    inputs = (
        store_path,
        table_path(data_dir, analytics_table),
        export_lines(spark, data_dir),
    )
    splits = offboard(
        spark,
        DEPARTING_ORGANIZATION,
        *inputs,
        f"{work_dir}/handover",
        f"{work_dir}/successor",
    )
    labeled_dfs = [
        df.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{side}' AS side",
            "organization_id",
            "datastream_id",
            "device_id",
        )
        for side, tables in vars(splits).items()
        for table_name, df in {
            "datapoints": tables["datapoints"],
            analytics_table: tables["analytics"],
            "export_lines": decode_lines(tables["export_lines"]),
        }.items()
    ]
    return summarize(
        reduce(DataFrame.union, labeled_dfs),
        ["table_name", "side", "organization_id", "datastream_id"],
        records="count(*)",
        devices="count(DISTINCT device_id)",
    )


OFFBOARD_ORGANIZATION_SQL = f"""
WITH theirs AS (
    SELECT device_id FROM datapoints WHERE organization_id = '{DEPARTING_ORGANIZATION}' AND device_id <> ''),
records AS (
    SELECT 'datapoints' AS table_name, {sql.SERIES_KEYS}, false AS mentioned FROM datapoints
    UNION ALL SELECT 'past_analytics', {sql.SERIES_KEYS}, false FROM past_analytics
    UNION ALL SELECT 'export_lines', {sql.SERIES_KEYS}, document IS NULL AND contains(line, '{DEPARTING_ORGANIZATION}')
    FROM {sql.DECODED_LINES}
), judged AS (
    SELECT *, mentioned OR coalesce(organization_id = '{DEPARTING_ORGANIZATION}', device_id IN (FROM theirs)) AS leaves
    FROM records)
SELECT table_name, if(leaves, 'handed_over', 'kept') AS side, organization_id, datastream_id,
    count(*) AS records, count(DISTINCT device_id) AS devices
FROM judged GROUP BY ALL"""
