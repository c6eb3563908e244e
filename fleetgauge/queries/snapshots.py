"""Queries that publish the snapshot and run SQL against it."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import PRESET_HOURS
from fleetgauge.plans.snapshot import (
    DEFAULT_TABLE,
    TableStatus,
    check_liveness,
    publish_table,
    run_sql,
)
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import AS_OF, WINDOW_HOURS, table_path
from fleetgauge.sinks.folders import scratch_folder

TRAFFIC_QUESTION = """
SELECT organization_id, channel_id, datastream_id,
    count(*) AS points,
    count(DISTINCT device_id) AS devices,
    max(date_epoch) AS last_epoch,
    count(*) / sum(count(*)) OVER (PARTITION BY organization_id) AS share
FROM {snapshot}
GROUP BY organization_id, channel_id, datastream_id"""

DOWN_REPORTS_QUESTION = """
WITH devices AS (
    SELECT organization_id, channel_id, device_id,
        count(*) AS reports, count(CASE WHEN value = 'DOWN' THEN 1 END) AS down
    FROM {snapshot}
    WHERE datastream_id = 'presence' AND device_id IS NOT NULL
    GROUP BY organization_id, channel_id, device_id
)
SELECT organization_id, channel_id,
    count(*) AS devices,
    count(CASE WHEN down > 0 THEN 1 END) AS devices_ever_down,
    sum(down) / sum(reports) AS down_share,
    max(down / reports) AS worst_down_share
FROM devices
GROUP BY organization_id, channel_id"""


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trailing window as a catalog table and read it back by name."""
    return spark.table(_publish(spark, data_dir))


PUBLISH_SNAPSHOT_SQL = f"""
SELECT organization_id, channel_id, datastream_id, device_id, date_epoch, value
FROM {sql.POINTS} WHERE {sql.IN_WINDOW}"""


def snapshot_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot and query its traffic by organization, channel and stream."""
    return snapshot_adhoc_sql(spark, data_dir, TRAFFIC_QUESTION)


SNAPSHOT_TRAFFIC_SQL = TRAFFIC_QUESTION.format(snapshot=f"({PUBLISH_SNAPSHOT_SQL})")


def snapshot_adhoc_sql(
    spark: SparkSession, data_dir: str, question: str = DOWN_REPORTS_QUESTION
) -> DataFrame:
    """Publish the snapshot and run an ad hoc SQL query, replacing ``{snapshot}`` with the table name.

    The default query measures the prevalence of ``DOWN`` reports in each channel.
    """
    return run_sql(spark, question.replace("{snapshot}", _publish(spark, data_dir)))


SNAPSHOT_DOWN_REPORTS_SQL = DOWN_REPORTS_QUESTION.format(
    snapshot=f"({PUBLISH_SNAPSHOT_SQL})"
)


def snapshot_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, replace and drop a snapshot, reporting table and file state from a second session after each step."""
    table = _publish(spark, data_dir)
    reader_session = spark.newSession()
    stages = [("published", *_inspect_table(reader_session, table))]
    publish_table(
        spark, table_path(data_dir), AS_OF, PRESET_HOURS["day"], table, replace=True
    )
    stages.append(("replaced", *_inspect_table(reader_session, table)))
    run_sql(spark, f"DROP TABLE {table}")
    stages.append(("dropped", *_inspect_table(reader_session, table)))
    metrics_schema = "points long, devices long, first_epoch long, stale_files long"
    return spark.createDataFrame(
        stages, f"stage string, alive boolean, managed boolean, {metrics_schema}"
    )


_SIZE = "count(*) AS points, count(DISTINCT device_id) AS devices, min(date_epoch) AS first_epoch"
SNAPSHOT_LIFECYCLE_SQL = f"""
SELECT 'published' AS stage, true AS alive, true AS managed, {_SIZE}, 0::BIGINT AS stale_files
FROM {sql.POINTS} WHERE {sql.IN_WINDOW}
UNION ALL SELECT 'replaced', true, true, {_SIZE}, 0 FROM {sql.POINTS} WHERE {sql.IN_LAST_DAY}
UNION ALL SELECT 'dropped', false, NULL, NULL, NULL, NULL, 0"""


def _publish(spark: SparkSession, data_dir: str) -> str:
    """Publish the snapshot to a new database to avoid overwriting a shared table, and return the table name."""
    database = f"snapshots_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{path}}",
        path=scratch_folder(spark, "snapshots"),
    )
    publish_table(
        spark,
        table_path(data_dir),
        AS_OF,
        WINDOW_HOURS,
        table := f"{database}.{DEFAULT_TABLE}",
    )
    return table


def _inspect_table(spark: SparkSession, table: str) -> tuple:
    """Return whether the table exists and is managed, its statistics, and its database's orphan file count."""
    database_uri = spark.catalog.getDatabase(table.partition(".")[0]).locationUri
    file_count = len(
        spark.read.load(
            database_uri, "binaryFile", recursiveFileLookup="true"
        ).inputFiles()
    )
    if check_liveness(spark, table) is TableStatus.DROPPED:
        return False, None, None, None, None, file_count
    stats = run_sql(spark, f"SELECT {_SIZE} FROM {table}").first()
    is_managed = spark.catalog.getTable(table).tableType == "MANAGED"
    return True, is_managed, *stats, file_count - len(spark.table(table).inputFiles())
