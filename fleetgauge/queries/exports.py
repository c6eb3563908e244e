"""Queries that write exports and read, validate and restore existing ones."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.json_lines import decode_lines, profile_fields
from fleetgauge.periods import DAY, Period
from fleetgauge.plans.copies import clone_store
from fleetgauge.plans.export import PAIRS, export_analytics, export_store
from fleetgauge.plans.restore import restore_store
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import (
    AS_OF,
    WINDOW_HOURS,
    datapoints,
    export_lines,
    table_path,
)
from fleetgauge.reports.audit import reconcile
from fleetgauge.schema import (
    ANALYTIC_SCHEMA,
    BRIEF_DOCUMENT_SCHEMA,
    IDENTITY,
    SERIES_KEYS,
)
from fleetgauge.sinks.folders import scratch_folder
from fleetgauge.sources.store import read_store
from fleetgauge.sources.text import read_json_export, read_pair_export

# The day covered by the existing export: 27 January 2011, UTC.
EXPORTED_DAY = Period(1296086400000, 1296086400000 + DAY - 1)


def export_window_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trailing window as JSON Lines and read it back."""
    target_path = scratch_folder(spark, "export")
    export_store(spark, table_path(data_dir), target_path, AS_OF, WINDOW_HOURS)
    return read_json_export(spark, target_path, BRIEF_DOCUMENT_SCHEMA).selectExpr(
        "point_id",
        "feed_id",
        *SERIES_KEYS,
        "date.epoch AS date_epoch",
        "from_date.epoch AS from_epoch",
        "value",
    )


EXPORT_WINDOW_JSON_SQL = f"""
SELECT point_id, feed_id, {sql.SERIES_KEYS}, date_epoch, from_date.epoch AS from_epoch, value
FROM {sql.POINTS} WHERE {sql.IN_WINDOW}"""


def export_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entire store as ``(key,document)`` lines and read them back."""
    target_path = scratch_folder(spark, "pairs")
    export_store(spark, table_path(data_dir), target_path, mode=PAIRS)
    return with_date_epoch(
        read_pair_export(spark, target_path, BRIEF_DOCUMENT_SCHEMA)
    ).select("point_id", *IDENTITY, "line")


# Excludes the raw line because its whitespace and escaping are unspecified.
PAIR_CONTENTS_SQL = f"SELECT point_id, {sql.DEDUP_KEYS} FROM {sql.POINTS}"


def export_analytics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored analytics documents as JSON Lines and read them back."""
    source_path = table_path(data_dir, "past_analytics")
    target_path = scratch_folder(spark, "documents")
    return export_analytics(spark, source_path, target_path).toDF(
        *ANALYTIC_SCHEMA.names
    )


_FINITE_FIGURES = ", ".join(
    f"{name} := if(isfinite(stats.{name}), stats.{name}, NULL)"
    for name in ("avg", "stddev", "max", "min")
)
EXPORT_ANALYTICS_JSON_SQL = f"""
SELECT analytic_id, period_end_ms, {sql.SERIES_KEYS},
    CASE WHEN stats IS NOT NULL THEN struct_pack(count := stats.count, {_FINITE_FIGURES}) END AS stats, accumulators
FROM past_analytics"""


def decode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported lines into flat datapoints, keeping malformed lines in ``corrupt_line``."""
    return decode_lines(export_lines(spark, data_dir)).selectExpr(
        "file_name", "point_id", *IDENTITY, "IF(corrupt, line, NULL) AS corrupt_line"
    )


DECODE_EXPORT_SQL = f"""
SELECT file_name, point_id, {sql.DEDUP_KEYS}, CASE WHEN document IS NULL THEN line END AS corrupt_line
FROM {sql.DECODED_LINES}"""


def export_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in the export."""
    return profile_fields(export_lines(spark, data_dir))


EXPORT_SCHEMA_PROFILE_SQL = f"""
WITH RECURSIVE taken AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, document FROM {sql.DECODED_LINES} WHERE document IS NOT NULL
), fields(line_id, path, content) AS (
    SELECT line_id, NULL::VARCHAR, document::JSON FROM taken
    UNION ALL
    SELECT line_id, concat_ws('.', path, name), json_extract(content, '/' || name)
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM fields WHERE json_type(content) = 'OBJECT')
)
SELECT path,
    CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(content)) END AS json_type,
    count(DISTINCT line_id) AS lines, lines / (SELECT count(*) FROM taken) AS share
FROM fields WHERE path IS NOT NULL GROUP BY 1, 2"""


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the day's export against the store and return a status for each key."""
    return reconcile(
        export_lines(spark, data_dir), datapoints(spark, data_dir), EXPORTED_DAY
    )


RECONCILE_EXPORT_SQL = f"""
SELECT coalesce(e.point_id, s.point_id) AS point_id,
    CASE WHEN count(e.point_id) = 0 THEN 'only_store'
        WHEN count(s.point_id) = 0 THEN 'only_export'
        WHEN bool_and({sql.null_safe_join_condition(sql.DEDUP_KEYS, "e", "s")}) THEN 'same'
        ELSE 'differs' END AS status,
    count(e.point_id) AS copies
FROM (SELECT * FROM {sql.DECODED_LINES} WHERE point_id IS NOT NULL) e
FULL JOIN {sql.POINTS} s ON e.point_id = s.point_id
WHERE e.point_id IS NOT NULL OR s.date_epoch BETWEEN {EXPORTED_DAY.first} AND {EXPORTED_DAY.last}
GROUP BY 1"""


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a copy of the store and return all its rows with the action applied to each."""
    work_dir = scratch_folder(spark, "restore")
    store_path = f"{work_dir}/store"
    clone_store(spark, table_path(data_dir), store_path)
    changes_df = restore_store(
        spark, export_lines(spark, data_dir), store_path, f"{work_dir}/quarantine"
    )
    return (
        with_date_epoch(read_store(spark, store_path))
        .join(changes_df.select("point_id", "action"), "point_id", "left")
        .selectExpr("point_id", *IDENTITY, "coalesce(action, 'kept') AS action")
    )


RESTORE_FROM_EXPORT_SQL = f"""
WITH winners AS (
    SELECT point_id, {sql.DEDUP_KEYS} FROM {sql.DECODED_LINES} WHERE point_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY file_name DESC, line DESC) = 1
)
SELECT w.*, CASE WHEN s.point_id IS NULL THEN 'inserted'
    WHEN {sql.null_safe_join_condition(sql.DEDUP_KEYS, "w", "s")} THEN 'kept' ELSE 'updated' END AS action
FROM winners w LEFT JOIN {sql.POINTS} s ON w.point_id = s.point_id
UNION ALL
SELECT point_id, {sql.DEDUP_KEYS}, 'kept' FROM {sql.POINTS} WHERE point_id NOT IN (SELECT point_id FROM winners)"""
