"""Queries that load device logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_decimal
from fleetgauge.operators.analytics import flatten_documents
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.log_lines import file_census
from fleetgauge.operators.rows import summarize
from fleetgauge.plans import ingest
from fleetgauge.plans.chain import run_chain
from fleetgauge.plans.copies import clone_store
from fleetgauge.queries import sql_parts as sql
from fleetgauge.queries.dataset import (
    AS_OF,
    FIRST_RUN_AT,
    WINDOW_HOURS,
    log_lines,
    table_path,
)
from fleetgauge.schema import COVERAGE, IDENTITY
from fleetgauge.sinks.folders import scratch_folder
from fleetgauge.sinks.quarantine import log_quarantine
from fleetgauge.sources.store import store_table


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into a new store and return the ingested datapoints."""
    work_dir = scratch_folder(spark, "ingest")
    load_result = ingest.load_logs(
        spark, log_lines(spark, data_dir), f"{work_dir}/store", f"{work_dir}/quarantine"
    )
    reading = F.when(F.col("datastream_id") == COVERAGE, to_decimal("value"))
    return with_date_epoch(load_result.datapoints).select(
        *IDENTITY, reading.alias("reading")
    )


INGEST_LOGS_SQL = f"SELECT {sql.DEDUP_KEYS}, reading FROM {sql.ACCEPTED_LINES}"


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines and return them with their rejection reasons."""
    return ingest.check_logs(
        spark, log_lines(spark, data_dir), scratch_folder(spark, "quarantine")
    )


INGEST_REJECTS_SQL = (
    f"SELECT file_name, line, reason FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL"
)


def log_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files in the landing directory would be ingested, and into which datastream."""
    return file_census(log_lines(spark, data_dir))


LOG_FILE_CENSUS_SQL = f"""
SELECT file_name, selected, CASE WHEN selected THEN datastream_id END AS datastream_id, count(*) AS lines
FROM {sql.LOG_FILES} GROUP BY ALL"""


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads and return each file's run number and accepted and rejected line counts."""
    work_dir = scratch_folder(spark, "incremental-ingest")
    lines_df = log_lines(spark, data_dir)
    store_path = f"{work_dir}/store"
    quarantine_path = f"{work_dir}/quarantine"
    for run, landed_before in enumerate((FIRST_RUN_AT, None, None), start=1):
        manifest_df = ingest.load_new_logs(
            spark,
            lines_df,
            store_path,
            quarantine_path,
            f"{work_dir}/ledger",
            landed_before,
            run=run,
        )
    accepted_counts_df = summarize(
        store_table(spark, store_path).read(), ["file_name"], accepted="count(*)"
    )
    rejected_counts_df = summarize(
        log_quarantine(spark, quarantine_path).read(),
        ["file_name"],
        rejected="count(*)",
    )
    files_df = manifest_df.select("file_name", "run")
    return (
        files_df.join(accepted_counts_df, "file_name", "left")
        .join(rejected_counts_df, "file_name", "left")
        .fillna(0)
    )


INGEST_NEW_FILES_SQL = f"""
SELECT file_name, if(max(landed_ms) < {FIRST_RUN_AT}, 1, 2) AS run,
    count(*) - count(reason) AS accepted, count(reason) AS rejected
FROM {sql.PARSED_LINES} GROUP BY file_name"""


def merge_logs_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logs into a copy of the store and return the newly inserted datapoints."""
    work_dir = scratch_folder(spark, "merge")
    clone_store(spark, table_path(data_dir), f"{work_dir}/store")
    merge_result = ingest.merge_logs(
        spark, log_lines(spark, data_dir), f"{work_dir}/store", f"{work_dir}/quarantine"
    )
    return with_date_epoch(merge_result.datapoints).select("point_id", *IDENTITY)


# Excludes point_id because the generated key values are unspecified.
NEW_DATAPOINTS_SQL = f"SELECT {sql.DEDUP_KEYS} FROM {sql.ACCEPTED_LINES} EXCEPT SELECT {sql.DEDUP_KEYS} FROM {sql.POINTS}"


def logs_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, export and analytics pipeline end to end and return the analytics documents."""
    work_dir = scratch_folder(spark, "chain")
    return flatten_documents(
        run_chain(spark, log_lines(spark, data_dir), work_dir, AS_OF, WINDOW_HOURS)
    )


LOGS_TO_ANALYTICS_SQL = sql.documents(f"{sql.ACCEPTED_LINES} WHERE {sql.IN_WINDOW}")
