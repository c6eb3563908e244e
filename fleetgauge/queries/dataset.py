"""Readers for a directory of ``<table>.parquet`` tables, and the time ranges used by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.periods import Period, filter_after, trailing_bound
from fleetgauge.schema import EXPORT_LINE_SCHEMA, LOG_LINE_SCHEMA
from fleetgauge.sources.feeds import follow_table
from fleetgauge.sources.store import (
    read_analytics,
    read_device_checks,
    read_store,
    read_table,
)

# The first and last timestamps of the fleet dataset, and the default trailing window in hours.
PERIOD = Period(1296025107433, 1296869399628)
WINDOW_HOURS = 234.5256

AS_OF = PERIOD.last
WINDOW_LOWER_BOUND = trailing_bound(AS_OF, WINDOW_HOURS)
PRESETS = PERIOD.presets()
# Cutoff for the first of two incremental runs: 1 February 2011, 00:00 UTC.
FIRST_RUN_AT = 1296518400000


def table_path(data_dir: str, table_name: str = "datapoints") -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def datapoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store(spark, table_path(data_dir))


def window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datapoints in the default trailing window."""
    return filter_after(datapoints(spark, data_dir), WINDOW_LOWER_BOUND)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datapoints as a streaming DataFrame."""
    return follow_table(spark, table_path(data_dir))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "log_lines"), LOG_LINE_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "export_lines"), EXPORT_LINE_SCHEMA)


def past_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_analytics(spark, table_path(data_dir, "past_analytics"))


def device_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_device_checks(spark, table_path(data_dir, "device_checks"))
