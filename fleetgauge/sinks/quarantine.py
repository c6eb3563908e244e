"""Quarantine tables that store rejected lines with their source file and rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.schema import REJECTED_LINE_SCHEMA, REJECTED_EXPORT_LINE_SCHEMA
from fleetgauge.session import reliable_checkpoint
from fleetgauge.sinks.tables import Table


def log_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected device log lines, with one row per occurrence."""
    return Table(spark, path, REJECTED_LINE_SCHEMA)


def export_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected export lines. ``copies`` counts a line's occurrences within its file."""
    return Table(spark, path, REJECTED_EXPORT_LINE_SCHEMA)


def quarantine_new_lines(lines: DataFrame, quarantine: Table, batch_name: str) -> None:
    """Append lines that have not already been quarantined from the same file."""
    if quarantine.exists():
        existing_lines = reliable_checkpoint(
            quarantine.read().select("file_name", "line").distinct()
        )
        indexed_lines = lines.withColumn("position", F.monotonically_increasing_id())
        lines = skew_aware_join(
            indexed_lines,
            existing_lines,
            existing_lines.columns,
            spread_by="position",
            how="left_anti",
        )
    quarantine.append(lines, batch_name)
