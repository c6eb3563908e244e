"""Publish a trailing window of the store as a flat catalog table for SQL users. No server is required."""

import logging
import re
import uuid
from collections.abc import Mapping
from contextlib import suppress
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.periods import window_bound
from fleetgauge.sinks.folders import Folder
from fleetgauge.sources.store import Source, read_store

log = logging.getLogger(__name__)

DEFAULT_TABLE = "ed_datapoints"
SNAPSHOT_COLUMNS = (
    "organization_id",
    "channel_id",
    "datastream_id",
    "device_id",
    "date_epoch",
    "value",
)
_DESCRIPTION = "Flat snapshot of the datapoint store"
_TABLE_NAME_PATTERN = r"\w+(?:\.\w+){0,2}"


class TableStatus(StrEnum):
    """The state of a published table."""

    LIVE = "live"
    EMPTY = "empty"
    DROPPED = "dropped"


def publish_table(
    spark: SparkSession,
    source: Source,
    as_of: int | None = None,
    hours: float | None = None,
    table: str = DEFAULT_TABLE,
    replace: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Publish the datapoints from the ``hours`` before ``as_of`` as a catalog table, and return it.

    The table is managed, so dropping it deletes its files. An existing table raises an error unless
    ``replace`` is set, and is replaced only once the new snapshot is complete. The old table is dropped if this
    application published it. Otherwise it is renamed to ``<table>_replaced_...`` for its owner to drop.

    With a ``location`` the table is external instead. Each snapshot is written to a new subdirectory and
    is never deleted, so in-flight queries keep working during a replacement.
    """
    _validate_table_name(table)
    snapshot = with_date_epoch(
        read_store(spark, source, window_bound(as_of, hours))
    ).select(*SNAPSHOT_COLUMNS)
    existing = (
        spark.catalog.getTable(table) if spark.catalog.tableExists(table) else None
    )
    if existing and not replace:
        raise FileExistsError(f"the table {table} exists; ask to replace it")
    suffix = uuid.uuid4().hex[:12]
    description = f"{_DESCRIPTION} by {spark.sparkContext.applicationId}"
    staging_table = f"{table}_staged_{suffix}" if existing else table
    if location is None:
        spark.sql(
            f"CREATE TABLE {staging_table} USING parquet COMMENT {{ours}} AS TABLE {{rows}}",
            ours=description,
            rows=snapshot,
        )
    else:
        snapshot.write.parquet(
            path := Folder(spark, location).child(f"{table}-{suffix}").path
        )
        if (
            existing
            and existing.tableType == "EXTERNAL"
            and (existing.description or "").startswith(_DESCRIPTION)
        ):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {{path}}", path=path)
            return spark.table(table)
        spark.catalog.createTable(
            staging_table, path, "parquet", snapshot.schema, description
        )
    if existing:
        if existing.description == description:
            spark.sql(f"DROP TABLE {table}")
        else:
            _rename_table(spark, table, backup_table := f"{table}_replaced_{suffix}")
            log.warning(
                "the earlier %s is kept as %s; drop that to free its files",
                table,
                backup_table,
            )
        _rename_table(spark, staging_table, table)
    return spark.table(table)


def check_liveness(spark: SparkSession, table: str = DEFAULT_TABLE) -> TableStatus:
    """Check whether the table exists and has data, reading at most one row."""
    _validate_table_name(table)
    try:
        spark.catalog.refreshTable(table)
        return TableStatus.EMPTY if spark.table(table).isEmpty() else TableStatus.LIVE
    except AnalysisException as error:
        if error.getCondition() in ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"):
            return TableStatus.DROPPED
        raise


def run_sql(
    spark: SparkSession, sql: str, parameters: Mapping[str, str] | None = None
) -> DataFrame:
    """Run a SQL query against published tables. Parameters for ``:name`` markers are bound, not interpolated.

    Works with any session on the same catalog. Use ``spark.newSession()`` to give an analyst isolated
    temporary views and configuration. Sessions cache the file listings of tables they have read,
    so every table the query may reference is refreshed first to pick up replacements.
    """
    if not sql.strip():
        raise ValueError("the SQL text is empty")
    for name in set(re.findall(_TABLE_NAME_PATTERN, sql.replace("`", ""), re.ASCII)):
        quoted_name = f"`{name.replace('.', '`.`')}`"
        # A nested field reference can look like a table in a nonexistent catalog.
        with suppress(AnalysisException):
            if spark.catalog.tableExists(quoted_name):
                spark.catalog.refreshTable(quoted_name)
    return spark.sql(sql, args=dict(parameters or {}))


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {'.'.join(new_name.split('.')[-2:])}")


def _validate_table_name(table: str) -> None:
    if not re.fullmatch(_TABLE_NAME_PATTERN, table, re.ASCII):
        raise ValueError(f"{table!r} is no table name")
