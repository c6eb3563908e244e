"""Readers for the datapoint store and analytics output, always using explicit schemas."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.periods import DAY, filter_after, validate_epoch
from fleetgauge.schema import (
    ANALYTIC_SCHEMA,
    DATAPOINT_SCHEMA,
    DEVICE_CHECK_SCHEMA,
    LOADED_DATAPOINT_SCHEMA,
)
from fleetgauge.sinks.folders import fingerprint_args
from fleetgauge.sinks.tables import Table

# A job input: the path of a table, plain file or directory, or a DataFrame from any other Spark connector.
Source = str | DataFrame


def store_table(
    spark: SparkSession,
    path: str,
    schema: StructType = LOADED_DATAPOINT_SCHEMA,
    file_format: str | None = None,
) -> Table:
    """Return the datapoint store at ``path``, which need not exist yet.

    Batches are partitioned by day and sorted by datastream and time. ``file_name`` is null unless a row came from a log.
    """
    return Table(
        spark,
        path,
        schema,
        ["point_id"],
        ["datastream_id", "date.epoch", "point_id"],
        True,
        file_format,
    )


def read_table(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    file_format: str | None = None,
) -> DataFrame:
    """Read a source, which must exist. ``file_format`` is required only for plain files that aren't Parquet."""
    if isinstance(source, DataFrame):
        return source
    table = Table(spark, source, schema, file_format=file_format)
    table.folder.required()
    return table.read()


def read_store(
    spark: SparkSession,
    source: Source,
    after_ms: int | None = None,
    before_ms: int | None = None,
    file_format: str | None = None,
    schema: StructType = DATAPOINT_SCHEMA,
) -> DataFrame:
    """Read datapoints between the exclusive time bounds. With no bounds, read all rows, including undated ones.

    Day partitions outside the range are pruned, and time and datastream filters are pushed down to the scan.
    """
    datapoints = source
    if not isinstance(source, DataFrame):
        partition_filters = ["true"]
        partition_filters += (
            []
            if after_ms is None
            else [f"day_start > {max(after_ms + 1 - DAY, -(2**63))}L"]
        )
        partition_filters += [] if before_ms is None else [f"day_start < {before_ms}L"]
        table = store_table(spark, source, schema, file_format)
        table.folder.required()
        datapoints = table.read(" AND ".join(partition_filters))
    if before_ms is not None:
        datapoints = datapoints.filter(
            f"date.epoch < {validate_epoch(before_ms, 'before_ms')}L"
        )
    return filter_after(datapoints, after_ms)


def store_schema(
    spark: SparkSession, source: Source, file_format: str | None = None
) -> StructType:
    """Return the schema for copying a store, including ``file_name`` unless the source lacks that column."""
    if not isinstance(source, DataFrame):
        table = store_table(spark, source, file_format=file_format)
        if table.batches() or not (table.folder.is_file() or table.plain_paths()):
            return LOADED_DATAPOINT_SCHEMA
        source = spark.read.load(
            table.folder.path, table.file_format, mergeSchema="true"
        )
    return (
        LOADED_DATAPOINT_SCHEMA if "file_name" in source.columns else DATAPOINT_SCHEMA
    )


def read_analytics(
    spark: SparkSession, source: Source, file_format: str | None = None
) -> DataFrame:
    """Read the documents written by batch or streaming analytics jobs."""
    return read_table(spark, source, ANALYTIC_SCHEMA, file_format)


def read_device_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Read field inspection results."""
    return read_table(spark, source, DEVICE_CHECK_SCHEMA)


def source_fingerprint(spark: SparkSession, source: Source) -> str:
    """Fingerprint a source's current state so a job can distinguish a restart from a run on new input.

    Covers the path, the latest batch and all plain files. A DataFrame gets a new random value on every call.
    """
    if isinstance(source, DataFrame):
        return uuid.uuid4().hex
    table = Table(spark, source, StructType())
    return fingerprint_args(
        table.folder.required().path,
        table.batches()[-1:],
        plain_files_fingerprint(table),
    )


def plain_files_fingerprint(table: Table) -> str:
    """Hash the paths, sizes and modification times of files outside a table's batches, without opening them."""
    if table.folder.is_file():
        return fingerprint_args(table.folder.path, table.folder.size_and_time())
    if not (paths := table.plain_paths()):
        return fingerprint_args(table.folder.path)
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(paths if table.batches() else table.folder.path)
    return fingerprint_args(
        *files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
