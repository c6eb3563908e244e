"""Streaming sources for the datapoint store and the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.rows import with_columns
from fleetgauge.periods import DAY
from fleetgauge.schema import DATAPOINT_SCHEMA
from fleetgauge.sinks.folders import Folder
from fleetgauge.sinks.formats import FORMAT_OPTIONS
from fleetgauge.sinks.tables import (
    APPEND,
    REPLACE,
    Table,
    batch_columns,
    current,
    retention_predicate,
)
from fleetgauge.sources.text import load_lines

# Process a backlog in micro-batches of this size, so an interruption loses little work.
BYTES_PER_BATCH = 256 * 2**30


def follow_table(
    spark: SparkSession,
    path: str,
    schema: StructType = DATAPOINT_SCHEMA,
    files_per_batch: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read a file, directory or store as a stream that emits each row once.

    Given the consuming job's ``checkpoint``, a store's stream starts from the snapshot at that job's
    first run, then emits every row that is loaded, cloned or restored into the store.
    Without one, it starts from the store's first batch and raises ValueError if that has been cleaned up.
    Updates to rows that were already emitted are not propagated.
    """
    table = Table(spark, path, schema, key=["point_id"])
    folder = table.folder.required()
    reader = _reader(spark, files_per_batch).schema(schema)
    reader = reader.format(table.file_format).options(
        **FORMAT_OPTIONS[table.file_format]
    )
    if folder.is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        return reader.load(folder.sibling(f"{{{folder.name}}}").path)
    batches = table.batches()
    has_partition_columns = not batches and bool(folder.names("*=*"))
    stream = reader.load(folder.path, recursiveFileLookup=not has_partition_columns)
    stream = with_columns(stream, **batch_columns("_metadata.file_path"))
    start_version = _starting_version(table, checkpoint)
    snapshot = current([batch for batch in batches if batch.number <= start_version])
    batch_numbers = [batch.number for batch in snapshot] + (
        [] if snapshot and snapshot[0].kind == REPLACE else [0]
    )
    rows = stream.filter(
        F.col("number").isin(batch_numbers)
        | (F.col("number") > start_version) & (F.col("kind") == APPEND)
    )
    if table.by_day:
        rows = with_columns(
            rows, day_start=floor_to_interval("date.epoch", DAY)
        ).filter(retention_predicate(snapshot))
    if (changes := table.changes(snapshot)) is not None:
        changed_keys = changes.select("point_id", "_batch")
        rows = rows.join(changed_keys, "point_id", "left").filter(
            "(number < _batch) IS NOT TRUE"
        )
    return rows.select(*schema.names)


def follow_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they land in a directory. Files must be added atomically."""
    return load_lines(_reader(spark, files_per_batch), Folder(spark, path))


def _starting_version(table: Table, checkpoint: str | None) -> int:
    """Return the table version of the stream's initial snapshot, persisting it in the job's checkpoint directory."""
    batches = table.batches()
    if checkpoint is None:
        if batches and (
            len(batches) < batches[-1].number
            or batches[0].kind == REPLACE
            and not table.plain_paths()
        ):
            raise ValueError(
                f"{table.folder.path} has lost its first writes, so a feed needs the job's checkpoint"
            )
        return 0
    checkpoint_dir = Folder(table.spark, checkpoint)
    marker_dir = checkpoint_dir.child("_feed_start")
    if not marker_dir.names("[0-9]*"):
        # An existing checkpoint without a marker means the job started from the first batch.
        marker_dir.mark(str(0 if checkpoint_dir.names("[!_.]*") else table.version()))
    return int(marker_dir.names("[0-9]*")[0])


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
