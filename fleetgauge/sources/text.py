"""Text file readers for the device log landing directory and for exports."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetgauge.functions.log_names import LOG_FILE_MARKER, SESSION_LOG_MARKER
from fleetgauge.operators.joins import filter_by_values
from fleetgauge.operators.json_lines import from_documents, from_pairs
from fleetgauge.operators.rows import summarize
from fleetgauge.schema import DOCUMENT_SCHEMA
from fleetgauge.sinks.folders import Folder
from fleetgauge.sources.store import Source

# Hadoop's default local file system fails when looking up checksums for file names containing a colon.
_ALL_FILES_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read every ``line`` in a directory with its ``file_name`` and arrival time, in a single scan.

    ``file_name`` is relative to the directory; filters on it skip whole files. Spark ignores files whose
    names start with ``_`` or ``.``, so a device log with such a name raises ValueError. A DataFrame
    source is returned unchanged.
    """
    if isinstance(source, DataFrame):
        return source
    return load_lines(spark.read, Folder(spark, source))


def load_lines(reader: DataFrameReader | DataStreamReader, folder: Folder) -> DataFrame:
    """Load lines from a directory using a batch or streaming reader."""
    lines = reader.options(**_ALL_FILES_OPTIONS).text(
        _require_readable_logs(folder).path
    )
    return lines.select(*_file_metadata_columns(folder), F.col("value").alias("line"))


def list_files(spark: SparkSession, source: Source) -> DataFrame:
    """List each ``file_name`` with the arrival time of its latest line. Files in a directory are not opened."""
    if isinstance(source, DataFrame):
        return summarize(source, ["file_name"], landed_ms="max(landed_ms)")
    folder = _require_readable_logs(Folder(spark, source))
    files = (
        spark.read.format("binaryFile").options(**_ALL_FILES_OPTIONS).load(folder.path)
    )
    return files.select(*_file_metadata_columns(folder))


def read_files(spark: SparkSession, source: Source, files: DataFrame) -> DataFrame:
    """Read lines from a subset of ``list_files`` results. Files older than the oldest selected file are not opened."""
    lines = read_lines(spark, source)
    if not isinstance(source, DataFrame):
        lines = lines.filter(
            F.col("landed_ms") >= files.agg(F.min("landed_ms")).first()[0]
        )
    return filter_by_values(lines, files, "file_name")


def read_json_export(
    spark: SparkSession, path: str, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Read datapoints from a JSON export written by this library. ``schema`` may add partition columns.

    For exports of unknown origin or quality, use ``read_lines`` and ``decode_lines``.
    """
    return from_documents(spark.read.schema(schema).json(path, mode="FAILFAST"))


def read_pair_export(
    spark: SparkSession, path: str, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Read datapoints from a ``(key,document)`` export, keeping each raw ``line``."""
    return from_pairs(spark.read.text(path).toDF("line"), schema)


def _require_readable_logs(folder: Folder) -> Folder:
    """Return ``folder``, or raise ValueError listing the device logs that Spark would skip as hidden files."""
    hidden_files = [
        name
        for name in folder.required().names(f"[_.]*{LOG_FILE_MARKER[1:]}*")
        if not name.endswith(".crc")
    ]
    if hidden_logs := [
        name
        for name in hidden_files
        if LOG_FILE_MARKER in name and SESSION_LOG_MARKER not in name.lower()
    ]:
        raise ValueError(
            f"rename these logs in {folder.path}, which start with '_' or '.': {', '.join(hidden_logs)}"
        )
    return folder


def _file_metadata_columns(folder: Folder) -> list[Column]:
    # Spark reports file paths as URIs, where '+' is a literal and must not be decoded as a space.
    depth = len([part for part in folder.path.split("/") if part])
    encoded_name = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth}}}", ""
    )
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return [
        file_name.alias("file_name"),
        F.unix_millis("_metadata.file_modification_time").alias("landed_ms"),
    ]
