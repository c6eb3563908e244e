"""Jobs that write a full, cleaned, enriched or time-filtered copy of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import blank_date, calendar_date, clock_fault
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.joins import prefilter_by_keys, split_duplicate_candidates
from fleetgauge.operators.keys import key_block
from fleetgauge.operators.rows import (
    with_columns,
    max_row_per_key,
    keep_least,
    ensure_parallelism,
)
from fleetgauge.periods import window_bound
from fleetgauge.schema import ANALYTIC_SCHEMA, IDENTITY, SERIES_KEYS
from fleetgauge.session import reliable_checkpoint
from fleetgauge.sinks.folders import (
    Folder,
    fingerprint_args,
    publish_atomically,
    require_disjoint_paths,
)
from fleetgauge.sinks.tables import Table
from fleetgauge.sources.store import (
    Source,
    read_analytics,
    read_store,
    read_table,
    source_fingerprint,
    store_schema,
    store_table,
)


def clone_store(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: int | None = None,
    hours: float | None = None,
    source_format: str | None = None,
    target_format: str | None = None,
) -> DataFrame:
    """Append the ``hours`` before ``as_of``, or the whole store, to the target store and return the target.

    Keys already in the target are skipped, so reruns are idempotent and only need to compare keys.
    Copying into an empty target requires no shuffle.
    """
    lower_bound = window_bound(as_of, hours)
    require_disjoint_paths(spark, source=source, target=target)
    schema = store_schema(spark, source, source_format)
    table = store_table(spark, target, schema, target_format)
    datapoints = read_store(
        spark, source, lower_bound, file_format=source_format, schema=schema
    )
    if table.exists():
        # Keys increase over time, so a range filter lets Parquet skip most of a large target.
        min_id, max_id = datapoints.agg(F.min("point_id"), F.max("point_id")).first()
        existing = table.read().filter(F.col("point_id").between(min_id, max_id))
        missing_keys = reliable_checkpoint(
            datapoints.select("point_id").join(existing, "point_id", "left_anti")
        )
        if missing_keys.isEmpty():
            return table.read()
        candidates = prefilter_by_keys(
            datapoints, missing_keys, ["point_id"], or_else=[key_block("point_id")]
        )
        datapoints = candidates.join(missing_keys, "point_id", "left_semi")
    table.append(datapoints)
    return table.read()


def migrate_table(
    spark: SparkSession,
    source: str,
    target: str,
    target_format: str,
    source_format: str | None = None,
    analytics: bool = False,
) -> DataFrame:
    """Copy the whole store, or the ``analytics`` documents, to a new table in another format and return it.

    Supported formats are ``parquet``, ``orc`` and ``json``, and all values are preserved exactly. A rerun
    keeps the completed copy; a target containing other data raises FileExistsError.
    """
    require_disjoint_paths(spark, source=source, target=target)
    if analytics:
        table = Table(spark, target, ANALYTIC_SCHEMA, file_format=target_format)
    else:
        table = store_table(
            spark, target, store_schema(spark, source, source_format), target_format
        )
    batch_name = source_fingerprint(spark, source)
    if not table.has(batch_name) and (table.batches() or table.plain_paths()):
        raise FileExistsError(f"{table.folder.path} holds other data")
    table.append(
        ensure_parallelism(read_table(spark, source, table.schema, source_format)),
        batch_name,
    )
    return table.read()


def write_deduplicated(
    spark: SparkSession, source: Source, target: str, overwrite: bool = False
) -> DataFrame:
    """Write a deduplicated copy of the store and return it.

    The earliest stored row of each duplicate group is kept with all its columns; ``copies`` is the group size.
    """
    datapoints = _read_all_columns(spark, source)
    # Deduplication takes two sorts, so apply it only to the few duplicate candidates.
    unique_rows, candidates = split_duplicate_candidates(
        datapoints, [*SERIES_KEYS, "date.epoch", "value"], spread_by="point_id"
    )
    earliest_rows = keep_least(
        with_date_epoch(candidates),
        IDENTITY,
        ["stored_ms", "point_id"],
        copies="count(*)",
    )
    deduplicated = earliest_rows.select(*datapoints.columns, "copies").unionByName(
        with_columns(unique_rows, copies="1L")
    )
    return _write_copy(deduplicated, "deduplicated", source, target, overwrite)


def write_with_calendar(
    spark: SparkSession, source: Source, target: str, overwrite: bool = False
) -> DataFrame:
    """Write a copy of the store with the calendar fields of every ``date`` populated, and return it."""
    enriched = with_columns(
        _read_all_columns(spark, source),
        date=F.when(F.isnotnull("date"), calendar_date("date.epoch")),
    )
    return _write_copy(enriched, "calendar", source, target, overwrite)


def write_with_repaired_clocks(
    spark: SparkSession, source: Source, target: str, overwrite: bool = False
) -> DataFrame:
    """Write and return a copy of the store with invalid timestamps repaired, so time windows miss no datapoints.

    Epochs in seconds are converted to milliseconds; other invalid epochs fall back to ``stored_ms``.
    ``clock_fault`` records the error type, and ``device_epoch`` preserves the original value.
    """
    classified = with_columns(
        _read_all_columns(spark, source),
        clock_fault=clock_fault("date.epoch", "stored_ms"),
    )
    repaired_date = blank_date(
        "IF(clock_fault = 'seconds', coalesce(try_multiply(date.epoch, 1000), stored_ms), stored_ms)"
    )
    date = F.when(F.isnull("clock_fault"), F.col("date")).otherwise(repaired_date)
    return _write_copy(
        with_columns(classified, date=date, device_epoch="date.epoch"),
        "repaired",
        source,
        target,
        overwrite,
    )


def write_current_analytics(
    spark: SparkSession, source: Source, target: str, overwrite: bool = False
) -> DataFrame:
    """Write the latest analytic document for each series and period, and return the new table.

    Documents are unchanged; ``versions`` is the number of documents for that series and period.
    """
    documents = read_analytics(spark, source)
    latest = max_row_per_key(
        documents, [*SERIES_KEYS, "period_end_ms"], ["analytic_id"], versions="count(*)"
    )
    return _write_copy(
        latest.select(*ANALYTIC_SCHEMA.names, "versions"),
        "current",
        source,
        target,
        overwrite,
    )


def _read_all_columns(spark: SparkSession, source: Source) -> DataFrame:
    schema = store_schema(spark, source)
    return read_store(spark, source, schema=schema).select(*schema.names)


def _write_copy(
    rows: DataFrame, job_name: str, source: Source, target: str, overwrite: bool
) -> DataFrame:
    spark = rows.sparkSession
    require_disjoint_paths(spark, source=source, target=target)
    publish_atomically(
        Folder(spark, target),
        rows.write.parquet,
        fingerprint_args(job_name, source_fingerprint(spark, source)),
        overwrite,
    )
    return spark.read.schema(rows.schema).parquet(target)
