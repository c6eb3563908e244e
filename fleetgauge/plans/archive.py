"""Retention and table maintenance: move expired datapoints to a day-partitioned archive, and compact the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.joins import prefilter_by_keys
from fleetgauge.operators.keys import key_block
from fleetgauge.operators.rows import with_columns, empty_dataframe
from fleetgauge.periods import DAY, trailing_bound
from fleetgauge.schema import (
    BIGINT,
    DATAPOINT_SCHEMA,
    LOADED_DATAPOINT_SCHEMA,
    STRING,
    build_schema,
)
from fleetgauge.session import reliable_checkpoint
from fleetgauge.sinks.folders import Folder, require_disjoint_paths
from fleetgauge.sinks.tables import resolve_batch_name
from fleetgauge.sources.store import read_store, store_table

ARCHIVED_DATAPOINT = build_schema(DATAPOINT_SCHEMA, day_start=BIGINT)
_FOLDER_OF_ROW = "'day_start=' || coalesce(string(day_start), '__HIVE_DEFAULT_PARTITION__') || '/run=' || run"


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived datapoints. Filtering on ``day_start`` enables partition pruning."""
    if not Folder(spark, archive).exists():
        return empty_dataframe(spark, ARCHIVED_DATAPOINT)
    return (
        spark.read.schema(ARCHIVED_DATAPOINT)
        .parquet(archive)
        .select(*ARCHIVED_DATAPOINT.names)
    )


def apply_retention(
    spark: SparkSession, store: str, archive: str, as_of: int, hours: float
) -> DataFrame:
    """Archive datapoints older than the ``hours`` before ``as_of`` and return the live store.

    Each day is a partition, ``<archive>/day_start=<epoch>``, that can be read or dropped independently.
    Rows with null timestamps stay live. Rows are deleted from the store only once archived, and the archive
    keeps only the latest version of each key, so the job is safe to rerun after an interruption at any point.
    """
    cutoff = trailing_bound(as_of, hours)
    require_disjoint_paths(spark, store=store, archive=archive)
    live_table = store_table(spark, store)
    live_table.folder.required()
    version = live_table.version()
    expired = live_table.read(f"(day_start > {cutoff}L) IS NOT TRUE").filter(
        f"date.epoch <= {cutoff}L"
    )
    if not expired.isEmpty():
        _add_to_archive(
            with_columns(expired, day_start=floor_to_interval("date.epoch", DAY)),
            Folder(spark, archive),
        )
        live_table.note_unused_keys("point_id")
        live_table.drop_through(cutoff, based_on=version)
    return read_store(spark, store)


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact the small files left by incremental loads and return the store.

    Rows are sorted by stream and time within each day so that reports can skip irrelevant files.
    """
    table = store_table(spark, store)
    table.folder.required()
    table.compact()
    return read_store(spark, store)


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the table folders replaced by a rewrite. They can be deleted once no reader uses them."""
    return store_table(spark, table).superseded()


def _add_to_archive(expired: DataFrame, archive: Folder) -> None:
    stale_folders = []
    if archive.exists():
        expired, stale_folders = _reconcile_with_archive(expired, archive)
    run_partition = f"run={resolve_batch_name()}"
    with archive.child(run_partition).staging() as staging_folder:
        # Rebalancing coalesces a small day into one file and splits a large one across tasks.
        expired.hint("rebalance", "day_start").write.partitionBy("day_start").parquet(
            staging_folder.path
        )
        for day_partition in staging_folder.names("day_start=*"):
            staging_folder.child(day_partition).move_to(
                archive.child(f"{day_partition}/{run_partition}")
            )
    for folder in stale_folders:
        folder.move_to(folder.sibling(f"_replaced-{resolve_batch_name()}"))


def _reconcile_with_archive(
    expired: DataFrame, archive: Folder
) -> tuple[DataFrame, list[Folder]]:
    """Return the rows to write and the archive folders they replace.

    A restored row can be archived again with different content, even in another day partition. The
    folder containing its previous version is then stale, and its remaining rows are rewritten.
    """
    reader = archive.spark.read.schema(
        build_schema(LOADED_DATAPOINT_SCHEMA, day_start=BIGINT, run=STRING)
    )
    archived = with_columns(reader.parquet(archive.path), folder=_FOLDER_OF_ROW)
    keys = reliable_checkpoint(expired.select("point_id"))
    # Keys increase over time, so a range filter lets Parquet skip most of the archive.
    candidates = archived.filter(
        F.col("point_id").between(
            *keys.agg(F.min("point_id"), F.max("point_id")).first()
        )
    )
    matched = prefilter_by_keys(
        candidates, keys, ["point_id"], or_else=[key_block("point_id")]
    ).join(keys, "point_id", "left_semi")
    if matched.isEmpty():
        return expired, []
    row_struct = F.struct(*LOADED_DATAPOINT_SCHEMA.names)
    changed = matched.select("folder", row_struct.alias("row")).join(
        expired.select(row_struct.alias("row")), "row", "left_anti"
    )
    stale_folders = [
        row.folder for row in changed.select("folder").distinct().collect()
    ]
    rows_to_rewrite = archived.filter(F.col("folder").isin(stale_folders)).join(
        keys, "point_id", "left_anti"
    )
    required_rows = expired.unionByName(
        rows_to_rewrite.select(*expired.columns).dropDuplicates(["point_id"])
    )
    missing_rows = required_rows.join(
        archived.filter(~F.col("folder").isin(stale_folders)), "point_id", "left_anti"
    )
    return missing_rows, [archive.child(name) for name in stale_folders]
