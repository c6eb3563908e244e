"""Load device logs into the datapoint store.

A source is a landing directory of headerless text files, or a DataFrame of ``file_name``, ``landed_ms``
and ``line``. Invalid lines never fail a job: they are quarantined with their file name and rejection reason.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import interval_index
from fleetgauge.functions.log_names import is_device_log
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.joins import prefilter_by_keys
from fleetgauge.operators.log_lines import (
    DEFAULT_ORGANIZATION,
    select_accepted_lines,
    as_datapoints,
    parse_lines,
    select_rejected_lines,
)
from fleetgauge.operators.rows import with_columns
from fleetgauge.periods import HOUR, validate_epoch
from fleetgauge.schema import BIGINT, IDENTITY, INT, STRING, build_schema
from fleetgauge.session import reliable_checkpoint, run_concurrently
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.quarantine import log_quarantine, quarantine_new_lines
from fleetgauge.sinks.tables import Table, resolve_batch_name
from fleetgauge.sources.store import Source, store_table
from fleetgauge.sources.text import list_files, read_files, read_lines

LEDGER_SCHEMA = build_schema(file_name=STRING, landed_ms=BIGINT, run=INT)


@dataclass(frozen=True)
class LoadResult:
    """The rows that one run added to the store and to the quarantine."""

    datapoints: DataFrame
    rejects: DataFrame


def load_logs(
    spark: SparkSession,
    source: Source,
    target: str,
    quarantine: str,
    organization: str = DEFAULT_ORGANIZATION,
    run_name: str | None = None,
    target_format: str | None = None,
) -> LoadResult:
    """Append valid log lines to the store and rejected lines to the quarantine.

    Each call loads the full source. Retrying with the same ``run_name`` only completes that run's
    unfinished writes. A new store uses ``parquet`` unless ``target_format`` is ``orc`` or ``json``.
    """
    require_disjoint_paths(spark, source=source, target=target, quarantine=quarantine)
    store = store_table(spark, target, file_format=target_format)
    quarantine_table = log_quarantine(spark, quarantine)
    batch_name = resolve_batch_name(run_name)
    write_lines(
        read_lines(spark, source), store, quarantine_table, organization, batch_name
    )
    return LoadResult(
        store.read_batch(batch_name), quarantine_table.read_batch(batch_name)
    )


def write_lines(
    lines: DataFrame,
    store: Table,
    quarantine: Table,
    organization: str,
    batch_name: str,
) -> None:
    """Parse log lines and write one batch each to the store and the quarantine."""
    parsed = parse_lines(lines)
    run_concurrently(
        lines.sparkSession,
        lambda: store.append_with_keys(
            as_datapoints(select_accepted_lines(parsed), organization),
            "point_id",
            batch_name,
        ),
        lambda: quarantine.append(select_rejected_lines(parsed), batch_name),
    )


def check_logs(
    spark: SparkSession, source: Source, quarantine: str, run_name: str | None = None
) -> DataFrame:
    """Validate logs without loading them. Quarantine and return the rejected lines."""
    require_disjoint_paths(spark, source=source, quarantine=quarantine)
    quarantine_table = log_quarantine(spark, quarantine)
    batch_name = resolve_batch_name(run_name)
    quarantine_table.append(
        select_rejected_lines(parse_lines(read_lines(spark, source))), batch_name
    )
    return quarantine_table.read_batch(batch_name)


def load_new_logs(
    spark: SparkSession,
    source: Source,
    target: str,
    quarantine: str,
    ledger: str,
    landed_before: int | None = None,
    organization: str = DEFAULT_ORGANIZATION,
    run: int | None = None,
    target_format: str | None = None,
) -> DataFrame:
    """Incrementally load the log files not yet recorded in the ledger, and return the ledger.

    A run first claims its files, then writes their lines, and finally commits the files to the
    ledger. If it is interrupted, the next run completes that exact batch before claiming new
    files, so files that arrive in between are neither lost nor loaded twice.

    ``run`` is the run number recorded with each file. It defaults to a count of the runs that found new files.
    """
    require_disjoint_paths(
        spark, source=source, target=target, quarantine=quarantine, ledger=ledger
    )
    files = list_files(spark, source).filter(is_device_log("file_name"))
    if landed_before is not None:
        files = files.filter(
            F.col("landed_ms") < validate_epoch(landed_before, "landed_before")
        )
    store = store_table(spark, target, file_format=target_format)
    quarantine_table = log_quarantine(spark, quarantine)
    loaded_table = Table(spark, f"{ledger}/loaded", LEDGER_SCHEMA)
    claimed_table = Table(spark, f"{ledger}/claimed", LEDGER_SCHEMA)

    def load_claimed_batch(batch_name: str) -> None:
        claimed_files = claimed_table.read_batch(batch_name)
        write_lines(
            read_files(spark, source, claimed_files),
            store,
            quarantine_table,
            organization,
            batch_name,
        )
        loaded_table.append(claimed_files, batch_name)

    previous_claims = claimed_table.batches()
    if previous_claims and not loaded_table.has(previous_claims[-1].name):
        load_claimed_batch(previous_claims[-1].name)
    new_files = files.join(loaded_table.read(), "file_name", "left_anti")
    if not new_files.isEmpty():
        batch_name = resolve_batch_name()
        claimed_table.append(
            new_files.withColumn(
                "run", F.lit(len(previous_claims) + 1 if run is None else run).cast(INT)
            ),
            batch_name,
        )
        load_claimed_batch(batch_name)
    return loaded_table.read()


def merge_logs(
    spark: SparkSession,
    source: Source,
    target: str,
    quarantine: str,
    organization: str = DEFAULT_ORGANIZATION,
) -> LoadResult:
    """Deduplicate the logged datapoints and insert those missing from the store.

    Datapoints are matched by content, with values compared as exact strings, and lines already in
    the quarantine are skipped. The merge is therefore idempotent for both tables.
    """
    require_disjoint_paths(spark, source=source, target=target, quarantine=quarantine)
    store = store_table(spark, target)
    quarantine_table = log_quarantine(spark, quarantine)
    batch_name = resolve_batch_name()
    parsed = parse_lines(read_lines(spark, source))

    def insert_missing() -> None:
        stored = with_date_epoch(
            store.read().filter(F.col("organization_id") == organization)
        )
        # Set file_name to null because a deduplicated datapoint may come from several files.
        missing = with_columns(
            _find_new_datapoints(select_accepted_lines(parsed), stored),
            file_name="CAST(NULL AS STRING)",
        )
        store.append_with_keys(
            as_datapoints(missing, organization), "point_id", batch_name
        )

    run_concurrently(
        spark,
        insert_missing,
        lambda: quarantine_new_lines(
            select_rejected_lines(parsed), quarantine_table, batch_name
        ),
    )
    return LoadResult(
        store.read_batch(batch_name), quarantine_table.read_batch(batch_name)
    )


def _find_new_datapoints(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming datapoints not yet stored. Only stored rows that may match are shuffled."""
    join_keys = [column for column in IDENTITY if column != "organization_id"]
    # Deduplicate both sides so that heavily duplicated rows are reduced before the shuffle.
    candidates = reliable_checkpoint(incoming.select(*join_keys).distinct())
    hour_bucket = interval_index("date_epoch", HOUR)
    existing = (
        prefilter_by_keys(
            stored, candidates, join_keys, or_else=["datastream_id", hour_bucket]
        )
        .select(*join_keys)
        .distinct()
    )
    return candidates.join(existing, join_keys, "left_anti")
