"""The main job: compute statistics for every continuous series and a histogram for every discrete one.

Runs append to one target, building the history that ``reports.history`` reads. The run name is a
fingerprint of the arguments and source contents, so reruns are idempotent: they resume or skip that
run. The same call on new input starts a new run. Pass ``run_name`` to control this explicitly, or
to make a run idempotent when its source is a DataFrame, whose contents cannot be fingerprinted.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.analytics import documents, aggregate_datapoints
from fleetgauge.operators.json_lines import decode_lines
from fleetgauge.operators.rows import with_columns
from fleetgauge.periods import validate_epoch, window_bound
from fleetgauge.schema import ANALYTIC_SCHEMA, BIGINT, CONTINUOUS_STREAMS, SERIES_KEYS
from fleetgauge.session import reliable_checkpoint, run_concurrently
from fleetgauge.sinks.folders import fingerprint_args, require_disjoint_paths
from fleetgauge.sinks.quarantine import export_quarantine
from fleetgauge.sinks.tables import Table, resolve_batch_name
from fleetgauge.sources.store import Source, read_store, source_fingerprint
from fleetgauge.sources.text import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportAnalysis:
    """The result of analyzing an export: the run's documents and the corrupt line count."""

    documents: DataFrame
    corrupt_lines: int


def analyze_datapoints(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: int,
    hours: float | None = None,
    continuous: Sequence[str] = CONTINUOUS_STREAMS,
    text_extremes: bool = False,
    run_name: str | None = None,
    source_format: str | None = None,
    target_format: str | None = None,
) -> DataFrame:
    """Append one document per series for the ``hours`` before ``as_of`` and return the run's documents.

    Without ``hours`` the whole store is analyzed. ``text_extremes`` reproduces legacy documents,
    whose min and max were computed by string comparison. Supported formats are ``parquet``, ``orc``
    and ``json``; the format is detected automatically for tables written by this library.
    """
    validate_epoch(as_of, "as_of")
    lower_bound = window_bound(as_of, hours)
    require_disjoint_paths(spark, source=source, target=target)
    table = Table(spark, target, ANALYTIC_SCHEMA, file_format=target_format)
    batch_name = resolve_batch_name(
        run_name
        or fingerprint_args(
            source_fingerprint(spark, source),
            as_of,
            lower_bound,
            tuple(continuous),
            text_extremes,
        )
    )
    aggregates = aggregate_datapoints(
        read_store(spark, source, lower_bound, file_format=source_format),
        SERIES_KEYS,
        continuous,
        text_extremes,
    )
    return _append_documents(aggregates, table, as_of, batch_name)


def analyze_json_lines(
    spark: SparkSession,
    source: Source,
    target: str,
    quarantine: str,
    as_of: int | None = None,
    hours: float | None = None,
    continuous: Sequence[str] = CONTINUOUS_STREAMS,
    text_extremes: bool = False,
    run_name: str | None = None,
    target_format: str | None = None,
) -> ExportAnalysis:
    """Append one document per series in an export, and quarantine its corrupt lines.

    The source is a folder of JSON lines, or a DataFrame with ``file_name`` and ``line`` columns. Without
    ``hours`` no time filter is applied. Documents are timestamped with ``as_of``, which defaults to now.
    See ``analyze_datapoints`` for the other arguments.
    """
    lower_bound = window_bound(as_of, hours)
    period_end = (
        time.time_ns() // 1_000_000 if as_of is None else validate_epoch(as_of, "as_of")
    )
    require_disjoint_paths(spark, source=source, target=target, quarantine=quarantine)
    table = Table(spark, target, ANALYTIC_SCHEMA, file_format=target_format)
    quarantine_table = export_quarantine(spark, quarantine)
    batch_name = resolve_batch_name(
        run_name
        or fingerprint_args(
            source_fingerprint(spark, source),
            as_of,
            lower_bound,
            tuple(continuous),
            text_extremes,
        )
    )

    lines = decode_lines(read_lines(spark, source))
    if lower_bound is not None:
        lines = lines.filter(f"corrupt OR date_epoch > {lower_bound}L")
    # Aggregate corrupt lines together with the values so that one scan of the export produces both outputs.
    tagged = with_columns(
        lines, file_name="IF(corrupt, file_name, NULL)", line="IF(corrupt, line, NULL)"
    )
    aggregates = reliable_checkpoint(
        aggregate_datapoints(
            tagged, [*SERIES_KEYS, "file_name", "line"], continuous, text_extremes
        )
    )
    corrupt_rows = with_columns(
        aggregates.filter("line IS NOT NULL"), reason="'corrupt'", copies="points"
    )
    written_documents, _ = run_concurrently(
        spark,
        lambda: _append_documents(aggregates, table, period_end, batch_name),
        lambda: quarantine_table.append(corrupt_rows, batch_name),
    )
    corrupt_count = (
        quarantine_table.read_batch(batch_name)
        .selectExpr("coalesce(sum(copies), 0)")
        .first()[0]
    )
    log.info("%d corrupt lines were set aside in %s", corrupt_count, quarantine)
    return ExportAnalysis(written_documents, corrupt_count)


def _append_documents(
    aggregates: DataFrame, table: Table, period_end: int, batch_name: str
) -> DataFrame:
    period_documents = with_columns(
        documents(aggregates), period_end_ms=F.lit(period_end).cast(BIGINT)
    )
    table.append_with_keys(period_documents, "analytic_id", batch_name)
    return table.read_batch(batch_name)
