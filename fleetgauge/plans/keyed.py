"""Keyed analytics: at most one document per series, with the series key as its ``_id``.

Unlike the main analytics, this variant covers only a fixed list of streams, includes null values
in its counts, and omits the standard deviation.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.analytics import build_keyed_documents, aggregate_datapoints
from fleetgauge.operators.datapoints import filter_streams
from fleetgauge.operators.rows import with_columns
from fleetgauge.schema import (
    BOOLEAN,
    INT,
    KEYED_ANALYTIC_SCHEMA,
    KNOWN_STREAMS,
    STRING,
    build_schema,
)
from fleetgauge.session import run_concurrently
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.tables import Table
from fleetgauge.sources.store import Source, read_store

log = logging.getLogger(__name__)

STREAM_REPORT_SCHEMA = build_schema(datastream_id=STRING, skipped=BOOLEAN, run=INT)
_RUN_PREFIX = "run-"


@dataclass(frozen=True)
class KeyedInsertResult:
    """The result of one insert run. ``streams`` lists every stream found and whether it was skipped."""

    run: int
    inserted: int
    refused: int
    streams: DataFrame


def keyed_table(spark: SparkSession, path: str) -> Table:
    """Return the keyed analytics table. Its ``run`` column records which run wrote each document."""
    return Table(spark, path, KEYED_ANALYTIC_SCHEMA, key=["_id"])


def insert_keyed(
    spark: SparkSession,
    source: Source,
    target: str,
    after_ms: int | None = None,
    streams: Sequence[str] = KNOWN_STREAMS,
) -> KeyedInsertResult:
    """Insert a document for each series with datapoints later than ``after_ms``.

    Keys that already exist in the target are rejected without changing the stored document or
    aborting the other inserts. All streams in the unfiltered source are reported in ``<target>/_streams``.
    """
    require_disjoint_paths(spark, source=source, target=target)
    table = keyed_table(spark, target)
    datapoints = read_store(spark, source)
    report_table = _stream_report_table(spark, target)
    run = _next_run_number(table)
    batch_name = f"{_RUN_PREFIX}{run}"

    metrics = Observation()
    candidates = (
        _build_documents(read_store(spark, source, after_ms), streams, run)
        .join(table.read().selectExpr("_id", "true AS held"), "_id", "left")
        .observe(
            metrics,
            F.expr("count_if(held IS NULL) AS inserted"),
            F.expr("count(held) AS refused"),
        )
    )
    stream_report = with_columns(
        datapoints.select("datastream_id").distinct(),
        skipped=~F.col("datastream_id").isin(*streams).eqNullSafe(True),
        run=F.lit(run),
    )
    run_concurrently(
        spark,
        lambda: table.append(candidates.filter("held IS NULL"), batch_name),
        lambda: report_table.append(stream_report, batch_name),
    )
    result = KeyedInsertResult(
        run,
        metrics.get["inserted"],
        metrics.get["refused"],
        report_table.read_batch(batch_name),
    )
    log.info(
        "run %d inserted %d documents and refused %d keys",
        run,
        result.inserted,
        result.refused,
    )
    return result


def upsert_keyed(
    spark: SparkSession,
    source: Source,
    target: str,
    run: int,
    after_ms: int | None = None,
    streams: Sequence[str] = KNOWN_STREAMS,
) -> DataFrame:
    """Upsert a document for each series with datapoints later than ``after_ms``.

    Other documents are unchanged. Repeating a completed ``run`` is a no-op, and reusing the number of
    an insert run raises ``ValueError``. Returns the contents of the target table.
    """
    if isinstance(run, bool) or not isinstance(run, int) or not 0 < run < 2**31:
        raise ValueError(f"run must be a positive whole number, got {run!r}")
    require_disjoint_paths(spark, source=source, target=target)
    table = keyed_table(spark, target)
    batch_name = f"{_RUN_PREFIX}{run}"
    if _stream_report_table(spark, target).has(batch_name):
        raise ValueError(
            f"run {run} of {target} was an insert; the next free number is {_next_run_number(table)}"
        )
    table.upsert(
        _build_documents(read_store(spark, source, after_ms), streams, run), batch_name
    )
    return table.read()


def _stream_report_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/_streams", STREAM_REPORT_SCHEMA)


def _build_documents(
    datapoints: DataFrame, streams: Sequence[str], run: int
) -> DataFrame:
    return with_columns(
        build_keyed_documents(
            aggregate_datapoints(filter_streams(datapoints, streams))
        ),
        run=F.lit(run),
    )


def _next_run_number(table: Table) -> int:
    runs = [
        int(batch.name.removeprefix(_RUN_PREFIX))
        for batch in table.batches()
        if batch.name.startswith(_RUN_PREFIX)
    ]
    return max(runs, default=0) + 1
