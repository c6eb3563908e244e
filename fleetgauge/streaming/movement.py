"""Streaming jobs that ingest, export and deduplicate datapoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import floor_to_interval
from fleetgauge.operators.arrow_steps import is_first_copy
from fleetgauge.operators.datapoints import with_date_epoch
from fleetgauge.operators.json_lines import KEEP_NULLS, to_documents
from fleetgauge.operators.log_lines import DEFAULT_ORGANIZATION
from fleetgauge.periods import DAY
from fleetgauge.plans.ingest import write_lines
from fleetgauge.schema import BIGINT, BOOLEAN, DOCUMENT_SCHEMA, IDENTITY, build_schema
from fleetgauge.session import ROCKSDB_STATE_SETTINGS, unless_set
from fleetgauge.sinks.folders import require_disjoint_paths
from fleetgauge.sinks.formats import FAST_GZIP_OPTIONS
from fleetgauge.sinks.quarantine import log_quarantine
from fleetgauge.sources.store import store_table
from fleetgauge.sources.text import read_json_export
from fleetgauge.streaming.runner import LiveJob, Progress, append_rows, for_each_batch


def load_logs_live(
    log_feed: DataFrame,
    target: str,
    quarantine: str,
    progress: Progress,
    organization: str = DEFAULT_ORGANIZATION,
) -> LiveJob:
    """Ingest a stream of log lines into the store and quarantine the invalid ones."""
    spark = log_feed.sparkSession
    require_disjoint_paths(spark, target=target, quarantine=quarantine)
    target_table = store_table(spark, target)
    quarantine_table = log_quarantine(spark, quarantine)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        write_lines(batch_df, target_table, quarantine_table, organization, batch_name)

    return LiveJob([for_each_batch(log_feed, write_batch, progress)], target_table.read)


def export_live(
    feed: DataFrame, target: str, progress: Progress, compression: str = "gzip"
) -> LiveJob:
    """Export datapoints as JSON Lines, partitioned as ``<target>/day_start=<ingestion day>``.

    Files are gzipped by default. Setting ``compression`` to ``none`` writes plain text, over ten times larger.
    """
    documents_df = to_documents(
        feed, floor_to_interval("stored_ms", DAY).alias("day_start")
    )
    writer = (
        progress.writer(documents_df)
        .format("json")
        .options(**FAST_GZIP_OPTIONS)
        .partitionBy("day_start")
    )
    query = writer.start(target, compression=compression, **KEEP_NULLS)
    output_schema = build_schema(DOCUMENT_SCHEMA, day_start=BIGINT)
    return LiveJob(
        [query], lambda: read_json_export(feed.sparkSession, target, output_schema)
    )


def deduplicate_live(feed: DataFrame, target: str, progress: Progress) -> LiveJob:
    """Deduplicate a stream of datapoints, regardless of how far apart the duplicates arrive.

    State is unbounded, with one entry per distinct datapoint, so it cannot fit on the heap. Spark
    doesn't deduplicate a stream before the shuffle, so each task drops its own duplicates first;
    a heavily duplicated datapoint would otherwise overload a single task.
    """
    locally_deduplicated_df = with_date_epoch(feed).filter(
        F.arrow_udf(is_first_copy, BOOLEAN).asNondeterministic()(*IDENTITY)
    )
    with unless_set(feed.sparkSession, ROCKSDB_STATE_SETTINGS):
        return append_rows(
            locally_deduplicated_df.dropDuplicates(list(IDENTITY)).drop("date_epoch"),
            target,
            progress,
        )
