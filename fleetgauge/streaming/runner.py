"""Start streaming queries and write their micro-batches to tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.sinks.folders import fingerprint_args
from fleetgauge.sinks.tables import Table


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming job.

    ``every`` is a processing-time interval such as ``"1 minute"``. If it is omitted, the job processes
    all available data and stops. Restarting with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> "Progress":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


@dataclass(frozen=True)
class LiveJob:
    """Handle to a running streaming job. ``read`` returns the output written so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def wait(self) -> None:
        """Block until the job terminates. If any query fails, all queries are stopped."""
        try:
            while pending_queries := [
                query for query in self.queries if query.isActive or query.exception()
            ]:
                for query in pending_queries:
                    query.awaitTermination(1)
        finally:
            self.stop()

    def result(self) -> DataFrame:
        """Block until the job terminates, then return its output."""
        self.wait()
        return self.read()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    progress: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a batch name that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(
            batch_df, f"{fingerprint_args(query_id or progress.checkpoint)}-{batch_id}"
        )

    return (
        progress.writer(stream_df)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def upsert_changes(
    aggregated_df: DataFrame,
    table: Table,
    progress: Progress,
    write_batch: Callable[[DataFrame, str], None] | None = None,
) -> LiveJob:
    """Upsert the updated rows of a streaming aggregation, using ``write_batch`` if provided."""

    def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
        if table.has(batch_name):
            # This replayed batch is already committed, but must still be evaluated to update Spark's state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            (write_batch or table.upsert)(updates_df, batch_name)

    return LiveJob(
        [for_each_batch(aggregated_df, upsert_batch, progress, "update")], table.read
    )


def materialize_aggregation(
    aggregated_df: DataFrame, group_keys: Sequence[str], target: str, progress: Progress
) -> LiveJob:
    """Materialize a streaming aggregation as a table, upserting on ``group_keys``."""
    table = Table(
        aggregated_df.sparkSession,
        target,
        aggregated_df.schema.toNullable(),
        group_keys,
    )
    return upsert_changes(aggregated_df, table, progress)


def append_rows(stream_df: DataFrame, target: str, progress: Progress) -> LiveJob:
    """Append a stream to a Parquet directory. Spark's file sink logs committed files, preventing duplicate reads."""
    query = progress.writer(stream_df).format("parquet").start(target)
    return LiveJob(
        [query],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(target),
    )
